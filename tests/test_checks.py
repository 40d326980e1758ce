"""Validation checks, sketches, spike detectors, the generator and incremental totals."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators import anomaly, approx, generate, validation
from tillroll.operators import windows as W
from tillroll.plans import checks
from tillroll.plans.incremental import current_totals, update_product_totals
from tillroll.schema import SALES_HEADER


@pytest.mark.parametrize(
    "name,sql",
    [
        ("amount_mismatches", validation.AMOUNT_MISMATCHES_SQL),
        ("reprice_orders", validation.REPRICE_ORDERS_SQL),
        ("duplicate_order_ids", validation.DUPLICATE_ORDER_IDS_SQL),
        ("price_band_violations", validation.PRICE_BAND_VIOLATIONS_SQL),
    ],
)
def test_validation_matches_reference_sql(spark, data_dir, duck_for, name, sql):
    assert_same_rows(getattr(checks, name)(spark, data_dir), duck_for(data_dir), sql)


def test_duplicate_versions_treat_null_as_equal(spark):
    base = ("O1", "C1", "P1", None, None, None, 1, None, None, None, None, "No", None, None, None, None, None)
    changed = base[:11] + ("Yes",) + base[12:]
    from tillroll.schema import SALES_SCHEMA

    df = spark.createDataFrame([base, base, changed, ("O2",) + base[1:]], SALES_SCHEMA)
    rows = {r.order_id: (r.row_count, r.version_count) for r in validation.duplicate_order_ids(df).collect()}
    assert rows == {"O1": (3, 2)}


def test_sketch_counts_within_five_percent(spark, data_dir, duck_for):
    est = checks.approx_distinct_counts(spark, data_dir).first()
    exact = duck_for(data_dir).sql(approx.EXACT_DISTINCT_COUNTS_SQL).fetchall()[0]
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.05 * x


def test_heavy_hitters_bounds(spark, data_dir, duck_for):
    got = {r.product_id: r.estimated_quantity for r in checks.approx_top_products(spark, data_dir).collect()}
    per = duck_for(data_dir).sql(
        "SELECT product_id, sum(quantity)::BIGINT q FROM transactions "
        "WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1"
    ).fetchall()
    total = sum(q for _, q in per)
    for product, q in per:
        if q >= 0.01 * total:
            assert product in got
        if q < 0.009 * total:
            assert product not in got
        if product in got:
            assert abs(got[product] - q) <= 0.001 * total


def test_window_distinct_estimates(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/txn_feed.parquet")
    exact = W.window_totals(
        W.ok_feed_products(feed), "product_id", F.count("*"), "n"
    ).groupBy("window_start").agg(F.count("*").alias("c"))
    est = approx.approx_window_distinct_products(feed)
    joined = est.join(exact, "window_start", "full")
    bad = joined.where(
        F.col("c").isNull() | F.col("distinct_products").isNull()
        | (F.abs(F.col("distinct_products") - F.col("c")) > F.greatest(F.lit(1.0), F.col("c") * 0.05))
    )
    assert bad.count() == 0


def _feed_with_spikes(spark, spikes):
    """A made-up feed: steady sales of ten products, plus flash sales at ``spikes``."""
    rows = []
    seq = 0
    start = pd.Timestamp("2025-06-01 08:00:00", tz="UTC")
    for sec in range(0, 3600, 2):
        product = f"P{200000 + (sec // 2) % 10}"
        qty = 1 + (sec // 2) % 3
        rows.append((seq, start + pd.Timedelta(seconds=sec), product, qty))
        seq += 1
    for sec, product in spikes:
        for k in range(20):
            rows.append((seq, start + pd.Timedelta(seconds=sec, milliseconds=50 * k), product, 5))
            seq += 1
    data = [
        (s, t.to_pydatetime(), t.to_pydatetime(), f"O{s},C1,{p},Toys,5,0,{q},UPI,2024-01-01,3,North,No,5.00,2,1,30,Male")
        for s, t, p, q in rows
    ]
    return spark.createDataFrame(data, "seq long, received_at timestamp, stored_at timestamp, line string")


def test_learned_detector_finds_injected_spikes(spark):
    spikes = [(905, "P200003"), (2405, "P200007")]
    scores = anomaly.learned_spike_scores(_feed_with_spikes(spark, spikes))
    flagged = scores.where("is_anomaly").select(
        "product_id", (F.unix_seconds("window_start") - F.lit(int(pd.Timestamp("2025-06-01 08:00:00", tz="UTC").timestamp()))).alias("s")
    ).collect()
    found = {(r.product_id, r.s) for r in flagged}
    for sec, product in spikes:
        windows = {sec - sec % 10 - 20, sec - sec % 10 - 10, sec - sec % 10}
        assert any((product, w) in found for w in windows)
    assert {p for p, _ in found} <= {p for _, p in spikes}


def test_adaptive_alerts_match_brute_force(spark):
    feed = _feed_with_spikes(spark, [(905, "P200003")])
    got = {(r.product_id, str(r.window_start)) for r in anomaly.adaptive_spike_alerts(feed, 3.0).collect()}
    totals = W.sliding_product_quantity(feed).toPandas()
    want = set()
    for product, g in totals.groupby("product_id"):
        mean, sd = g.total_quantity.mean(), g.total_quantity.std(ddof=0)
        for _, r in g.iterrows():
            if len(g) > 1 and r.total_quantity > mean + 3 * sd:
                want.add((product, str(r.window_start)))
    assert got == want and got


def test_generator_is_repeatable_and_well_spread(spark):
    band_df = spark.createDataFrame(
        [("Electronics", Decimal("50"), Decimal("1500")), ("Toys", Decimal("4"), Decimal("150"))],
        "category string, min_price decimal(12,2), max_price decimal(12,2)",
    )
    a = generate.generate_sales(spark, band_df, 100_000, 42, partitions=3)
    b = generate.generate_sales(spark, band_df, 100_000, 42, partitions=11)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(
        F.avg((F.col("quantity") == 1).cast("int")).alias("q1"),
        F.avg((F.col("returned") == "Yes").cast("int")).alias("ret"),
        F.avg((F.col("category") == "Toys").cast("int")).alias("toys"),
        F.min("order_date").alias("d0"),
        F.max("order_date").alias("d1"),
        F.count_if(
            (F.col("category") == "Toys") & ((F.col("price") < 4) | (F.col("price") > 150))
        ).alias("out_of_band"),
        F.count_if(
            F.col("total_amount")
            != F.round(F.col("price") * F.col("quantity") * (F.lit(1) - F.col("discount")), 2)
        ).alias("mispriced"),
        F.countDistinct("order_id").alias("ids"),
        F.count_if(
            (F.col("profit_margin") < F.col("total_amount") * F.lit(-0.10))
            | (F.col("profit_margin") > F.col("total_amount") * F.lit(0.40))
        ).alias("margin_out"),
    ).first()
    assert abs(stats.q1 - 0.55) < 0.01 and abs(stats.ret - 0.05) < 0.01 and abs(stats.toys - 0.5) < 0.01
    assert str(stats.d0) == "2023-01-01" and str(stats.d1) == "2025-12-31"
    assert stats.out_of_band == 0 and stats.mispriced == 0 and stats.ids == 100_000
    assert stats.margin_out == 0


def _write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_incremental_totals_count_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="incr-")
    landed, state = os.path.join(root, "landed"), os.path.join(root, "state")

    def line(i, product, qty):
        return f"O{i},C1,{product},Home,1,0,{qty},UPI,2024-01-01,1,North,No,1.00,1,1,30,Male"

    _write_file(landed, "a.csv", [SALES_HEADER, line(1, "P1", 2), line(2, "P2", 5), line(2, "P2", 5)])
    first = {r.product_id: r.total_quantity for r in update_product_totals(spark, landed, state).collect()}
    assert first == {"P1": 2, "P2": 10}
    again = {r.product_id: r.total_quantity for r in update_product_totals(spark, landed, state).collect()}
    assert again == first
    # A run that stopped before committing leaves an unreferenced version behind.
    spark.createDataFrame([("P1", 1000)], "product_id string, total_quantity long").write.parquet(
        os.path.join(state, "totals", "version=0000000000000-crashed")
    )
    _write_file(landed, "b.csv", [line(3, "P1", -1), line(4, "P3", 7)])
    after = {r.product_id: r.total_quantity for r in update_product_totals(spark, landed, state).collect()}
    assert after == {"P1": 1, "P2": 10, "P3": 7}
    assert {r.product_id: r.total_quantity for r in current_totals(spark, state).collect()} == after
