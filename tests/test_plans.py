"""Physical-plan properties: no Python in the loop, distributed top-k, pruned scans."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import checks, ingest, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    import os

    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 folder")
    return path


@pytest.mark.parametrize(
    "job",
    [
        reports.top_products,
        reports.ranked_categories,
        reports.local_sales_summary,
        reports.top_products_per_month,
        ingest.classify_sales_lines,
        ingest.ingest_audit,
        checks.duplicate_order_ids,
        checks.learned_spike_detector,
        checks.approx_distinct_counts,
    ],
)
def test_no_python_evaluation(spark, sf, job):
    plan = executed_plan(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_products_is_a_distributed_top_k_over_two_columns(spark, sf):
    plan = executed_plan(reports.top_products(spark, sf))
    assert "TakeOrderedAndProject" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", reports.top_products(spark, sf)._jdf.queryExecution().executedPlan().toString())
    assert schemas and all(set(s.split(",")) == {"product_id:string", "quantity:int"} for s in schemas)


def test_per_group_top_n_limits_before_the_shuffle(spark, sf):
    plan = executed_plan(reports.top_products_per_category(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_price_bands_are_broadcast(spark, sf):
    plan = executed_plan(checks.price_band_violations(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_parse_runs_once_per_line(spark, sf):
    plan = executed_plan(ingest.parse_product_quantity(spark, sf))
    assert plan.count("split(") == 1


def test_spike_detector_reads_checkpointed_totals(spark, sf):
    plan = executed_plan(checks.learned_spike_detector(spark, sf))
    # The feed is parsed once, into the checkpoint; the baselines read that copy.
    assert "FileScan parquet" not in plan and "Window " not in plan


def test_scorecard_totals_reuse_the_aggregate(spark, sf):
    report = reports.category_scorecard(spark, sf)
    report.collect()
    assert "ReusedExchange" in report._jdf.queryExecution().executedPlan().toString()


def test_valid_rows_reads_and_splits_each_line_once(spark, sf):
    plan = executed_plan(ingest.valid_rows(spark, sf))
    assert plan.count("FileScan") == 1 and plan.count("split(") == 1


def test_duplicate_ids_shuffle_digests_not_rows(spark, sf):
    plan = executed_plan(checks.duplicate_order_ids(spark, sf))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert exchanges and not any("customer_id" in keys for keys in exchanges)
