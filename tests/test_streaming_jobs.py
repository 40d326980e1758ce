"""Table-writing stream jobs over several micro-batches and a restart; schema inference."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillroll.schema import SALES_HEADER
from tillroll.sources.csv import infer_csv_schema
from tillroll.streaming import jobs
from tillroll.streaming.source import FeedSource

BASE = dt.datetime(2025, 6, 1, 8, 0, 0)


def _feed(spark, specs, start_seq=0):
    rows = []
    for i, (product, qty) in enumerate(specs):
        seq = start_seq + i
        t = BASE + dt.timedelta(seconds=seq)
        line = (
            f"O{seq},C1,{product},Toys,5,0,{qty},UPI,2024-01-01,3,North,No,5.00,2,1,30,Male"
            if product is not None
            else "O9,C9"
        )
        rows.append((seq, t, t, line))
    return spark.createDataFrame(rows, "seq long, received_at timestamp, stored_at timestamp, line string")


def test_running_totals_and_audit_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-jobs-")
    landing = os.path.join(root, "landing")
    source = FeedSource(landing, None, max_files_per_trigger=1)
    totals = jobs.StreamPaths.under(os.path.join(root, "totals"))
    audit = jobs.StreamPaths.under(os.path.join(root, "audit"))
    batches = [
        [("P1", 2), ("P2", 5), (None, None)],
        [("P1", -1), ("P3", "x")],
        [("P2", 1), (" P1 ", 4)],
    ]
    seq = 0
    for specs in batches:
        _feed(spark, specs, seq).coalesce(1).write.mode("append").parquet(landing)
        seq += len(specs)
        jobs.start_running_totals(spark, source, totals, snapshot_every=2)
        jobs.start_ingest_audit(spark, source, audit)
    jobs.start_running_totals(spark, source, totals, snapshot_every=2)
    assert os.path.isdir(os.path.join(totals.table, "snapshots"))
    got = {r.product_id: r.total_quantity for r in jobs.read_running_totals(spark, totals.table).collect()}
    assert got == {"P1": 5, "P2": 6}
    counts = {r.status: r.row_count for r in jobs.read_ingest_audit(spark, audit.table).collect()}
    assert counts == {"header": 0, "short": 1, "malformed": 1, "empty_key": 0, "ok": 5}
    assert sum(counts.values()) == seq


def test_archive_keeps_every_row_once(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    landing = os.path.join(root, "landing")
    paths = jobs.StreamPaths.under(os.path.join(root, "archive"))
    source = FeedSource(landing, None, max_files_per_trigger=1)
    for k in range(3):
        _feed(spark, [("P1", 1), ("P2", 2)], 2 * k).write.mode("append").parquet(landing)
        jobs.start_archive(spark, source, paths)
    jobs.start_archive(spark, source, paths)
    archived = spark.read.parquet(paths.table)
    assert archived.count() == 6
    assert archived.select("seq").distinct().count() == 6
    assert {str(r.received_date) for r in archived.select("received_date").distinct().collect()} == {"2025-06-01"}


def test_schema_inference_reports_every_column(spark):
    folder = tempfile.mkdtemp(prefix="infer-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(SALES_HEADER + "\n")
        fh.write("O1,C1,P1,Home,10.5,0.05,2,UPI,2024-01-05,3,North,No,19.95,2.00,1.50,30,Male\n")
        fh.write('O2,C2,P2,"Home, Garden",3,0,1,COD,2024-02-01,1,East,Yes,3.00,2.00,0.10,41,Female\n')
    schema = {r.column_name: r.data_type for r in infer_csv_schema(spark, folder).collect()}
    assert list(schema)[:3] == ["order_id", "customer_id", "product_id"] and len(schema) == 17
    assert schema["quantity"] == "int" and schema["price"] == "double"
    assert schema["order_date"] == "date" and schema["category"] == "string"
    cats = spark.read.option("header", True).option("quote", '"').csv(folder).select(F.collect_set("category")).first()[0]
    assert "Home, Garden" in cats


def test_text_feed_is_stamped_and_parsed(spark):
    root = tempfile.mkdtemp(prefix="text-feed-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "part-1.txt"), "w") as fh:
        fh.write("O1,C1,P1,Toys,5,0,3,UPI,2024-01-01,3,North,No,5.00,2,1,30,Male\n")
        fh.write("O2,C1,P2,Toys,5,0,abc,UPI,2024-01-01,3,North,No,5.00,2,1,30,Male\n")
        fh.write("O3,C1\n")
    paths = jobs.StreamPaths.under(os.path.join(root, "parsed"))
    jobs.start_parse(spark, FeedSource(landing, file_format="text"), paths)
    rows = spark.read.parquet(paths.table).collect()
    assert sorted(r.status for r in rows) == ["malformed", "ok", "short"]
    assert all(r.received_at is not None and r.seq is None for r in rows)
    assert [r.quantity for r in rows if r.status == "ok"] == [3]
