"""Merges, streams and loads accept any first batch and keep what is stored.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tutorpulse.plans import incremental as I
from tutorpulse.plans.loads import read_visits, write_visits
from tutorpulse.plans.payment_facts import merge_payment_facts
from tutorpulse.plans.tables import read_table, replace_rows
from tutorpulse.sources.tables import SCHEMAS
from tutorpulse.streaming import processes as SP


def test_ends_may_arrive_before_their_starts(spark, tmp_path):
    state = str(tmp_path)
    SP.apply_batch(spark.createDataFrame([(1, 5, "end", 9.5)], SCHEMAS["machine_activity"]), 0, state)
    assert SP.read_process_durations(spark, state).collect() == []
    SP.apply_batch(spark.createDataFrame([(1, 5, "start", 7.0)], SCHEMAS["machine_activity"]), 1, state)
    assert [tuple(r) for r in SP.read_process_durations(spark, state).collect()] == [(1, 2.5)]


def test_links_may_arrive_before_their_payments(spark, tmp_path):
    link = spark.createDataFrame([("p1", "INV-1", None, "INR", None, None)], SCHEMAS["payment_link"])
    none = spark.createDataFrame([], SCHEMAS["payment"])
    changes = spark.createDataFrame([], SCHEMAS["payout_change"])
    assert merge_payment_facts(spark, str(tmp_path), none, link, changes).collect() == []
    payment = none.union(spark.range(1).select(
        F.lit("p1"), F.lit("s1"), F.lit("t1"), F.lit("5"), F.lit(dt.date(2024, 5, 1)), F.lit("INV-1"),
        F.lit(None), F.lit(100), F.lit(1), F.lit(4), F.lit("HIGH")))
    payment = payment.select(*[F.col(c).cast(none.schema[c].dataType) for c in none.columns])
    facts = merge_payment_facts(spark, str(tmp_path), payment, link.limit(0), changes).collect()
    assert [(r.payment_id, r.invoice_id, float(r.inr_rpc_rounded)) for r in facts] == [("p1", "INV-1", 25.0)]


def test_loads_and_refresh_of_no_visits_give_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMAS["page_events"])
    write_visits(empty, str(tmp_path / "visits"), str(tmp_path / "bad"))
    assert read_visits(spark, str(tmp_path / "visits")).count() == 0
    empty.write.parquet(str(tmp_path / "page_events.parquet"))
    report = I.retention_cohorts_refresh_job(spark, str(tmp_path))
    assert report.columns == I.RETENTION_COLUMNS and report.count() == 0


def test_only_a_missing_path_reads_as_no_table(spark, tmp_path):
    assert read_table(spark, str(tmp_path / "missing"), "a int") is None
    (tmp_path / "there").mkdir()
    assert read_table(spark, str(tmp_path / "there"), "a int").count() == 0


def test_newest_version_of_a_repeated_key_stays(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [("a", 9, 1, 0), ("a", 5, 2, 0), ("b", None, 1, 0), ("b", 3, 1, 0), (None, 7, 1, 0)]
    batch = spark.createDataFrame(rows, "id string, amount int, changed int, bucket int")
    for _ in range(2):
        replace_rows(batch, path, "id", "bucket", version="changed")
    got = read_table(spark, path, "id string, amount int, bucket int").dropna(subset="id").collect()
    assert sorted(map(tuple, got)) == [("a", 5, 0), ("b", 3, 0)]
