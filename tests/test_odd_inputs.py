"""Expected rows worked out by hand for JSON text, time zones, re-deliveries and gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import json_bool, parse_json
from tutorpulse.operators import payouts as PO
from tutorpulse.operators import sequences as SEQ
from tutorpulse.plans.tables import touched_partitions, upsert_partitions
from tutorpulse.sources.tables import SCHEMAS
from tutorpulse.streaming.visits import append_new_visits

NIGHT = dt.datetime(2024, 12, 1, 23, 59)


@pytest.mark.parametrize("text,valid,flag", [
    ('{"a": true}', True, True),
    ('{"a": true} junk', False, None),
    ('{"a": true}] junk', False, None),
    ('{"a": true}, 1', False, None),
    ('{"a": false, "a": true}', True, True),
    ('{"a": "true"}', True, None),
    ("null", True, None),
    ("[1]", True, None),
    ("", False, None),
    ('{"a": tr', False, None),
    (None, False, None),
])
def test_json_is_valid_as_a_whole_text_only(spark, text, valid, flag):
    parsed = spark.createDataFrame([(text,)], "meta string").select(parse_json(F.col("meta")).alias("v"))
    assert tuple(parsed.select(F.col("v").isNotNull(), json_bool(F.col("v"), "a")).first()) == (valid, flag)


def test_payout_with_trailing_text_has_no_region_and_no_no_show(spark):
    rows = [("p1", "c1", 90, 100, '{"no_show_payout": true, "region": "ROW 1"}', None),
            ("p2", "c2", 90, 100, '{"no_show_payout": true, "region": "ROW 1"} x', None)]
    payouts = (spark.createDataFrame(rows, "id string, class_log_id string, amount int, "
                                     "amount_pre_tax int, meta string, created_at timestamp_ntz"))
    got = {r.id: (r.no_show_payout, int(r.class_payout_og), r.derived_region_payout)
           for r in PO.parse_payouts(payouts).collect()}
    assert got == {"p1": (True, 400, "ROW"), "p2": (None, 100, None)}


def test_lateness_ignores_the_zone_of_the_session(spark):
    sent = dt.datetime(2024, 3, 10, 2, 30)
    rows = [("e1", sent, "u", "/", "p", "web", sent + dt.timedelta(hours=1, milliseconds=900)),
            ("e2", sent, "u", "/", "p", "web", sent + dt.timedelta(days=8))]
    events = spark.createDataFrame(rows, SCHEMAS["page_events"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        profile = SEQ.late_arrival_profile(events)
        first = SEQ.late_arrival_profile(events.filter("event_id = 'e1'")).first()
        assert tuple(profile.first()) == (sent.date(), 2, 1, 1, 1, 8 * 86400)
        assert first.max_lateness_s == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rises_skip_gaps_ties_and_first_days(spark):
    day = dt.date(2024, 12, 1)
    rows = [("a", 0, 1), ("a", 1, 3), ("a", 2, 3), ("a", 4, 9), ("a", 5, 10), ("b", 1, 1), ("b", 2, 0)]
    counts = spark.createDataFrame([(k, day + dt.timedelta(d), n) for k, d, n in rows],
                                   "page string, day date, n bigint")
    rises = SEQ.day_over_day_rises(counts, ["page"], "day", "n", "before")
    assert sorted(map(tuple, rises.collect())) == [
        ("a", dt.date(2024, 12, 2), 3, 1), ("a", dt.date(2024, 12, 6), 10, 9)]


def test_redelivery_with_another_event_date_adds_nothing(spark, tmp_path):
    def deliver(batch_id, *rows):
        events = spark.createDataFrame(
            [(e, at, "u1", "/circle", "Circle Home", "web", got) for e, at, got in rows],
            SCHEMAS["page_events"])
        append_new_visits(events, batch_id, table, str(tmp_path / "bad"))

    table = str(tmp_path / "visits")
    later = NIGHT + dt.timedelta(minutes=2)
    deliver(0, ("e1", NIGHT, later))
    deliver(1, ("e1", later, later + dt.timedelta(days=3)), ("e2", NIGHT, later))
    stored = spark.read.parquet(table).select("event_id", "event_ts_ist").collect()
    assert sorted(map(tuple, stored)) == [("e1", NIGHT), ("e2", NIGHT)]


def test_merge_reads_only_touched_partitions_and_keeps_rows_without_a_date(spark, tmp_path):
    schema = "user_id string, n int, date date"
    one, two = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
    table = str(tmp_path / "days")

    def merge(*rows):
        upsert_partitions(spark.createDataFrame(rows, schema), table, ["date", "user_id"], "date",
                          [F.min("n").alias("n")])

    merge(("u1", 5, one), ("u1", 5, two), ("u1", 5, None))
    merge(("u1", 3, two), ("u2", 4, None))
    stored = spark.read.schema(schema).parquet(table)
    assert {(r.user_id, r.n, r.date) for r in stored.collect()} == {
        ("u1", 5, one), ("u1", 3, two), ("u1", 5, None), ("u2", 4, None)}
    batch = spark.createDataFrame([("u9", 1, two)], schema)
    touched = touched_partitions(stored, batch, "date")
    assert touched.count() == 1
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-12-02" in plan
