"""Incremental merges: late rows, re-deliveries and reruns, on small made-up visits."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tutorpulse.operators import retention as R
from tutorpulse.plans import incremental as INC
from tutorpulse.plans.payment_facts import merge_payment_facts
from tutorpulse.sources.tables import SCHEMAS

HOME = ("/circle", "Circle Home")


def visits(spark, rows):
    """rows: (event_id, user, event day of Dec 2024, arrival day of Dec 2024)."""
    base = dt.datetime(2024, 12, 1, 9)
    data = [(eid, base + dt.timedelta(days=day - 1), user, *HOME, "ios",
             base + dt.timedelta(days=arrival - 1, hours=1))
            for eid, user, day, arrival in rows]
    return spark.createDataFrame(data, SCHEMAS["page_events"])


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_activity_merge_late_rows_and_reruns(spark, tmp_path):
    table = str(tmp_path / "activity")
    first = visits(spark, [("a", "u1", 1, 1), ("b", "u2", 2, 2), ("c", None, 2, 2)])
    late = visits(spark, [("d", "u1", 1, 9), ("e", "u3", 1, 9), ("b", "u2", 2, 10)])
    INC.merge_daily_activity(first, table)
    INC.merge_daily_activity(late, table)
    once = _bag(INC.read_daily_activity(spark, table))
    INC.merge_daily_activity(late, table)
    assert _bag(INC.read_daily_activity(spark, table)) == once
    everything = first.unionByName(late)
    expected = (everything.groupBy(F.to_date("event_ts_ist").alias("date"), "user_id")
                .agg(F.min("received_at").alias("first_received_at")))
    assert once == _bag(expected)
    assert len(once) == 4


def test_first_visit_merge_moves_earlier_and_rewrites_nothing(spark, tmp_path):
    table = str(tmp_path / "first")
    INC.merge_first_visit(visits(spark, [("a", "u1", 5, 5)]), table)
    stored = {f: f.stat().st_mtime_ns for f in (tmp_path / "first").glob("*.parquet")}
    for _ in range(2):
        INC.merge_first_visit(visits(spark, [("b", "u1", 2, 12), ("c", "u1", 9, 12)]), table)
    assert stored and all(f.stat().st_mtime_ns == written for f, written in stored.items())
    rows = {r.user_id: r.first_visit_date for r in INC.read_first_visit(spark, table).collect()}
    assert rows == {"u1": dt.date(2024, 12, 2)}


def test_retention_refresh_moves_user_to_earlier_cohort(spark, tmp_path):
    state = str(tmp_path / "state")
    first = visits(spark, [("a", "u1", 23, 23), ("b", "u2", 23, 23), ("c", "u1", 24, 24)])
    INC.refresh_retention(first, state, dt.date(2024, 12, 24), dt.date(2024, 12, 20))
    late = visits(spark, [("d", "u1", 22, 25)])
    got = INC.refresh_retention(late, state, dt.date(2024, 12, 25), dt.date(2024, 12, 20))
    rows = _bag(got)
    again = INC.refresh_retention(late, state, dt.date(2024, 12, 25), dt.date(2024, 12, 20))
    assert _bag(again) == rows
    everything = first.unionByName(late)
    expected = R.retention_cohorts(everything, dt.date(2024, 12, 25), dt.date(2024, 12, 20))
    assert rows == _bag(expected)
    assert {r[0] for r in rows} == {dt.date(2024, 12, 22), dt.date(2024, 12, 23)}


def test_payment_fact_link_arriving_later_updates_the_row(spark, tmp_path):
    state = str(tmp_path / "facts")
    pay = spark.createDataFrame(
        [("p1", "s1", "t1", "5", dt.date(2024, 3, 1), "R1", None, Decimal("800"),
          Decimal("1"), 8, "REGULAR")], SCHEMAS["payment"])
    link = spark.createDataFrame([("p1", "INV-1", Decimal("800"), "INR", None, None)],
                                 SCHEMAS["payment_link"])
    change = spark.createDataFrame([], SCHEMAS["payout_change"])
    rows = merge_payment_facts(spark, state, pay, link.limit(0), change).collect()
    assert [(r.payment_id, r.payment_tags, float(r.currency_rpc_rounded)) for r in rows] == \
        [("p1", "Free_classes", 0.0)]
    for _ in range(2):
        rows = merge_payment_facts(spark, state, pay.limit(0), link, change).collect()
        assert [(r.payment_id, r.payment_tags, float(r.currency_rpc_rounded),
                 r.in_transfer_cohort) for r in rows] == [("p1", "Paid_classes", 100.0, False)]


def test_payment_fact_cohort_flag_follows_new_transfers(spark, tmp_path):
    state = str(tmp_path / "facts")
    old = spark.createDataFrame(
        [("p1", "s1", "t1", "5", dt.date(2024, 3, 1), "R1", None, Decimal("800"),
          Decimal("1"), 8, "REGULAR")], SCHEMAS["payment"])
    change = spark.createDataFrame([("s1", dt.date(2024, 5, 1), "ops")],
                                   SCHEMAS["payout_change"])
    no_links = spark.createDataFrame([], SCHEMAS["payment_link"])
    merge_payment_facts(spark, state, old, no_links, change)
    transfer = spark.createDataFrame(
        [("p2", "s1", "t1", "5", dt.date(2024, 4, 1), "R2", None, Decimal("600"),
          Decimal("1"), 6, "HIGH")], SCHEMAS["payment"])
    link = spark.createDataFrame([("p2", "CLS_TRANSFER-7", Decimal("600"), "INR", None, None)],
                                 SCHEMAS["payment_link"])
    rows = merge_payment_facts(spark, state, transfer, link, change).collect()
    assert {r.payment_id: r.in_transfer_cohort for r in rows} == {"p1": True, "p2": True}


def test_payment_fact_merge_broadcasts_no_table(spark, tmp_path):
    """With broadcasts limited to one byte, any table sent through the driver fails the merge."""
    rows = [(f"p{i}", f"s{i % 5}", "t1", "5", dt.date(2024, 3, 1), f"R{i}", None, Decimal("800"),
             Decimal("1"), 8, "HIGH") for i in range(20)]
    pay = spark.createDataFrame(rows, SCHEMAS["payment"])
    link = spark.createDataFrame([(r[0], f"CLS_TRANSFER-{r[0]}", Decimal("800"), "INR", None, None)
                                  for r in rows], SCHEMAS["payment_link"])
    change = spark.createDataFrame([("s1", dt.date(2024, 5, 1), "ops")], SCHEMAS["payout_change"])
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        for payments, links in ((pay, link.limit(0)), (pay.limit(0), link), (pay, link)):
            facts = merge_payment_facts(spark, str(tmp_path), payments, links, change).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(facts) == 20
    assert {r.student_id for r in facts if r.in_transfer_cohort} == {"s1"}


def counted(spark, rows, schema, reads):
    """``rows`` as a table that adds each row it hands out to the accumulator ``reads``."""
    def hand_out(row):
        reads.add(1)
        return row
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(hand_out), schema)


def test_payment_fact_merge_works_each_batch_out_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)
    change = spark.createDataFrame([], SCHEMAS["payout_change"])
    for ids in (("p1", "p2", "p3"), ("p3", "p4", "p5")):
        before = reads.value
        pay = counted(spark, [(i, "s1", "t1", "5", dt.date(2024, 3, 1), "R1", None, Decimal("800"),
                               Decimal("1"), 8, "HIGH") for i in ids], SCHEMAS["payment"], reads)
        link = counted(spark, [(i, f"INV-{i}", Decimal("800"), "INR", None, None) for i in ids],
                       SCHEMAS["payment_link"], reads)
        merge_payment_facts(spark, str(tmp_path), pay, link, change)
        assert reads.value - before == 6


def test_payment_fact_flags_follow_students_into_and_out_of_the_cohort(spark, tmp_path):
    """Also with a payment of no student, and one that its batch holds twice."""
    def payments(*rows):
        return spark.createDataFrame(
            [(i, student, "t1", "5", dt.date(2024, 3, 1), "R1", None, Decimal("800"), Decimal("1"),
              8, tier) for i, student, tier in rows], SCHEMAS["payment"])

    link = spark.createDataFrame([("p2", "CLS_TRANSFER-7", Decimal("600"), "INR", None, None)],
                                 SCHEMAS["payment_link"])
    change = spark.createDataFrame([("s1", dt.date(2024, 5, 1), "ops"), (None, dt.date(2024, 5, 1), "ops")],
                                   SCHEMAS["payout_change"])

    def flags(batch, links):
        facts = merge_payment_facts(spark, str(tmp_path), batch, links, change).collect()
        return sorted((r.payment_id, r.in_transfer_cohort) for r in facts)

    first = payments(("p1", "s1", "REGULAR"), ("p2", "s1", "HIGH"), ("p2", "s1", "HIGH"),
                     ("p3", None, "HIGH"), ("p4", "s2", "HIGH"))
    outside = [("p1", False), ("p2", False), ("p3", False), ("p4", False)]
    assert flags(first, link.limit(0)) == outside
    assert flags(first.limit(0), link) == [("p1", True), ("p2", True), ("p3", False), ("p4", False)]
    assert flags(payments(("p2", "s1", "REGULAR")), link.limit(0)) == outside


@pytest.mark.parametrize("days", [1, 7])
def test_arrival_windows_cover_every_row(spark, days):
    events = visits(spark, [("a", "u1", 1, 1), ("b", "u2", 2, 20), ("c", "u3", 3, 31)])
    windows = INC.arrival_windows(events, days)
    total = sum(INC.arrived(events, s, e).count() for s, e in windows)
    assert total == 3 and os.sep
