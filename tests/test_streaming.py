"""Streaming jobs over a small landing folder, stopped and restarted from checkpoints.

The visits are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from tutorpulse.operators import retention as R
from tutorpulse.plans.loads import read_visits
from tutorpulse.sources.tables import SCHEMAS
from tutorpulse.streaming import processes as SP
from tutorpulse.streaming import visits as SV

T = dt.datetime(2024, 12, 1, 9)
HOME = ("/circle", "Circle Home")


def land(spark, folder, name, rows, schema="page_events"):
    spark.createDataFrame(rows, SCHEMAS[schema]).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, name))


def visit(eid, user, day, arrival_hours):
    ts = T + dt.timedelta(days=day)
    return (eid, ts, user, *HOME, "web", ts + dt.timedelta(hours=arrival_hours))


def test_visit_stream_restart_adds_no_duplicates(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def start():
        return SV.start_visit_ingest(spark, landing, os.path.join(run, "visits"),
                                     os.path.join(run, "bad"), os.path.join(run, "ckpt"))

    land(spark, landing, "a", [visit("e1", "u1", 0, 1), visit("e2", "u2", 0, 1),
                               visit("e2", "u2", 0, 1)])
    start().awaitTermination()
    land(spark, landing, "b", [visit("e1", "u1", 0, 200), visit("e3", "u1", 1, 300),
                               (None, T, "u9", *HOME, "web", T)])
    start().awaitTermination()
    start().awaitTermination()
    rows = sorted((r.event_id, r.received_at) for r in
                  read_visits(spark, os.path.join(run, "visits")).collect())
    assert [r[0] for r in rows] == ["e1", "e2", "e3"]
    assert rows[0][1] == T + dt.timedelta(hours=1)


def rows_read(query):
    """Rows that a finished stream has read from its landing folder, again for each reading."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_visit_stream_reads_each_file_once(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def start():
        return SV.start_visit_ingest(spark, landing, os.path.join(run, "visits"),
                                     os.path.join(run, "bad"), os.path.join(run, "ckpt"))

    land(spark, landing, "a", [visit("e1", "u1", 0, 1), visit("e2", None, 0, 1), visit(None, "u2", 0, 1)])
    assert rows_read(start()) == 3
    land(spark, landing, "b", [visit("e2", None, 0, 90), visit("e3", "u3", 1, 1)])
    assert rows_read(start()) == 2
    stored = read_visits(spark, os.path.join(run, "visits")).collect()
    assert sorted((r.event_id, r.user_id) for r in stored) == [("e1", "u1"), ("e2", None), ("e3", "u3")]
    bad = spark.read.parquet(os.path.join(run, "bad")).collect()
    assert [(r.event_id, r.user_id) for r in bad] == [(None, "u2")]


def test_retention_stream_reads_each_file_once(spark, tmp_path):
    """Also with visits of no user, of other pages and of no page name, and one that comes again."""
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def start():
        return SV.start_retention_cohorts(spark, landing, os.path.join(run, "state"),
                                          os.path.join(run, "ckpt"))

    other = [("e8", T + dt.timedelta(days=40), "u1", "/home", "Home", "web", T + dt.timedelta(days=41)),
             ("e9", T + dt.timedelta(days=40), "u1", "/circle", None, "web", T + dt.timedelta(days=41))]
    first = [visit("e1", "u1", 23, 1), visit("e2", "u2", 23, 1), visit("e3", "u1", 25, 1), *other]
    late = [visit("e4", "u2", 22, 90), visit("e5", None, 26, 1), visit("e3", "u1", 25, 90)]
    for name, rows in (("a", other), ("b", first), ("c", late)):
        land(spark, landing, name, rows)
        assert rows_read(start()) == len(rows)
    everything = spark.createDataFrame(other + first + late, SCHEMAS["page_events"])
    expected = R.retention_cohorts(everything, (T + dt.timedelta(days=26)).date())
    got = SV.read_retention_cohorts(spark, os.path.join(run, "state"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) != []


def test_daily_active_users_stream_counts_late_rows_once(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def start():
        return SV.start_daily_active_users(spark, landing, os.path.join(run, "counts"),
                                           os.path.join(run, "ckpt"))

    land(spark, landing, "a", [visit("e1", "u1", 0, 1), visit("e2", "u2", 0, 1)])
    start().awaitTermination()
    land(spark, landing, "b", [visit("e3", "u1", 0, 100), visit("e4", "u3", 0, 400),
                               visit("e5", None, 1, 1), visit("e6", "u1", 1, 1)])
    start().awaitTermination()
    counts = {r.activity_date.day: r.active_users for r in
              SV.read_daily_active_users(spark, os.path.join(run, "counts")).collect()}
    assert counts == {1: 3, 2: 1}


def test_process_stream_end_before_start(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")

    def start():
        return SP.start_process_durations(spark, landing, os.path.join(run, "state"),
                                          os.path.join(run, "ckpt"))

    land(spark, landing, "a", [(1, 1, "end", 2.5), (2, 1, "start", 1.0)], "machine_activity")
    start().awaitTermination()
    land(spark, landing, "b", [(1, 1, "start", 1.0), (1, 2, "start", 4.0),
                               (1, 2, "end", 6.0)], "machine_activity")
    start().awaitTermination()
    means = {r.machine_id: r.processing_time for r in
             SP.read_process_durations(spark, os.path.join(run, "state")).collect()}
    assert means == {1: 1.75, 2: None}


def test_process_batch_leaves_other_buckets_alone(spark, tmp_path):
    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for part in ("processes", "machines") for d, _, names in os.walk(tmp_path / part)
                for f in names if f.endswith(".parquet")}

    def apply(rows, batch_id):
        SP.apply_batch(spark.createDataFrame(rows, SCHEMAS["machine_activity"]), batch_id, str(tmp_path))

    apply([(m, p, kind, at) for m in (1, 2) for p in range(20) for kind, at in (("start", 1.0), ("end", 2.0))], 0)
    before = files()
    for _ in range(2):  # the second time as after a failure
        apply([(1, 7, "end", 4.0)], 1)
    after = files()
    gone = {f.split("bucket=")[1].split("/")[0] for f in before if before[f] != after.get(f)}
    assert len(gone) == 1 and len(before) > 20
    means = {r.machine_id: r.processing_time for r in SP.read_process_durations(spark, str(tmp_path)).collect()}
    assert means == {1: (20 * 1.0 + 3.0) / 21, 2: 1.0}


def test_daily_active_users_batch_replay_changes_nothing(spark, tmp_path):
    counts, days = str(tmp_path / "counts"), str(tmp_path / "user_days")
    first = spark.createDataFrame([visit("a", "u1", 0, 1), visit("b", "u2", 0, 2),
                                   visit("c", None, 0, 2)], SCHEMAS["page_events"])
    late = spark.createDataFrame([visit("d", "u3", 0, 400), visit("e", "u1", 0, 401),
                                  visit("f", "u1", 1, 3)], SCHEMAS["page_events"])
    other_page = spark.createDataFrame(
        [("g", T, "u9", "/home", "Home", "web", T)], SCHEMAS["page_events"])
    for batch in (other_page, first, late, late, other_page, first):
        SV.update_daily_active_users(batch, counts, days)
    got = sorted((r.activity_date.day, r.active_users)
                 for r in SV.read_daily_active_users(spark, counts).collect())
    assert got == [(1, 3), (2, 1)]
