"""Load jobs: quarantine of bad rows, one row per event, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os

from tutorpulse.plans import loads as LD
from tutorpulse.sources.tables import SCHEMAS

T = dt.datetime(2024, 12, 1, 9)


def test_visit_load_keeps_earliest_delivery_and_quarantines(spark, tmp_path):
    rows = [
        ("e1", T, "u1", "/circle", "Circle Home", "web", T + dt.timedelta(hours=3)),
        ("e1", T, "u1", "/circle", "Circle Home", "web", T + dt.timedelta(hours=1)),
        ("e1", T, "u1", "/circle", "Circle Home", "web", T + dt.timedelta(hours=1)),
        ("e2", T, "u2", None, "Home", "ios", T),
        ("e3", T, "u3", "/home", "Home", "ios", T - dt.timedelta(hours=1)),
        (None, T, "u4", "/home", "Home", "ios", T),
        ("e5", T + dt.timedelta(days=1), None, "/home ", "home", None, T + dt.timedelta(days=9)),
    ]
    events = spark.createDataFrame(rows, SCHEMAS["page_events"])
    table, quarantine = str(tmp_path / "visits"), str(tmp_path / "bad")
    LD.write_visits(events, table, quarantine)
    got = {r.event_id: r for r in LD.read_visits(spark, table).collect()}
    assert set(got) == {"e1", "e5"}
    assert got["e1"].received_at == T + dt.timedelta(hours=1)
    assert got["e5"].page_url == "/home " and got["e5"].event_date == dt.date(2024, 12, 2)
    assert spark.read.parquet(quarantine).count() == 3
    assert {d for d in os.listdir(table) if d.startswith("event_date=")} == \
        {"event_date=2024-12-01", "event_date=2024-12-02"}
    LD.write_visits(events, table, quarantine)
    assert LD.read_visits(spark, table).count() == 2


def test_class_log_quarantine(spark, tmp_path):
    logs = spark.createDataFrame([
        ("c1", "sc1", "t1", dt.date(2024, 5, 1), '{"student_course_fee_id": "f1"}'),
        ("c2", "sc1", "t1", dt.date(2024, 5, 1), '{"student_course_fee_id": "f1", "cla'),
        ("c3", "sc1", "t1", dt.date(2024, 5, 1), None),
        ("c4", "sc1", "t1", None, '{"teacher_no_show": "true", "class_lapsed": true}'),
    ], SCHEMAS["class_log"])
    table, quarantine = str(tmp_path / "cl"), str(tmp_path / "bad")
    LD.write_parsed_class_log(logs, table, quarantine)
    parsed = {r.id: r for r in spark.read.parquet(table).collect()}
    assert [r.id for r in spark.read.parquet(quarantine).collect()] == ["c2"]
    assert parsed["c2"].meta_valid is False and parsed["c3"].meta_valid is True
    assert parsed["c2"].student_course_fee_id is None
    assert parsed["c4"].teacher_no_show is None and parsed["c4"].teacher_no_show_present
    assert parsed["c4"].class_lapsed is True
