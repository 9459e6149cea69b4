"""Loads and merges equal their plain-SQL restatements, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from tutorpulse.plans import incremental, loads

MODULES = [loads, incremental]


def _cases():
    cases = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            for suffix in ("_report", "_job"):
                job = getattr(module, name + suffix, None)
                if job is not None:
                    cases.append(pytest.param(job, getattr(module, attr), id=name))
                    break
    return cases


CASES = _cases()
# Jobs rerun at the larger scale.
AT_SCALE = {"orphan_reference_audit", "page_events_ingest", "first_visit_merge"}
# When deliveries tie on the earliest arrival, which one is kept is left open: compare the
# key and the arrival time only.
TIE_OPEN = {"page_events_ingest": ["event_id", "event_date", "received_at"]}


def _compare(job, sql, base, name, spark):
    df = job(spark, base)
    if name in TIE_OPEN:
        cols = TIE_OPEN[name]
        df = df.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same_rows(df, sql, base)


def test_every_sql_has_a_job():
    assert len(CASES) >= 7


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, job, sql, request):
    _compare(job, sql, data_dir("odd"), request.node.callspec.id, spark)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c.id in AT_SCALE])
def test_matches_sql_at_sf0_01(spark, job, sql, request):
    _compare(job, sql, data_dir("sf0.01"), request.node.callspec.id, spark)
