"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tutorpulse.plans import margin_jobs as MJ
from tutorpulse.plans import retention_jobs as RJ
from tutorpulse.plans import sequence_jobs as SJ
from tutorpulse.sources import load_table


def test_approx_daily_active_users(spark):
    base = data_dir("sf0.1")
    events = load_table(spark, base, "page_events")
    exact = (events.filter(F.col("user_id").isNotNull())
             .groupBy("page_name", F.to_date("event_ts_ist").alias("activity_date"))
             .agg(F.countDistinct("user_id").alias("n")))
    approx = SJ.approx_daily_active_users_report(spark, base)
    joined = exact.join(approx, [exact.page_name.eqNullSafe(approx.page_name),
                                 exact.activity_date == approx.activity_date], "full")
    rows = joined.collect()
    assert rows and all(r.n is not None and r.approx_users is not None for r in rows)
    for r in rows:
        if r.n <= 100:
            assert r.approx_users == r.n
        else:
            assert abs(r.approx_users - r.n) <= 0.05 * r.n


def test_approx_retention_cohorts(spark):
    base = data_dir("sf0.1")
    exact = {(r.first_date, r.days_after): r for r in
             RJ.retention_cohorts_report(spark, base).collect()}
    approx = {(r.first_date, r.days_after): r for r in
              RJ.approx_retention_cohorts_report(spark, base).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.students_added - e.students_added) <= 0.05 * e.students_added
        assert abs(a.students_retained - e.students_retained) <= 0.05 * e.students_retained
        assert abs(a.perc_retained - e.perc_retained) <= 0.10 * e.perc_retained
        if key[1] == 0:
            assert a.perc_retained == 1.0


def test_approx_margin_percentiles_rank_error(spark):
    base = data_dir("sf0.1")
    margins = MJ.class_gross_margin_report(spark, base).filter(F.col("gm_pct").isNotNull())
    values = {}
    for r in margins.select("scf_enrollment_type", "gm_pct").collect():
        values.setdefault(r.scf_enrollment_type, []).append(float(r.gm_pct))
    for r in MJ.approx_margin_percentiles_report(spark, base).collect():
        vals = sorted(values[r.scf_enrollment_type])
        n = len(vals)
        assert r.margin_classes == n
        for p, got in ((0.25, r.p_25), (0.5, r.p_50), (0.75, r.p_75)):
            k = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (p, got)
            assert min(abs(rank - k) for rank in ranks) <= 0.01 * n + 1


def test_threshold_recommendation_is_a_lower_quartile(spark):
    base = data_dir("sf0.01")
    rows = MJ.margin_threshold_recommendation_report(spark, base).collect()
    assert rows
    for r in rows:
        assert r.recommended_threshold >= 0.0
        assert r.recommended_delta_share <= 0.25 + 1e-9
        assert r.current_threshold == 25.0
