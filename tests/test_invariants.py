"""Properties that must hold on real-sized data, and plan shapes the jobs rely on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tutorpulse.operators import retention as R
from tutorpulse.plans import margin_jobs as MJ
from tutorpulse.plans import retention_jobs as RJ
from tutorpulse.plans import sequence_jobs as SJ
from tutorpulse.sources import load_table

AS_OF = dt.date(2025, 1, 7)


@pytest.fixture(scope="module")
def events(spark):
    return load_table(spark, data_dir("sf0.01"), "page_events")


def test_day_zero_retention_is_one(events):
    rows = R.retention_cohorts(events, AS_OF, RJ.MIN_COHORT).filter("days_after = 0")
    assert rows.count() > 0
    assert {r.perc_retained for r in rows.collect()} == {1.0}


def test_additions_minus_churns_track_activity(events):
    flags = R.lifecycle_flags(events, AS_OF).filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("calendar_date").rowsBetween(
        Window.unboundedPreceding, 0)
    net = F.sum(F.col("is_addition") - F.col("is_churned")).over(w)
    checked = flags.withColumn("net", net)
    assert checked.filter(F.col("net") != F.col("is_student_active")).count() == 0


def test_weekly_growth_accounting_balances(events):
    weeks = R.lifecycle_weekly_counts(events, AS_OF).orderBy("week_start").collect()
    assert weeks, "the test tables have visits to the page"
    previous = 0
    for week, row in enumerate(weeks):
        if week:
            assert (row.week_start - weeks[week - 1].week_start).days == 7
        assert row.active_users == (previous + row.new_users + row.resurrected_users
                                    - row.churned_users)
        assert row.retained_users + row.new_users + row.resurrected_users == row.active_users
        previous = row.active_users


def test_daily_counts_match_the_flag_table(events):
    daily = R.lifecycle_daily_counts(events, AS_OF)
    flags = R.lifecycle_flags(events, AS_OF).filter(F.col("user_id").isNotNull())
    from_flags = flags.groupBy("calendar_date").agg(
        F.sum("is_student_active").cast("bigint").alias("active_users"),
        F.sum("is_gross_add").cast("bigint").alias("gross_adds"),
        F.sum("is_addition").cast("bigint").alias("additions"),
        F.sum("is_churned").cast("bigint").alias("churns"),
        F.sum("is_winback").cast("bigint").alias("winbacks"))
    assert daily.exceptAll(from_flags).count() == 0
    assert from_flags.exceptAll(daily).count() == 0


def test_every_member_has_one_gross_add(events):
    flags = R.lifecycle_flags(events, AS_OF).filter(F.col("user_id").isNotNull())
    per_user = flags.groupBy("user_id").agg(F.sum("is_gross_add").alias("g"))
    assert per_user.filter("g != 1").count() == 0


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _bag(RJ.retention_cohorts_report(spark, base))
        b = _bag(MJ.margin_by_region_report(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert a == _bag(RJ.retention_cohorts_report(spark, base))
        assert b == _bag(MJ.margin_by_region_report(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sorted_outputs(spark):
    base = data_dir("sf0.01")
    rows = RJ.retention_cohorts_report(spark, base).collect()
    assert [(r.first_date, r.days_after) for r in rows] == \
        sorted((r.first_date, r.days_after) for r in rows)
    grid = SJ.exam_attendance_counts_report(spark, base).collect()
    keys = [(r.student_id, r.subject_name) for r in grid]
    assert keys == sorted(keys)
    summary = [r.student_id for r in MJ.baseline_margin_summary_report(spark, base).collect()]
    assert summary == sorted(summary)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retention_has_no_spine(spark):
    plan = _plan(RJ.retention_cohorts_report(spark, data_dir("sf0.001")))
    assert "sequence(" not in plan


def test_growth_counts_have_no_user_day_spine(spark):
    for job in (RJ.lifecycle_daily_counts_report, RJ.lifecycle_weekly_counts_report,
                RJ.user_lifecycle_summary_report):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "sequence(first_visit_date" not in plan, job.__name__
    events = load_table(spark, data_dir("sf0.001"), "page_events")
    spine = _plan(R.user_date_spine(events, AS_OF))
    assert "sequence(first_visit_date" in spine


def test_rise_has_no_single_partition_window(spark):
    for job in (SJ.daily_active_rise_report, SJ.page_visit_rise_by_page_report):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in plan and "Window" not in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(RJ.retention_cohorts_report(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page_url), IsNotNull(page_name), " \
           "EqualTo(page_url,/circle)" in plan
    assert "ReadSchema: struct<event_ts_ist:timestamp_ntz,user_id:string,page_url:string," \
           "page_name:string>" in plan


def test_no_python_in_report_plans(spark):
    base = data_dir("sf0.001")
    for module in (RJ, SJ, MJ):
        for name in dir(module):
            if name.endswith("_report"):
                plan = _plan(getattr(module, name)(spark, base))
                assert "Python" not in plan and "ArrowEval" not in plan, name
