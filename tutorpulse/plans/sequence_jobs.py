"""Visit-trend, exam-coverage and machine-process reports over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tutorpulse.operators import sequences as S
from tutorpulse.sources import load_table

START_DATE = dt.date(2024, 9, 1)


def daily_active_users_report(spark: SparkSession, base_dir: str, start: dt.date = START_DATE,
                              end: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (today if not given)."""
    return S.daily_active_users(load_table(spark, base_dir, "page_events"), start,
                                end or dt.date.today())


def daily_active_rise_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_active_rise(load_table(spark, base_dir, "page_events"))


def page_visit_rise_by_page_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.page_visit_rise_by_page(load_table(spark, base_dir, "page_events"))


def approx_daily_active_users_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_daily_active_users(load_table(spark, base_dir, "page_events"))


def late_arrival_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.late_arrival_profile(load_table(spark, base_dir, "page_events"))


def coverage_grid_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.coverage_grid(load_table(spark, base_dir, "students"),
                           S.subjects_from_courses(load_table(spark, base_dir, "course")))


def exam_attendance_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.exam_attendance_counts(load_table(spark, base_dir, "students"),
                                    S.subjects_from_courses(load_table(spark, base_dir, "course")),
                                    load_table(spark, base_dir, "examinations"))


def subject_attendance_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.subject_attendance_summary(load_table(spark, base_dir, "students"),
                                        S.subjects_from_courses(load_table(spark, base_dir, "course")),
                                        load_table(spark, base_dir, "examinations"))


def start_end_durations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.start_end_durations(load_table(spark, base_dir, "machine_activity"))


def avg_process_duration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.avg_process_duration(start_end_durations_report(spark, base_dir))


def process_pairing_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.process_pairing_audit(load_table(spark, base_dir, "machine_activity"))


def machine_duration_percentiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.machine_duration_percentiles(start_end_durations_report(spark, base_dir))
