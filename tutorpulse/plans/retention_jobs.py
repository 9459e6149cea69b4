"""Retention and lifecycle reports for the app's community home page.

The page is URL ``/circle`` named ``Circle Home``. ``as_of`` is the last day reported and defaults
to today; cohorts are reported from ``min_cohort``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.operators import retention as R
from tutorpulse.session import new_run_dir
from tutorpulse.sources import load_table

MIN_COHORT = R.DEFAULT_MIN_COHORT
MIN_COHORT_WEEK = dt.date(2024, 9, 2)


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "page_events")


def daily_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_activity(_events(spark, base_dir))


def first_visit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.first_visit(_events(spark, base_dir))


def user_date_spine_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.user_date_spine(_events(spark, base_dir), as_of or dt.date.today())


def activity_status_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.activity_status(_events(spark, base_dir), as_of or dt.date.today())


def churn_flag_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.churn_flag(_events(spark, base_dir), as_of or dt.date.today())


def addition_flag_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.addition_flag(_events(spark, base_dir), as_of or dt.date.today())


def gross_add_flag_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.gross_add_flag(_events(spark, base_dir), as_of or dt.date.today())


def winback_flag_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.winback_flag(_events(spark, base_dir), as_of or dt.date.today())


def write_user_days(flags: DataFrame, table_dir: str) -> None:
    """Write the user-by-day lifecycle table partitioned by month of ``calendar_date``.

    The table holds one row per user and day since the first visit, so it is the largest
    output of the lifecycle family; a rebalance on the month lets adaptive execution spread
    each month over as many tasks and files as its size needs.
    """
    (flags.withColumn("month", F.trunc("calendar_date", "month"))
     .hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(table_dir))


def lifecycle_daily_flags_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    """Writes the user-day lifecycle table below the shared folder and returns it."""
    flags = R.lifecycle_flags(_events(spark, base_dir), as_of or dt.date.today())
    table = os.path.join(new_run_dir(spark, "lifecycle_daily_flags"), "user_days")
    write_user_days(flags, table)
    return spark.read.schema(flags.schema).parquet(table).select(*flags.columns)


def cohort_members_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.cohort_members(_events(spark, base_dir), as_of or dt.date.today())


def cohort_sizes_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.cohort_sizes(_events(spark, base_dir), as_of or dt.date.today())


def user_day_retention_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.user_day_retention(_events(spark, base_dir), as_of or dt.date.today())


def retained_counts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.retained_counts(_events(spark, base_dir), as_of or dt.date.today())


def retention_cohorts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.retention_cohorts(_events(spark, base_dir), as_of or dt.date.today(), MIN_COHORT)


def retention_matrix_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.retention_matrix(_events(spark, base_dir), as_of or dt.date.today(), MIN_COHORT)


def weekly_retention_cohorts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.weekly_retention_cohorts(_events(spark, base_dir), as_of or dt.date.today(), MIN_COHORT_WEEK)


def retention_cohorts_by_grade_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.retention_cohorts_by_grade(_events(spark, base_dir),
                                        load_table(spark, base_dir, "students"),
                                        as_of or dt.date.today(), MIN_COHORT)


def lifecycle_daily_counts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.lifecycle_daily_counts(_events(spark, base_dir), as_of or dt.date.today())


def lifecycle_weekly_counts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.lifecycle_weekly_counts(_events(spark, base_dir), as_of or dt.date.today())


def user_lifecycle_summary_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.user_lifecycle_summary(_events(spark, base_dir), as_of or dt.date.today())


def approx_retention_cohorts_report(spark: SparkSession, base_dir: str,
        as_of: dt.date | None = None) -> DataFrame:
    return R.approx_retention_cohorts(_events(spark, base_dir), as_of or dt.date.today(), MIN_COHORT)
