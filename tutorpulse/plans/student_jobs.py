"""Reports on students' packs, visits and profiles over the raw tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tutorpulse.operators import journeys as J
from tutorpulse.operators import learning as LN
from tutorpulse.operators import payouts as PO
from tutorpulse.operators import prepaid as PP
from tutorpulse.operators.profiles import student_profiles
from tutorpulse.operators.return_visits import return_visit_scores
from tutorpulse.session import new_run_dir
from tutorpulse.sources import load_table

#: The last day for which payments and classes are closed.
CLOSED_ON = dt.date(2024, 12, 31)
#: The last day of a week, with closed weeks after it to compare forecasts with.
FORECAST_FROM = dt.date(2024, 9, 29)
LEARNING_TABLES = ("class_log", "student_course", "course")
PREPAID_TABLES = ("payment", "payment_link", "class_log", "course_fee")


def _tables(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> list[DataFrame]:
    return [load_table(spark, base_dir, name) for name in names]


def visit_sessions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.visit_sessions(load_table(spark, base_dir, "page_events"))


def page_conversion_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.page_conversion_funnel(load_table(spark, base_dir, "page_events"))


def return_visit_scores_report(spark: SparkSession, base_dir: str,
                               as_of: dt.date = CLOSED_ON) -> DataFrame:
    return return_visit_scores(load_table(spark, base_dir, "page_events"), as_of)


def deferred_revenue_rollforward_report(spark: SparkSession, base_dir: str,
                                        as_of: dt.date = CLOSED_ON) -> DataFrame:
    return PP.deferred_revenue_rollforward(*_tables(spark, base_dir, PREPAID_TABLES), as_of)


def prepaid_class_balance_report(spark: SparkSession, base_dir: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    """The balance as of today, unless another day is given."""
    return PP.prepaid_class_balance(*_tables(spark, base_dir, PREPAID_TABLES),
                                    as_of or dt.date.today())


def pack_renewal_rates_report(spark: SparkSession, base_dir: str,
                              as_of: dt.date = CLOSED_ON) -> DataFrame:
    return PP.pack_renewal_rates(*_tables(spark, base_dir, ("payment", "payment_link")), as_of)


def free_class_conversion_report(spark: SparkSession, base_dir: str,
                                 as_of: dt.date = CLOSED_ON) -> DataFrame:
    payouts = PO.parse_payouts(load_table(spark, base_dir, "class_payout").dropDuplicates(["id"]))
    return PP.free_class_conversion(*_tables(spark, base_dir, PREPAID_TABLES), payouts, as_of)


def learning_survival_curve_report(spark: SparkSession, base_dir: str,
                                   as_of: dt.date = CLOSED_ON) -> DataFrame:
    return LN.learning_survival_curve(*_tables(spark, base_dir, LEARNING_TABLES), as_of)


def class_demand_forecast_report(spark: SparkSession, base_dir: str,
                                 as_of: dt.date = FORECAST_FROM) -> DataFrame:
    return LN.class_demand_forecast(*_tables(spark, base_dir, LEARNING_TABLES), as_of)


def payout_exceptions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.payout_exceptions(*_tables(spark, base_dir, ("class_log", "class_payout")))


def student_profile_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the student profile table and return it."""
    table = os.path.join(new_run_dir(spark, "student_profile_build"), "student_profile")
    profiles = student_profiles(*_tables(spark, base_dir, (
        "students", "payment", "payment_link", "student_course", "class_log", "examinations",
        "page_events")))
    profiles.write.parquet(table)
    return spark.read.schema(profiles.schema).parquet(table)
