"""Class-level ledgers: each class joined to its course, fee, payment and payout rows.

One parameterized builder serves the transfer-cohort ledger, the everyone-else (baseline)
ledger and the single-student ledger. Joins start from the filtered class log (the largest
input) so that the date window and the no-show filter cut rows before any shuffle; every
other input is joined on an equality key, letting adaptive execution broadcast the inputs
that turn out small and split skewed keys (missing fee or payment ids) at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import (
    computed_once,
    json_bool,
    json_present,
    json_string,
    parse_json,
    spread_nulls,
)
from tutorpulse.operators.payments import drop_members, keep_members

WINDOW_START = dt.date(2024, 1, 1)
WINDOW_END = dt.date(2024, 10, 31)
WITH_TEACHER = "WITH_TEACHER"

LEDGER_COLUMNS = [
    "student_course_id", "student_id", "stream", "student_course_fee_id", "teacher_id",
    "class_taken_on", "class_log_id", "payment_id", "currency_rpc_rounded", "cur",
    "inr_rpc_rounded", "payout_amount", "class_payout_og", "payment_tags", "class_lapsed",
    "student_no_show", "teacher_no_show", "region", "scf_enrollment_type",
]


def parse_class_log(class_log: DataFrame) -> DataFrame:
    """Class log rows with the JSON ``meta`` parsed once into typed columns.

    Booleans are NULL unless the JSON value is a real boolean (the string "true" is not);
    ``teacher_no_show_present`` is true when that key holds any non-null value;
    ``meta_valid`` is false only for non-NULL text that is not valid JSON, which
    ``invalid_meta`` then holds.
    """
    v = F.col("_v")
    return (class_log.withColumn("_v", parse_json(F.col("meta")))
            .select("id", "student_course_id", "teacher_id", "class_taken_on", computed_once(
                student_course_fee_id=json_string(v, "student_course_fee_id"),
                class_lapsed=json_bool(v, "class_lapsed"),
                student_no_show=json_bool(v, "student_no_show"),
                teacher_no_show=json_bool(v, "teacher_no_show"),
                teacher_no_show_present=json_present(v, "teacher_no_show"),
                meta_valid=F.col("meta").isNull() | v.isNotNull(),
                invalid_meta=F.when(v.isNull(), F.col("meta")))))


def fee_payment_ids(course_fee: DataFrame) -> DataFrame:
    """Fee id, tier and the payment it is charged against (primary link, else the other)."""
    return course_fee.select(
        F.col("id").alias("_fee_id"),
        F.col("enrollment_type").alias("scf_enrollment_type"),
        F.coalesce(F.col("meta.student_payment_link_id"),
                   F.col("meta.ccw_payment_link_id")).alias("payment_id"),
    )


def _left_join_spread(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Left join on ``key``; rows with a NULL key are spread over partitions (see
    ``spread_nulls``) instead of all landing in one. ``left`` must carry the unique class id
    ``id``."""
    spread = left.withColumn("_join_key", spread_nulls(F.col(key), F.col("id")))
    return (spread.join(right, spread["_join_key"] == right[right_key], "left")
            .drop("_join_key"))


def _courses(student_course: DataFrame, course: DataFrame) -> DataFrame:
    streams = course.select(F.col("id").alias("_course_id"), "stream")
    sc = student_course.filter(F.col("access_type") == WITH_TEACHER)
    return (sc.join(streams, sc["course_id"] == streams["_course_id"], "left")
            .select(F.col("id").alias("_sc_id"), "student_id", "stream"))


def _payout_rows(payouts: DataFrame) -> DataFrame:
    return payouts.select(F.col("class_log_id").alias("_payout_class"),
                          F.col("amount").alias("payout_amount"), "class_payout_og", "region",
                          "derived_region_payout")


def class_ledger(student_course: DataFrame, course: DataFrame, classes: DataFrame,
                 course_fee: DataFrame, payments: DataFrame, payouts: DataFrame,
                 cohort: DataFrame, members: bool, start=WINDOW_START,
                 end=WINDOW_END) -> DataFrame:
    """Ledger of WITH_TEACHER classes in ``[start, end)`` with no teacher no-show marker.

    ``classes`` is the parsed class log, ``payments`` the enriched payment facts of the same
    side of the cohort, ``payouts`` the parsed payout rows. With ``members`` the student
    courses are those of cohort members, otherwise those NOT IN the cohort. A class gets one
    row per payout row (repeats included) or one row with NULL payout columns.
    """
    sc = _courses(student_course, course)
    sc = keep_members(sc, "student_id", cohort) if members else \
        drop_members(sc, "student_id", cohort)
    window = ((F.col("class_taken_on") >= F.lit(start).cast("date"))
              & (F.col("class_taken_on") < F.lit(end).cast("date")))
    cl = classes.filter(window & ~F.col("teacher_no_show_present"))
    ledger = cl.join(sc, cl["student_course_id"] == sc["_sc_id"], "inner")
    fees = fee_payment_ids(course_fee)
    ledger = _left_join_spread(ledger, "student_course_fee_id", fees, "_fee_id")
    pay = payments.select(F.col("payment_id").alias("_pid"), "currency_rpc_rounded", "cur",
                          "inr_rpc_rounded", "payment_tags")
    ledger = _left_join_spread(ledger, "payment_id", pay, "_pid")
    pout = _payout_rows(payouts)
    ledger = ledger.join(pout, ledger["id"] == pout["_payout_class"], "left")
    return ledger.select(
        "student_course_id", "student_id", "stream", "student_course_fee_id", "teacher_id",
        "class_taken_on", F.col("id").alias("class_log_id"), "payment_id",
        "currency_rpc_rounded", "cur", "inr_rpc_rounded", "payout_amount", "class_payout_og",
        "payment_tags", "class_lapsed", "student_no_show", "teacher_no_show", "region",
        "derived_region_payout", "scf_enrollment_type")


def student_class_ledger(student_course: DataFrame, course: DataFrame, classes: DataFrame,
                         course_fee: DataFrame, unit_rates: DataFrame, payouts: DataFrame,
                         student_id: str, since=dt.date(2024, 4, 1)) -> DataFrame:
    """One student's WITH_TEACHER classes since a date with unrounded rates per class.

    No end date and no no-show filter. ``unit_rates`` is the unrounded payment unit rate;
    only payments of the same student are matched.
    """
    sc = _courses(student_course, course).filter(F.col("student_id") == student_id)
    cl = classes.filter(F.col("class_taken_on") >= F.lit(since).cast("date"))
    ledger = cl.join(sc, cl["student_course_id"] == sc["_sc_id"], "inner")
    fees = fee_payment_ids(course_fee).withColumnRenamed("scf_enrollment_type", "enrollment_type")
    ledger = _left_join_spread(ledger, "student_course_fee_id", fees, "_fee_id")
    rates = (unit_rates.filter(F.col("student_id") == student_id)
             .select(F.col("payment_id").alias("_pid"), "currency_classperrate",
                     "inr_classperrate"))
    ledger = _left_join_spread(ledger, "payment_id", rates, "_pid")
    pout = _payout_rows(payouts)
    ledger = ledger.join(pout, ledger["id"] == pout["_payout_class"], "left")
    return ledger.select(
        "student_course_id", "student_id", "stream", "student_course_fee_id", "teacher_id",
        "class_taken_on", F.col("id").alias("class_log_id"), "payment_id",
        "currency_classperrate", "inr_classperrate", "payout_amount", "class_payout_og",
        "enrollment_type")
