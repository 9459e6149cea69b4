"""Tutor payouts: JSON metadata, no-show normalization, reporting regions, duplicate audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import computed_once, json_bool, json_string, map_exact, parse_json
from tutorpulse.operators.prepaid import teacher_missed

# A no-show payout is a quarter of the normal amount; scale it back up to compare margins.
NO_SHOW_FACTOR = 4

# Raw payout regions folded into reporting regions; other values pass through unchanged.
REGION_MAP = {
    "ROW 1": "ROW",
    "ROW 2": "ROW",
    "India": "India",
    "Indian Subcontinent": "India",
}


def parse_payouts(class_payout: DataFrame, factor: int = NO_SHOW_FACTOR) -> DataFrame:
    """Adds ``no_show_payout``, ``region``, ``derived_region_payout`` and ``class_payout_og``.

    The JSON ``meta`` text is parsed once. ``no_show_payout`` is true only for the JSON
    boolean true; ``class_payout_og`` multiplies the pre-tax amount by ``factor`` then.
    """
    parsed = class_payout.withColumn("_v", parse_json(F.col("meta"))).select(
        *class_payout.columns, computed_once(no_show_payout=json_bool(F.col("_v"), "no_show_payout"),
                                             region=json_string(F.col("_v"), "region")))
    og = F.when(F.col("no_show_payout"), F.col("amount_pre_tax") * factor) \
        .otherwise(F.col("amount_pre_tax")).cast("decimal(18,2)")
    return parsed.withColumns({
        "derived_region_payout": map_exact(F.col("region"), REGION_MAP),
        "class_payout_og": og,
    })


def payout_normalization(class_payout: DataFrame, factor: int = NO_SHOW_FACTOR) -> DataFrame:
    return parse_payouts(class_payout, factor).select(
        "id", "class_log_id", "amount_pre_tax", "no_show_payout", "class_payout_og")


def region_normalization(class_payout: DataFrame) -> DataFrame:
    return parse_payouts(class_payout).select(
        "id", "class_log_id", "region", "derived_region_payout")


def clean_payouts(class_payout: DataFrame) -> DataFrame:
    """One row per payout id (rows sharing an id are copies), parsed, with payouts per class."""
    unique = parse_payouts(class_payout.dropDuplicates(["id"]))
    per_class = unique.groupBy(F.col("class_log_id").alias("_class")).agg(
        F.count("*").alias("payouts_for_class"))
    # Null-safe, so payouts without a class keep their row and count among themselves;
    # adaptive skew handling splits that group if it is large.
    joined = unique.join(per_class, unique["class_log_id"].eqNullSafe(per_class["_class"]))
    return joined.select(
        "id", "class_log_id", "amount", "amount_pre_tax", "no_show_payout", "region",
        "derived_region_payout", "class_payout_og", "created_at", "payouts_for_class")


def payout_by_region_month(class_payout: DataFrame, class_log: DataFrame,
                           factor: int = NO_SHOW_FACTOR) -> DataFrame:
    """Normalized tutor payout per class by reporting region and month of the class.

    Payout rows that repeat an id are copies and count once. Each payout takes the month of
    its class (the earliest ``class_taken_on`` recorded for the class id); payouts whose class
    is unknown, undated or NULL fall in a NULL month. Per (``derived_region_payout``,
    ``month``): ``classes`` paid (distinct non-NULL class ids), ``payouts``,
    ``no_show_payouts``, ``payout_inr`` (sum of ``class_payout_og``) and
    ``payout_per_class`` (``payout_inr / classes``, NULL without classes).

    Payouts are first reduced per (class, region), which collapses every payout without a
    class into one row per region, so no join partition gathers them; the class log is reduced
    per id on the same partitioning the join needs, so it is shuffled once.
    """
    payouts = parse_payouts(class_payout.dropDuplicates(["id"]), factor)
    per_class = payouts.groupBy("class_log_id", "derived_region_payout").agg(
        F.count("*").alias("_payouts"),
        F.count_if(F.coalesce(F.col("no_show_payout"), F.lit(False))).alias("_no_shows"),
        F.sum("class_payout_og").alias("_payout"))
    months = class_log.groupBy(F.col("id").alias("_class_id")).agg(
        F.min(F.trunc("class_taken_on", "month")).alias("month"))
    joined = per_class.join(months, per_class["class_log_id"] == months["_class_id"], "left")
    payout_inr = F.sum("_payout").cast("decimal(28,2)")
    return (joined.groupBy("derived_region_payout", "month").agg(
        F.count("class_log_id").alias("classes"),
        F.sum("_payouts").cast("bigint").alias("payouts"),
        F.sum("_no_shows").cast("bigint").alias("no_show_payouts"),
        payout_inr.alias("payout_inr"))
        .withColumn("payout_per_class",
                    F.col("payout_inr").cast("double")
                    / F.nullif(F.col("classes"), F.lit(0)).cast("double")))


def payout_duplicate_audit(class_payout: DataFrame) -> DataFrame:
    """Classes with more than one payout row: rows, distinct payouts, copies, pre-tax total."""
    per_id = class_payout.groupBy("class_log_id", "id").agg(
        F.count("*").alias("_copies"), F.first("amount_pre_tax").alias("_pre_tax"))
    return (per_id.groupBy("class_log_id").agg(
        F.sum("_copies").alias("payout_rows"),
        F.count("*").alias("distinct_payouts"),
        F.sum("_pre_tax").cast("decimal(28,2)").alias("total_pre_tax"))
        .filter(F.col("payout_rows") > 1)
        .select("class_log_id", "payout_rows", "distinct_payouts",
                (F.col("payout_rows") - F.col("distinct_payouts")).alias("repeated_rows"),
                "total_pre_tax"))


def payout_exceptions(class_log: DataFrame, class_payout: DataFrame) -> DataFrame:
    """Classes and payouts that contradict each other, one row per class, with the reason.

    A tutor is paid for each class, but not for one that they missed. ``unpaid_class``: a dated
    class that the tutor held, without a payout. ``paid_no_show``: a missed class with one.
    ``unknown_class``: payouts for a class that the log doesn't have. Payout rows that repeat an id
    are copies and count once. Both tables are brought to one row per class, then meet in one full
    join on the class id.
    """
    payouts = (class_payout.groupBy("class_log_id", "id").agg(F.max("amount").alias("amount"))
               .groupBy("class_log_id")
               .agg(F.count("*").alias("payouts"), F.sum("amount").alias("payout_inr")))
    classes = class_log.select("id", "teacher_id", "class_taken_on",
                               teacher_missed(parse_json(F.col("meta"))).alias("missed"))
    paid = F.col("payouts").isNotNull()
    issue = (F.when(F.col("id").isNull(), "unknown_class")
             .when(F.col("missed") & paid, "paid_no_show")
             .when(~F.col("missed") & ~paid & F.col("class_taken_on").isNotNull(), "unpaid_class"))
    return (classes.join(payouts, classes["id"] == payouts["class_log_id"], "full")
            .select(F.coalesce("id", "class_log_id").alias("class_log_id"), issue.alias("issue"),
                    "teacher_id", "class_taken_on",
                    F.coalesce("payouts", F.lit(0)).cast("bigint").alias("payouts"),
                    F.coalesce("payout_inr", F.lit(0)).cast("decimal(28,2)").alias("payout_inr"))
            .filter(F.col("issue").isNotNull()))
