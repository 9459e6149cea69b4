"""Data-quality audits over the class and payment tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorpulse.operators.ledger import parse_class_log


def missing_references(name: str, referring: DataFrame, ref: Column, target: DataFrame,
                       target_key: str) -> DataFrame:
    """One row: rows of ``referring`` and those whose reference is NULL or matches nothing.

    The target keys are deduplicated before the join so that a repeated key cannot multiply
    the referring rows. Rows are counted per reference first, so a missing or very common one
    reaches the join as one row.
    """
    keys = target.select(F.col(target_key).alias("_key")).distinct().withColumn("_hit", F.lit(1))
    probe = referring.groupBy(ref.alias("_ref")).agg(F.count("*").alias("_rows"))
    joined = probe.join(keys, probe["_ref"] == keys["_key"], "left")
    missing = F.when(F.col("_hit").isNull(), F.col("_rows"))
    return joined.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked"),
                      F.coalesce(F.sum(missing), F.lit(0)).alias("missing")) \
        .select(F.lit(name).alias("check_name"), "checked", "missing")


def orphan_reference_audit(class_log: DataFrame, student_course: DataFrame, course: DataFrame,
                           course_fee: DataFrame, payment: DataFrame,
                           payment_link: DataFrame) -> DataFrame:
    """Counts references between the class and payment tables that point to nothing."""
    classes = parse_class_log(class_log)
    fee_ref = F.coalesce(F.col("meta.student_payment_link_id"), F.col("meta.ccw_payment_link_id"))
    checks = [
        missing_references("class_student_course", classes, F.col("student_course_id"),
                           student_course, "id"),
        missing_references("class_fee", classes, F.col("student_course_fee_id"),
                           course_fee, "id"),
        missing_references("fee_payment", course_fee, fee_ref, payment, "payment_id"),
        missing_references("link_payment", payment_link, F.col("id"), payment, "payment_id"),
        missing_references("payment_link", payment, F.col("payment_id"), payment_link, "id"),
        missing_references("course_ref", student_course, F.col("course_id"), course, "id"),
    ]
    result = checks[0]
    for other in checks[1:]:
        result = result.unionByName(other)
    return result
