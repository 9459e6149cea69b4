"""One row per student, from facts of different grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import parse_json
from tutorpulse.operators.payments import PAID_TAG, payment_tag, with_link
from tutorpulse.operators.prepaid import teacher_missed


def classes_by_student(class_log: DataFrame, student_course: DataFrame) -> DataFrame:
    """Dated classes that the tutor didn't miss, and the latest of them, per student.

    Classes are counted per enrolment before the join, so classes without a known enrolment don't
    travel as single rows.
    """
    per_enrolment = (class_log.filter(F.col("class_taken_on").isNotNull())
                     .select("student_course_id", "class_taken_on",
                             teacher_missed(parse_json(F.col("meta"))).alias("missed"))
                     .groupBy("student_course_id")
                     .agg(F.count_if(~F.col("missed")).alias("classes"),
                          F.max(F.when(~F.col("missed"), F.col("class_taken_on"))).alias("last_class_on")))
    enrolments = student_course.select(F.col("id").alias("student_course_id"), "student_id")
    return (per_enrolment.join(enrolments, "student_course_id").groupBy("student_id")
            .agg(F.sum("classes").alias("classes_held"), F.max("last_class_on").alias("last_class_on")))


def student_profiles(students: DataFrame, payment: DataFrame, link: DataFrame,
                     student_course: DataFrame, class_log: DataFrame, examinations: DataFrame,
                     events: DataFrame) -> DataFrame:
    """Payments, classes, exam attempts and app visits of every student.

    Each kind of fact is brought to one row per student before it is joined, so no fact is counted
    again for the others. Where a student has none, counts and sums are 0 and dates NULL. Facts of
    unknown students don't appear.
    """
    paid = (with_link(payment, link).filter(payment_tag(F.col("invoice_id")) == PAID_TAG)
            .groupBy("student_id")
            .agg(F.count("*").alias("paid_packs"), F.sum("amount").alias("paid_inr"),
                 F.max("paid_on").alias("last_paid_on")))
    exams = examinations.groupBy("student_id").agg(F.count("*").alias("exam_attempts"))
    visits = (events.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("student_id"))
              .agg(F.count_distinct("event_id").alias("visits"),
                   F.max(F.to_date("event_ts_ist")).alias("last_visit_on")))
    joined = students.select("student_id", "country")
    for facts in (paid, classes_by_student(class_log, student_course), exams, visits):
        joined = joined.join(facts, "student_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return joined.select(
        "student_id", "country", count("paid_packs"),
        F.coalesce("paid_inr", F.lit(0)).cast("decimal(28,2)").alias("paid_inr"), "last_paid_on",
        count("classes_held"), "last_class_on", count("exam_attempts"), count("visits"),
        "last_visit_on")
