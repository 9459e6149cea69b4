"""Prepaid class packs: classes held against them, revenue earned and still owed, renewals.

A pack's money is earned class by class. What a pack has earned by some day is its amount times
the share of its classes held by then, at most the whole amount, rounded half away from zero to
cents. The monthly roll-forward and the balance per pack both use ``earned_amount``, so they
agree to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import json_string, parse_json
from tutorpulse.operators.ledger import fee_payment_ids
from tutorpulse.operators.payments import PAID_TAG, payment_tag, with_link

RENEWAL_DAYS = 180
CONVERSION_DAYS = 90
MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def teacher_missed(parsed_meta: Column) -> Column:
    """Whether the tutor missed a class: the mark is true, or the text "true" in any case."""
    return F.coalesce(F.lower(json_string(parsed_meta, "teacher_no_show")) == "true", F.lit(False))


def earned_amount(amount: Column, held: Column, prepaid: Column) -> Column:
    """``amount * min(held, prepaid) / prepaid`` in whole cents, halves away from zero.

    It works on whole numbers, since a quotient cut to some places could round the wrong way.
    """
    whole = "decimal(10,0)"
    share, twice = F.least(held, prepaid).cast(whole), prepaid.cast(whole) * 2
    doubled = F.abs(amount * 100).cast("decimal(18,0)") * share * 2 + prepaid
    cents = (doubled - doubled % twice) / twice
    earned = (cents / 100).cast(MONEY)
    return F.when(amount < 0, -earned).otherwise(earned).cast(MONEY)


def classes_by_payment(class_log: DataFrame, course_fee: DataFrame, as_of: dt.date) -> DataFrame:
    """``payment_id, month, classes, last_class_on`` of the classes held by ``as_of``.

    A class belongs to the payment that its fee names. Classes that the tutor missed don't count.
    Classes are counted per fee and month before the join, so rows without a fee, or a pack with
    very many classes, stay a few rows each.
    """
    meta = F.col("parsed")
    classes = (class_log.filter(F.col("class_taken_on") <= F.lit(as_of))
               .select("class_taken_on", parse_json(F.col("meta")).alias("parsed"))
               .select("class_taken_on", json_string(meta, "student_course_fee_id").alias("fee_id"),
                       teacher_missed(meta).alias("missed")))
    per_fee = (classes.groupBy("fee_id", F.trunc("class_taken_on", "month").alias("month"))
               .agg(F.count_if(~F.col("missed")).alias("classes"),
                    F.max(F.when(~F.col("missed"), F.col("class_taken_on"))).alias("last_class_on"))
               .filter(F.col("fee_id").isNotNull() & (F.col("classes") > 0)))
    fees = fee_payment_ids(course_fee).filter(F.col("payment_id").isNotNull())
    return (per_fee.join(fees, per_fee["fee_id"] == fees["_fee_id"])
            .groupBy("payment_id", "month")
            .agg(F.sum("classes").alias("classes"), F.max("last_class_on").alias("last_class_on")))


def deferred_revenue_rollforward(payment: DataFrame, link: DataFrame, class_log: DataFrame,
                                 course_fee: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month: money owed in classes at its start, billed, earned by classes, owed at its end.

    Counts paid packs with an amount and at least one class. Every month from the first payment or
    class to ``as_of`` has a row. Classes held before their pack was paid are earned when held, so
    a balance may be negative. Without such packs there are no rows.
    """
    packs = (with_link(payment, link)
             .filter((F.col("paid_on") <= F.lit(as_of)) & F.col("amount").isNotNull()
                     & (F.col("no_classes") > 0) & (payment_tag(F.col("invoice_id")) == PAID_TAG))
             .select("payment_id", "paid_on", "amount", "no_classes"))
    by_month = Window.partitionBy("payment_id").orderBy("month")
    to_date = earned_amount(F.col("amount"), F.sum("classes").over(by_month), F.col("no_classes"))
    earned = (packs.join(classes_by_payment(class_log, course_fee, as_of), "payment_id")
              .withColumn("to_date", to_date)
              .select("month", F.lit(None).cast(MONEY).alias("billed"),
                      (F.col("to_date") - F.coalesce(F.lag("to_date").over(by_month), F.lit(0)))
                      .cast(MONEY).alias("earned")))
    billed = packs.select(F.trunc("paid_on", "month").alias("month"), F.col("amount").alias("billed"),
                          F.lit(None).cast(MONEY).alias("earned"))
    months = billed.unionAll(earned).groupBy("month").agg(
        F.coalesce(F.sum("billed"), F.lit(0)).cast(TOTAL).alias("billed_inr"),
        F.coalesce(F.sum("earned"), F.lit(0)).cast(TOTAL).alias("earned_inr"))
    # From here on there is one row per calendar month.
    calendar = months.agg(F.min("month").alias("first")).select(F.explode(F.sequence(
        "first", F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    billed_inr, earned_inr = (F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ("billed_inr", "earned_inr"))
    closing = F.sum(F.col("billed_inr") - F.col("earned_inr")).over(Window.orderBy("month")).cast(TOTAL)
    return (calendar.join(months, "month", "left")
            .select("month", billed_inr.alias("billed_inr"), earned_inr.alias("earned_inr"))
            .withColumn("closing_inr", closing)
            .select("month", (F.col("closing_inr") - F.col("billed_inr") + F.col("earned_inr"))
                    .cast(TOTAL).alias("opening_inr"), "billed_inr", "earned_inr", "closing_inr"))


def prepaid_class_balance(payment: DataFrame, link: DataFrame, class_log: DataFrame,
                          course_fee: DataFrame, as_of: dt.date) -> DataFrame:
    """Classes and money left on every pack paid by ``as_of``, free packs included.

    Over paid packs, ``unearned_inr`` adds up to the last ``closing_inr`` of the roll-forward for
    the same day.
    """
    held = classes_by_payment(class_log, course_fee, as_of).groupBy("payment_id").agg(
        F.sum("classes").alias("held"), F.max("last_class_on").alias("last_class_on"))
    packs = with_link(payment.filter((F.col("paid_on") <= F.lit(as_of)) & (F.col("no_classes") > 0)), link)
    classes = F.coalesce("held", F.lit(0))
    return packs.join(held, "payment_id", "left").select(
        "payment_id", "student_id", payment_tag(F.col("invoice_id")).alias("payment_tags"), "no_classes",
        classes.alias("classes_held"),
        F.greatest(F.col("no_classes") - classes, F.lit(0)).cast("bigint").alias("classes_left"),
        "last_class_on",
        (F.col("amount") - earned_amount(F.col("amount"), classes, F.col("no_classes")))
        .cast(MONEY).alias("unearned_inr"))


def pack_renewal_rates(payment: DataFrame, link: DataFrame, as_of: dt.date,
                       horizon_days: int = RENEWAL_DAYS) -> DataFrame:
    """Share of paid packs whose student bought another within ``horizon_days``, by month and tier.

    Only a later day renews a pack. Packs too young to tell are not counted, but can renew earlier
    ones. Packs are counted per student, day and tier first, so a student's window holds at most
    one row per tier and day of the calendar.
    """
    paid = with_link(payment.filter(F.col("paid_on") <= F.lit(as_of)), link).filter(
        payment_tag(F.col("invoice_id")) == PAID_TAG)
    days = (paid.groupBy("student_id", "paid_on", F.upper("enrollment_type_new").alias("tier"))
            .agg(F.count("*").alias("packs")).withColumn("day", F.unix_date("paid_on")))
    in_time = (Window.partitionBy("student_id").orderBy("day").rangeBetween(1, horizon_days))
    renewed = F.col("student_id").isNotNull() & (F.count("*").over(in_time) > 0)
    return (days.withColumn("renewed", renewed)
            .filter(F.datediff(F.lit(as_of), "paid_on") >= horizon_days)
            .groupBy(F.trunc("paid_on", "month").alias("month"), "tier")
            .agg(F.sum("packs").alias("packs"),
                 F.sum(F.when(F.col("renewed"), F.col("packs")).otherwise(0)).alias("renewed_packs"))
            .withColumn("renewal_rate", F.col("renewed_packs") / F.col("packs")))


def free_class_conversion(payment: DataFrame, link: DataFrame, class_log: DataFrame, course_fee: DataFrame,
                          payouts: DataFrame, as_of: dt.date, horizon_days: int = CONVERSION_DAYS) -> DataFrame:
    """Students who began with free classes, by month: their tutor payouts, and who bought a pack.

    A student begins free if nothing they got on their first day was paid. Those who began less than
    ``horizon_days`` before ``as_of`` are left out. ``payouts`` are parsed payout rows, one per id; all
    payouts count for classes tied to the first day's packs. They are added up per class, fee and
    payment in turn, so each join sees one row per key.
    """
    packs = with_link(payment.filter(F.col("paid_on") <= F.lit(as_of)), link).select(
        "payment_id", "student_id", "paid_on", (payment_tag(F.col("invoice_id")) == PAID_TAG).alias("paid"))
    beginners = (packs.groupBy("student_id")
                 .agg(F.min("paid_on").alias("first_day"), F.min(F.when(F.col("paid"), F.col("paid_on"))).alias("bought_on"))
                 .filter((F.datediff(F.lit(as_of), "first_day") >= horizon_days)
                         & (F.col("bought_on").isNull() | (F.col("bought_on") > F.col("first_day"))))
                 .select("student_id", "first_day",
                         F.coalesce(F.datediff("bought_on", "first_day") <= horizon_days, F.lit(False)).alias("converted")))
    per_class = payouts.groupBy("class_log_id").agg(F.sum("class_payout_og").alias("payout"))
    classes = class_log.select(F.col("id").alias("class_log_id"),
                               json_string(parse_json(F.col("meta")), "student_course_fee_id").alias("_fee_id"))
    per_fee = classes.join(per_class, "class_log_id").groupBy("_fee_id").agg(F.sum("payout").alias("payout"))
    per_payment = (per_fee.join(fee_payment_ids(course_fee), "_fee_id").groupBy("payment_id")
                   .agg(F.sum("payout").alias("payout")))
    per_student = (packs.join(per_payment, "payment_id").groupBy("student_id", F.col("paid_on").alias("first_day"))
                   .agg(F.sum("payout").alias("payout")))
    return (beginners.join(per_student, ["student_id", "first_day"], "left")
            .groupBy(F.trunc("first_day", "month").alias("month"))
            .agg(F.count("*").alias("students"), F.count_if("converted").alias("converted"),
                 F.coalesce(F.sum("payout"), F.lit(0)).cast(TOTAL).alias("payout_inr"))
            .select("month", "students", "converted", (F.col("converted") / F.col("students")).alias("conversion_rate"),
                    "payout_inr", (F.col("payout_inr").cast("double") / F.nullif(F.col("converted"), F.lit(0)))
                    .alias("payout_per_converted")))
