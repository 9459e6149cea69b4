"""Payment facts: revenue per prepaid class, applied credits, free/paid tags, transfer cohort.

Amounts are decimals. Rates per class are computed in exact decimal arithmetic and rounded
half away from zero (Spark's ``round`` on decimals); ratios never raise on a zero class count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import exact_ratio, like_any, round_money

# Invoice-id rules that mark a payment as free (no revenue). LIKE patterns are matched
# against the lower-cased invoice id; '_' matches any one character, so misspellings such as
# "tets" and "stuent_up_" are deliberate, and "%can%" also matches words like "american".
FREE_INVOICE_PATTERNS = (
    "%test%", "%dup%", "%can%", "%cls_extension%", "%tets%", "%stuent_up_%",
    "%upgrade_v2%", "%free%", "%dummy%", "%dummy_uae_n%",
)
# Compared with '=' rather than LIKE, so only this literal text (percent signs included).
FREE_INVOICE_EXACT = "%US_CONTRACT%"

FREE_TAG = "Free_classes"
PAID_TAG = "Paid_classes"

TRANSFER_SINCE = dt.date(2024, 1, 1)
TRANSFER_TIER = "HIGH"
TRANSFER_PATTERN = "%cls_transfer%"
COHORT_CUTOFF = dt.date(2024, 10, 31)

ENRICHED_COLUMNS = [
    "payment_id", "student_id", "teacher_id", "grade", "paid_on", "invoice_number",
    "coupon_code", "amount_inr_models", "amount_currency", "cur", "currency_conversion_rate",
    "applied_credits", "credits_used", "invoice_id", "credits_applied_inr_cal", "no_classes",
    "enrollment_type_new", "currency_rpc_rounded", "inr_rpc_rounded", "payment_tags",
]


def with_link(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Each payment with its checkout link (``payment_link.id = payment_id``), if any."""
    link_cols = link.select(
        F.col("id").alias("_link_id"),
        "invoice_id",
        F.col("amount").alias("amount_currency"),
        F.col("currency").alias("cur"),
        "credits_used",
        F.col("meta.credits_data.applied_credits").alias("applied_credits"),
    )
    return payment.join(link_cols, payment["payment_id"] == link_cols["_link_id"], "left")


def payment_tag(invoice_id: Column) -> Column:
    """``Free_classes`` for a NULL, test, duplicate, cancelled or free invoice, else paid."""
    free = (invoice_id.isNull() | (invoice_id == FREE_INVOICE_EXACT)
            | like_any(F.lower(invoice_id), FREE_INVOICE_PATTERNS))
    return F.when(free, F.lit(FREE_TAG)).otherwise(F.lit(PAID_TAG))


def rounded_rate(amount: Column, classes: Column) -> Column:
    """Amount per class to one place; 0.0 when the amount is NULL or classes is 0 or NULL."""
    return round_money(F.coalesce(exact_ratio(amount, classes), F.lit(0)), 1)


def payment_unit_rate(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Unrounded revenue per prepaid class in the base (INR) and the paid currency."""
    joined = with_link(payment, link)
    return joined.select(
        "payment_id", "student_id", "paid_on", "no_classes", "enrollment_type_new",
        (F.col("amount_currency").cast("double") / F.nullif(F.col("no_classes"), F.lit(0)))
        .alias("currency_classperrate"),
        (F.col("amount").cast("double") / F.nullif(F.col("no_classes"), F.lit(0)))
        .alias("inr_classperrate"),
    )


def payment_unit_rate_rounded(payment: DataFrame, link: DataFrame) -> DataFrame:
    joined = with_link(payment, link)
    return joined.select(
        "payment_id",
        rounded_rate(F.col("amount_currency"), F.col("no_classes")).alias("currency_rpc_rounded"),
        rounded_rate(F.col("amount"), F.col("no_classes")).alias("inr_rpc_rounded"),
    )


def payment_cohort_revenue(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Paid revenue by month of each student's first paid payment and months since.

    Only payments tagged paid by the invoice rules count, and only those with a student and a
    payment date. A student's cohort is the month of their first paid payment. Per
    (``cohort_month``, ``months_since``): ``cohort_students`` (students of the cohort),
    ``paying_students``, ``payments``, ``classes`` (prepaid classes bought), ``revenue_inr``
    (sum of the base-currency amounts) and ``revenue_per_class``, the revenue of payments
    with an amount and a positive class count divided by their classes.

    Payments are summed per student and month first (a map-side partial aggregate), so the
    window that finds each student's first month sees at most one row per month a student
    paid in, whatever the number of payments of one account.
    """
    paid = (with_link(payment, link)
            .filter((payment_tag(F.col("invoice_id")) == PAID_TAG)
                    & F.col("student_id").isNotNull() & F.col("paid_on").isNotNull()))
    priced = F.col("amount").isNotNull() & (F.col("no_classes") > 0)
    per_month = paid.groupBy("student_id", F.trunc("paid_on", "month").alias("month")).agg(
        F.count("*").alias("_payments"),
        F.sum("no_classes").alias("_classes"),
        F.sum("amount").alias("_revenue"),
        F.sum(F.when(priced, F.col("amount"))).alias("_priced_revenue"),
        F.sum(F.when(priced, F.col("no_classes"))).alias("_priced_classes"))
    cohort_month = F.min("month").over(Window.partitionBy("student_id"))
    aged = (per_month.withColumn("cohort_month", cohort_month)
            .withColumn("months_since",
                        F.months_between("month", "cohort_month").cast("int")))
    cells = aged.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("paying_students"),
        F.sum("_payments").cast("bigint").alias("payments"),
        F.sum("_classes").cast("bigint").alias("classes"),
        F.sum("_revenue").cast("decimal(28,2)").alias("revenue_inr"),
        F.sum("_priced_revenue").alias("_priced_revenue"),
        F.sum("_priced_classes").alias("_priced_classes"))
    # Every student pays in their cohort month, so the age-0 cell counts the whole cohort;
    # the window runs over one row per (cohort, age), a calendar-bounded set.
    size = F.max(F.when(F.col("months_since") == 0, F.col("paying_students"))).over(
        Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "months_since", size.alias("cohort_students"), "paying_students",
        "payments", "classes", "revenue_inr",
        (F.col("_priced_revenue").cast("double")
         / F.nullif(F.col("_priced_classes"), F.lit(0)).cast("double"))
        .alias("revenue_per_class"))


def credits_inr(rate: Column, credits: Column) -> Column:
    return round_money(rate * credits, 2)


def applied_credits(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Credits applied to each payment and their base-currency value (never in margins)."""
    joined = with_link(payment, link)
    return joined.select(
        "payment_id", "applied_credits", "credits_used",
        credits_inr(F.col("currency_conversion_rate"), F.col("applied_credits"))
        .alias("credits_applied_inr_cal"),
    )


def payment_tagging(payment: DataFrame, link: DataFrame) -> DataFrame:
    joined = with_link(payment, link)
    return joined.select("payment_id", "invoice_id",
                         payment_tag(F.col("invoice_id")).alias("payment_tags"))


def free_invoice_rule_counts(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Payments caught by each free-class rule, and those caught by that rule alone."""
    joined = with_link(payment, link)
    inv = F.col("invoice_id")
    rules = [("null_invoice", inv.isNull()),
             ("exact_us_contract", F.coalesce(inv == FREE_INVOICE_EXACT, F.lit(False)))]
    rules += [(p, F.coalesce(F.lower(inv).like(p), F.lit(False))) for p in FREE_INVOICE_PATTERNS]
    flags = joined.select(*[cond.cast("int").alias(f"_r{i}") for i, (_, cond) in
                            enumerate(rules)])
    hits = sum((F.col(f"_r{i}") for i in range(len(rules))), F.lit(0))
    flags = flags.withColumn("_hits", hits)
    totals = flags.agg(*[
        agg for i in range(len(rules)) for agg in (
            F.sum(f"_r{i}").cast("bigint").alias(f"_p{i}"),
            F.sum(F.when(F.col("_hits") == 1, F.col(f"_r{i}")).otherwise(0))
            .cast("bigint").alias(f"_o{i}"),
        )])
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.coalesce(F.col(f"_p{i}"), F.lit(0)).alias("payments"),
                 F.coalesce(F.col(f"_o{i}"), F.lit(0)).alias("only_rule"))
        for i, (name, _) in enumerate(rules)]))
    return totals.select(per_rule.alias("r")).select("r.*")


def transfer_payments(payment: DataFrame, link: DataFrame, since=TRANSFER_SINCE,
                      tier: str = TRANSFER_TIER, pattern: str = TRANSFER_PATTERN) -> DataFrame:
    """High-tier payments since a date whose invoice id marks a class transfer (ILIKE)."""
    paid = payment.filter((F.col("paid_on") >= F.lit(since).cast("date"))
                          & (F.col("enrollment_type_new") == tier))
    transfers = link.filter(F.col("invoice_id").ilike(pattern)).select(
        F.col("id").alias("_link_id"), "invoice_id")
    return (paid.join(transfers, paid["payment_id"] == transfers["_link_id"], "inner")
            .select("student_id", "teacher_id", "grade", "payment_id", "paid_on", "invoice_id",
                    "no_classes", "enrollment_type_new"))


def transfer_cohort(transfers: DataFrame, payout_change: DataFrame, cutoff=None) -> DataFrame:
    """Distinct transferred students who also moved to the high payout scheme.

    With a ``cutoff`` only changes on or before it count (inclusive).
    """
    changes = payout_change.filter(F.col("student_id").isNotNull())
    if cutoff is not None:
        changes = changes.filter(F.col("change_date") <= F.lit(cutoff).cast("date"))
    return (transfers.select("student_id")
            .join(changes.select("student_id"), "student_id", "left_semi")
            .distinct())


def keep_members(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows whose ``key`` is IN the member ids (semi join: no row multiplication)."""
    return df.join(members.select(F.col("student_id").alias("_member")),
                   df[key] == F.col("_member"), "left_semi")


def drop_members(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows whose ``key`` is NOT IN the member ids, under SQL NULL rules.

    A NULL key is kept only when there are no members. The member list carries no NULLs, so
    an anti join plus that guard is exact, and unlike SQL ``NOT IN`` it is not forced into a
    broadcast of the member list.
    """
    ids = members.select(F.col("student_id").alias("_member"))
    kept = df.join(ids, df[key] == F.col("_member"), "left_anti")
    no_members = ~members.select(F.lit(1)).exists()
    return kept.filter(F.col(key).isNotNull() | no_members)


def enriched_payments(payment: DataFrame, link: DataFrame, cohort: DataFrame,
                      members: bool) -> DataFrame:
    """Payment fact rows inside (``members=True``) or outside the cohort, fully enriched."""
    chosen = keep_members(payment, "student_id", cohort) if members else \
        drop_members(payment, "student_id", cohort)
    return enrich_payments(chosen, link)


def enrich_payments(payment: DataFrame, link: DataFrame) -> DataFrame:
    """Payment rows with link amounts, credits, rounded unit rates and the free/paid tag."""
    joined = with_link(payment, link)
    return joined.select(
        "payment_id", "student_id", "teacher_id", "grade", "paid_on", "invoice_number",
        "coupon_code",
        F.col("amount").alias("amount_inr_models"),
        "amount_currency", "cur", "currency_conversion_rate", "applied_credits", "credits_used",
        "invoice_id",
        credits_inr(F.col("currency_conversion_rate"), F.col("applied_credits"))
        .alias("credits_applied_inr_cal"),
        "no_classes", "enrollment_type_new",
        rounded_rate(F.col("amount_currency"), F.col("no_classes")).alias("currency_rpc_rounded"),
        rounded_rate(F.col("amount"), F.col("no_classes")).alias("inr_rpc_rounded"),
        payment_tag(F.col("invoice_id")).alias("payment_tags"),
    )
