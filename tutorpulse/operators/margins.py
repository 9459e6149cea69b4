"""Gross margin per class and the reports built on it.

``gm_pct = (rate - normalized payout) / rate * 100``, computed in exact decimal arithmetic and
rounded half away from zero to 2 places; NULL for a zero or NULL rate or a NULL payout.
Means are unweighted means of the per-class percentages, returned as doubles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.functions.percentiles import nearest_rank
from tutorpulse.operators.payments import PAID_TAG
from tutorpulse.session import shared_dir

# Default margin threshold (percent) for every class offering; also the expected margin.
DEFAULT_THRESHOLD = 25.0
OFFERINGS = ("HIGH", "REGULAR", "PLUS")
QUARTILES = {"p_25": 0.25, "p_50": 0.5, "p_75": 0.75}

MARGIN_COLUMNS = [
    "class_log_id", "student_id", "scf_enrollment_type", "stream", "derived_region_payout",
    "class_taken_on", "teacher_id", "currency_rpc_rounded", "cur", "inr_rpc_rounded",
    "class_payout_og", "gm_pct",
]


def gm_pct(rate: Column, payout: Column) -> Column:
    margin = (rate - payout) * 100 / F.nullif(rate, F.lit(0))
    return F.round(margin, 2).cast("decimal(18,2)")


def mean(col) -> Column:
    """Unweighted mean of non-NULL values as a double: exact sum over count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def with_margin(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("gm_pct", gm_pct(F.col("inr_rpc_rounded"), F.col("class_payout_og")))


def class_gross_margin(baseline_ledger: DataFrame) -> DataFrame:
    """Paid baseline classes (rows without a payment have no tag and drop) with ``gm_pct``."""
    return (with_margin(baseline_ledger.filter(F.col("payment_tags") == PAID_TAG))
            .select(*MARGIN_COLUMNS))


def cohort_margin_summary(cohort_ledger: DataFrame) -> DataFrame:
    """Per cohort student and fee tier, free classes and losses included."""
    return (with_margin(cohort_ledger)
            .groupBy("student_id", "scf_enrollment_type")
            .agg(mean("currency_rpc_rounded").alias("cpc"),
                 F.max("cur").alias("native_currency_max"),
                 F.count("*").alias("nr_of_classes"),
                 mean("gm_pct").alias("avg_gross_margins"))
            .orderBy("student_id"))


def transfer_cohort_margin_delta(cohort_ledger: DataFrame, payout_change: DataFrame,
                                 cutoff) -> DataFrame:
    """Margin of each transfer-cohort student before and after their payout-scheme change.

    The change date is the student's earliest ``payout_change`` on or before ``cutoff`` (the
    one that made them a cohort member). Classes taken before it are ``before``, on or after
    it ``after``; free classes and losses count, as in the cohort summary. Per student:
    class counts and unweighted mean ``gm_pct`` on each side, and ``gm_delta`` = after minus
    before (NULL unless both sides have a margin).

    The change dates are one row per student, joined on ``student_id`` after the ledger is
    built; the per-side means are conditional aggregates of a single ``groupBy``.
    """
    changes = (payout_change
               .filter(F.col("student_id").isNotNull()
                       & (F.col("change_date") <= F.lit(cutoff).cast("date")))
               .groupBy("student_id").agg(F.min("change_date").alias("change_date")))
    rows = with_margin(cohort_ledger).join(changes, "student_id")
    before = F.col("class_taken_on") < F.col("change_date")
    gm = F.col("gm_pct")
    return (rows.groupBy("student_id", "change_date").agg(
        F.count_if(before).alias("classes_before"),
        mean(F.when(before, gm)).alias("avg_gm_before"),
        F.count_if(~before).alias("classes_after"),
        mean(F.when(~before, gm)).alias("avg_gm_after"))
        .withColumn("gm_delta", F.col("avg_gm_after") - F.col("avg_gm_before")))


def baseline_margin_summary(margins: DataFrame) -> DataFrame:
    """Per student, fee tier and native rate; only groups with a positive mean margin."""
    return (margins
            .groupBy("student_id", "scf_enrollment_type", "currency_rpc_rounded")
            .agg(mean("currency_rpc_rounded").alias("cpc"),
                 F.max("cur").alias("native_currency_max"),
                 F.count("*").alias("nr_of_classes"),
                 mean("gm_pct").alias("avg_gross_margins"))
            .filter(F.col("avg_gross_margins") > 0)
            .orderBy("student_id"))


def _pooled(keys: list[str], margins: DataFrame, with_margin_count: bool) -> DataFrame:
    has = F.col("gm_pct").isNotNull()
    aggs = [F.count("*").alias("classes")]
    if with_margin_count:
        aggs.append(F.count("gm_pct").alias("margin_classes"))
    aggs += [mean("gm_pct").alias("avg_gm_pct"),
             F.sum(F.when(has, F.col("inr_rpc_rounded"))).cast("decimal(28,1)")
             .alias("revenue_inr"),
             F.sum(F.when(has, F.col("class_payout_og"))).cast("decimal(28,2)")
             .alias("payout_inr")]
    pooled = ((F.col("revenue_inr") - F.col("payout_inr")).cast("double") * 100
              / F.nullif(F.col("revenue_inr"), F.lit(0)).cast("double"))
    return margins.groupBy(*keys).agg(*aggs).withColumn("pooled_gm_pct", pooled)


def margin_by_region(margins: DataFrame) -> DataFrame:
    return _pooled(["derived_region_payout"], margins, True)


def margin_by_stream(margins: DataFrame) -> DataFrame:
    return _pooled(["stream"], margins, True)


def monthly_margin_trend(margins: DataFrame) -> DataFrame:
    month = F.trunc("class_taken_on", "month").alias("month")
    return _pooled(["month", "scf_enrollment_type"],
                   margins.withColumn("month", month), False)


def threshold_for(offering: Column, thresholds: Mapping[str, float] | None = None,
                  default: float = DEFAULT_THRESHOLD) -> Column:
    """The margin threshold of each offering; ``default`` for others and NULL."""
    expr = None
    for name, value in (thresholds or {}).items():
        cond = offering == name
        expr = F.when(cond, F.lit(float(value))) if expr is None else \
            expr.when(cond, F.lit(float(value)))
    base = F.lit(float(default))
    return (base if expr is None else expr.otherwise(base)).cast("double")


def _flagged(margins: DataFrame, thresholds: Mapping[str, float] | None,
             default: float) -> DataFrame:
    flagged = margins.withColumn("threshold",
                                 threshold_for(F.col("scf_enrollment_type"), thresholds, default))
    below = F.coalesce(F.col("gm_pct") < F.col("threshold"), F.lit(False))
    return flagged.withColumn("is_margin_delta", below)


def margin_delta_flag(margins: DataFrame, thresholds: Mapping[str, float] | None = None,
                      default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flags classes whose margin is strictly below their offering's threshold.

    A NULL margin is never flagged but still counts as a class.
    """
    return _flagged(margins, thresholds, default).select(
        "class_log_id", "student_id", "scf_enrollment_type", "gm_pct", "threshold",
        "is_margin_delta")


def margin_delta_share(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("scf_enrollment_type")
            .agg(F.count(F.when(F.col("is_margin_delta"), 1)).alias("delta_classes"),
                 F.count("*").alias("total_classes"))
            .withColumn("delta_share",
                        F.col("delta_classes").cast("double") / F.col("total_classes")))


def teacher_margin_summary(margins: DataFrame,
                           thresholds: Mapping[str, float] | None = None) -> DataFrame:
    flags = _flagged(margins, thresholds, DEFAULT_THRESHOLD)
    return (flags.groupBy("teacher_id")
            .agg(F.count("*").alias("classes"), mean("gm_pct").alias("avg_gm_pct"),
                 F.count(F.when(F.col("is_margin_delta"), 1)).alias("delta_classes"))
            .withColumn("delta_share", F.col("delta_classes").cast("double") / F.col("classes")))


def margin_loss(margins: DataFrame, expected: Mapping[str, float] | None = None,
                default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Revenue lost per class against the expected margin (negative when it is beaten)."""
    target = threshold_for(F.col("scf_enrollment_type"), expected, default).cast("decimal(9,4)")
    loss = ((target - F.col("gm_pct")) / 100 * F.col("inr_rpc_rounded")).cast("double")
    return margins.select("class_log_id", "student_id", "scf_enrollment_type", "gm_pct",
                          "inr_rpc_rounded", loss.alias("margin_loss"))


def margin_percentiles_by_offering(margins: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles of ``gm_pct`` per offering."""
    return nearest_rank(margins, ["scf_enrollment_type"], "gm_pct", QUARTILES,
                        count_col="margin_classes")


def approx_margin_percentiles(margins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per offering from mergeable quantile sketches (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("gm_pct").cast("double"), list(QUARTILES.values()), accuracy)
    return (margins.filter(F.col("gm_pct").isNotNull())
            .groupBy("scf_enrollment_type")
            .agg(F.count("*").alias("margin_classes"), q.alias("_q"))
            .select("scf_enrollment_type", "margin_classes",
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)]))


def margin_threshold_recommendation(margins: DataFrame,
                                    default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Recommends a margin threshold per offering from its own margin distribution.

    The recommendation is the offering's lower quartile of ``gm_pct`` (nearest rank), so that
    roughly a quarter of its classes fall below it, floored at zero so that a threshold never
    accepts losses. Alongside: the current threshold and the share of classes below each.
    """
    # Used three times below; the ledger behind it runs once.
    shared_dir(margins.sparkSession)
    margins = (margins.filter(F.col("gm_pct").isNotNull()).select("scf_enrollment_type", "gm_pct")
               .checkpoint())
    quart = margin_percentiles_by_offering(margins)
    rec = F.greatest(F.col("p_25").cast("double"), F.lit(0.0))
    quart = quart.withColumn("recommended_threshold", rec)
    shares = (margins.join(quart.select("scf_enrollment_type", "recommended_threshold"),
                           margins["scf_enrollment_type"].eqNullSafe(quart["scf_enrollment_type"]))
              .groupBy(margins["scf_enrollment_type"])
              .agg(F.avg(F.when(F.col("gm_pct") < default, 1.0).otherwise(0.0))
                   .alias("current_delta_share"),
                   F.avg(F.when(F.col("gm_pct") < F.col("recommended_threshold"), 1.0)
                         .otherwise(0.0)).alias("recommended_delta_share")))
    return (quart.join(shares, quart["scf_enrollment_type"].eqNullSafe(
        shares["scf_enrollment_type"]))
        .select(quart["scf_enrollment_type"], "margin_classes",
                F.lit(float(default)).alias("current_threshold"), "current_delta_share",
                "p_25", "p_50", "p_75", "recommended_threshold", "recommended_delta_share"))


def margin_change_bridge(margins: DataFrame) -> DataFrame:
    """Why the pooled margin moved from one calendar month to the next, by offering and region.

    In percentage points: ``mix_effect`` for the segment's other share of revenue,
    ``price_effect`` for its other revenue per class and ``payout_effect`` for its other payout per
    class. A month's effects add up to the change of its margin. Months without classes in the month
    before have no rows. Past the first aggregate there is one row per month and segment.
    """
    segment = ["scf_enrollment_type", "derived_region_payout"]
    sold = margins.filter(F.col("gm_pct").isNotNull() & (F.col("inr_rpc_rounded") > 0))
    cells = sold.groupBy(F.trunc("class_taken_on", "month").alias("month"), *segment).agg(
        F.sum("inr_rpc_rounded").cast("double").alias("revenue"),
        F.sum("class_payout_og").cast("double").alias("payout"), F.count("*").alias("classes"))
    in_month = Window.partitionBy("month")
    revenue, payout = F.col("revenue"), F.col("payout")
    figures = F.struct((revenue / F.sum(revenue).over(in_month)).alias("share"),
                       (revenue / F.col("classes")).alias("price"), (payout / F.col("classes")).alias("cost"),
                       (1 - payout / revenue).alias("margin"),
                       (1 - F.sum(payout).over(in_month) / F.sum(revenue).over(in_month)).alias("whole"))
    cells = cells.select("month", *segment, figures.alias("figures"))
    nothing = F.lit(None)
    given = F.array(F.struct(F.col("month"), F.col("figures").alias("now"), nothing.alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), nothing.alias("now"),
                             F.col("figures").alias("before")))
    pairs = (cells.select(*segment, F.inline(given)).groupBy("month", *segment)
             .agg(F.max("now").alias("now"), F.max("before").alias("before"))
             .withColumns({"whole_now": F.max("now.whole").over(in_month),
                           "whole_before": F.max("before.whole").over(in_month)})
             .filter("whole_now IS NOT NULL AND whole_before IS NOT NULL"))
    now, before, whole = F.col("now"), F.col("before"), F.col("whole_before")
    share = F.coalesce(now["share"], F.lit(0.0))
    mix = F.when(before.isNull(), share * (now["margin"] - whole)).otherwise(
        (share - before["share"]) * (before["margin"] - whole))
    price = share * (before["cost"] / before["price"] - before["cost"] / now["price"])
    paid = share * (before["cost"] - now["cost"]) / now["price"]
    return pairs.select("month", *segment, (100 * mix).alias("mix_effect"),
                        F.coalesce(100 * price, F.lit(0.0)).alias("price_effect"),
                        F.coalesce(100 * paid, F.lit(0.0)).alias("payout_effect"))
