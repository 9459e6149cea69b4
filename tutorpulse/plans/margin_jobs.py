"""Unit-economics jobs: payment facts, payouts, class ledgers and gross-margin reports.

Defaults follow the business rules: the transfer cohort is HIGH-tier payments since
2024-01-01 whose invoice id looks like ``%cls_transfer%``, joined to payout-scheme changes
(on or before 2024-10-31 for the cohort report, any date for the baseline); classes are
those taken in [2024-01-01, 2024-10-31).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.operators import ledger as L
from tutorpulse.operators import margins as M
from tutorpulse.operators import payments as P
from tutorpulse.operators import payouts as PO
from tutorpulse.session import shared_dir
from tutorpulse.sources import load_table

STUDENT_LEDGER_SINCE = dt.date(2024, 4, 1)


@dataclass
class MarginInputs:
    payment: DataFrame
    payment_link: DataFrame
    payout_change: DataFrame
    student_course: DataFrame
    course: DataFrame
    class_log: DataFrame
    course_fee: DataFrame
    class_payout: DataFrame
    _cohorts: dict = field(default_factory=dict, repr=False)
    _parsed: tuple[DataFrame, DataFrame] | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "MarginInputs":
        return cls(**{name: load_table(spark, base_dir, name) for name in (
            "payment", "payment_link", "payout_change", "student_course", "course",
            "class_log", "course_fee", "class_payout")})

    def transfers(self) -> DataFrame:
        return P.transfer_payments(self.payment, self.payment_link)

    def cohort(self, cutoff) -> DataFrame:
        """The transfer cohort by ``cutoff``, computed once per inputs and checkpointed.

        The cohort is a set of student ids, small next to the class log; a ledger uses it
        several times (course filter, payment filter and the emptiness tests of their NOT IN
        rules), so it is written once to the shared checkpoint folder instead of re-deriving
        it from the payment tables in every branch of the plan.
        """
        if cutoff not in self._cohorts:
            shared_dir(self.payment.sparkSession)
            members = P.transfer_cohort(self.transfers(), self.payout_change, cutoff)
            self._cohorts[cutoff] = members.checkpoint(eager=True)
        return self._cohorts[cutoff]

    def enriched(self, members: bool) -> DataFrame:
        cutoff = P.COHORT_CUTOFF if members else None
        return P.enriched_payments(self.payment, self.payment_link, self.cohort(cutoff), members)

    def parsed(self) -> tuple[DataFrame, DataFrame]:
        """Class logs and payouts with their JSON parsed.

        A ledger's date window reaches the scan of the class log, so only its classes are parsed.
        """
        if self._parsed is None:
            self._parsed = L.parse_class_log(self.class_log), PO.parse_payouts(self.class_payout).drop("meta")
        return self._parsed

    def write_parsed(self) -> None:
        """Parse both tables now, whole, and keep them in the checkpoint folder.

        For jobs that build several ledgers or also need the classes outside their window.
        """
        shared_dir(self.payment.sparkSession)
        classes, payouts = self.parsed()
        self._parsed = classes.checkpoint(), payouts.checkpoint()

    def ledger(self, members: bool) -> DataFrame:
        cutoff = P.COHORT_CUTOFF if members else None
        classes, payouts = self.parsed()
        return L.class_ledger(self.student_course, self.course, classes, self.course_fee,
                              self.enriched(members), payouts, self.cohort(cutoff), members)


def payment_unit_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return P.payment_unit_rate(m.payment, m.payment_link)


def payment_unit_rate_rounded_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return P.payment_unit_rate_rounded(m.payment, m.payment_link)


def applied_credits_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return P.applied_credits(m.payment, m.payment_link)


def payment_tagging_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return P.payment_tagging(m.payment, m.payment_link)


def free_invoice_rule_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return P.free_invoice_rule_counts(m.payment, m.payment_link)


def payment_cohort_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.payment_cohort_revenue(load_table(spark, base_dir, "payment"),
                                    load_table(spark, base_dir, "payment_link"))


def transfer_payments_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarginInputs.load(spark, base_dir).transfers()


def transfer_cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarginInputs.load(spark, base_dir).cohort(P.COHORT_CUTOFF)


def enriched_payments_cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarginInputs.load(spark, base_dir).enriched(True)


def enriched_payments_baseline_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarginInputs.load(spark, base_dir).enriched(False)


def payout_normalization_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.payout_normalization(load_table(spark, base_dir, "class_payout"))


def region_normalization_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.region_normalization(load_table(spark, base_dir, "class_payout"))


def tutor_payout_by_region_month_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.payout_by_region_month(load_table(spark, base_dir, "class_payout"),
                                     load_table(spark, base_dir, "class_log"))


def payout_duplicate_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.payout_duplicate_audit(load_table(spark, base_dir, "class_payout"))


def cohort_class_ledger_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarginInputs.load(spark, base_dir).ledger(True).select(*L.LEDGER_COLUMNS)


def baseline_class_ledger_report(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = L.LEDGER_COLUMNS[:-1] + ["derived_region_payout", "scf_enrollment_type"]
    return MarginInputs.load(spark, base_dir).ledger(False).select(*cols)


def busiest_student(m: MarginInputs, since=STUDENT_LEDGER_SINCE) -> str | None:
    """The student with the most WITH_TEACHER classes since ``since`` (ties: smallest id)."""
    sc = m.student_course.filter(F.col("access_type") == L.WITH_TEACHER)
    classes = m.class_log.filter(F.col("class_taken_on") >= F.lit(since).cast("date"))
    top = (classes.join(sc, classes["student_course_id"] == sc["id"])
           .groupBy("student_id").count()
           .orderBy(F.desc("count"), "student_id").select("student_id").limit(1).collect())
    return top[0][0] if top else None


def student_class_ledger_report(spark: SparkSession, base_dir: str,
                                student_id: str | None = None) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    student = student_id or busiest_student(m)
    return L.student_class_ledger(m.student_course, m.course, L.parse_class_log(m.class_log),
                                  m.course_fee, P.payment_unit_rate(m.payment, m.payment_link),
                                  PO.parse_payouts(m.class_payout), student,
                                  STUDENT_LEDGER_SINCE)


def _margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.class_gross_margin(MarginInputs.load(spark, base_dir).ledger(False))


def class_gross_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _margins(spark, base_dir)


def cohort_margin_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.cohort_margin_summary(MarginInputs.load(spark, base_dir).ledger(True))


def transfer_cohort_margin_delta_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = MarginInputs.load(spark, base_dir)
    return M.transfer_cohort_margin_delta(m.ledger(True), m.payout_change, P.COHORT_CUTOFF)


def baseline_margin_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.baseline_margin_summary(_margins(spark, base_dir))


def margin_by_region_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_by_region(_margins(spark, base_dir))


def margin_by_stream_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_by_stream(_margins(spark, base_dir))


def monthly_margin_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.monthly_margin_trend(_margins(spark, base_dir))


def margin_change_bridge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_change_bridge(_margins(spark, base_dir))


def margin_delta_flag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_delta_flag(_margins(spark, base_dir))


def margin_delta_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_delta_share(M.margin_delta_flag(_margins(spark, base_dir)))


def teacher_margin_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.teacher_margin_summary(_margins(spark, base_dir))


def margin_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_loss(_margins(spark, base_dir))


def margin_percentiles_by_offering_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_percentiles_by_offering(_margins(spark, base_dir))


def approx_margin_percentiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_margin_percentiles(_margins(spark, base_dir))


def margin_threshold_recommendation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_threshold_recommendation(_margins(spark, base_dir))
