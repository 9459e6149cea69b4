"""Rows worked out by hand for reports that share the small made-up tables of the rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tests.test_golden import AS_OF, DEC, MIN_COHORT, _ledger, economics, retention_events
from tutorpulse.operators import ledger as L
from tutorpulse.operators import margins as M
from tutorpulse.operators import payments as P
from tutorpulse.operators import payouts as PO
from tutorpulse.operators import retention as R
from tutorpulse.operators import sequences as S
from tutorpulse.operators.audits import orphan_reference_audit
from tutorpulse.plans.loads import class_margin_facts
from tutorpulse.plans.margin_jobs import MarginInputs
from tutorpulse.sources.tables import SCHEMAS

D = dt.date
M2 = Decimal


def day(n):
    return D(2024, 12, n)


def rows(frame):
    got = [tuple(r) for r in frame.collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_daily_activity(retention_events):
    assert rows(R.daily_activity(retention_events)) == {
        (day(d), user) for user, days in {"u1": (22, 23, 25, 26), "u2": (22,), "u3": (21, 23), "u4": (24, 27),
                                          "u5": (27,), None: (22,)}.items() for d in days}


def test_cohorts_and_retained_members(retention_events):
    assert rows(R.cohort_members(retention_events, AS_OF)) == {
        (day(22), "u1"), (day(22), "u2"), (day(21), "u3"), (day(24), "u4")}
    assert rows(R.cohort_sizes(retention_events, AS_OF)) == {(day(21), 1), (day(22), 2), (day(24), 1)}
    assert rows(R.retained_counts(retention_events, AS_OF)) == {
        (day(21), 0, 1), (day(21), 2, 1), (day(22), 0, 2), (day(22), 1, 1), (day(22), 3, 1), (day(22), 4, 1),
        (day(24), 0, 1)}


def test_user_day_retention(retention_events):
    got = rows(R.user_day_retention(retention_events, AS_OF).filter("user_id IN ('u3', 'u4')"))
    assert got == {
        (day(21), "u3", day(21), 1, 0), (day(21), "u3", day(22), 0, 1), (day(21), "u3", day(23), 1, 2),
        (day(21), "u3", day(24), 0, 3), (day(21), "u3", day(25), 0, 4), (day(21), "u3", day(26), 0, 5),
        (day(24), "u4", day(24), 1, 0), (day(24), "u4", day(25), 0, 1), (day(24), "u4", day(26), 0, 2)}
    assert R.user_day_retention(retention_events, AS_OF).filter("user_id IS NULL").isEmpty()


def test_weekly_retention_cohorts(retention_events):
    """The 22nd is a Sunday, so a new week begins on the 23rd."""
    assert rows(R.weekly_retention_cohorts(retention_events, AS_OF)) == {
        (day(16), 3, 0, 3, 1.0), (day(16), 3, 1, 2, 2 / 3), (day(23), 1, 0, 1, 1.0)}


def test_retention_cohorts_by_grade(spark, retention_events):
    students = spark.createDataFrame([("u1", "A", "5", None, DEC), ("u2", "B", "5", None, DEC)], SCHEMAS["students"])
    assert rows(R.retention_cohorts_by_grade(retention_events, students, AS_OF, MIN_COHORT)) == {
        ("5", day(22), 2, 0, 2, 1.0), ("5", day(22), 2, 1, 1, 0.5), ("5", day(22), 2, 3, 1, 0.5),
        ("5", day(22), 2, 4, 1, 0.5), (None, day(24), 1, 0, 1, 1.0)}


def test_daily_active_users(retention_events):
    assert rows(S.daily_active_users(retention_events, day(20), day(24))) == {
        (day(20), 0), (day(21), 1), (day(22), 2), (day(23), 2), (day(24), 1)}


def test_process_pairing_audit(spark):
    events = [(1, 1, "start", 1.0), (1, 1, "end", 2.0), (1, 2, "start", 1.0), (1, 3, "end", 1.0),
              (1, 4, "start", 5.0), (1, 4, "end", 4.0), (11, 1, "start", 1.0), (11, 1, "start", 1.0)]
    got = S.process_pairing_audit(spark.createDataFrame(events, SCHEMAS["machine_activity"]))
    assert rows(got) == {(1, 2, 1, 1, 1), (11, 0, 1, 0, 0)}


def test_unrounded_unit_rates(economics):
    got = P.payment_unit_rate(economics["payment"], economics["payment_link"])
    assert rows(got.select("payment_id", "currency_classperrate", "inr_classperrate")) == {
        ("p1", 12.5, 1000.0), ("p2", 500.0, 500.0), ("p3", None, None), ("p4", 500.0, 500.0),
        ("p5", 1.25, 100.0), ("p6", None, 300.0)}


def test_applied_credits(spark):
    payments = [(f"p{i}", "s", "t", "5", D(2024, 2, 1), "n", None, None, rate, 1, None)
                for i, rate in enumerate([M2("80.123456"), M2("0.5"), None, M2("1")])]
    links = [("p0", None, None, None, M2("9.00"), ((M2("2.50"),),)), ("p1", None, None, None, None, ((M2("0.01"),),)),
             ("p2", None, None, None, None, ((M2("5.00"),),)), ("p9", None, None, None, None, None)]
    got = P.applied_credits(spark.createDataFrame(payments, SCHEMAS["payment"]),
                            spark.createDataFrame(links, SCHEMAS["payment_link"]))
    assert rows(got) == {("p0", M2("2.50"), M2("9.00"), M2("200.31")), ("p1", M2("0.01"), None, M2("0.01")),
                         ("p2", M2("5.00"), None, None), ("p3", None, None, None)}


def test_free_invoice_rule_counts(economics):
    got = {r.rule: (r.payments, r.only_rule) for r in
           P.free_invoice_rule_counts(economics["payment"], economics["payment_link"]).collect()}
    caught = {"null_invoice": (1, 1), "%can%": (1, 1)}
    rules = ["null_invoice", "exact_us_contract", *P.FREE_INVOICE_PATTERNS]
    assert got == {rule: caught.get(rule, (0, 0)) for rule in rules}


def test_payout_duplicate_audit(spark):
    payouts = [(i, c, M2("1"), a and M2(a), None, DEC) for i, c, a in
               [("p1", "c1", "10"), ("p1", "c1", "10"), ("p2", "c1", "5"), ("p3", "c2", "5"), ("p4", "c3", None),
                ("p4", "c3", None)]]
    got = PO.payout_duplicate_audit(spark.createDataFrame(payouts, SCHEMAS["class_payout"]))
    assert rows(got) == {("c1", 3, 2, 1, M2("15.00")), ("c3", 2, 1, 1, None)}


def test_student_class_ledger(economics):
    t = economics
    got = L.student_class_ledger(t["student_course"], t["course"], L.parse_class_log(t["class_log"]), t["course_fee"],
                                 P.payment_unit_rate(t["payment"], t["payment_link"]),
                                 PO.parse_payouts(t["class_payout"]), "s1")
    may, late = D(2024, 5, 1), D(2024, 10, 31)
    assert rows(got) == {
        ("sc1", "s1", "Math", "f1", "t1", on, c, "p1", 12.5, 1000.0, paid and M2(paid), full and M2(full), "REGULAR")
        for c, on, paid, full in [("c1", may, "400", "400"), ("c2", may, "125", "500"), ("c3", may, None, None),
                                  ("c4", may, "400", "400"), ("c5", late, "400", "400")]}


def test_pooled_margins(economics):
    """Margins of 60, 50 and -50 percent on revenue of 1000, 1000 and 100; two classes have none."""
    margins = M.class_gross_margin(_ledger(economics, False)).cache()
    revenue, paid = M2("2100.0"), M2("1050.00")
    assert rows(M.margin_by_region(margins)) == {
        ("India", 4, 3, 20.0, revenue, paid, 50.0), (None, 1, 0, None, None, None, None)}
    assert rows(M.margin_by_stream(margins)) == {("Math", 5, 3, 20.0, revenue, paid, 50.0)}
    assert rows(M.monthly_margin_trend(margins)) == {(D(2024, 5, 1), "REGULAR", 5, 20.0, revenue, paid, 50.0)}
    assert rows(M.teacher_margin_summary(margins)) == {("t1", 5, 20.0, 1, 0.2)}


def test_class_margin_facts_hold_both_segments_and_free_classes(economics):
    facts = class_margin_facts(MarginInputs(**economics))
    assert rows(facts.select("class_log_id", "segment", "gm_pct")) == {
        ("c1", "baseline", M2("60.00")), ("c2", "baseline", M2("50.00")), ("c3", "baseline", None),
        ("c6", "cohort", M2("-20.00")), ("c7", "baseline", None), ("c8", "baseline", M2("80.00")),
        ("c9", "baseline", M2("-50.00"))}


def test_orphan_reference_audit(spark, economics):
    t = economics
    classes = t["class_log"].union(spark.createDataFrame(
        [("x1", "nowhere", "t1", None, None), ("x2", "sc1", "t1", None, '{"student_course_fee_id": "nowhere"}')],
        SCHEMAS["class_log"]))
    got = orphan_reference_audit(classes, t["student_course"], t["course"], t["course_fee"], t["payment"],
                                 t["payment_link"])
    assert rows(got) == {("class_student_course", 11, 1), ("class_fee", 11, 2), ("fee_payment", 6, 0),
                         ("link_payment", 5, 0), ("payment_link", 6, 1), ("course_ref", 6, 0)}
    empty = {r.check_name: (r.checked, r.missing) for r in orphan_reference_audit(
        classes.limit(0), *[t[n].limit(0) for n in ("student_course", "course", "course_fee", "payment",
                                                    "payment_link")]).collect()}
    assert set(empty.values()) == {(0, 0)}


@pytest.mark.parametrize("members", [True, False])
def test_the_date_window_reaches_the_scan_of_the_class_log(spark, members):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        ledger = MarginInputs.load(spark, data_dir("sf0.001")).ledger(members)
        plan = ledger._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "class_log.parquet" in line]
    assert scans and all("GreaterThanOrEqual(class_taken_on,2024-01-01)" in line
                         and "LessThan(class_taken_on,2024-10-31)" in line for line in scans)
