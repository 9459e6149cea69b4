"""Small hand-built cases with known answers for the business rules and their quirks.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tutorpulse.operators import ledger as L
from tutorpulse.operators import margins as M
from tutorpulse.operators import payments as P
from tutorpulse.operators import payouts as PO
from tutorpulse.operators import retention as R
from tutorpulse.operators import sequences as S
from tutorpulse.sources.tables import SCHEMAS

D = dt.date
DEC = dt.datetime(2024, 12, 1)


def visits(spark, rows):
    """rows: (user_id, day of December 2024, page_url, page_name)."""
    data = [(f"e{i}", DEC + dt.timedelta(days=day - 1, hours=10), user, url, name, "web",
             DEC + dt.timedelta(days=day - 1, hours=11))
            for i, (user, day, url, name) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["page_events"])


@pytest.fixture(scope="module")
def retention_events(spark):
    home = ("/circle", "Circle Home")
    rows = [("u1", d, *home) for d in (22, 22, 23, 25, 26)]
    rows += [("u2", 22, *home), ("u2", 23, "/home", "Home")]
    rows += [("u3", 21, *home), ("u3", 23, *home)]
    rows += [("u4", 24, *home), ("u4", 27, *home)]
    rows += [("u5", 27, *home), (None, 22, *home)]
    return visits(spark, rows)


AS_OF, MIN_COHORT = D(2024, 12, 26), D(2024, 12, 22)


def test_lifecycle_flags_of_one_user(spark, retention_events):
    flags = (R.lifecycle_flags(retention_events, AS_OF).filter(F.col("user_id") == "u1")
             .orderBy("calendar_date").collect())
    got = [(r.calendar_date.day, r.is_student_active, r.is_churned, r.is_addition,
            r.is_gross_add, r.is_winback) for r in flags]
    assert got == [(22, 1, 0, 1, 1, 0), (23, 1, 0, 0, 0, 0), (24, 0, 1, 0, 0, 0),
                   (25, 1, 0, 1, 0, 1), (26, 1, 0, 0, 0, 1)]


def test_null_user_is_never_active_and_churns_once(spark, retention_events):
    rows = (R.lifecycle_flags(retention_events, AS_OF).filter(F.col("user_id").isNull())
            .orderBy("calendar_date").collect())
    assert len(rows) == 5
    assert [r.is_student_active for r in rows] == [0] * 5
    assert [r.is_churned for r in rows] == [1, 0, 0, 0, 0]


def test_users_first_seen_after_as_of_have_no_rows(spark, retention_events):
    users = {r.user_id for r in R.user_date_spine(retention_events, AS_OF).collect()}
    assert "u5" not in users and "u4" in users


def test_retention_cohorts_golden(spark, retention_events):
    got = [tuple(r) for r in R.retention_cohorts(retention_events, AS_OF, MIN_COHORT).collect()]
    assert got == [(D(2024, 12, 22), 2, 0, 2, 1.0), (D(2024, 12, 22), 2, 1, 1, 0.5),
                   (D(2024, 12, 22), 2, 3, 1, 0.5), (D(2024, 12, 22), 2, 4, 1, 0.5),
                   (D(2024, 12, 24), 1, 0, 1, 1.0)]


def test_retention_matrix_zero_and_null_cells(spark, retention_events):
    rows = {r.first_date: r for r in
            R.retention_matrix(retention_events, AS_OF, MIN_COHORT).collect()}
    first = rows[D(2024, 12, 22)]
    assert (first.day_0, first.day_1, first.day_2, first.day_3, first.day_4) == \
        (1.0, 0.5, 0.0, 0.5, 0.5)
    assert first.day_5 is None and first.day_7 is None
    later = rows[D(2024, 12, 24)]
    assert (later.day_0, later.day_1, later.day_2, later.day_3) == (1.0, 0.0, 0.0, None)


def test_lifecycle_daily_counts_golden(spark, retention_events):
    got = [(r.calendar_date.day, r.active_users, r.gross_adds, r.additions, r.churns,
            r.winbacks)
           for r in R.lifecycle_daily_counts(retention_events, AS_OF).orderBy("calendar_date")
           .collect()]
    assert got == [(21, 1, 1, 1, 0, 0), (22, 2, 2, 2, 1, 0), (23, 2, 0, 1, 1, 1),
                   (24, 1, 1, 1, 2, 0), (25, 1, 0, 1, 1, 1), (26, 1, 0, 0, 0, 1)]


def test_lifecycle_daily_counts_fill_days_without_activity(spark):
    home = ("/circle", "Circle Home")
    events = visits(spark, [("a", 1, *home), ("a", 4, *home), ("a", 4, *home)])
    got = [(r.calendar_date.day, r.active_users, r.gross_adds, r.additions, r.churns,
            r.winbacks)
           for r in R.lifecycle_daily_counts(events, D(2024, 12, 6)).orderBy("calendar_date")
           .collect()]
    assert got == [(1, 1, 1, 1, 0, 0), (2, 0, 0, 0, 1, 0), (3, 0, 0, 0, 0, 0),
                   (4, 1, 0, 1, 0, 1), (5, 0, 0, 0, 1, 0), (6, 0, 0, 0, 0, 0)]


def test_user_lifecycle_summary_golden(spark, retention_events):
    rows = {r.user_id: r for r in R.user_lifecycle_summary(retention_events, AS_OF).collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4"}
    u1, u3 = rows["u1"], rows["u3"]
    assert (u1.first_visit_date.day, u1.last_active_date.day, u1.active_days,
            u1.churn_events, u1.winback_days, u1.status) == (22, 26, 4, 1, 2, "active")
    assert (u3.first_visit_date.day, u3.last_active_date.day, u3.active_days,
            u3.churn_events, u3.winback_days, u3.status) == (21, 23, 2, 2, 1, "churned")


def test_lifecycle_weekly_counts_golden(spark):
    home = ("/circle", "Circle Home")
    # 2 December 2024 is a Monday.
    events = visits(spark, [("a", 2, *home), ("a", 16, *home), ("b", 3, *home),
                            ("b", 10, *home), ("b", 11, *home), (None, 2, *home)])
    got = [(r.week_start.day, r.active_users, r.new_users, r.retained_users,
            r.resurrected_users, r.churned_users)
           for r in R.lifecycle_weekly_counts(events, D(2024, 12, 24)).orderBy("week_start")
           .collect()]
    assert got == [(2, 2, 2, 0, 0, 0), (9, 1, 0, 1, 0, 1), (16, 1, 0, 0, 1, 1),
                   (23, 0, 0, 0, 0, 1)]


def test_rise_needs_adjacent_days_and_strict_increase(spark):
    series = spark.createDataFrame(
        [(D(2024, 1, d), v) for d, v in [(1, 10), (2, 25), (3, 25), (5, 30), (6, None),
                                          (7, 40), (8, 41)]],
        "day date, value int")
    got = sorted(r.day.day for r in S.day_over_day_rises(series, [], "day", "value", "prev")
                 .collect())
    assert got == [2, 8]


def test_zero_filled_exam_counts(spark):
    students = spark.createDataFrame([("1", "Ann"), ("2", "Bo")],
                                     "student_id string, student_name string")
    subjects = spark.createDataFrame([("Art",), ("Math",)], "subject_name string")
    exams = spark.createDataFrame(
        [("1", "Math"), ("1", "Math"), ("1", "Art"), ("1", "Music"), ("9", "Math"),
         ("1", "math"), ("1", None)],
        "student_id string, subject_name string").withColumn("taken_at", F.current_timestamp())
    got = [(r.student_id, r.subject_name, r.attended_exams)
           for r in S.exam_attendance_counts(students, subjects, exams).collect()]
    assert got == [("1", "Art", 1), ("1", "Math", 2), ("2", "Art", 0), ("2", "Math", 0)]
    more = subjects.union(spark.createDataFrame([("Chess",)], "subject_name string"))
    summary = {tuple(r) for r in S.subject_attendance_summary(students, more, exams).collect()}
    assert summary == {("Art", 1, 1, 1, 0.5), ("Math", 1, 1, 2, 0.5), ("Chess", 2, 0, 0, 1.0)}
    assert S.subject_attendance_summary(students.limit(0), more, exams).collect() == []


def test_process_durations_pair_on_both_keys(spark):
    rows = [(1, 11, "start", 1.0), (1, 11, "end", 2.0), (11, 1, "start", 10.0),
            (11, 1, "end", 14.0), (2, 0, "start", 0.5), (2, 0, "end", 1.7344),
            (2, 1, "start", 3.0), (3, 0, "start", 1.0), (4, 0, "end", 5.0)]
    activity = spark.createDataFrame(rows, SCHEMAS["machine_activity"])
    means = {r.machine_id: r.processing_time for r in
             S.avg_process_duration(S.start_end_durations(activity)).collect()}
    assert means == {1: 1.0, 11: 4.0, 2: pytest.approx(1.234), 3: None}


# ----------------------------------------------------------------------------------------
# Unit economics. Six students each with one WITH_TEACHER course, one fee and one payment.

STUDENTS = {
    # student: (base amount, native amount, currency, classes, invoice id, tier)
    "s1": ("8000", "100", "USD", 8, "INV-1", "REGULAR"),
    "s2": ("3000", "3000", "INR", 6, "CLS-TRANSFER-9", "HIGH"),
    "s3": ("1000", "1000", "INR", 0, "INV-3", "REGULAR"),
    "s4": ("2000", "2000", "INR", 4, "american-4", "REGULAR"),
    "s5": ("400", "5", "USD", 4, "US_CONTRACT", "REGULAR"),
    "s6": ("900", None, None, 3, None, "REGULAR"),
}
CLASSES = [
    # class, student, payout pre-tax, no-show payout, teacher_no_show, date
    ("c1", "s1", "400", False, None, D(2024, 5, 1)),
    ("c2", "s1", "125", True, None, D(2024, 5, 1)),
    ("c3", "s1", None, None, None, D(2024, 5, 1)),
    ("c4", "s1", "400", False, False, D(2024, 5, 1)),
    ("c5", "s1", "400", False, None, D(2024, 10, 31)),
    ("c6", "s2", "600", False, None, D(2024, 5, 1)),
    ("c7", "s3", "100", False, None, D(2024, 5, 1)),
    ("c8", "s4", "100", False, None, D(2024, 5, 1)),
    ("c9", "s5", "150", False, None, D(2024, 5, 1)),
]


@pytest.fixture(scope="module")
def economics(spark):
    pay = [(f"p{s[1:]}", s, "t1", "5", D(2024, 2, 1), f"R{s}", None, Decimal(base),
            Decimal("1"), n, tier) for s, (base, _, _, n, _, tier) in STUDENTS.items()]
    links = [(f"p{s[1:]}", inv, Decimal(native), cur, None, None)
             for s, (_, native, cur, _, inv, _) in STUDENTS.items() if native is not None]
    change = [("s2", D(2024, 10, 31), "ops"), ("s2", D(2024, 10, 31), "ops")]
    sc = [(f"sc{s[1:]}", s, "k1", "WITH_TEACHER", DEC) for s in STUDENTS]
    course = [("k1", "Math", "5", "Algebra")]
    fees = []
    for s, (*_, tier) in STUDENTS.items():
        pid = f"p{s[1:]}"
        meta = (None, pid) if s == "s1" else (pid, None)
        fees.append((f"f{s[1:]}", tier, meta))
    logs, payouts = [], []
    for cid, s, amount, no_show, teacher_no_show, day in CLASSES:
        meta = {"student_course_fee_id": f"f{s[1:]}", "class_lapsed": False,
                "student_no_show": False}
        if teacher_no_show is not None:
            meta["teacher_no_show"] = teacher_no_show
        logs.append((cid, f"sc{s[1:]}", "t1", day, json.dumps(meta)))
        if amount is not None:
            pmeta = json.dumps({"no_show_payout": no_show, "region": "India"})
            payouts.append((f"o{cid}", cid, Decimal(amount), Decimal(amount), pmeta, DEC))
    t = {
        "payment": spark.createDataFrame(pay, SCHEMAS["payment"]),
        "payment_link": spark.createDataFrame(links, SCHEMAS["payment_link"]),
        "payout_change": spark.createDataFrame(change, SCHEMAS["payout_change"]),
        "student_course": spark.createDataFrame(sc, SCHEMAS["student_course"]),
        "course": spark.createDataFrame(course, SCHEMAS["course"]),
        "course_fee": spark.createDataFrame(fees, SCHEMAS["course_fee"]),
        "class_log": spark.createDataFrame(logs, SCHEMAS["class_log"]),
        "class_payout": spark.createDataFrame(payouts, SCHEMAS["class_payout"]),
    }
    return t


def _ledger(t, members):
    cutoff = P.COHORT_CUTOFF if members else None
    cohort = P.transfer_cohort(P.transfer_payments(t["payment"], t["payment_link"]),
                               t["payout_change"], cutoff)
    enriched = P.enriched_payments(t["payment"], t["payment_link"], cohort, members)
    return L.class_ledger(t["student_course"], t["course"], L.parse_class_log(t["class_log"]),
                          t["course_fee"], enriched, PO.parse_payouts(t["class_payout"]),
                          cohort, members)


def test_unit_rates_and_tags(spark, economics):
    t = economics
    rates = {r.payment_id: (float(r.inr_rpc_rounded), float(r.currency_rpc_rounded))
             for r in P.payment_unit_rate_rounded(t["payment"], t["payment_link"]).collect()}
    assert rates == {"p1": (1000.0, 12.5), "p2": (500.0, 500.0), "p3": (0.0, 0.0),
                     "p4": (500.0, 500.0), "p5": (100.0, 1.3), "p6": (300.0, 0.0)}
    tags = {r.payment_id: r.payment_tags
            for r in P.payment_tagging(t["payment"], t["payment_link"]).collect()}
    assert tags == {"p1": "Paid_classes", "p2": "Paid_classes", "p3": "Paid_classes",
                    "p4": "Free_classes", "p5": "Paid_classes", "p6": "Free_classes"}


def test_transfer_cohort_is_distinct(spark, economics):
    t = economics
    cohort = P.transfer_cohort(P.transfer_payments(t["payment"], t["payment_link"]),
                               t["payout_change"], P.COHORT_CUTOFF)
    assert [r.student_id for r in cohort.collect()] == ["s2"]


def test_class_margins(spark, economics):
    margins = {r.class_log_id: r.gm_pct for r in
               M.class_gross_margin(_ledger(economics, False)).collect()}
    assert margins == {"c1": Decimal("60.00"), "c2": Decimal("50.00"), "c3": None,
                       "c7": None, "c9": Decimal("-50.00")}


def test_cohort_summary(spark, economics):
    rows = [tuple(r) for r in M.cohort_margin_summary(_ledger(economics, True)).collect()]
    assert rows == [("s2", "HIGH", 500.0, "INR", 1, -20.0)]


def test_baseline_summary_hides_losses(spark, economics):
    rows = M.baseline_margin_summary(M.class_gross_margin(_ledger(economics, False))).collect()
    assert [(r.student_id, r.scf_enrollment_type, float(r.currency_rpc_rounded), r.cpc,
             r.native_currency_max, r.nr_of_classes, r.avg_gross_margins) for r in rows] == \
        [("s1", "REGULAR", 12.5, 12.5, "USD", 3, 55.0)]


def test_threshold_share_and_loss(spark, economics):
    margins = M.class_gross_margin(_ledger(economics, False))
    flagged = {r.class_log_id for r in M.margin_delta_flag(margins).collect()
               if r.is_margin_delta}
    assert flagged == {"c9"}
    share = M.margin_delta_share(M.margin_delta_flag(margins)).collect()
    assert [(r.scf_enrollment_type, r.delta_classes, r.total_classes, r.delta_share)
            for r in share] == [("REGULAR", 1, 5, 0.2)]
    loss = {r.class_log_id: r.margin_loss for r in M.margin_loss(margins).collect()}
    assert loss["c9"] == 75.0 and loss["c3"] is None


def test_transfer_cohort_margin_delta_golden(spark):
    ledger = spark.createDataFrame(
        [("s1", D(2024, 4, 1), Decimal("1000.0"), Decimal("400.00")),
         ("s1", D(2024, 5, 1), Decimal("100.0"), Decimal("150.00")),
         ("s1", D(2024, 6, 1), Decimal("1000.0"), None),
         ("s2", D(2024, 7, 1), Decimal("500.0"), Decimal("100.00"))],
        "student_id string, class_taken_on date, inr_rpc_rounded decimal(18,1), "
        "class_payout_og decimal(18,2)")
    changes = spark.createDataFrame(
        [("s1", D(2024, 6, 1), "x"), ("s1", D(2024, 5, 1), "x"), ("s1", D(2024, 5, 1), "x"),
         ("s2", D(2024, 3, 1), "x"), ("s3", D(2024, 12, 1), "x"), (None, D(2024, 1, 1), "x")],
        "student_id string, change_date date, source string")
    rows = {r.student_id: r for r in
            M.transfer_cohort_margin_delta(ledger, changes, D(2024, 10, 31)).collect()}
    assert set(rows) == {"s1", "s2"}
    s1, s2 = rows["s1"], rows["s2"]
    assert (s1.change_date, s1.classes_before, s1.avg_gm_before, s1.classes_after,
            s1.avg_gm_after, s1.gm_delta) == (D(2024, 5, 1), 1, 60.0, 2, -50.0, -110.0)
    assert (s2.classes_before, s2.avg_gm_before, s2.classes_after, s2.avg_gm_after,
            s2.gm_delta) == (0, None, 1, 80.0, None)


def test_payout_by_region_month_golden(spark):
    def meta(region, no_show=False):
        return json.dumps({"region": region, "no_show_payout": no_show})
    payouts = spark.createDataFrame(
        [("p1", "c1", Decimal("110.00"), Decimal("100.00"), meta("ROW 1"), DEC),
         ("p1", "c1", Decimal("110.00"), Decimal("100.00"), meta("ROW 1"), DEC),
         ("p2", "c2", Decimal("55.00"), Decimal("50.00"), meta("ROW 2", True), DEC),
         ("p3", "c2", Decimal("11.00"), Decimal("10.00"), meta("ROW 2"), DEC),
         ("p4", "c9", Decimal("11.00"), Decimal("10.00"), meta("India"), DEC),
         ("p5", None, Decimal("11.00"), Decimal("10.00"), meta("India"), DEC)],
        SCHEMAS["class_payout"])
    classes = spark.createDataFrame(
        [("c1", "sc", "t", D(2024, 5, 3), None), ("c2", "sc", "t", D(2024, 5, 30), None)],
        SCHEMAS["class_log"])
    rows = {(r.derived_region_payout, r.month): r
            for r in PO.payout_by_region_month(payouts, classes).collect()}
    row = rows[("ROW", D(2024, 5, 1))]
    assert (row.classes, row.payouts, row.no_show_payouts, row.payout_inr,
            row.payout_per_class) == (2, 3, 1, Decimal("310.00"), 155.0)
    india = rows[("India", None)]
    assert (india.classes, india.payouts, india.payout_inr, india.payout_per_class) == \
        (1, 2, Decimal("20.00"), 20.0)


def test_payment_cohort_revenue_golden(spark):
    payments = spark.createDataFrame(
        [("a1", "s1", "t", "5", D(2024, 1, 5), "i", None, Decimal("1000.00"), None, 10, "HIGH"),
         ("a2", "s1", "t", "5", D(2024, 1, 20), "i", None, Decimal("500.00"), None, 0, "HIGH"),
         ("a3", "s1", "t", "5", D(2024, 3, 2), "i", None, Decimal("800.00"), None, 4, "HIGH"),
         ("a4", "s2", "t", "5", D(2024, 3, 9), "i", None, Decimal("300.00"), None, 3, "HIGH"),
         ("a5", "s3", "t", "5", D(2024, 1, 9), "i", None, Decimal("900.00"), None, 9, "HIGH"),
         ("a6", "s4", "t", "5", D(2024, 1, 9), "i", None, Decimal("900.00"), None, 9, "HIGH")],
        SCHEMAS["payment"])
    links = spark.createDataFrame(
        [(pid, inv, None, "INR", None, None) for pid, inv in
         [("a1", "INV-1"), ("a2", "INV-2"), ("a3", "INV-3"), ("a4", "INV-4"),
          ("a5", "test-5")]],
        SCHEMAS["payment_link"])
    rows = {(r.cohort_month, r.months_since): r
            for r in P.payment_cohort_revenue(payments, links).collect()}
    assert set(rows) == {(D(2024, 1, 1), 0), (D(2024, 1, 1), 2), (D(2024, 3, 1), 0)}
    jan0, jan2, mar0 = rows[(D(2024, 1, 1), 0)], rows[(D(2024, 1, 1), 2)], \
        rows[(D(2024, 3, 1), 0)]
    assert (jan0.cohort_students, jan0.paying_students, jan0.payments, jan0.classes,
            jan0.revenue_inr, jan0.revenue_per_class) == \
        (1, 1, 2, 10, Decimal("1500.00"), 100.0)
    assert (jan2.cohort_students, jan2.paying_students, jan2.revenue_per_class) == \
        (1, 1, 200.0)
    assert (mar0.cohort_students, mar0.classes, mar0.revenue_per_class) == (1, 3, 100.0)


def test_free_classes_stay_in_the_cohort_summary_but_not_the_paid_margins(spark, economics):
    baseline = _ledger(economics, False)
    assert {r.class_log_id for r in baseline.filter(F.col("payment_tags") == "Free_classes")
            .collect()} == {"c8"}


def test_clean_payouts_keep_payouts_without_a_class(spark):
    meta = json.dumps({"region": "US"})
    payouts = spark.createDataFrame(
        [("p1", "c1", Decimal("11.00"), Decimal("10.00"), meta, DEC),
         ("p1", "c1", Decimal("11.00"), Decimal("10.00"), meta, DEC),
         ("p2", "c1", Decimal("11.00"), Decimal("10.00"), meta, DEC),
         ("p3", None, Decimal("11.00"), Decimal("10.00"), meta, DEC),
         ("p4", None, Decimal("11.00"), Decimal("10.00"), meta, DEC),
         ("p5", "c2", Decimal("11.00"), Decimal("10.00"), meta, DEC)],
        SCHEMAS["class_payout"])
    got = sorted((r.id, r.payouts_for_class) for r in PO.clean_payouts(payouts).collect())
    assert got == [("p1", 2), ("p2", 2), ("p3", 2), ("p4", 2), ("p5", 1)]
