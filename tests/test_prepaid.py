"""Prepaid packs, payout exceptions and student profiles on made-up rows with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tutorpulse.operators import payouts as PO
from tutorpulse.operators import prepaid as PP
from tutorpulse.operators.profiles import student_profiles
from tutorpulse.sources.tables import SCHEMAS

D = dt.date
M = Decimal
AS_OF = D(2024, 12, 31)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def pay(pid, student, paid_on, amount, classes, tier="HIGH"):
    return (pid, student, "t", "5", paid_on, "n", None, None if amount is None else M(amount), None, classes, tier)


def link(pid, invoice="INV-1"):
    return (pid, invoice, None, None, None, None)


def held(i, fee, day, mark=None):
    meta = f'{{"student_course_fee_id": "{fee}"' + (f', "teacher_no_show": {mark}' if mark else "") + "}"
    return (f"c{i}", "sc", "t", day, meta)


def prepaid_tables(spark):
    payments = [
        pay("p1", "s1", D(2024, 9, 30), "100.00", 3),
        pay("p2", "s1", D(2024, 11, 5), "10.05", 2),
        pay("refund", "s2", D(2024, 11, 6), "-10.05", 2),
        pay("free", "s2", D(2024, 10, 1), "50.00", 5),
        pay("unlinked", "s2", D(2024, 10, 1), "50.00", 5),
        pay("unpriced", "s3", D(2024, 10, 1), None, 5),
        pay("empty", "s3", D(2024, 10, 1), "9.00", 0),
        pay("next_year", "s3", D(2025, 1, 1), "9.00", 1)]
    links = [link(p[0], "free-1" if p[0] == "free" else "INV-1") for p in payments if p[0] != "unlinked"]
    fees = [("f1", None, ("p1", "p2")), ("f1b", None, (None, "p1")), ("f2", None, ("p2", None)),
            ("f3", None, ("refund", None)), ("f4", None, ("free", None)), ("f0", None, None)]
    classes = [
        held(1, "f1", D(2024, 8, 15)),                     # before the pack was paid
        held(2, "f1b", D(2024, 10, 2), "false"), held(3, "f1", D(2024, 10, 31), '"yes"'),
        held(4, "f1", D(2024, 12, 1)),                     # beyond the pack
        held(5, "f1", D(2024, 10, 3), "true"), held(6, "f1", D(2024, 10, 4), '"TRUE"'),
        held(7, "f2", D(2024, 11, 30)), held(8, "f3", D(2024, 11, 30)), held(9, "f4", D(2024, 10, 9)),
        held(10, "f2", D(2025, 1, 1)), held(11, "f2", None), held(12, "f0", D(2024, 10, 9)),
        held(13, "nowhere", D(2024, 10, 9)),
        ("c14", "sc", "t", D(2024, 10, 9), None), ("c15", "sc", "t", D(2024, 10, 9), '{"student_course_fee_id": "f1"')]
    return [table(spark, name, rows) for name, rows in (
        ("payment", payments), ("payment_link", links), ("class_log", classes), ("course_fee", fees))]


def test_earned_amount_rounds_like_exact_fractions(spark):
    cases = [(a, h, n) for a in ("0.05", "10.05", "-10.05", "99.99", "1234567890123456.78")
             for h in (0, 1, 2, 7) for n in (1, 2, 3, 8, 2000000000)]
    frame = spark.createDataFrame([(M(a), h, n) for a, h, n in cases], "a decimal(18,2), h bigint, n int")
    got = [r[0] for r in frame.select(PP.earned_amount(F.col("a"), F.col("h"), F.col("n"))).collect()]
    for (a, h, n), value in zip(cases, got):
        cents = abs(Fraction(a)) * 100 * min(h, n) / n
        want = int(cents + Fraction(1, 2))
        assert value == M(want if Fraction(a) > 0 else -want) / 100, (a, h, n)


def test_deferred_revenue_rollforward(spark):
    got = [tuple(r) for r in PP.deferred_revenue_rollforward(*prepaid_tables(spark), AS_OF)
           .orderBy("month").collect()]
    assert got == [
        (D(2024, 8, 1), M("0.00"), M("0.00"), M("33.33"), M("-33.33")),
        (D(2024, 9, 1), M("-33.33"), M("100.00"), M("0.00"), M("66.67")),
        (D(2024, 10, 1), M("66.67"), M("0.00"), M("66.67"), M("0.00")),
        # Half of 10.05 is 5.025, earned on the pack and taken back on the refund.
        (D(2024, 11, 1), M("0.00"), M("0.00"), M("0.00"), M("0.00")),
        (D(2024, 12, 1), M("0.00"), M("0.00"), M("0.00"), M("0.00"))]


def test_prepaid_class_balance_agrees_with_the_rollforward(spark):
    tables = prepaid_tables(spark)
    rows = {r.payment_id: tuple(r)[1:] for r in PP.prepaid_class_balance(*tables, AS_OF).collect()}
    assert rows == {
        "p1": ("s1", "Paid_classes", 3, 4, 0, D(2024, 12, 1), M("0.00")),
        "p2": ("s1", "Paid_classes", 2, 1, 1, D(2024, 11, 30), M("5.02")),
        "refund": ("s2", "Paid_classes", 2, 1, 1, D(2024, 11, 30), M("-5.02")),
        "free": ("s2", "Free_classes", 5, 1, 4, D(2024, 10, 9), M("40.00")),
        "unlinked": ("s2", "Free_classes", 5, 0, 5, None, M("50.00")),
        "unpriced": ("s3", "Paid_classes", 5, 0, 5, None, None)}
    for day in (D(2024, 9, 30), D(2024, 10, 15), AS_OF):
        owed = sum(r.unearned_inr or 0 for r in PP.prepaid_class_balance(*tables, day).collect()
                   if r.payment_tags == "Paid_classes")
        months = PP.deferred_revenue_rollforward(*tables, day).orderBy("month").collect()
        assert months[-1].closing_inr == owed and months[-1].month == day.replace(day=1)


def test_no_packs_give_no_months(spark):
    payment, *rest = prepaid_tables(spark)
    assert PP.deferred_revenue_rollforward(payment.limit(0), *rest, AS_OF).count() == 0


def test_pack_renewal_rates(spark):
    first = D(2024, 1, 10)
    later = first + dt.timedelta(days=180)
    packs = [pay("a1", "a", first, "1", 1, "high"), pay("a2", "a", later, None, 0, "PLUS"),  # just in time
             pay("b1", "b", first, "1", 1), pay("b2", "b", first, "1", 1, None),             # same day only
             pay("c1", "c", first, "1", 1), pay("c2", "c", later + dt.timedelta(days=1), "1", 1),
             pay("d1", "d", first, "1", 1), pay("d2", "d", D(2024, 2, 1), "1", 1),           # d2 is free
             pay("e1", "e", D(2024, 7, 4), "1", 1), pay("f1", "f", D(2024, 7, 5), "1", 1)]
    links = [link(p[0], "test" if p[0] == "d2" else "INV") for p in packs]
    got = PP.pack_renewal_rates(table(spark, "payment", packs), table(spark, "payment_link", links), AS_OF)
    assert {tuple(r) for r in got.collect()} == {
        (D(2024, 1, 1), "HIGH", 4, 1, 0.25), (D(2024, 1, 1), None, 1, 0, 0.0), (D(2024, 7, 1), "HIGH", 1, 0, 0.0)}


def payout(i, of_class, amount):
    return (i, of_class, M(amount), None, None, dt.datetime(2024, 1, 1))


def test_payout_exceptions(spark):
    day = D(2024, 5, 1)
    classes = [held(1, "f", day), held(2, "f", None), held(3, "f", day, "true"), held(4, "f", None, '"True"'),
               held(5, "f", day, "true"), held(6, "f", day, "1"), ("c7", "sc", "t", day, "{broken"),
               held(8, "f", day)]
    payouts = [payout("a", "c3", "5"), payout("a", "c3", "5"), payout("b", "c3", "7"), payout("c", "c4", "1"),
               payout("d", "c6", "1"), payout("e", "gone", "2"), payout("f", "gone", "2"), payout("g", "c8", "3")]
    got = PO.payout_exceptions(table(spark, "class_log", classes), table(spark, "class_payout", payouts))
    assert {tuple(r) for r in got.collect()} == {
        ("c1", "unpaid_class", "t", day, 0, M("0.00")), ("c7", "unpaid_class", "t", day, 0, M("0.00")),
        ("c3", "paid_no_show", "t", day, 2, M("12.00")), ("c4", "paid_no_show", "t", None, 1, M("1.00")),
        ("gone", "unknown_class", None, None, 2, M("4.00"))}


def test_student_profiles_count_each_fact_once(spark):
    at = dt.datetime(2024, 3, 1, 23, 59)
    students = [("s1", "A", "5", "IN", at), ("s2", None, "5", None, at)]
    packs = [pay("p1", "s1", D(2024, 1, 1), "5", 1), pay("p2", "s1", D(2024, 2, 1), None, 1),
             pay("p3", "s1", D(2024, 3, 1), "5", 1), pay("p4", "gone", D(2024, 3, 1), "5", 1)]
    links = [link("p1"), link("p2"), link("p3", "dummy"), link("p4")]
    courses = [("sc", "s1", "c", None, at), ("sc2", "s1", "c", None, at), ("sc3", "gone", "c", None, at)]
    classes = [held(1, "f", D(2024, 4, 1)), held(2, "f", D(2024, 4, 2), "true"), held(3, "f", None),
               ("c4", "sc2", "t", D(2024, 4, 3), "{broken"), ("c5", "sc9", "t", D(2024, 4, 4), None)]
    exams = [("s1", None, at)] * 2 + [("s1", "Math", at)]
    events = [("e1", at, "s1", "/", None, None, at), ("e1", at, "s1", "/", None, None, at),
              ("e2", at - dt.timedelta(days=3), "s1", "/x", None, None, at), ("e3", at, None, "/", None, None, at)]
    got = student_profiles(*[table(spark, name, rows) for name, rows in (
        ("students", students), ("payment", packs), ("payment_link", links), ("student_course", courses),
        ("class_log", classes), ("examinations", exams), ("page_events", events))]).collect()
    assert {tuple(r) for r in got} == {
        ("s1", "IN", 2, M("5.00"), D(2024, 2, 1), 2, D(2024, 4, 3), 3, 2, D(2024, 3, 1)),
        ("s2", None, 0, M("0.00"), None, 0, None, 0, 0, None)}
