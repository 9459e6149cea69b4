"""Link history, restated months, margin bridge, free starts, survival and forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.test_prepaid import held, link, pay, payout, table
from tutorpulse.operators import learning as LN
from tutorpulse.operators import margins as M
from tutorpulse.operators import payouts as PO
from tutorpulse.operators import prepaid as PP
from tutorpulse.operators.link_history import link_periods, revenue_restatements
from tutorpulse.plans import link_history as LH

D = dt.date
AS_OF = D(2024, 12, 31)


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def change(change_id, of, op, changed, received=None, invoice="INV", amount="1"):
    gone = op == "delete"
    return (change_id, of, op, changed, received or changed, None if gone else invoice,
            None if gone else Decimal(amount), "INR", None, None if gone else ((Decimal("2"),),))


CHANGES = [
    change("a", "l1", "insert", at(1, 5)), change("b", "l1", "update", at(2, 5), amount="3"),
    change("d", "l1", "delete", at(3, 5)), change("e", "l1", "insert", at(4, 5), at(4, 9), amount="4"),
    change("c", "l1", "update", at(1, 20), at(5, 1), amount="2"),                    # arrives months late
    change("g", "l2", "update", at(2, 1, 8), amount="6"), change("f", "l2", "insert", at(2, 1, 8)),  # same instant
]
PERIODS = {("l1", at(1, 5), at(1, 20), 1), ("l1", at(1, 20), at(2, 5), 2), ("l1", at(2, 5), at(3, 5), 3),
           ("l1", at(4, 5), None, 4), ("l2", at(2, 1, 8), None, 6)}


def periods(history):
    rows = history.collect()
    assert {(r.invoice_id, r.currency, r.applied_credits) for r in rows} <= {("INV", "INR", Decimal("2.00"))}
    return {(r.link_id, r.valid_from, r.valid_to, int(r.amount)) for r in rows}


def test_link_periods(spark):
    assert periods(link_periods(table(spark, "payment_link_changes", CHANGES))) == PERIODS


def test_history_does_not_depend_on_batches_and_reruns(spark, tmp_path):
    stored, history = str(tmp_path / "changes"), str(tmp_path / "history")
    arriving = sorted(CHANGES, key=lambda c: c[4])
    for batch in (arriving[:3], arriving[2:5], arriving[5:], arriving[5:], arriving[:1] * 2):
        LH.merge_link_changes(table(spark, "payment_link_changes", batch), stored)
    assert periods(LH.write_link_history(spark, stored, history)) == PERIODS


def test_a_batch_leaves_other_months_untouched(spark, tmp_path):
    stored = tmp_path / "changes"
    LH.merge_link_changes(table(spark, "payment_link_changes", CHANGES), str(stored))
    before = {f: f.stat().st_mtime_ns for f in stored.rglob("*.parquet")}
    LH.merge_link_changes(table(spark, "payment_link_changes", [change("z", "l9", "insert", at(4, 30))]), str(stored))
    kept = {f for f in before if f.exists() and f.stat().st_mtime_ns == before[f]}
    assert {f.parent.name for f in before} - {f.parent.name for f in kept} == {"month=2024-04-01"}


def test_revenue_restatements(spark):
    payments = [pay("p1", "s", D(2024, 1, 31), "10", 1), pay("p2", "s", D(2024, 1, 1), "20", 1),
                pay("p3", "s", D(2024, 1, 1), None, 1), pay("p4", "s", D(2024, 1, 2), "40", 1),
                pay("p5", "s", D(2024, 3, 1), "5", 1)]
    changes = [
        change("a", "p1", "insert", at(1, 31), dt.datetime(2024, 1, 31, 23, 59)),     # known just before the close
        change("b", "p2", "insert", at(1, 1), at(2, 1)),                              # known as the month closes
        change("c", "p3", "insert", at(1, 1)), change("d", "p3", "delete", at(2, 9)),
        change("e", "p4", "insert", at(1, 2)), change("f", "p4", "update", at(1, 2), at(6, 1), invoice="test")]
    got = revenue_restatements(table(spark, "payment", payments), table(spark, "payment_link_changes", changes * 2))
    assert {tuple(r) for r in got.collect()} == {
        (D(2024, 1, 1), Decimal("50.00"), Decimal("30.00"), Decimal("-20.00"), 1, 2),
        (D(2024, 3, 1), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), 0, 0)}


def test_margin_effects_add_up(spark):
    rows = [(D(2024, m, 3), tier, region, Decimal(rate), Decimal(cost), Decimal(1) if known else None)
            for m, tier, region, rate, cost, known in [
                (1, "HIGH", "US", 100, 40, 1), (1, "HIGH", None, 200, 50, 1), (1, "PLUS", "US", 80, 60, 1),
                (2, "HIGH", "US", 120, 45, 1), (2, "HIGH", "US", 90, 10, 1), (2, None, None, 70, 90, 1),
                (2, "HIGH", None, 210, 50, 1), (2, "PLUS", "US", 50, 5, 0), (4, "HIGH", "US", 100, 40, 1)]]
    margins = spark.createDataFrame(rows, "class_taken_on date, scf_enrollment_type string, derived_region_payout "
                                          "string, inr_rpc_rounded decimal(18,1), class_payout_og decimal(18,2), gm_pct decimal(18,2)")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in M.margin_change_bridge(margins).collect()}
    february = D(2024, 2, 1)
    assert set(got) == {(february, "HIGH", "US"), (february, "HIGH", None), (february, "PLUS", "US"), (february, None, None)}
    before, now = 1 - 150 / 380, 1 - 195 / 490
    assert sum(map(sum, got.values())) == pytest.approx(100 * (now - before))
    share, price, cost = 210 / 490, 105, 27.5
    assert got[february, "HIGH", "US"] == pytest.approx((
        100 * (share - 100 / 380) * (0.6 - before), 100 * share * (0.4 - 40 / price), 100 * share * (40 - cost) / price))
    assert got[february, "PLUS", "US"] == pytest.approx((-100 * 80 / 380 * (0.25 - before), 0, 0))
    assert got[february, None, None] == pytest.approx((100 * 70 / 490 * (1 - 90 / 70 - before), 0, 0))


def test_free_class_conversion(spark):
    start = D(2024, 3, 5)
    packs = [pay("f1", "a", start, "0", 1), pay("p1", "a", start + dt.timedelta(days=90), "9", 1),   # just in time
             pay("f2", "b", start, "0", 1), pay("f2b", "b", start + dt.timedelta(days=1), "0", 1),
             pay("p2", "b", start + dt.timedelta(days=91), "9", 1),
             pay("f3", "c", start, "0", 1), pay("p3", "c", start, "9", 1),                            # paid at once
             pay("f4", "d", D(2024, 10, 3), "0", 1), pay("f5", "e", D(2024, 10, 2), "0", 1)]
    links = [link(p[0], "free" if p[0][0] == "f" else "INV") for p in packs]
    fees = [(f"fee{p[0]}", None, (p[0], None)) for p in packs]
    classes = [held(1, "feef1", start), held(2, "feef1", None, "true"), held(3, "feef2b", start), held(4, "feef3", start)]
    no_show = ("o3", "c2", Decimal(5), Decimal("5"), '{"no_show_payout": true}', at(1, 1))
    payouts = [("o1", "c1", Decimal(5), Decimal("10"), None, at(1, 1))] * 2 + [no_show, payout("o4", "c3", "7")]
    got = PP.free_class_conversion(*[table(spark, n, rows) for n, rows in (
        ("payment", packs), ("payment_link", links), ("class_log", classes), ("course_fee", fees))],
        PO.parse_payouts(table(spark, "class_payout", payouts).dropDuplicates(["id"])), AS_OF)
    assert {tuple(r) for r in got.collect()} == {
        (D(2024, 3, 1), 2, 1, 0.5, Decimal("30.00"), 30.0), (D(2024, 10, 1), 1, 0, 0.0, Decimal("0.00"), None)}


def learning_tables(spark, classes):
    """classes: (enrolment, day, tutor's mark)."""
    courses = [("k1", "Math", "5", "A"), ("k2", "Math", "6", "B"), ("k3", None, "6", "C")]
    enrolments = [("e1", "s1", "k1"), ("e1b", "s1", "k2"), ("e2", "s2", "k1"), ("e3", "s3", "k2"), ("e4", "s4", "k3"),
                  ("e5", "s5", "gone"), ("e6", "s6", "k1")]
    log = [(f"c{i}", e, "t", day, f'{{"teacher_no_show": {mark}}}' if mark else None) for i, (e, day, mark) in enumerate(classes)]
    return (table(spark, "class_log", log), table(spark, "student_course", [(*e, None, at(1, 1)) for e in enrolments]),
            table(spark, "course", courses))


def test_learning_survival_curve(spark):
    day = D(2024, 6, 1)

    def later(days):
        return day + dt.timedelta(days=days)

    classes = [("e1", day, None), ("e1b", later(10), None), ("e1", later(50), "true"),    # ten days over two courses
               ("e2", day, None), ("e2", later(30), None), ("e3", later(5), None),
               ("e6", AS_OF - dt.timedelta(days=80), None), ("e6", AS_OF - dt.timedelta(days=60), None),  # still learning
               ("e4", day, None), ("e5", day, None), ("e5", None, None), ("nowhere", day, None), ("e2", D(2025, 1, 1), None)]
    got = {tuple(r)[:4]: r.survival for r in LN.learning_survival_curve(*learning_tables(spark, classes), AS_OF).collect()}
    assert got == pytest.approx({("Math", 0, 4, 1): 3 / 4, ("Math", 10, 3, 1): 3 / 4 * 2 / 3,
                                 ("Math", 30, 1, 1): 0.0, (None, 0, 2, 2): 0.0})


def test_forecast_chooses_its_span_on_weeks_it_has_not_seen(spark):
    sunday = D(2024, 9, 29)
    weeks = range(-4, 40)
    steps = [("e1", sunday - dt.timedelta(days=7 * w + 3), None) for w in weeks for _ in range(2 + (w // 6) % 2 * 8)]
    tables = learning_tables(spark, steps + [("e4", sunday - dt.timedelta(days=28), None), ("e9", sunday, None)])
    weekly = LN.weekly_classes(*tables, sunday)
    spans = {n: LN.best_span(weekly, (n,)) for n in (2, 12)}
    assert spans == {2: 2, 12: 12} and LN.best_span(weekly.filter("weeks_back < 10")) == LN.WEEKS_AHEAD
    rows = LN.class_demand_forecast(*tables, sunday).collect()
    assert {(r.stream, r.week) for r in rows} == {(s, D(2024, 9, 30) + dt.timedelta(days=7 * i)) for s in ("Math", None) for i in range(4)}
    assert {r.actual for r in rows if r.stream == "Math"} == {10} and {r.actual for r in rows if r.stream is None} == {0}
    past_only = tables[0].filter(f"class_taken_on <= '{sunday}'")
    again = LN.class_demand_forecast(past_only, *tables[1:], sunday).collect()
    assert {(r.stream, r.week, r.forecast) for r in again} == {(r.stream, r.week, r.forecast) for r in rows}
    assert all(r.forecast >= 0 and r.actual == 0 for r in again)
