"""Sessions, funnels and return-visit scores against plain Python versions, on made-up visits."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tutorpulse.operators import journeys as J
from tutorpulse.operators.return_visits import return_visit_scores
from tutorpulse.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 12, 10, 12)
MINUTE = dt.timedelta(minutes=1)


def visits(spark, rows):
    """rows: (event_id, user_id, time, page_url, page_name)."""
    return spark.createDataFrame([(e, at, user, url, name, None, at) for e, user, at, url, name in rows],
                                 SCHEMAS["page_events"])


def test_a_session_ends_after_more_than_the_gap(spark):
    rows = [("e1", "u", NOON, "/b", None), ("e2", "u", NOON, "/a", None),
            ("e3", "u", NOON + 30 * MINUTE, "/a?x=1", None),                    # exactly the gap
            ("e4", "u", NOON + 60 * MINUTE + dt.timedelta(microseconds=1), "/c", None),
            ("e5", None, NOON, "/a", None), ("e1", "u", NOON, "/b", None)]      # no user; a copy
    got = sorted(tuple(r) for r in J.visit_sessions(visits(spark, rows)).collect())
    late = rows[3][2]
    assert got == [("u", NOON, NOON + 30 * MINUTE, 3, 3, "/a", "/a?x=1"), ("u", late, late, 1, 1, "/c", "/c")]


def test_sessions_equal_a_walk_through_each_users_visits(spark):
    rng = random.Random(2)
    rows, at = [], dt.datetime(2024, 12, 31, 20)
    for i in range(1500):  # one account without a long pause for days, and some others
        at += rng.choice([0, 1, 9, 29, 30]) * MINUTE
        rows.append((f"a{i}", "demo", at, f"/{rng.randrange(5)}", "Home"))
    rows += [(f"b{i}", f"u{i % 7}", NOON + rng.randrange(4000) * MINUTE, f"/{i % 3}", "Home") for i in range(300)]
    want, by_user = set(), defaultdict(set)
    for event, user, at, url, _ in rows:
        by_user[user].add((at, url, event))
    for user, own in by_user.items():
        runs = []
        for visit in sorted(own):
            if not runs or visit[0] - runs[-1][-1][0] > J.SESSION_GAP:
                runs.append([])
            runs[-1].append(visit)
        for run in runs:
            end = run[-1][0]
            want.add((user, run[0][0], end, len(run), len({v[1] for v in run}), run[0][1],
                      min(v[1] for v in run if v[0] == end)))
    events = visits(spark, rows + rows[::3]).repartition(5)
    assert {tuple(r) for r in J.visit_sessions(events).collect()} == want


def furthest_step(own, pages, window):
    """How many of the pages one user reaches in order, tried from every first visit."""
    best = 0
    for start in [at for at, name in own if name == pages[0]]:
        reached, at = 1, start
        for page in pages[1:]:
            later = [t for t, name in own if name == page and t > at and t - start <= window]
            if not later:
                break
            reached, at = reached + 1, min(later)
        best = max(best, reached)
    return best


@pytest.mark.parametrize("pages,window", [
    (J.FUNNEL_PAGES, J.FUNNEL_WINDOW), (("Home", "Circle Home", "Home", "x"), dt.timedelta(hours=5)),
    (("Home", "Home"), 20 * MINUTE), (("x",), MINUTE)])
def test_funnel_equals_trying_every_start(spark, pages, window):
    rng = random.Random(3)
    names = ["Home", "Circle Home", "Circle Post", "home", "x", None]
    rows = [(f"e{i}", f"u{rng.randrange(90)}", NOON + rng.randrange(2000) * 9 * MINUTE, "/", rng.choice(names))
            for i in range(500)]
    rows += [("n", None, NOON, "/", "Home")]
    by_user = defaultdict(list)
    for _, user, at, _, name in rows[:-1]:
        by_user[user].append((at, name))
    steps = [furthest_step(own, pages, window) for own in by_user.values()]
    reached = [sum(s >= k for s in steps) for k in range(1, len(pages) + 1)]
    got = J.page_conversion_funnel(visits(spark, rows + rows[::2]), pages, window).collect()
    assert sorted(map(tuple, got)) == [(k + 1, pages[k], n, n / reached[0]) for k, n in enumerate(reached)]


def test_funnel_bounds_and_empty_log(spark):
    week = J.FUNNEL_WINDOW
    rows = [("e1", "a", NOON, "/", "Home"), ("e2", "a", NOON, "/", "Circle Home"),       # same instant
            ("e3", "b", NOON, "/", "Home"), ("e4", "b", NOON + week, "/", "Circle Home"),  # just in time
            ("e5", "c", NOON, "/", "Home"),
            ("e6", "c", NOON + week + dt.timedelta(microseconds=1), "/", "Circle Home")]
    got = sorted(tuple(r)[2:] for r in J.page_conversion_funnel(visits(spark, rows)).collect())
    assert got == [(0, 0.0), (1, 1 / 3), (3, 1.0)]
    empty = J.page_conversion_funnel(visits(spark, [])).collect()
    assert sorted(tuple(r)[2:] for r in empty) == [(0, None)] * 3
    assert J.visit_sessions(visits(spark, [])).count() == 0


AS_OF = dt.date(2024, 12, 31)


def daily(user, days_before):
    at = dt.datetime(2024, 12, 31, 9)
    return [(f"{user}{d}", user, at - dt.timedelta(days=d), "/circle", "Circle Home") for d in days_before]


def test_return_scores_learn_from_earlier_weeks_only(spark):
    rows = []
    for i in range(20):
        rows += daily(f"daily{i}", range(0, 60))                 # comes every day
        rows += daily(f"once{i}", [1 + i % 3, 80 + i])           # comes once in a while
    rows += daily("late", [-3]) + daily("old", [28]) + daily("edge", [27]) + [("n", None, NOON, "/circle", "Circle Home")]
    after = daily("once0", [-1]) + daily("daily0", [-7]) + daily("daily1", [-8])
    before = {r.user_id: r for r in return_visit_scores(visits(spark, rows), AS_OF).collect()}
    got = {r.user_id: r for r in return_visit_scores(visits(spark, rows + after + rows[::2]), AS_OF).collect()}
    assert set(got) == {f"{k}{i}" for k in ("daily", "once") for i in range(20)} | {"edge"}
    assert {u for u, r in got.items() if r.returned} == {"once0", "daily0"}
    assert {u: r.score for u, r in got.items()} == {u: r.score for u, r in before.items()}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got["daily5"].score > 0.8 > 0.5 > got["once5"].score


def test_return_scores_with_nothing_to_learn_from(spark):
    got = return_visit_scores(visits(spark, daily("u", [0]) + daily("v", [5, -2])), AS_OF).collect()
    assert sorted(map(tuple, got)) == [("u", False, 0.5), ("v", True, 0.5)]
