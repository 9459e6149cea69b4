"""Chance that a recent visitor of a page comes back soon, learned from earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.operators.retention import DEFAULT_PAGE_NAME, DEFAULT_PAGE_URL, daily_activity

RECENT_DAYS = 28
HORIZON_DAYS = 7
#: How many observations the rate of the wider group counts for in a narrower one.
PRIOR_WEIGHT = 20


def _doubling(n: Column) -> Column:
    """Groups of doubling width: 1, 2-3, 4-7, 8-15, ... (the number of binary digits)."""
    return F.length(F.bin(n))


def visitor_weeks(events: DataFrame, as_of: dt.date, recent_days: int = RECENT_DAYS,
                  horizon_days: int = HORIZON_DAYS, page_url: str = DEFAULT_PAGE_URL,
                  page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """What was known of each user every ``horizon_days`` back from ``as_of``, and what followed.

    ``periods_back`` is 0 at ``as_of``. A user has a row where they were active in the
    ``recent_days`` up to then: ``idle_days`` since the last of those days, ``active_days`` among
    them, and ``returned``, whether they were active in the ``horizon_days`` after.
    """
    days = daily_activity(events, page_url, page_name).filter(F.col("user_id").isNotNull())
    back = F.datediff(F.lit(as_of), "date")
    newest = F.floor(back / horizon_days).cast("int")
    oldest = F.greatest(F.ceil((back - (recent_days - 1)) / horizon_days).cast("int"), F.lit(0))
    seen_at = F.when(newest >= oldest, F.sequence(oldest, newest)).otherwise(F.array().cast("array<int>"))
    notes = F.concat(
        F.transform(seen_at, lambda k: F.struct(k.alias("periods_back"),
                                                (back - k * horizon_days).alias("idle_days"))),
        F.array(F.struct((newest + 1).alias("periods_back"), F.lit(None).cast("int").alias("idle_days"))))
    return (days.select("user_id", F.inline(notes)).filter("periods_back >= 0")
            .groupBy("user_id", "periods_back")
            .agg(F.min("idle_days").alias("idle_days"), F.count("idle_days").alias("active_days"),
                 F.max(F.col("idle_days").isNull()).alias("returned"))
            .filter("active_days > 0"))


def return_visit_scores(events: DataFrame, as_of: dt.date, **choices) -> DataFrame:
    """``user_id, returned, score`` of everyone active in the 28 days up to ``as_of``.

    The score is the share of earlier cases that came back within a week, among those with about
    the same days since the last visit and number of active days. Earlier cases are all visitors
    7, 14, 21, ... days before ``as_of``, the same weekday, so their outcomes are known by then.
    Groups with few cases lean on all cases with the same days since the last visit, and those on
    the overall share. Counts are whole numbers, so repeated or reordered rows cannot change a
    score. Without earlier cases every score is 0.5.
    """
    cases = visitor_weeks(events, as_of, **choices).withColumns(
        {"idle": _doubling(F.col("idle_days") + 1), "often": _doubling(F.col("active_days"))})
    past = F.col("periods_back") > 0
    groups = cases.groupBy("idle", "often").agg(
        F.count_if(past).alias("n"), F.count_if(past & F.col("returned")).alias("back"))

    def share(by: list[str], wider: Column) -> Column:
        over = Window.partitionBy(*by)
        return ((F.sum("back").over(over) + PRIOR_WEIGHT * wider)
                / (F.sum("n").over(over) + PRIOR_WEIGHT))

    # One row per group of cases, a few dozen at most, so the window over all of them is small.
    rates = groups.select("idle", "often", share(["idle", "often"], share(["idle"], share(
        [], F.lit(0.5)))).alias("score"))
    return cases.filter(~past).join(rates, ["idle", "often"]).select("user_id", "returned", "score")
