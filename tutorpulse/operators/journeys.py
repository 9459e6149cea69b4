"""Visits in time order: sessions by inactivity gap, and page funnels within a time window.

Both follow one account's visits through time. An account with a large share of all visits
must not end up in one task, so visits are first read per user and clock hour. Each hour then
hands on a short summary, and only the summaries, at most one per user and hour of the
calendar, are ordered per user.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = dt.timedelta(minutes=30)
FUNNEL_PAGES = ("Home", "Circle Home", "Circle Post")
FUNNEL_WINDOW = dt.timedelta(days=7)
_EPOCH = dt.datetime(1970, 1, 1)


def _clock_hour(ts: Column) -> Column:
    """Number of a timestamp's clock hour, whatever the session's time zone."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def visit_sessions(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's visits grouped into sessions that end after more than ``gap`` without a visit.

    Visits without a user are left out. Rows equal in event, user, time and URL are one visit.
    A session has no greatest length. ``entry_page`` and ``exit_page`` are the URLs of its first
    and last visit; of several at one instant, the smallest by code point.
    """
    at = F.col("event_ts_ist")
    visits = (events.filter(F.col("user_id").isNotNull())
              .select("user_id", _clock_hour(at).alias("hour"), "event_id", at.alias("at"), "page_url")
              .repartition("user_id", "hour").distinct())
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    marked = visits.withColumn("opens", F.when(F.col("at") - F.lag("at").over(in_hour) > F.lit(gap),
                                               F.col("at")))
    hours = marked.groupBy("user_id", "hour").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.max("opens").alias("opened"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    last_before = F.lag("last_at").over(by_hour)
    starts_new = last_before.isNull() | (F.col("first_at") - last_before > F.lit(gap))
    hours = hours.withColumn("head", F.when(starts_new, F.col("first_at")))
    running = F.last(F.coalesce("opened", "head"), ignorenulls=True).over(
        by_hour.rowsBetween(Window.unboundedPreceding, -1))
    heads = hours.select("user_id", "hour", F.coalesce("head", running).alias("head"))
    session = F.coalesce(F.max("opens").over(in_hour), F.col("head"))
    pages = (marked.join(heads, ["user_id", "hour"]).withColumn("session_start", session)
             .groupBy("user_id", "session_start", "page_url")
             .agg(F.count("*").alias("visits"), F.min("at").alias("first_at"),
                  F.max("at").alias("last_at")))
    # Time left until a fixed date: the smallest belongs to the latest visit.
    latest_first = F.struct((F.lit(_EPOCH).cast("timestamp_ntz") - F.col("last_at")), F.col("page_url"))
    return pages.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"),
        F.sum("visits").alias("visits"),
        F.count("*").alias("pages"),
        F.min_by("page_url", F.struct("first_at", "page_url")).alias("entry_page"),
        F.min_by("page_url", latest_first).alias("exit_page"))


def page_conversion_funnel(events: DataFrame, pages: Sequence[str] = FUNNEL_PAGES,
                           window: dt.timedelta = FUNNEL_WINDOW) -> DataFrame:
    """Users who visit the first 1, 2, ... of ``pages`` in order, within ``window`` of the first.

    Any visit to the first page may begin a chain, each next one must be strictly later, and other
    visits may lie between. One row per step, also when nobody reaches it.

    Of all chains that reach a page, the one that began last leaves the most time, so only its
    start is remembered. An hour of visits is summarized by ``made_j`` (latest start of a chain
    over pages 0 to j that begins in the hour), ``done_j`` (one of those was quick enough) and
    ``from_i_j`` (the earliest time at which pages i to j were visited in order, which carries on
    chains from earlier hours).
    """
    steps = range(len(pages))
    at = F.col("event_ts_ist")
    name = F.col("page_name")
    moments = (events.filter(F.col("user_id").isNotNull() & name.isin(list(pages)))
               .select("user_id", _clock_hour(at).alias("hour"), at.alias("at"),
                       *[(name == page).alias(f"on_{j}") for j, page in enumerate(pages)])
               .repartition("user_id", "hour").groupBy("user_id", "hour", "at")
               .agg(*[F.max(f"on_{j}").alias(f"on_{j}") for j in steps]))
    earlier = (Window.partitionBy("user_id", "hour").orderBy("at")
               .rowsBetween(Window.unboundedPreceding, -1))
    for j in steps:
        here = F.col(f"on_{j}")
        cells = {f"made_{j}": F.when(here, F.max(f"made_{j - 1}").over(earlier) if j else F.col("at"))}
        for i in range(1, j + 1):
            ready = F.min(f"from_{i}_{j - 1}").over(earlier).isNotNull() if i < j else F.lit(True)
            cells[f"from_{i}_{j}"] = F.when(here & ready, F.col("at"))
        moments = moments.withColumns(cells)
    hours = moments.groupBy("user_id", "hour").agg(
        *[F.max(f"made_{j}").alias(f"made_{j}") for j in steps],
        *[F.max(F.coalesce(F.col("at") - F.col(f"made_{j}") <= F.lit(window), F.lit(False)))
          .alias(f"done_{j}") for j in steps],
        *[F.min(f"from_{i}_{j}").alias(f"from_{i}_{j}") for j in steps for i in range(1, j + 1)])
    before = (Window.partitionBy("user_id").orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, -1))
    for j in steps[1:]:
        hours = hours.withColumn(f"open_{j}", F.max(f"made_{j - 1}").over(before))
        carried = [F.when(F.col(f"from_{i}_{j}").isNotNull(), F.col(f"open_{i}"))
                   for i in range(1, j + 1)]
        in_time = [F.coalesce(F.col(f"from_{i}_{j}") - F.col(f"open_{i}") <= F.lit(window), F.lit(False))
                   for i in range(1, j + 1)]
        done = F.col(f"done_{j}")
        for quick in in_time:
            done = done | quick
        hours = hours.withColumns({f"made_{j}": F.greatest(f"made_{j}", *carried), f"done_{j}": done})
    users = hours.groupBy("user_id").agg(*[F.max(f"done_{j}").alias(f"done_{j}") for j in steps])
    totals = users.agg(*[F.count_if(f"done_{j}").alias(f"users_{j}") for j in steps])
    rows = F.array(*[F.struct(F.lit(j + 1).alias("step"), F.lit(page).alias("page_name"),
                              F.col(f"users_{j}").alias("users"),
                              (F.col(f"users_{j}") / F.nullif(F.col("users_0"), F.lit(0)))
                              .alias("share_of_first")) for j, page in enumerate(pages)])
    return totals.select(F.inline(rows))
