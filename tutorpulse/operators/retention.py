"""Page-visit cohorts, day-N retention and the daily user lifecycle.

A user's activity on one app page is reduced once, per user, to the set of distinct active
dates (a map-side partial ``collect_set``, so the shuffle carries at most one entry per user,
day and task, whatever the number of raw visits). Everything else - first visit, the dense
user-by-day spine, churn, addition, gross-add and winback flags, cohort ages - is derived from
that per-user row with column expressions and ``explode``, so the whole lifecycle costs one
shuffle on ``user_id``. The set is bounded by the number of calendar days, not by visits, so a
heavy account (a demo user with a tenth of all visits) stays one small row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PAGE_URL = "/circle"
DEFAULT_PAGE_NAME = "Circle Home"
DEFAULT_MIN_COHORT = dt.date(2024, 12, 22)


def _date(value) -> Column:
    return F.lit(value).cast("date") if not isinstance(value, Column) else value


def page_visits(events: DataFrame, page_url: str = DEFAULT_PAGE_URL,
                page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Visits whose URL and page name both equal the parameters exactly (NULL never matches)."""
    return (events
            .filter((F.col("page_url") == page_url) & (F.col("page_name") == page_name))
            .select("user_id", F.to_date("event_ts_ist").alias("date")))


def daily_activity(events: DataFrame, page_url: str = DEFAULT_PAGE_URL,
                   page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Distinct (date, user_id) pairs with a matching visit; a NULL user is one value."""
    return page_visits(events, page_url, page_name).select("date", "user_id").distinct()


def first_visit(events: DataFrame, page_url: str = DEFAULT_PAGE_URL,
                page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Each user's earliest matching visit date over all history; NULL is one user."""
    return (page_visits(events, page_url, page_name)
            .groupBy("user_id").agg(F.min("date").alias("first_visit_date")))


def user_active_days(events: DataFrame, as_of, page_url: str = DEFAULT_PAGE_URL,
                     page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """One row per user: ``first_visit_date`` (all history) and ``active_days``.

    ``active_days`` is the sorted array of distinct active dates on or before ``as_of``; the
    NULL user never counts as active, so its array is empty. ``lead_run`` is the number of
    consecutive active days starting at the first visit, so ``first_visit_date + lead_run`` is
    the user's first churn day.
    """
    visits = page_visits(events, page_url, page_name)
    as_of_c = _date(as_of)
    per_user = visits.groupBy("user_id").agg(
        F.min("date").alias("first_visit_date"),
        F.collect_set(F.when(F.col("user_id").isNotNull() & (F.col("date") <= as_of_c),
                             F.col("date"))).alias("active_days"),
    )
    days = F.array_sort("active_days")
    lead_run = F.size(F.filter(
        F.transform(days, lambda d, i: F.datediff(d, F.col("first_visit_date")) == i),
        lambda same: same))
    return per_user.select("user_id", "first_visit_date", days.alias("active_days"),
                           lead_run.alias("lead_run"))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def _spine(per_user: DataFrame, as_of) -> DataFrame:
    as_of_c = _date(as_of)
    return (per_user
            .filter(F.col("first_visit_date") <= as_of_c)
            .withColumn("calendar_date",
                        F.explode(F.sequence("first_visit_date", as_of_c))))


def lifecycle_flags(events: DataFrame, as_of, page_url: str = DEFAULT_PAGE_URL,
                    page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """User-by-day lifecycle table from first visit to ``as_of``, with every flag.

    * ``is_student_active``: a matching visit that day (never for the NULL user).
    * ``activity_order``: 1-based position of the day in the user's rows.
    * ``is_churned``: inactive, and either the user's first row or the day after an active day.
    * ``is_addition``: active, and either the first row or the day after an inactive day.
    * ``is_gross_add``: active on the first row.
    * ``is_winback``: active after the user's first churn day (sticky, not only the return day).
    """
    last = _date(as_of)
    first = F.col("first_visit_date")
    known = F.col("user_id").isNotNull()
    # Each active day covers the days up to the next one. The NULL user has no active day; their
    # only stretch begins at the first visit.
    begins = F.when(known, F.col("active_days")).otherwise(F.array(first))

    def stretch(day: Column, i: Column) -> Column:
        # At position 0 the lookup reads the day itself, which never equals the day before.
        before = F.try_element_at(begins, F.greatest(i, F.lit(1)))
        following = F.coalesce(F.try_element_at(begins, i + 2), F.date_add(last, 1))
        return F.struct(day.alias("day"), F.date_sub(following, 1).alias("until"),
                        (before != F.date_sub(day, 1)).alias("starts_run"))

    rows = (user_active_days(events, as_of, page_url, page_name).filter(first <= last)
            .select("user_id", "first_visit_date", "lead_run", F.inline(F.transform(begins, stretch)))
            .withColumn("calendar_date", F.explode(F.sequence("day", "until"))))
    d = F.col("calendar_date")
    active = known & (d == F.col("day"))
    return rows.select(
        "calendar_date", "user_id", "first_visit_date",
        _flag(active).alias("is_student_active"),
        (F.datediff(d, first) + 1).alias("activity_order"),
        _flag(F.when(known, d == F.date_add("day", 1)).otherwise(d == first)).alias("is_churned"),
        _flag(active & F.col("starts_run")).alias("is_addition"),
        _flag(active & (d == first)).alias("is_gross_add"),
        _flag(active & (d > F.date_add(first, F.col("lead_run")))).alias("is_winback"),
    )


def user_date_spine(events: DataFrame, as_of, **page) -> DataFrame:
    """Every calendar day from each user's first visit to ``as_of``; NULL is one user."""
    return (_spine(user_active_days(events, as_of, **page), as_of)
            .select("calendar_date", "user_id", "first_visit_date"))


def activity_status(events: DataFrame, as_of, **page) -> DataFrame:
    return lifecycle_flags(events, as_of, **page).select(
        "calendar_date", "user_id", "is_student_active", "activity_order")


def churn_flag(events: DataFrame, as_of, **page) -> DataFrame:
    return lifecycle_flags(events, as_of, **page).select(
        "calendar_date", "user_id", "is_student_active", "is_churned")


def addition_flag(events: DataFrame, as_of, **page) -> DataFrame:
    return lifecycle_flags(events, as_of, **page).select(
        "calendar_date", "user_id", "is_student_active", "is_churned", "is_addition")


def gross_add_flag(events: DataFrame, as_of, **page) -> DataFrame:
    return lifecycle_flags(events, as_of, **page).select(
        "calendar_date", "user_id", "is_student_active", "is_churned", "is_gross_add")


def winback_flag(events: DataFrame, as_of, **page) -> DataFrame:
    return lifecycle_flags(events, as_of, **page).select(
        "calendar_date", "user_id", "is_student_active", "is_churned", "is_winback")


def cohort_members(events: DataFrame, as_of, **page) -> DataFrame:
    """Non-NULL users with a first visit on or before ``as_of``, under their first date."""
    return (first_visit(events, **page)
            .filter(F.col("user_id").isNotNull() & (F.col("first_visit_date") <= _date(as_of)))
            .select(F.col("first_visit_date").alias("first_date"), "user_id"))


def cohort_sizes(events: DataFrame, as_of, **page) -> DataFrame:
    return (cohort_members(events, as_of, **page)
            .groupBy("first_date").agg(F.count("*").alias("students_added")))


def user_day_retention(events: DataFrame, as_of, **page) -> DataFrame:
    """Cohort age and 0/1 retention for every member-day from first visit to ``as_of``."""
    return (lifecycle_flags(events, as_of, **page)
            .filter(F.col("user_id").isNotNull())
            .select(F.col("first_visit_date").alias("first_date"), "user_id", "calendar_date",
                    F.col("is_student_active").alias("is_retained"),
                    (F.col("activity_order") - 1).alias("days_after")))


def _member_ages(events: DataFrame, as_of, **page) -> DataFrame:
    """(first_date, user_id, days_after) for each active day of each non-NULL user.

    No spine: a member is retained on day N exactly when N + first_date is an active day.
    """
    per_user = (user_active_days(events, as_of, **page)
                .filter(F.col("user_id").isNotNull() & (F.size("active_days") > 0)))
    return per_user.select(
        "user_id",
        F.col("first_visit_date").alias("first_date"),
        F.explode("active_days").alias("active_date"),
    ).withColumn("days_after", F.datediff("active_date", "first_date"))


def retained_counts(events: DataFrame, as_of, **page) -> DataFrame:
    """Members active exactly N days after their first visit, per cohort and N (no zeros)."""
    return (_member_ages(events, as_of, **page)
            .groupBy("first_date", "days_after")
            .agg(F.count("*").alias("students_retained")))


def _with_cohort_size(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``students_added`` (the day-0 count: every member is active on day 0) and ratio."""
    cohort = Window.partitionBy(*keys)
    return (counts
            .withColumn("students_added",
                        F.max(F.when(F.col("days_after") == 0, F.col("students_retained")))
                        .over(cohort))
            .withColumn("perc_retained",
                        F.col("students_retained").cast("double") / F.col("students_added")))


def retention_cohorts(events: DataFrame, as_of, min_cohort=DEFAULT_MIN_COHORT,
                      **page) -> DataFrame:
    """Day-N retention of daily cohorts of first-time visitors.

    Only cohorts with ``first_date >= min_cohort`` are reported; the cutoff applies after the
    first visit is found, so returning users are never counted as new. Ages with no active
    member have no row; ``perc_retained`` is a fraction (day 0 is 1.0).
    """
    counts = (_member_ages(events, as_of, **page)
              .filter(F.col("first_date") >= _date(min_cohort))
              .groupBy("first_date", "days_after")
              .agg(F.count("*").alias("students_retained")))
    return (_with_cohort_size(counts, ["first_date"])
            .select("first_date", "students_added", "days_after", "students_retained",
                    "perc_retained")
            .orderBy("first_date", "days_after"))


def retention_cohorts_by_grade(events: DataFrame, students: DataFrame, as_of,
                               min_cohort=DEFAULT_MIN_COHORT, **page) -> DataFrame:
    """Day-N retention split by the student's school grade (unknown students: grade NULL)."""
    ages = (_member_ages(events, as_of, **page)
            .filter(F.col("first_date") >= _date(min_cohort)))
    grades = students.select(F.col("student_id").alias("user_id"), "grade")
    counts = (ages.join(grades, "user_id", "left")
              .groupBy("grade", "first_date", "days_after")
              .agg(F.count("*").alias("students_retained")))
    return (_with_cohort_size(counts, ["grade", "first_date"])
            .select("grade", "first_date", "students_added", "days_after",
                    "students_retained", "perc_retained"))


def weekly_retention_cohorts(events: DataFrame, as_of,
                             min_cohort_week=dt.date(2024, 9, 2), **page) -> DataFrame:
    """Week-N retention of weekly (Monday-based) cohorts of first-time visitors."""
    per_user = (user_active_days(events, as_of, **page)
                .filter(F.col("user_id").isNotNull() & (F.size("active_days") > 0)))
    weeks = per_user.select(
        "user_id",
        _monday(F.col("first_visit_date")).alias("first_week"),
        F.explode(F.array_distinct(F.transform("active_days", _monday))).alias("week"),
    ).filter(F.col("first_week") >= _date(min_cohort_week))
    counts = (weeks
              .withColumn("days_after", (F.datediff("week", "first_week") / 7).cast("int"))
              .groupBy("first_week", "days_after")
              .agg(F.count("*").alias("students_retained")))
    return (_with_cohort_size(counts, ["first_week"])
            .select("first_week", "students_added",
                    F.col("days_after").alias("weeks_after"),
                    "students_retained", "perc_retained"))


def retention_matrix(events: DataFrame, as_of, min_cohort=DEFAULT_MIN_COHORT,
                     max_day: int = 7, **page) -> DataFrame:
    """Wide cohort-by-age matrix (``day_0`` .. ``day_N``) behind a retention heat map.

    A cell is the retained fraction; 0.0 for an elapsed day with no active member, NULL for a
    day after ``as_of``. Explicit pivot values keep the pivot to a single aggregation.
    """
    long = retention_cohorts(events, as_of, min_cohort, **page)
    days = list(range(max_day + 1))
    wide = (long.filter(F.col("days_after") <= max_day)
            .groupBy("first_date", "students_added")
            .pivot("days_after", days)
            .agg(F.first("perc_retained")))
    cells = []
    for n in days:
        elapsed = F.date_add("first_date", n) <= _date(as_of)
        cells.append(F.when(elapsed, F.coalesce(F.col(str(n)), F.lit(0.0)))
                     .cast("double").alias(f"day_{n}"))
    return wide.select("first_date", "students_added", *cells)


def _active_day_rows(events: DataFrame, as_of, **page) -> DataFrame:
    """One row per (non-NULL user, active day) with the lifecycle flags that day carries.

    The flags need only the user's sorted active days: the neighbours in the array tell
    whether the previous and next calendar days were active, and ``lead_run`` gives the
    first churn day. ``churns_next`` marks an active day whose next day (on or before
    ``as_of``) is inactive, that is a churn on the following day. Nothing is built for
    inactive days, so the cost follows the number of active user-days rather than users
    times calendar days.
    """
    as_of_c = _date(as_of)
    per_user = user_active_days(events, as_of, **page).filter(F.col("user_id").isNotNull())
    days = F.col("active_days")
    i = F.col("pos")
    d = F.col("active_date")
    # At position 0 the lookup reads the day itself, which never equals the day before.
    prev_active = F.try_element_at(days, F.greatest(i, F.lit(1))) == F.date_sub(d, 1)
    next_active = F.try_element_at(days, i + 2) == F.date_add(d, 1)
    first = F.col("first_visit_date")
    return (per_user
            .select("user_id", "first_visit_date", "lead_run", "active_days",
                    F.posexplode("active_days").alias("pos", "active_date"))
            .select("user_id", "active_date",
                    (d == first).alias("is_first_day"),
                    (~prev_active).alias("starts_run"),
                    (d > F.date_add(first, F.col("lead_run"))).alias("after_churn"),
                    (F.coalesce(~next_active, F.lit(True))
                     & (F.date_add(d, 1) <= as_of_c)).alias("churns_next")))


def lifecycle_daily_counts(events: DataFrame, as_of, **page) -> DataFrame:
    """Daily growth accounting: active users, gross adds, additions, churns and winbacks.

    Counted from active user-days alone: each active day adds to the active, gross-add,
    addition and winback counts of its own date, and a churn to the next date when that day
    is inactive. Every calendar day from the earliest first visit to ``as_of`` appears, zeros
    included: the per-day counts are one row per calendar day, so a single ordered window
    over them is bounded by the length of the calendar, not by the data, and each day emits
    the zero days up to the next day that has counts (or to ``as_of``).
    """
    as_of_c = _date(as_of)
    rows = _active_day_rows(events, as_of, **page)
    one = F.lit(1)
    zero = F.lit(0)
    cell = F.explode(F.array(
        F.struct(F.col("active_date").alias("calendar_date"), one.alias("active"),
                 _flag(F.col("is_first_day")).alias("gross_add"),
                 _flag(F.col("starts_run")).alias("addition"),
                 _flag(F.col("after_churn")).alias("winback"), zero.alias("churn")),
        F.when(F.col("churns_next"),
               F.struct(F.date_add("active_date", 1).alias("calendar_date"),
                        zero.alias("active"), zero.alias("gross_add"), zero.alias("addition"),
                        zero.alias("winback"), one.alias("churn"))),
    )).alias("cell")
    measures = ["active_users", "gross_adds", "additions", "churns", "winbacks"]
    counts = (rows.select(cell).filter(F.col("cell").isNotNull()).select("cell.*")
              .groupBy("calendar_date").agg(
                  F.sum("active").cast("bigint").alias("active_users"),
                  F.sum("gross_add").cast("bigint").alias("gross_adds"),
                  F.sum("addition").cast("bigint").alias("additions"),
                  F.sum("churn").cast("bigint").alias("churns"),
                  F.sum("winback").cast("bigint").alias("winbacks")))
    return _fill_calendar(counts, "calendar_date", measures, as_of_c, 1)


def _fill_calendar(counts: DataFrame, key: str, measures: list[str], last: Column,
                   step_days: int) -> DataFrame:
    """Adds zero rows for the periods missing between the first counted period and ``last``.

    ``counts`` holds one row per period (day or week), so a single ordered window over it is
    bounded by the length of the calendar, not by the data; each period emits itself and the
    zero periods up to the next counted one (or to ``last``).
    """
    p = F.col(key)
    step = F.expr(f"INTERVAL {step_days} DAYS")
    after = F.date_add(p, step_days)
    gap_end = F.coalesce(F.date_sub("next_period", step_days), last)
    gap = F.when(after <= gap_end, F.sequence(after, gap_end, step)).otherwise(
        F.array().cast("array<date>"))

    def zero_period(g: Column) -> Column:
        return F.struct(g.alias(key), *[F.lit(0).cast("bigint").alias(m) for m in measures])

    period = F.struct(p.alias(key), *[F.col(m) for m in measures])
    filled = F.concat(F.array(period), F.transform(gap, zero_period))
    return (counts.withColumn("next_period", F.lead(p).over(Window.orderBy(p)))
            .select(F.explode(filled).alias("period")).select("period.*"))


def lifecycle_weekly_counts(events: DataFrame, as_of, **page) -> DataFrame:
    """Weekly growth accounting: active, new, retained, resurrected and churned users.

    Weeks start on Monday; a non-NULL user is active in a week with any active day on or
    before ``as_of``. ``new_users`` are in their first active week, ``retained_users`` were
    also active the week before, ``resurrected_users`` were not (and are not new), and
    ``churned_users`` were active the week before but not in this one. Every week from the
    earliest first week to the week of ``as_of`` appears. For every week,
    ``active = previous active + new + resurrected - churned``. Like the daily report, it is
    counted from each user's sorted active weeks, never from a user-by-week spine.
    """
    as_of_c = _date(as_of)
    last_week = _monday(as_of_c)
    per_user = (user_active_days(events, as_of, **page)
                .filter(F.col("user_id").isNotNull())
                .select("user_id", F.array_sort(F.array_distinct(
                    F.transform("active_days", _monday))).alias("weeks")))
    weeks = F.col("weeks")
    i = F.col("pos")
    w = F.col("week")
    # At position 0 the lookup reads the week itself, which never equals the week before.
    prev_active = F.try_element_at(weeks, F.greatest(i, F.lit(1))) == F.date_sub(w, 7)
    next_active = F.coalesce(F.try_element_at(weeks, i + 2) == F.date_add(w, 7), F.lit(False))
    one = F.lit(1)
    zero = F.lit(0)
    cell = F.explode(F.array(
        F.struct(w.alias("week_start"), one.alias("active"), _flag(i == 0).alias("new"),
                 _flag(prev_active).alias("retained"),
                 _flag(~prev_active & (i > 0)).alias("resurrected"), zero.alias("churned")),
        F.when(~next_active & (F.date_add(w, 7) <= last_week),
               F.struct(F.date_add(w, 7).alias("week_start"), zero.alias("active"),
                        zero.alias("new"), zero.alias("retained"), zero.alias("resurrected"),
                        one.alias("churned"))),
    )).alias("cell")
    measures = ["active_users", "new_users", "retained_users", "resurrected_users",
                "churned_users"]
    counts = (per_user.select(F.posexplode("weeks").alias("pos", "week"), "weeks")
              .select(cell).filter(F.col("cell").isNotNull()).select("cell.*")
              .groupBy("week_start").agg(
                  F.sum("active").cast("bigint").alias("active_users"),
                  F.sum("new").cast("bigint").alias("new_users"),
                  F.sum("retained").cast("bigint").alias("retained_users"),
                  F.sum("resurrected").cast("bigint").alias("resurrected_users"),
                  F.sum("churned").cast("bigint").alias("churned_users")))
    return _fill_calendar(counts, "week_start", measures, last_week, 7)


def user_lifecycle_summary(events: DataFrame, as_of, **page) -> DataFrame:
    """One row per non-NULL visitor: first and last active day, counts and status at as_of.

    Read straight off the user's sorted active days: churn events are the active runs that
    end before ``as_of``, winback days the active days after the first churn day.
    """
    as_of_c = _date(as_of)
    per_user = (user_active_days(events, as_of, **page)
                .filter(F.col("user_id").isNotNull()
                        & (F.col("first_visit_date") <= as_of_c))
                .withColumnRenamed("active_days", "days"))
    days = F.col("days")
    first_churn = F.date_add("first_visit_date", F.col("lead_run"))
    run_ends = F.filter(days, lambda d, i: (F.date_add(d, 1) <= as_of_c) & F.coalesce(
        F.try_element_at(days, i + 2) != F.date_add(d, 1), F.lit(True)))
    return per_user.select(
        "user_id", "first_visit_date",
        F.array_max(days).alias("last_active_date"),
        F.size(days).cast("bigint").alias("active_days"),
        F.size(run_ends).cast("bigint").alias("churn_events"),
        F.size(F.filter(days, lambda d: d > first_churn)).cast("bigint").alias("winback_days"),
        F.when(F.array_contains(days, as_of_c), "active").otherwise("churned").alias("status"))


def approx_retention_cohorts(events: DataFrame, as_of, min_cohort=DEFAULT_MIN_COHORT,
                             lg_config_k: int = 16, **page) -> DataFrame:
    """Day-N cohort retention with HyperLogLog sketches in place of distinct counts.

    Visits are reduced to one set of active days per user, which also gives the first date, so
    no raw visit is joined. Each (cohort, age) cell counts users with a mergeable HLL sketch,
    which is exact for small cells and within a fraction of a percent for large ones (lgK 16).
    The cohort size is the day-0 estimate, so day 0 is exactly 1.0 and the key set is exact.
    """
    cells = (user_active_days(events, as_of, **page)
             .filter(F.col("user_id").isNotNull() & (F.col("first_visit_date") <= _date(as_of))
                     & (F.col("first_visit_date") >= _date(min_cohort)))
             .select("user_id", F.col("first_visit_date").alias("first_date"),
                     F.explode("active_days").alias("date"))
             .withColumn("days_after", F.datediff("date", "first_date"))
             .groupBy("first_date", "days_after")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                  .alias("students_retained")))
    return (_with_cohort_size(cells, ["first_date"])
            .select("first_date", "students_added", "days_after", "students_retained",
                    "perc_retained"))
