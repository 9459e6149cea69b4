"""Event-sequence and coverage reports.

* Day-over-day rises hand each day's count to its own day and to the next calendar day, so one
  scan and one aggregate compare them: no self-join, no unpartitioned window, no step over a gap.
* Zero-filled counts aggregate the facts first, then left-join them onto the template grid.
* Process durations pair start and end events on both machine and process ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorpulse.functions.percentiles import nearest_rank
from tutorpulse.operators.retention import DEFAULT_PAGE_NAME, DEFAULT_PAGE_URL, page_visits


def day_over_day_rises(counts: DataFrame, keys: list[str], date_col: str, value_col: str,
                       prev_col: str) -> DataFrame:
    """Rows whose value strictly exceeds the same series' value on the previous calendar day.

    ``counts`` must hold one row per series key and date. The first date, a gap day, a tie
    or a NULL value gives no row.
    """
    day, value, nothing = F.col(date_col), F.col(value_col), F.lit(None)
    given = F.array(
        F.struct(day.alias(date_col), value.alias(value_col), nothing.alias(prev_col)),
        F.struct(F.date_add(day, 1).alias(date_col), nothing.alias(value_col), value.alias(prev_col)))
    return (counts.filter(day.isNotNull()).select(*keys, F.inline(given))
            .groupBy(*keys, date_col)
            .agg(F.max(value_col).alias(value_col), F.max(prev_col).alias(prev_col))
            .filter(F.col(value_col) > F.col(prev_col))
            .select(*keys, date_col, value_col, prev_col))


def daily_active_counts(events: DataFrame, page_url: str = DEFAULT_PAGE_URL,
                        page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Distinct non-NULL users with a matching visit, per event date (only dates with users)."""
    return (page_visits(events, page_url, page_name)
            .filter(F.col("user_id").isNotNull())
            .groupBy(F.col("date").alias("activity_date"))
            .agg(F.countDistinct("user_id").alias("active_users")))


def daily_active_users(events: DataFrame, start_date, end_date,
                       page_url: str = DEFAULT_PAGE_URL,
                       page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Zero-filled daily distinct users from ``start_date`` to ``end_date`` inclusive."""
    spark = events.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))).alias("activity_date"))
    counts = daily_active_counts(events, page_url, page_name)
    return (calendar.join(counts, "activity_date", "left")
            .select("activity_date",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))


def daily_active_rise(events: DataFrame, page_url: str = DEFAULT_PAGE_URL,
                      page_name: str = DEFAULT_PAGE_NAME) -> DataFrame:
    """Days whose distinct visitors strictly exceed the previous calendar day's."""
    counts = daily_active_counts(events, page_url, page_name)
    return day_over_day_rises(counts, [], "activity_date", "active_users", "prev_active_users")


def page_visit_rise_by_page(events: DataFrame) -> DataFrame:
    """Per page name, days whose distinct visits rose above the previous calendar day's."""
    counts = (events.filter(F.col("page_name").isNotNull())
              .groupBy("page_name", F.to_date("event_ts_ist").alias("visit_date"))
              .agg(F.countDistinct("event_id").alias("visits")))
    return day_over_day_rises(counts, ["page_name"], "visit_date", "visits", "prev_visits")


def approx_daily_active_users(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct daily visitors per page name with HyperLogLog sketches.

    No deduplication shuffle: each task builds a sketch per (page, day) and sketches merge.
    Sketches stay exact for small groups; at lgK 16 the relative error is about 0.4%.
    Repeated rows cannot change a sketch.
    """
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy("page_name", F.to_date("event_ts_ist").alias("activity_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .alias("approx_users")))


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Per event day: rows, rows later than 1 hour / 1 day / 7 days, and the largest delay."""
    # The difference of two zone-less timestamps is an interval that no daylight-saving shift
    # of the session's zone changes; the cast truncates it to whole seconds.
    late_s = (F.col("received_at") - F.col("event_ts_ist")).cast("interval second")

    def above(seconds: int) -> Column:
        return F.count(F.when(F.col("lateness") > seconds, 1))

    return (events.select(F.to_date("event_ts_ist").alias("event_date"),
                          late_s.cast("bigint").alias("lateness"))
            .groupBy("event_date")
            .agg(F.count("*").alias("rows"), above(3600).alias("late_1h"),
                 above(86400).alias("late_1d"), above(604800).alias("late_7d"),
                 F.max("lateness").alias("max_lateness_s")))


def subjects_from_courses(course: DataFrame) -> DataFrame:
    """Distinct non-NULL course streams, exact text, as ``subject_name``."""
    return (course.filter(F.col("stream").isNotNull())
            .select(F.col("stream").alias("subject_name")).distinct())


def coverage_grid(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every student paired with every subject: the template for zero-filled counts.

    The grid is the product by definition; Spark broadcasts the subject list if it is small.
    """
    return students.select("student_id", "student_name").crossJoin(subjects)


def exam_attendance_counts(students: DataFrame, subjects: DataFrame,
                           examinations: DataFrame) -> DataFrame:
    """Attempts per student and subject over the full grid, zeros included, sorted.

    Attempts are counted per exact (student_id, subject_name) before the join, so the join
    sees one row per pair instead of one per attempt.
    """
    attempts = (examinations.filter(F.col("subject_name").isNotNull())
                .groupBy("student_id", "subject_name").agg(F.count("*").alias("_n")))
    grid = coverage_grid(students, subjects)
    return (grid.join(attempts, ["student_id", "subject_name"], "left")
            .select("student_id", "student_name", "subject_name",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("attended_exams"))
            .orderBy("student_id", "subject_name"))


def subject_attendance_summary(students: DataFrame, subjects: DataFrame,
                               examinations: DataFrame) -> DataFrame:
    """Per subject: students with no attempt, with attempts, total attempts, share without.

    The student-by-subject grid is never built: students without an attempt are all students
    less those with one. Without students there are no rows.
    """
    attempts = examinations.groupBy("student_id", "subject_name").agg(F.count("*").alias("_n"))
    attended = (attempts.join(students.select("student_id"), "student_id").groupBy("subject_name")
                .agg(F.count("*").alias("_some"), F.sum("_n").alias("_total")))
    n_students = students.agg(F.count("*")).scalar()
    some = F.coalesce("_some", F.lit(0))
    return (subjects.join(attended, "subject_name", "left").withColumn("_students", n_students)
            .filter("_students > 0")
            .select("subject_name", (F.col("_students") - some).alias("students_zero"),
                    some.cast("bigint").alias("students_attending"),
                    F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_attempts"))
            .withColumn("zero_share", F.col("students_zero").cast("double")
                        / (F.col("students_zero") + F.col("students_attending"))))


def start_end_durations(activity: DataFrame) -> DataFrame:
    """Each start paired with every end of the same (machine_id, process_id).

    A start with no end gives one row with NULL ``processing_time``; ends with no start give
    nothing. ``processing_time`` is end minus start rounded half away from zero to 3 places.
    """
    starts = (activity.filter(F.col("activity_type") == "start")
              .select("machine_id", "process_id", F.col("timestamp").alias("_start")))
    ends = (activity.filter(F.col("activity_type") == "end")
            .select("machine_id", "process_id", F.col("timestamp").alias("_end")))
    pairs = starts.join(ends, ["machine_id", "process_id"], "left")
    duration = F.round(F.col("_end") - F.col("_start"), 3)
    return pairs.select("machine_id", "process_id",
                        duration.cast("double").alias("processing_time"))


def avg_process_duration(durations: DataFrame) -> DataFrame:
    """Unrounded mean of the rounded durations per machine with a start; NULL without pairs."""
    exact = F.col("processing_time").cast("decimal(24,3)")
    return (durations.groupBy("machine_id")
            .agg((F.sum(exact).cast("double") / F.nullif(F.count(exact), F.lit(0)))
                 .alias("processing_time")))


def process_pairing_audit(activity: DataFrame) -> DataFrame:
    """Per machine: processes with both events, start only, end only, ending before starting."""
    per_process = activity.groupBy("machine_id", "process_id").agg(
        F.max(F.when(F.col("activity_type") == "start", F.col("timestamp"))).alias("_s"),
        F.min(F.when(F.col("activity_type") == "end", F.col("timestamp"))).alias("_e"),
        F.count(F.when(F.col("activity_type") == "start", 1)).alias("_ns"),
        F.count(F.when(F.col("activity_type") == "end", 1)).alias("_ne"),
    )
    has_s, has_e = F.col("_ns") > 0, F.col("_ne") > 0
    return per_process.groupBy("machine_id").agg(
        F.count(F.when(has_s & has_e, 1)).alias("paired"),
        F.count(F.when(has_s & ~has_e, 1)).alias("start_only"),
        F.count(F.when(~has_s & has_e, 1)).alias("end_only"),
        F.count(F.when(has_s & has_e & (F.col("_e") < F.col("_s")), 1))
        .alias("ends_before_start"),
    )


def machine_duration_percentiles(durations: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of completed durations per machine."""
    return nearest_rank(durations, ["machine_id"], "processing_time",
                        {"p_50": 0.5, "p_95": 0.95})
