"""Incremental jobs that keep activity tables and the retention report current.

Visits arrive late (hours to weeks) and are re-delivered, so each run merges the visits that
arrived in a window of ``received_at`` into tables keyed by what they describe:

* the user-day activity table, keyed by (date, user_id), partitioned by date: a late visit
  rewrites only the day it belongs to;
* the first-visit table, to which every batch adds its users' first days: the earliest one
  counts, so a late visit may move a user's first visit earlier, and no stored file is rewritten;
* the retention report, recomputed only for the cohorts whose membership or activity the
  batch changed, and written as one snapshot per run date.

Every merge is an aggregate (earliest arrival, earliest date), so rerunning a batch changes
nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.operators import retention as R
from tutorpulse.plans.retention_jobs import MIN_COHORT
from tutorpulse.plans.tables import latest_snapshot, read_table, upsert_partitions, \
    write_snapshot
from tutorpulse.session import new_run_dir
from tutorpulse.sources import load_table

ARRIVAL_WINDOW_DAYS = 30


def merge_daily_activity(batch: DataFrame, table_dir: str, page_url: str = R.DEFAULT_PAGE_URL,
                         page_name: str = R.DEFAULT_PAGE_NAME) -> None:
    """Upsert newly arrived matching visits into the user-day activity table."""
    updates = (batch
               .filter((F.col("page_url") == page_url) & (F.col("page_name") == page_name))
               .groupBy(F.to_date("event_ts_ist").alias("date"), "user_id")
               .agg(F.min("received_at").alias("first_received_at")))
    upsert_partitions(updates, table_dir, ["date", "user_id"], "date",
                      [F.min("first_received_at").alias("first_received_at")])


# Declared schemas of the two state tables, so that a table written from an empty batch (a
# folder without data files) reads as empty instead of failing schema inference.
DAILY_ACTIVITY_SCHEMA = "user_id string, first_received_at timestamp_ntz, date date"
FIRST_VISIT_SCHEMA = "user_id string, first_visit_date date"


def read_daily_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.schema(DAILY_ACTIVITY_SCHEMA).parquet(table_dir)
            .select("date", "user_id", "first_received_at"))


def merge_first_visit(batch: DataFrame, table_dir: str, page_url: str = R.DEFAULT_PAGE_URL,
                      page_name: str = R.DEFAULT_PAGE_NAME) -> None:
    """Add the first matching visit of each user in the batch to the table.

    The cost is that of the batch alone. Adding a batch again changes no first visit. Once many
    batches have piled up, write what ``read_first_visit`` returns as a new table to go on from.
    """
    R.first_visit(batch, page_url, page_name).write.mode("append").parquet(table_dir)


def read_first_visit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's first visit over all batches."""
    return (spark.read.schema(FIRST_VISIT_SCHEMA).parquet(table_dir)
            .groupBy("user_id").agg(F.min("first_visit_date").alias("first_visit_date")))


def arrival_windows(events: DataFrame, days: int = ARRIVAL_WINDOW_DAYS) -> list[tuple]:
    """Consecutive ``[start, end)`` arrival windows covering every ``received_at``.

    One small aggregate returns the arrival range; windows are then generated locally.
    """
    lo, hi = events.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    start = dt.datetime.combine(lo.date(), dt.time())
    windows = []
    while start <= hi:
        end = start + dt.timedelta(days=days)
        windows.append((start, end))
        start = end
    return windows


def arrived(events: DataFrame, start, end) -> DataFrame:
    return events.filter((F.col("received_at") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("received_at") < F.lit(end).cast("timestamp_ntz")))


def daily_activity_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replays the visit log in arrival windows, merging each into the activity table."""
    events = load_table(spark, base_dir, "page_events")
    table = os.path.join(new_run_dir(spark, "daily_activity_merge"), "daily_activity")
    for start, end in arrival_windows(events):
        merge_daily_activity(arrived(events, start, end), table)
    return read_daily_activity(spark, table)


def first_visit_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    events = load_table(spark, base_dir, "page_events")
    table = os.path.join(new_run_dir(spark, "first_visit_merge"), "first_visit")
    for start, end in arrival_windows(events):
        merge_first_visit(arrived(events, start, end), table)
    return read_first_visit(spark, table)


RETENTION_COLUMNS = ["first_date", "students_added", "days_after", "students_retained",
                     "perc_retained"]


RETENTION_SCHEMA = ("first_date date, students_added bigint, days_after int, "
                    "students_retained bigint, perc_retained double")


def refresh_retention(batch: DataFrame, state_dir: str, as_of, min_cohort=MIN_COHORT,
                      page_url: str = R.DEFAULT_PAGE_URL,
                      page_name: str = R.DEFAULT_PAGE_NAME,
                      run_key: str | None = None) -> DataFrame:
    """Merge a batch of arrivals and refresh the stored retention report as of ``as_of``.

    Only cohorts touched by the batch are recomputed: the old and new first dates of the
    users in the batch. Their rows are replaced; other cohorts are copied from the previous
    snapshot. Cohorts left without members disappear. Snapshots are keyed by ``run_key``
    (default: the ``as_of`` date), which must grow from run to run.
    """
    run_key = run_key or str(as_of)
    spark = batch.sparkSession
    activity_dir = os.path.join(state_dir, "daily_activity")
    first_dir = os.path.join(state_dir, "first_visit")
    report_root = os.path.join(state_dir, "retention")
    touched_root = os.path.join(state_dir, "touched")
    as_of_d = F.lit(as_of).cast("date")

    # Cohorts this run can change, decided before the state is merged so that a replayed
    # run finds the same set: each batch user's stored first date and the date it becomes.
    batch_firsts = (batch.filter((F.col("page_url") == page_url)
                                 & (F.col("page_name") == page_name)
                                 & F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.min(F.to_date("event_ts_ist")).alias("_batch_first")))
    before = read_table(spark, first_dir, FIRST_VISIT_SCHEMA)
    if before is not None:
        stored = (before.join(batch_firsts.select("user_id"), "user_id", "left_semi")
                  .groupBy("user_id").agg(F.min("first_visit_date").alias("_old")))
        batch_firsts = batch_firsts.join(stored, "user_id", "left")
    else:
        batch_firsts = batch_firsts.withColumn("_old", F.lit(None).cast("date"))
    new_first = F.least(F.coalesce("_old", "_batch_first"), F.col("_batch_first"))
    touched = (batch_firsts
               .select(F.explode(F.array(F.col("_old"), new_first)).alias("first_date"))
               .filter(F.col("first_date").isNotNull()
                       & (F.col("first_date") >= F.lit(min_cohort).cast("date"))))
    earlier = read_table(spark, os.path.join(touched_root, f"run={run_key}"), "first_date date")
    if earlier is not None:
        touched = touched.unionByName(earlier.select("first_date"))
    touched = touched.distinct().checkpoint(eager=True)
    write_snapshot(touched, touched_root, "run", run_key)

    merge_daily_activity(batch, activity_dir, page_url, page_name)
    merge_first_visit(batch, first_dir, page_url, page_name)

    firsts = (read_first_visit(spark, first_dir)
              .filter(F.col("user_id").isNotNull() & (F.col("first_visit_date") <= as_of_d)
                      & (F.col("first_visit_date") >= F.lit(min_cohort).cast("date"))))
    members = (firsts.withColumnRenamed("first_visit_date", "first_date")
               .join(touched, "first_date", "left_semi"))
    active = (read_daily_activity(spark, activity_dir)
              .filter(F.col("user_id").isNotNull() & (F.col("date") <= as_of_d)
                      & (F.col("date") >= F.lit(min_cohort).cast("date")))
              .select("user_id", "date"))
    counts = (members.join(active, "user_id")
              .withColumn("days_after", F.datediff("date", "first_date"))
              .groupBy("first_date", "days_after")
              .agg(F.count("*").alias("students_retained")))
    fresh = R._with_cohort_size(counts, ["first_date"]).select(*RETENTION_COLUMNS)

    previous = latest_snapshot(spark, report_root, "run", before=run_key)
    report = fresh
    if previous is not None:
        kept = previous.select(*RETENTION_COLUMNS).join(touched, "first_date", "left_anti")
        report = kept.unionByName(fresh)
    path = write_snapshot(report, report_root, "run", run_key)
    return spark.read.parquet(path).select(*RETENTION_COLUMNS)


def retention_cohorts_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-style refresh replayed over arrival windows; each run is as of its window end."""
    events = load_table(spark, base_dir, "page_events")
    state = new_run_dir(spark, "retention_cohorts_refresh")
    result = spark.createDataFrame([], RETENTION_SCHEMA)
    for start, end in arrival_windows(events):
        as_of = (end - dt.timedelta(days=1)).date()
        result = refresh_retention(arrived(events, start, end), state, as_of)
    return result


DAILY_ACTIVITY_MERGE_SQL = """
SELECT CAST(event_ts_ist AS DATE) AS date, user_id, MIN(received_at) AS first_received_at
FROM page_events WHERE page_url = '/circle' AND page_name = 'Circle Home'
GROUP BY 1, 2"""

FIRST_VISIT_MERGE_SQL = """
SELECT user_id, MIN(CAST(event_ts_ist AS DATE)) AS first_visit_date
FROM page_events WHERE page_url = '/circle' AND page_name = 'Circle Home'
GROUP BY 1"""

RETENTION_COHORTS_REFRESH_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(event_ts_ist AS DATE) AS date FROM page_events
  WHERE page_url = '/circle' AND page_name = 'Circle Home' AND user_id IS NOT NULL
),
firsts AS (SELECT user_id, MIN(date) AS first_date FROM active GROUP BY 1),
cells AS (
  SELECT f.first_date, CAST(datediff('day', f.first_date, a.date) AS INTEGER) AS days_after,
         COUNT(*) AS students_retained
  FROM active a JOIN firsts f USING (user_id) GROUP BY 1, 2
),
sizes AS (SELECT first_date, COUNT(*) AS students_added FROM firsts GROUP BY 1)
SELECT c.first_date, s.students_added, c.days_after, c.students_retained,
       CAST(c.students_retained AS DOUBLE) / s.students_added AS perc_retained
FROM cells c JOIN sizes s USING (first_date)
WHERE c.first_date >= DATE '2024-12-22'"""
