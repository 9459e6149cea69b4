"""Streaming jobs over arriving page visits.

The source is a folder where visit files land in arrival order (any file-based landing zone;
a message bus source works the same way once parsed to the visit schema). Every query keeps
its progress in a checkpoint folder, so a stopped query restarts where it left off.

* ``start_visit_ingest`` keeps the clean visit table current: each micro-batch quarantines
  bad rows, keeps one delivery per event id, and appends only events the table does not hold
  yet, so a re-delivery days later adds nothing and a replayed batch adds nothing.
* ``start_daily_active_users`` keeps distinct daily visitors: each micro-batch merges its
  (day, user) pairs into a date-partitioned user-day table and recounts only the days it
  touched. Late visits count however late, and the state is that table on shared storage,
  not an ever-growing state store.
* ``start_retention_cohorts`` feeds each micro-batch to the incremental retention refresh.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorpulse.operators import retention as R
from tutorpulse.plans.incremental import (
    DAILY_ACTIVITY_SCHEMA,
    RETENTION_COLUMNS,
    merge_daily_activity,
    refresh_retention,
)
from tutorpulse.plans.loads import VISIT_COLUMNS, VISIT_SCHEMA, bad_visits, clean_visits
from tutorpulse.plans.retention_jobs import MIN_COHORT
from tutorpulse.plans.tables import latest_snapshot, read_table, replace_rows
from tutorpulse.sources.tables import SCHEMAS


def read_visit_stream(spark: SparkSession, landing_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Visits landing in ``landing_dir`` as a stream, with the declared visit schema."""
    reader = (spark.readStream.schema(SCHEMAS["page_events"])
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")


def append_new_visits(batch: DataFrame, batch_id: int, table_dir: str,
                      quarantine_dir: str) -> None:
    """One micro-batch of the visit load (also usable as a plain batch step)."""
    spark = batch.sparkSession
    # Its bad rows, ids and new visits are looked for in turn, and each time the whole batch would
    # be read from the stream's source again.
    batch = batch.checkpoint(eager=True)
    (bad_visits(batch).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}")))
    fresh = clean_visits(batch)
    stored = read_table(spark, table_dir, VISIT_SCHEMA)
    if stored is not None:
        # A re-delivery may carry another event date, so ids are looked up in all days. Only the
        # id column is read, and cut to the batch's ids before it is joined.
        seen = stored.select("event_id").join(fresh.select("event_id"), "event_id", "left_semi")
        fresh = fresh.join(seen, "event_id", "left_anti")
    # Appending leaves the stored files that are read here as they are.
    (fresh.select(*VISIT_COLUMNS).write.mode("append").partitionBy("event_date")
     .parquet(table_dir))


def start_visit_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                       quarantine_dir: str, checkpoint_dir: str,
                       available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    stream = read_visit_stream(spark, landing_dir, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: append_new_visits(df, bid, table_dir,
                                                              quarantine_dir)))
    return _trigger(writer, available_now).start()


def update_daily_active_users(batch: DataFrame, table_dir: str, activity_dir: str,
                              page_url: str = R.DEFAULT_PAGE_URL,
                              page_name: str = R.DEFAULT_PAGE_NAME) -> None:
    """One micro-batch: merge the batch into the user-day table, recount the days it touched.

    The user-day table (partitioned by date) is the state: a visit however late lands in its
    day's partition, and only the days present in the batch are recounted and replaced in
    the counts table. Both steps are keyed merges, so a replayed batch changes nothing.
    """
    spark = batch.sparkSession
    merge_daily_activity(batch, activity_dir, page_url, page_name)
    days = (batch.filter((F.col("page_url") == page_url) & (F.col("page_name") == page_name)
                         & F.col("user_id").isNotNull())
            .select(F.to_date("event_ts_ist").alias("date")).distinct())
    stored = read_table(spark, activity_dir, DAILY_ACTIVITY_SCHEMA)
    if stored is None:
        return  # no matching visit has arrived yet, so there is nothing to count
    counts = (stored.select("date", "user_id")
              .join(days, "date", "left_semi")
              .filter(F.col("user_id").isNotNull())
              .groupBy(F.col("date").alias("activity_date"))
              .agg(F.count("*").alias("active_users"))
              .withColumn("month", F.trunc("activity_date", "month")))
    replace_rows(counts, table_dir, "activity_date", "month")


def start_daily_active_users(spark: SparkSession, landing_dir: str, table_dir: str,
                             checkpoint_dir: str, page_url: str = R.DEFAULT_PAGE_URL,
                             page_name: str = R.DEFAULT_PAGE_NAME,
                             available_now: bool = True,
                             activity_dir: str | None = None,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Distinct daily visitors of one page, kept in ``table_dir`` per micro-batch.

    The distinct (day, user) pairs live in a date-partitioned table (``activity_dir``,
    by default ``<table_dir>_user_days``) rather than in the state store, so state grows on
    shared storage one day-partition at a time and a batch reads only the days it touches.
    """
    activity_dir = activity_dir or table_dir.rstrip("/") + "_user_days"
    stream = read_visit_stream(spark, landing_dir, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: update_daily_active_users(
                  df, table_dir, activity_dir, page_url, page_name)))
    return _trigger(writer, available_now).start()


def read_daily_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema("activity_date date, active_users bigint").parquet(table_dir).select(
        "activity_date", "active_users")


def start_retention_cohorts(spark: SparkSession, landing_dir: str, state_dir: str,
                            checkpoint_dir: str, min_cohort=MIN_COHORT,
                            page_url: str = R.DEFAULT_PAGE_URL,
                            page_name: str = R.DEFAULT_PAGE_NAME,
                            available_now: bool = True,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Cohort retention kept current; ``as_of`` is the latest matching event date so far."""
    stream = read_visit_stream(spark, landing_dir, files_per_batch)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Every step below reads the batch, and each time all columns of all its visits would be
        # read from the landing folder again. So the page's visits are staged first.
        visits = (batch.filter((F.col("page_url") == page_url) & (F.col("page_name") == page_name))
                  .select("user_id", "event_ts_ist", "received_at", "page_url", "page_name")
                  .checkpoint(eager=True))
        seen = read_table(batch.sparkSession, os.path.join(state_dir, "daily_activity"),
                          DAILY_ACTIVITY_SCHEMA)
        dates = visits.select(F.to_date("event_ts_ist").alias("date"))
        if seen is not None:
            dates = dates.unionByName(seen.select("date"))
        as_of = dates.agg(F.max("date")).first()[0]
        if as_of is None:
            return
        refresh_retention(visits, state_dir, as_of, min_cohort, page_url, page_name,
                          run_key=f"{batch_id:012d}")

    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(refresh))
    return _trigger(writer, available_now).start()


def read_retention_cohorts(spark: SparkSession, state_dir: str) -> DataFrame:
    snap = latest_snapshot(spark, os.path.join(state_dir, "retention"), "run")
    return snap.select(*RETENTION_COLUMNS)
