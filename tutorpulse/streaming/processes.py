"""Streaming start/end pairing of machine processes with per-machine mean durations.

Events arrive in any order (an end may come before its start), so pairing cannot be
decided on arrival. Three tables are kept, each partitioned by a hash of machine and process:
all events, statistics of each process (sum and count of rounded durations over all start-end
pairs), and their totals per machine and bucket. A batch reads and rewrites only the buckets of
its processes. A busy machine is spread over all buckets, and its mean is taken over one total
for each of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorpulse.plans.tables import read_table, replace_rows, touched_partitions
from tutorpulse.sources.tables import SCHEMAS

#: Enough for a bucket's events to stay a small part of the history.
PROCESS_BUCKETS = 64
_TOTALS = "machine_id bigint, duration_sum decimal(38,3), duration_count bigint, bucket int"


def _bucket():
    return F.pmod(F.xxhash64("machine_id", "process_id"), F.lit(PROCESS_BUCKETS)).cast("int")


def process_stats(history: DataFrame) -> DataFrame:
    """Per (machine, process): start rows, and sum / count of rounded pair durations."""
    starts = (history.filter(F.col("activity_type") == "start")
              .select("machine_id", "process_id", F.col("timestamp").alias("_s")))
    ends = (history.filter(F.col("activity_type") == "end")
            .select("machine_id", "process_id", F.col("timestamp").alias("_e")))
    pairs = starts.join(ends, ["machine_id", "process_id"], "left")
    duration = F.round(F.col("_e") - F.col("_s"), 3).cast("decimal(24,3)")
    return pairs.groupBy("machine_id", "process_id").agg(
        F.count("*").alias("pair_rows"),
        F.sum(duration).alias("duration_sum"),
        F.count(duration).alias("duration_count"))


def apply_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add a batch of events; repeating it changes nothing.

    Later steps only read what earlier ones wrote for whole buckets, so a batch that was cut off
    anywhere is completed by its repetition.
    """
    spark = batch.sparkSession
    history_dir = os.path.join(state_dir, "history")
    process_dir = os.path.join(state_dir, "processes")
    events = (batch.select("machine_id", "process_id", "activity_type", "timestamp")
              .withColumn("bucket", _bucket()))
    own_dir = os.path.join(history_dir, f"batch_id={batch_id}")
    events.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(own_dir)

    stored = f"{SCHEMAS['machine_activity']}, bucket int"
    events = spark.read.schema(stored).parquet(own_dir)
    history = touched_partitions(spark.read.schema(stored).parquet(history_dir), events, "bucket")
    touched = events.select("machine_id", "process_id").distinct()
    stats = (process_stats(history.join(touched, ["machine_id", "process_id"], "left_semi"))
             .withColumn("bucket", _bucket())
             .withColumn("key", F.concat_ws("/", "machine_id", "process_id")))
    replace_rows(stats, process_dir, "key", "bucket")

    processes = read_table(spark, process_dir, stats.schema)
    totals = (touched_partitions(processes, events, "bucket").groupBy("machine_id", "bucket")
              .agg(F.sum("duration_sum").cast("decimal(38,3)").alias("duration_sum"),
                   F.sum("duration_count").alias("duration_count")))
    (totals.select("machine_id", "duration_sum", "duration_count", "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(os.path.join(state_dir, "machines")))


def start_process_durations(spark: SparkSession, landing_dir: str, state_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the durations current; a batch takes all waiting files unless a number is given."""
    reader = (spark.readStream.schema(SCHEMAS["machine_activity"])
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: apply_batch(df, bid, state_dir)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_process_durations(spark: SparkSession, state_dir: str) -> DataFrame:
    """``machine_id, processing_time``: the mean, null for machines without a finished process."""
    totals = spark.read.schema(_TOTALS).parquet(os.path.join(state_dir, "machines"))
    return totals.groupBy("machine_id").agg(
        (F.sum("duration_sum").cast("double") / F.nullif(F.sum("duration_count"), F.lit(0)))
        .alias("processing_time"))
