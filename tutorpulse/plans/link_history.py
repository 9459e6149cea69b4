"""Keeps the history of payment links current from batches of their change log.

The changes taken in so far are stored by month of the change, so a batch rewrites only the months
that it has changes for, however late those arrive. The history table is written from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.operators.link_history import link_periods, revenue_restatements
from tutorpulse.plans.incremental import arrival_windows, arrived
from tutorpulse.plans.tables import upsert_partitions
from tutorpulse.session import new_run_dir
from tutorpulse.sources import load_table
from tutorpulse.sources.tables import SCHEMAS


def merge_link_changes(batch: DataFrame, table_dir: str) -> None:
    """Take a batch of changes into the table; repeated changes and reruns leave it as it is."""
    keys = ["month", "link_id", "changed_at"]
    rows = batch.withColumn("month", F.trunc("changed_at", "month"))
    others = [c for c in batch.columns if c not in keys]
    # Of changes at one instant the greatest id stays, with its own values.
    upsert_partitions(rows, table_dir, keys, "month", [F.max_by(c, "change_id").alias(c) for c in others])


def write_link_history(spark: SparkSession, changes_dir: str, history_dir: str) -> DataFrame:
    """Write the periods of all links from the changes taken in so far, and return them."""
    changes = spark.read.schema(f"{SCHEMAS['payment_link_changes']}, month date").parquet(changes_dir)
    history = link_periods(changes)
    history.write.mode("overwrite").parquet(history_dir)
    return spark.read.schema(history.schema).parquet(history_dir)


def payment_link_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the change log in by windows of arrival, then write the history."""
    log = load_table(spark, base_dir, "payment_link_changes")
    run = new_run_dir(spark, "payment_link_history")
    changes_dir = os.path.join(run, "changes")
    # An empty log has no windows; one empty batch then makes an empty table.
    for start, end in arrival_windows(log, days=180) or [(None, None)]:
        merge_link_changes(arrived(log, start, end), changes_dir)
    return write_link_history(spark, changes_dir, os.path.join(run, "history"))


def revenue_restatements_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_restatements(load_table(spark, base_dir, "payment"),
                                load_table(spark, base_dir, "payment_link_changes"))
