"""Two small patterns for tables that jobs keep current between runs.

* ``upsert_partitions``: merge a batch into a partitioned Parquet table, rewriting only the
  partitions the batch touches (dynamic partition overwrite). The merged partitions are
  staged with a reliable ``checkpoint()`` in the shared checkpoint folder, so the overwrite
  never reads the files it replaces and survives lost executors.
* ``write_snapshot`` / ``latest_snapshot``: report tables small enough to rewrite whole are
  written as one folder per run key (``key=value``); a rerun with the same key overwrites
  its own folder, so reruns change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None if the path does not exist.

    The schema is declared, so a table that has no rows yet reads as an empty table, and any
    other failure to read stored rows is raised instead of being taken for a missing table.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.schema(schema).parquet(path) if fs.exists(hadoop_path) else None


def touched_partitions(current: DataFrame, updates: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``current`` in the partitions that ``updates`` has rows for.

    The partition values of a batch (days, months or hash buckets) are few. They are fetched and
    compared as literals, so the other partitions are never listed or read.
    """
    values = [row[0] for row in updates.select(partition_col).distinct().collect()]
    column = F.col(partition_col)
    touched = column.isin([v for v in values if v is not None])
    return current.filter(touched | column.isNull() if None in values else touched)


def upsert_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str,
                      merge_aggs: Sequence[Column]) -> None:
    """Upsert ``updates`` into the table at ``path`` keyed by ``keys``.

    Existing rows of the partitions the batch touches are unioned with the batch and reduced
    per key with ``merge_aggs`` (for example ``min`` of a date), so rerunning a batch leaves
    the table unchanged. ``partition_col`` must be one of ``keys`` or a function of them.
    """
    spark = updates.sparkSession
    current = read_table(spark, path, updates.schema)
    combined = updates
    if current is not None:
        old = touched_partitions(current, updates, partition_col).select(*updates.columns)
        combined = old.unionByName(updates)
    merged = combined.groupBy(*keys).agg(*merge_aggs).select(*updates.columns)
    _overwrite_partitions(merged.checkpoint(eager=True), path, partition_col)


def _overwrite_partitions(staged: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``staged``, leaving the others untouched.

    Rows are grouped by partition with a rebalance, not a plain repartition: adaptive
    execution splits a partition value holding a large share of the rows (a busy day) over
    several tasks and files, and merges small ones, instead of writing each value from one
    task.
    """
    (staged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    done = []
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            done.append(child.getName())
    return done


def write_snapshot(df: DataFrame, root: str, key: str, value: str) -> str:
    """Write ``df`` as the snapshot ``root/key=value`` and return its path."""
    path = f"{root.rstrip('/')}/{key}={value}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, key: str,
                    before: str | None = None) -> DataFrame | None:
    """The complete snapshot with the greatest key value (optionally below ``before``)."""
    values = sorted(name.split("=", 1)[1] for name in _children(spark, root)
                    if name.startswith(f"{key}="))
    if before is not None:
        values = [v for v in values if v < before]
    if not values:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{key}={values[-1]}")


def newest_rows(rows: DataFrame, key: str, version: str | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``, a column that is then dropped.

    Among equal versions, or without such a column, the row with the greatest values stays, so a
    rerun keeps the same one.
    """
    columns = [c for c in rows.columns if c != version]
    order = F.struct(*([version] if version else []), *[c for c in columns if c != key])
    return (rows.groupBy(key).agg(F.max(order).alias("_newest"))
            .select(*[F.col(c if c == key else f"_newest.{c}") for c in columns]))


def replace_rows(updates: DataFrame, path: str, key: str, partition_col: str,
                 version: str | None = None) -> DataFrame:
    """Upsert where a batch row replaces the stored row with the same ``key``.

    Only partitions holding batch keys are rewritten. If a batch repeats a key, ``newest_rows``
    decides; rerunning the same batch leaves the table unchanged. The batch is worked out once
    and staged, and its keys meet the stored rows in a shuffle, never in a broadcast through the
    driver. Returns the staged batch, so that later steps need not work it out again.
    """
    spark = updates.sparkSession
    updates = newest_rows(updates, key, version).checkpoint(eager=True)
    current = read_table(spark, path, updates.schema)
    merged = updates
    if current is not None:
        old = (touched_partitions(current, updates, partition_col)
               .join(updates.select(key).hint("merge"), key, "left_anti").select(*updates.columns))
        merged = old.unionByName(updates).checkpoint(eager=True)
    _overwrite_partitions(merged, path, partition_col)
    return updates
