"""One stable number per document, for tables whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, or that with underscores added if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while wanted in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a column ``name``, different for every row and ordered like ``doc_id``.

    It is the id itself where every row has one of its own. Otherwise rows are numbered in the
    order of id (null last) and text, and written to the checkpoint folder so that the numbers
    stay the same.
    """
    n, present = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    doc_id = F.col("doc_id").cast("bigint")
    if n == present:
        return docs.filter("doc_id IS NOT NULL").withColumn(name, doc_id)
    return (docs.orderBy(doc_id.asc_nulls_last(), F.xxhash64("text"))
            .withColumn(name, F.monotonically_increasing_id()).checkpoint())
