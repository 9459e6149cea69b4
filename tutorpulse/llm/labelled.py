"""Bounded, repeatable samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents set aside for testing (never used for fitting)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def drawn(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """The ``rows`` (doc_id, label and maybe more) to fit on: about ``per_label`` ids of each label.

    Ids are chosen by hash. Held-out documents and rows with a null are left out.
    """
    usable = rows.dropna().filter(~held_out())
    counts = usable.groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    keep = F.lit(False)
    for value, n in counts:
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < int(1_000_000 * per_label / n) + 1))
    return usable.filter(keep)


def training_rows(texts: DataFrame, label: str) -> list[tuple]:
    """``(text, label)`` of drawn rows, one text for each id and label.

    Only this bounded sample reaches Spark's driver, however often an id repeats.
    """
    rows = texts.groupBy("doc_id", label).agg(F.min("text").alias("text")).collect()
    return [(text, value) for _, value, text in sorted(rows)]
