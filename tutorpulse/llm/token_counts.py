"""Token totals kept current by signed changes instead of recounts.

A change batch lists inserted documents with sign 1 and deleted ones with sign -1; a revised
document appears as both, its old text with -1 and its new text with 1. The same goes for a
document whose source or language changes. Each batch is reduced to a few additive rows per
source, language and tokenizer, which are appended to a table; totals are sums over it.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The split rule that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of one byte-pair vocabulary file (two columns: base64 token, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_deltas(changes: DataFrame, vocabularies: dict[str, dict[bytes, int]]) -> DataFrame:
    """Additive rows for ``changes`` (sign, source, lang, text): ``source, lang, tokenizer,
    documents, tokens``, one for each group and tokenizer version.

    ``vocabularies`` names each tokenizer version and its ranks. Null texts count as empty
    documents; null sources and languages form groups of their own; a null sign counts nothing.
    Tasks add up their own rows first, so only group totals are shuffled.
    """
    shared = changes.sparkSession.sparkContext.broadcast(vocabularies)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encoders = {version: tiktoken.Encoding(version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                               special_tokens={})
                    for version, ranks in shared.value.items()}
        for batch in batches:
            totals: dict[tuple, list[int]] = {}
            for sign, source, lang, text in zip(*(batch[c] for c in ("sign", "source", "lang", "text"))):
                sign, text = sign.as_py() or 0, text.as_py() or ""
                for version, encoder in encoders.items():
                    total = totals.setdefault((source.as_py(), lang.as_py(), version), [0, 0])
                    total[0] += sign
                    total[1] += sign * len(encoder.encode_ordinary(text))
            rows = [(*key, *total) for key, total in totals.items()]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                names=["source", "lang", "tokenizer", "documents", "tokens"])

    return (changes.select(F.col("sign").cast("bigint").alias("sign"), "source", "lang", "text")
            .mapInArrow(count, _DELTAS).groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))


def commit_batch(deltas: DataFrame, table: str, batch_id: str) -> None:
    """Append one batch's deltas to ``table``. Committing a batch again changes no total.

    Every commit is one new file of finished sums, marked with the batch and the time; totals count
    the last commit of each batch. A job that dies leaves no file and can simply run again.
    """
    commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (deltas.withColumns({"batch_id": F.lit(str(batch_id)), "commit": F.lit(commit)})
     .repartition(1).write.mode("append").parquet(table))


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
    last = Window.partitionBy("batch_id")
    return (spark.read.schema(f"{_DELTAS}, batch_id string, commit string").parquet(table)
            .withColumn("last", F.max("commit").over(last)).filter("commit = last")
            .groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))


def default_vocabularies(folder: str | None = None) -> dict[str, dict[bytes, int]]:
    """All byte-pair rank files (``*.tiktoken``) of ``folder`` or ``$TOKENIZER_DIR``, by file name."""
    paths = sorted(Path(folder or os.environ["TOKENIZER_DIR"]).glob("*.tiktoken"))
    return {path.stem: read_ranks(str(path)) for path in paths}
