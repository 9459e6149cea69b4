"""Removal of repeated passages by bucket-pointer refinement of suffixes.

A byte goes if a 100-byte string covering it also starts earlier. Suffix sorting by bucket
refinement puts suffixes into buckets by their first q bytes and then refines each bucket by
the buckets of the suffixes some bytes later, round after round, touching only buckets with
different members. Three things fit it to a cluster:

* Buckets are named by content, not by rank, so any task can tell the bucket of a later offset
  from its own text, and a shuffle on the names brings the members of a bucket together.
* Of the 69 32-byte strings in a 100-byte string, only the one with the least name, its anchor,
  enters the first round. Equal 100-byte strings have the same anchor, so no match is lost, and
  about one suffix in 32 is shuffled instead of all.
* Starts with one anchor form a run. Runs of equal text repeat as a whole. Runs that share a
  bucket but differ are cut into shorter ones, whose buckets are longer strings, down to
  single starts with buckets of all 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B
from tutorpulse.llm.rows import numbered
from tutorpulse.session import new_run_dir

LENGTH = 100
GRAM = 32
_LOW = np.uint64((1 << 24) - 1)

#: Longest run of starts in the rounds after the first.
WIDTHS = (12, 1)

# What is known of the starts of a run.
COMPARE, REPEATED, REFINE = 0, 1, 2
_ROWS = "bucket bigint, name bigint, row bigint, run bigint"


def pack(first: np.ndarray, n: np.ndarray, anchor: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """A run in one number: first start, number of starts, bytes from first to anchor, kind."""
    return (first.astype(np.int64) << 16) | (n << 9) | (anchor << 2) | kind


def unpack(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> 16, (run >> 9) & 127, (run >> 2) & 127


def refined(grams: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Bucket names at depth ``length``, from the depth-32 buckets at later offsets."""
    name = grams[at]
    for later in range(GRAM, length, GRAM):
        name = B.pair(name, grams[at + min(later, length - GRAM)])
    return name


def _extent(grams: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Name of all text that a run's strings cover; its first and last string overlap."""
    return B.pair(B.pair(refined(grams, first), refined(grams, first + n - 1)), n.astype(np.uint64))


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts with the same anchor: ``(document, first, n, anchor, bucket, name)``."""
    grams = B.gram_hashes(data, GRAM)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - LENGTH + 1, 0)
    total = int(counts.sum())
    if not total:
        empty = np.zeros(0, np.int64)
        return (empty,) * 4 + (empty.astype(np.uint64),) * 2
    # Name and place in one number: the minimum is the least name, rightmost if tied.
    least = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64) % (_LOW + np.uint64(1)))
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-5], least[5:])
    document = np.repeat(np.arange(len(lengths)), counts)
    start = np.arange(total) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    least = least[start]
    new = np.ones(total, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1])
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, total))
    first, document = start[begin], document[begin]
    place = (_LOW - (least[begin] & _LOW)).astype(np.int64)
    anchor = (place - first) % (int(_LOW) + 1)
    return document, first - offsets[document], n, anchor, grams[first + anchor], _extent(grams, first, n)


def _shorter_runs(grams: np.ndarray, begin: np.ndarray, first: np.ndarray, n: np.ndarray,
                  anchor: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut runs into ones of at most ``width`` starts: ``(source, first, n, anchor, bucket, name)``.

    Cuts lie at fixed distances from the anchor, so equal strings fall into pieces with the
    same bucket: the bytes that all strings of a full piece have in common. ``begin`` is where
    each run's document starts in the data.
    """
    nearest, furthest = (anchor - n + 1) // width, anchor // width
    pieces = furthest - nearest + 1
    source = np.repeat(np.arange(len(n)), pieces)
    piece = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + nearest[source]
    high = np.minimum(anchor[source], piece * width + width - 1)
    low = np.maximum((anchor - n + 1)[source], piece * width)
    first, n = (first + anchor)[source] - high, high - low + 1
    at = begin[source] + first
    bucket = refined(grams, at + high - piece * width, LENGTH + 1 - width)
    name = _extent(grams, at, n) if width > 1 else np.zeros(len(at), np.uint64)
    return source, first, n, high, bucket, name


def _locally_reduced(bucket, name, row, first, n, anchor) -> pa.RecordBatch:
    """Rows for the shuffle, at most two for each bucket however many members it has here.

    All but the earliest run of equal text in the batch are known to repeat. When a bucket has
    many different runs, two of them are enough to show that it must be refined, and the
    others go straight to that. Rows already decided are spread by a key of their own.
    """
    order = np.lexsort((first, row, name, bucket))
    new_bucket, new_name = np.ones(len(row), dtype=bool), np.ones(len(row), dtype=bool)
    by_bucket, by_name = bucket[order], name[order]
    new_bucket[1:] = by_bucket[1:] != by_bucket[:-1]
    new_name[1:] = new_bucket[1:] | (by_name[1:] != by_name[:-1])
    different = np.cumsum(new_name)
    ordinal = different - np.maximum.accumulate(np.where(new_bucket, different, 0))
    kind = np.empty(len(row), dtype=np.int64)
    kind[order] = np.where(~new_name, REPEATED, np.where(ordinal > 1, REFINE, COMPARE))
    run = pack(first, n, anchor, kind)
    decided = kind != COMPARE
    own_key = B.pair(row.astype(np.uint64), run.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(decided, own_key, bucket).view(np.int64)),
         pa.array(np.where(decided, np.uint64(0), name).view(np.int64)),
         pa.array(row, pa.int64()), pa.array(run)], names=["bucket", "name", "row", "run"])


def _collect(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]


def first_round(texts: DataFrame) -> DataFrame:
    """Bucket rows of all runs of ``texts`` (row, text)."""
    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            parts = []
            for begin, _, data, offsets in B.text_pieces(batch["text"]):
                document, first, n, anchor, bucket, name = _runs(data, offsets)
                parts.append((bucket, name, rows[begin + document], first, n, anchor))
            if parts:
                yield _locally_reduced(*_collect(parts))

    return texts.select("row", "text").mapInArrow(name_runs, _ROWS)


def settle(rows: DataFrame) -> DataFrame:
    """Decide bucket rows: ``row, run`` of the kinds REPEATED and REFINE.

    In sorted order the first of equal names is the earliest. Buckets with one name are
    finished; the earliest run of each name in the others must be refined.
    """
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, mixed = None, False  # first run of the current bucket, while it may be alone
        last_bucket = last_name = None
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, name, row, run = (c.to_numpy() for c in batch.columns)
            kind = run & 3
            new_bucket = np.ones(len(row), dtype=bool)
            new_bucket[1:] = bucket[1:] != bucket[:-1]
            new_bucket[0] = bucket[0] != last_bucket
            new_name = new_bucket.copy()
            new_name[1:] |= name[1:] != name[:-1]
            new_name[0] |= name[0] != last_name
            group = np.cumsum(new_bucket)  # 0: goes on from the batch before
            names = np.bincount(group, weights=new_name, minlength=group[-1] + 1)
            names[0] += 2 if mixed else held is not None
            several = names > 1
            out = np.where(kind != COMPARE, kind, np.where(new_name, REFINE, REPEATED))
            keep = (out == REPEATED) | (kind != COMPARE) | several[group]
            rows_out, runs_out = row[keep], (run - kind + out)[keep]
            if held is not None and several[0]:
                rows_out, runs_out = np.append(rows_out, held[0]), np.append(runs_out, held[1] + REFINE)
            if group[-1] == 0:
                mixed = mixed or bool(several[0])
                held = None if mixed else held
            else:
                mixed = bool(several[-1])
                at = int(np.searchsorted(group, group[-1]))
                held = None if mixed or kind[at] != COMPARE else (row[at], run[at])
            last_bucket, last_name = bucket[-1], name[-1]
            yield pa.RecordBatch.from_arrays([pa.array(rows_out), pa.array(runs_out)], names=["row", "run"])

    return (rows.repartition("bucket").sortWithinPartitions("bucket", "name", "row", "run")
            .mapInArrow(decide, "row bigint, run bigint"))


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Texts joined with their runs as one list per document."""
    return texts.join(runs.groupBy("row").agg(F.collect_list("run").alias("runs")), "row", how)


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(row of the batch, run)`` of all listed runs, in the order of their starts."""
    lists = batch["runs"]
    counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
    of, runs = np.repeat(np.arange(len(counts)), counts), lists.flatten().to_numpy()
    order = np.lexsort((runs, of))
    return of[order], runs[order]


def next_round(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Bucket rows of the pieces, at most ``width`` starts long, of the runs to refine."""
    def name_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            document, run = _listed(batch)
            parts = []
            for begin, end, data, offsets in B.text_pieces(batch["text"]):
                a, b = np.searchsorted(document, [begin, end])
                if a < b:
                    own = document[a:b]
                    source, *piece, bucket, name = _shorter_runs(
                        B.gram_hashes(data, GRAM), offsets[own - begin], *unpack(run[a:b]), width)
                    parts.append((bucket, name, rows[own[source]], *piece))
            if parts:
                yield _locally_reduced(*_collect(parts))

    return (_with_runs(texts, runs.filter(F.col("run") % 4 == REFINE), "inner")
            .select("row", "text", "runs").mapInArrow(name_pieces, _ROWS))


def cut_passages(texts: DataFrame) -> DataFrame:
    """``row, n_bytes, n_removed, n_spans, kept, spans`` for numbered texts (row, text).

    ``kept`` holds the remaining bytes and ``spans`` the removed runs as ``[first, last + 1]``.
    All rounds after the first are one plan, so they share one shuffle of the texts.
    """
    spark = texts.sparkSession
    texts = texts.select("row", "text")
    folder = new_run_dir(spark, "suffix-buckets")
    settle(first_round(texts)).write.parquet(folder)
    runs = spark.read.schema("row bigint, run bigint").parquet(folder)
    repeats = runs.filter(F.col("run") % 4 == REPEATED)
    for width in WIDTHS:
        runs = settle(next_round(texts, runs, width))
        repeats = repeats.union(runs.filter(F.col("run") % 4 == REPEATED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, run = _listed(batch)
            first, n, _ = unpack(run)
            last = first + n + LENGTH - 1
            cuts = np.searchsorted(document, np.arange(batch.num_rows + 1)).tolist()
            sizes, removed, kept, spans = [], [], [], []
            for i, text in enumerate(batch["text"]):
                raw = (text.as_py() or "").encode()
                own = []
                for a, b in zip(first[cuts[i]:cuts[i + 1]].tolist(), last[cuts[i]:cuts[i + 1]].tolist()):
                    if own and a <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], b)
                    else:
                        own.append([a, b])
                edges = [0, *(x for span in own for x in span), len(raw)]
                sizes.append(len(raw))
                removed.append(sum(b - a for a, b in own))
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([len(s) for s in spans], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept", "spans"])

    return _with_runs(texts, repeats, "left").select("row", "text", "runs").mapInArrow(
        cut, "row bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, "
             "spans array<array<int>>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    Texts are compared as UTF-8 bytes; null counts as empty. Earlier means in a document with
    a smaller doc_id, or further left in the same one. Matches may overlap, never cross
    documents, and are judged on the input, not on what is left of it. Documents with equal or
    null ids are ordered by their text, null ids last. Other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining
    bytes) and spans (the removed runs).
    """
    texts = numbered(docs.select("doc_id", "text"))
    return (texts.select("row", "doc_id").join(cut_passages(texts), "row").drop("row")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def repeated_passage_report(spark, base_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document."""
    texts = numbered(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("doc_id", "text"))
    # Hashed before the ids are joined, so the remaining texts are not shuffled once more.
    found = cut_passages(texts).select("row", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
    return texts.select("row", F.col("doc_id").cast("bigint").alias("doc_id")).join(found, "row").drop("row")
