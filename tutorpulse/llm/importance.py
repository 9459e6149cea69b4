"""Drawing documents that resemble a target text collection, by importance resampling.

Words are counted in hashed buckets, in the corpus and in the target. A document's weight adds up
how much more common its words are in the target. Random noise from the document's id is added and
the highest scores are drawn, which samples without replacement in proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B
from tutorpulse.session import shared_dir

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Bits per pass of the radix sort, and rows per block of positions.
DIGIT_BITS = 14
BLOCK_ROWS = 1 << 17
_LONG_WORD = 64


def _crc_steps() -> np.ndarray:
    """What each byte value adds to a CRC-32, from the polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = steps >> np.uint32(1) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


CRC_STEPS = _crc_steps()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte string ``data[start:end]``, one byte of all of them at a time."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    first = starts[order]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    # How many strings are longer than i bytes; the longest come first.
    longer = len(order) - np.cumsum(np.bincount(np.minimum(lengths, _LONG_WORD), minlength=_LONG_WORD + 1))
    for i in range(_LONG_WORD):
        n = int(longer[i])
        if not n:
            break
        crc[:n] = CRC_STEPS[(crc[:n] ^ data[first[:n] + i]) & np.uint32(255)] ^ crc[:n] >> np.uint32(8)
    out = np.empty(len(order), dtype=np.uint32)
    out[order] = ~crc
    for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
        out[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
    return out


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket of every word, per document first word)`` of a piece, A-Z lower-cased."""
    low = B.LOWER[data]
    starts, ends, first_word = B.word_spans(low, offsets, B.ALPHANUMERIC)
    return crc32_of_spans(low, starts, ends) % np.uint32(BUCKETS), first_word


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``, over all rows.

    Tasks and Spark add up; one number per bucket reaches Spark's driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in B.text_pieces(batch["text"]):
                counts += np.bincount(word_buckets(data, offsets)[0], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])],
                                         names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket int, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more common it is in the target."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel-distributed number that depends on the id alone."""
    name = "" if doc_id is None else doc_id
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score`` of every whole text; null counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in B.text_pieces(batch["text"]):
                buckets, first_word = word_buckets(data, offsets)
                sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(gain[buckets])])
                weight = sums[first_word[1:]] - sums[first_word[:-1]]
                ids = batch["doc_id"].slice(first, last - first)
                luck = np.array([noise(i, seed) for i in ids.to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(first_word).astype(np.int64)), pa.array(weight), pa.array(weight + luck)],
                    names=["doc_id", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, n_features bigint, weight bigint, score bigint")


def sort_key(value: Column, descending: bool = False) -> Column:
    """A 64-bit number whose unsigned order is the order of ``value`` (null first)."""
    smallest = F.lit(-(1 << 63))
    known = F.coalesce(value, smallest)
    return (F.bitwise_not(known) if descending else known).bitwiseXOR(smallest)


def radix_positions(rows: DataFrame, keys: dict[str, Column], digit_bits: int = DIGIT_BITS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``position``, each row's place (from 0) when sorted by the ``sort_key`` columns.

    A least-significant-digit radix sort: every pass is a stable counting sort by one digit of the
    keys, the last key's lowest digit first. Rows are counted per digit and block of positions;
    sums of these counts tell where each block's rows with a digit begin, and a row's rank among
    them gives its new position. No task sees more than a block's rows of one digit, however many
    rows are equal. Rows with equal keys keep the order in which they were read. Digits in which all
    rows agree need no pass.
    """
    shared_dir(rows.sparkSession)
    at = F.monotonically_increasing_id()
    now = (rows.withColumns(keys).withColumn("position", at)
           .withColumn("block", F.shiftright("position", 33)).checkpoint())
    ranges = now.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.bit_and, F.bit_or)]).first()
    passes = []
    for key in reversed(list(keys)):
        differing = ((ranges[f"bit_and_{key}"] or 0) ^ (ranges[f"bit_or_{key}"] or 0)) & ((1 << 64) - 1)
        passes += [(key, shift) for shift in range(0, 64, digit_bits)
                   if differing >> shift & ((1 << digit_bits) - 1)]
    # Also with nothing to sort by, one pass turns the order of reading into positions.
    for key, shift in passes or [(next(iter(keys)), 0)]:
        digit = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << digit_bits) - 1)).cast("int")
        dealt = now.withColumn("digit", digit)
        counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
        earlier_blocks = (Window.partitionBy("digit").orderBy("block")
                          .rowsBetween(Window.unboundedPreceding, -1))
        # At most 2**digit_bits rows, so one ordered window over them stays small.
        smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
        starts = (counts.withColumn("ahead", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)))
                  .join(digits, "digit").select("digit", "block", (F.col("before") + F.col("ahead")).alias("start")))
        rank = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
        now = (dealt.withColumn("rank", rank).join(starts, ["digit", "block"])
               .withColumn("position", F.col("start") + F.col("rank") - 1)
               .withColumn("block", F.floor(F.col("position") / block_rows))
               .select(*now.columns).checkpoint())
    return now.select(*rows.columns, "position")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` only if drawn.

    Of the documents with at least ``least_words`` words, the given percentage with the highest
    scores is drawn; of equal scores the smaller id comes first, and of rows that repeat an id any.
    Null texts have no words. An empty target or corpus gives all words nearly equal gains.
    """
    shared_dir(docs.sparkSession)
    scored = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)), seed).checkpoint()
    enough = F.col("n_features") >= least_words
    able = scored.filter(enough)
    n_drawn = able.count() * percent // 100
    placed = radix_positions(able, {"by_score": sort_key(F.col("score"), descending=True),
                                    "by_id": sort_key(F.col("doc_id"))})
    rank = F.when(F.col("position") < n_drawn, F.col("position") + 1)
    return (placed.select(*scored.columns, rank.alias("rank"))
            .unionByName(scored.filter(~enough).withColumn("rank", F.lit(None).cast("bigint"))))


def resampling_report(spark, base_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, with everyone's score."""
    base = base_dir.rstrip("/")
    return resample(spark.read.parquet(f"{base}/documents.parquet"),
                    spark.read.parquet(f"{base}/benchmark.parquet"))
