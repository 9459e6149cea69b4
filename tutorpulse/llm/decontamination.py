"""Benchmark decontamination: SimHash over item-sized windows, then exact similarity.

Every benchmark item has a 64-bit SimHash of its weighted word shingles. A document's windows
of the same number of words get theirs, and two fingerprints at most 19 bits apart must agree
on at least one of 20 blocks, so looking the blocks up in 20 tables finds every item within
that radius. Each candidate is then compared shingle by shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 19
#: 64 bits in RADIUS + 1 blocks: four of four bits, sixteen of three.
BLOCK_BITS = (4,) * 4 + (3,) * 16
SLICE_BYTES = 16 << 20


def weighted_shingles(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of one word sequence and their weights: the bytes of their words.

    Long words say more about a text than short ones. Fewer words than a shingle takes form a
    single shingle.
    """
    names = B.shingle_hashes(hashes, np.array([0, len(hashes)]), SHINGLE_WORDS)[0]
    sums = np.concatenate([[0], np.cumsum(lengths)])
    size = min(SHINGLE_WORDS, len(hashes))
    return names, (sums[size:] - sums[:-size])[:len(names)] if size else sums[:0]


_BITS = np.arange(64, dtype=np.uint64)


def fingerprints(names: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start: the sign of each bit's weighted sum."""
    signed = ((names[:, None] >> _BITS & np.uint64(1)).astype(np.int64) * 2 - 1) * weights[:, None]
    sums = np.zeros((len(names) + 1, 64), dtype=np.int64)
    np.cumsum(signed, axis=0, out=sums[1:])
    on = sums[starts + size] - sums[starts] > 0
    return (on.astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


def _blocks(prints: np.ndarray) -> np.ndarray:
    shifts = np.cumsum((0, *BLOCK_BITS[:-1])).astype(np.uint64)
    masks = np.array([(1 << b) - 1 for b in BLOCK_BITS], dtype=np.uint64)
    return (prints[:, None] >> shifts & masks).astype(np.int64)


class ItemIndex:
    """A bounded slice of the benchmark: fingerprints, block tables and full shingle weights."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words, self.weights, prints = [], [], [], []
        for item_id, text in items:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            starts, ends, _ = B.word_spans(data, np.array([0, len(data)]), B.SPACED)
            if not len(starts):
                continue
            names, weights = weighted_shingles(B.span_hashes(B.LOWER[data], starts, ends), ends - starts)
            self.ids.append(item_id)
            self.words.append(len(starts))
            self.weights.append(_bag(names, weights))
            prints.append(fingerprints(names, weights, np.array([0]), len(names))[0])
        self.words = np.array(self.words, dtype=np.int64)
        self.prints = np.array(prints, dtype=np.uint64)
        blocks = _blocks(self.prints)
        self.tables = [[np.flatnonzero(blocks[:, k] == v) for v in range(1 << bits)]
                       for k, bits in enumerate(BLOCK_BITS)]
        pairs = sorted((name, n) for bag, n in zip(self.weights, self.words.tolist()) for name in bag)
        self.names = np.array([name for name, _ in pairs], dtype=np.uint64)
        self.sizes = np.array([n for _, n in pairs], dtype=np.int64)

    def within_radius(self, window: np.uint64, n_words: int) -> np.ndarray:
        """Items of ``n_words`` words whose fingerprints differ in at most RADIUS bits."""
        sharing = np.unique(np.concatenate(
            [table[v] for table, v in zip(self.tables, _blocks(np.array([window]))[0])]))
        sharing = sharing[self.words[sharing] == n_words]
        return sharing[np.bitwise_count(self.prints[sharing] ^ window) <= RADIUS]


def _bag(names: np.ndarray, weights: np.ndarray) -> dict[int, int]:
    bag: Counter = Counter()
    for name, weight in zip(names.tolist(), weights.tolist()):
        bag[name] += weight
    return dict(bag)


def _similarity(one: dict[int, int], two: dict[int, int]) -> float:
    common = sum(min(w, two[k]) for k, w in one.items() if k in two)
    total = sum(one.values()) + sum(two.values()) - common
    return common / total if total else 0.0


def leaks(index: ItemIndex, hashes: np.ndarray, lengths: np.ndarray, names: np.ndarray,
          weights: np.ndarray) -> dict[int, tuple[float, int, int]]:
    """Best ``(similarity, first word, words)`` per item found in one document.

    A window can be similar to an item only if it holds one of its shingles, so fingerprints
    are taken of the windows around such shingles; all others have similarity 0.
    """
    place = np.minimum(np.searchsorted(index.names, names), len(index.names) - 1)
    hits = np.flatnonzero(index.names[place] == names)
    found: dict[int, tuple[float, int, int]] = {}
    if not len(hits):
        return found
    around: dict[int, set[int]] = {}
    for hit in hits.tolist():
        low, high = np.searchsorted(index.names, names[hit]), np.searchsorted(index.names, names[hit], "right")
        for n in set(index.sizes[low:high].tolist()):
            n_shingles = max(1, n - SHINGLE_WORDS + 1)
            last = max(0, len(names) - n_shingles)
            around.setdefault(n, set()).update(range(max(0, hit - n_shingles + 1), min(hit, last) + 1))
    for n, starts in around.items():
        size = min(max(1, n - SHINGLE_WORDS + 1), len(names))
        at = np.array(sorted(starts))
        for start, window in zip(at.tolist(), fingerprints(names, weights, at, size)):
            bag = None
            for i in index.within_radius(window, n).tolist():
                bag = bag or _bag(names[start:start + size], weights[start:start + size])
                score = _similarity(bag, index.weights[i])
                if score >= LEAST_SIMILARITY and score > found.get(index.ids[i], (0.0, 0, 0))[0]:
                    found[index.ids[i]] = (score, start, min(n, len(hashes)))
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, first_word, n_words``.

    Words are separated by white space and A-Z counts as a-z. A window as long as the item
    leaks it when their weighted 5-word shingles have a similarity of 0.8 or more; the best
    window of each document and item is reported. An item of fewer than five words says too little
    to condemn a longer text, so it only matches documents of exactly those words. Null or empty
    texts and items match nothing. Clean documents have no row, repeated rows one each. Benchmarks larger than 16 MB are searched in slices, one pass
    over the documents each, so what a task holds stays bounded.
    """
    items = (benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
             .filter("text IS NOT NULL AND item_id IS NOT NULL"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_slices = size // SLICE_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = None
    for k in range(n_slices):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_slices)) == k).collect()
        part = _search(texts, ItemIndex([tuple(r) for r in own]))
        found = part if found is None else found.unionByName(part)
    return found


def _search(texts: DataFrame, index: ItemIndex) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for first, last, data, offsets in B.text_pieces(batch["text"]):
                if not len(index.names):
                    continue
                starts, ends, first_word = B.word_spans(data, offsets, B.SPACED)
                hashes = B.span_hashes(B.LOWER[data], starts, ends)
                shingles = B.shingle_hashes(hashes, first_word, SHINGLE_WORDS)
                sizes = np.array([len(s) for s in shingles])
                flat = np.concatenate(shingles)
                place = np.minimum(np.searchsorted(index.names, flat), len(index.names) - 1)
                hit = np.flatnonzero(index.names[place] == flat)
                for d in np.unique(np.searchsorted(np.cumsum(sizes), hit, "right")).tolist():
                    a, b = first_word[d], first_word[d + 1]
                    lengths = (ends - starts)[a:b]
                    names, weights = weighted_shingles(hashes[a:b], lengths)
                    doc_id = batch["doc_id"][first + d].as_py()
                    rows += [(doc_id, item, *best) for item, best in
                             sorted(leaks(index, hashes[a:b], lengths, names, weights).items())]
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return texts.mapInArrow(
        search, "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int")


def benchmark_leak_report(spark, base_dir: str) -> DataFrame:
    """All benchmark items that appear in documents."""
    base = base_dir.rstrip("/")
    return benchmark_leaks(spark.read.parquet(f"{base}/documents.parquet"),
                           spark.read.parquet(f"{base}/benchmark.parquet"))
