"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A plain banding scheme computes a fresh group of minhashes for each of its tables. Here two
small collections of minhash groups are computed per document, and a table key is a *pair*,
one group from each collection: 12 + 12 groups give 144 tables for a sixth of the minhashes.
Two texts meet in a table only if they agree on a group of both collections, so groups held
by one text alone are dropped before any pair is formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B
from tutorpulse.llm.graph import connected_components
from tutorpulse.llm.rows import numbered

ROWS_PER_GROUP = 4
GROUPS_PER_SIDE = 12
BLOCK_SHINGLES = 1 << 20

_SIGNATURE = "row bigint, n_shingles bigint, digest binary, parts array<bigint>"


def signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: set size, a 128-bit digest of the shingle set, and its minhash groups."""
    n_hashes = 2 * GROUPS_PER_SIDE * ROWS_PER_GROUP
    factors = np.random.default_rng(7).integers(1, 2**63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        for batch in batches:
            for first, last, data, offsets in B.text_pieces(batch["text"]):
                sets = [np.unique(s) for s in
                        B.shingle_hashes(*B.lower_words(data, offsets), shingle_words)]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                parts = np.zeros((len(sets), 2 * GROUPS_PER_SIDE), dtype=np.uint64)
                if len(full):
                    flat = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for g in range(2 * GROUPS_PER_SIDE):
                        name = np.full(len(full), g, dtype=np.uint64)
                        for k in range(g * ROWS_PER_GROUP, (g + 1) * ROWS_PER_GROUP):
                            name = B.pair(name, np.minimum.reduceat(flat * factors[k], starts))
                        parts[full, g] = name
                lists = pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1, dtype=np.int32) * parts.shape[1],
                    pa.array(parts.reshape(-1).view(np.int64)))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(first, last - first), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), lists],
                    names=["row", "n_shingles", "digest", "parts"])

    return texts.select("row", "text").mapInArrow(sign, _SIGNATURE)


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that join all classes sharing a table key, a star for each key.

    ``classes`` has ``class_id`` and the minhash groups ``parts``. Only groups that two or more
    classes share can take part in a shared key, so the others are dropped first.
    """
    held = classes.select("class_id", F.posexplode("parts").alias("slot", "value"))
    shared = held.groupBy("slot", "value").agg(F.count("*").alias("n")).filter("n > 1")
    kept = (held.join(shared.select("slot", "value"), ["slot", "value"], "left_semi")
            .groupBy("class_id").agg(F.collect_list(F.struct("slot", "value")).alias("held")))
    side_a = F.filter("held", lambda g: g["slot"] < GROUPS_PER_SIDE)
    side_b = F.filter("held", lambda g: g["slot"] >= GROUPS_PER_SIDE)
    keys = (kept.select("class_id", side_b.alias("right"), F.explode(side_a).alias("left"))
            .select("class_id", "left", F.explode("right").alias("right"))
            .select("class_id", F.xxhash64("left", "right").alias("key")))
    hubs = keys.groupBy("key").agg(F.min("class_id").alias("b"), F.max("class_id").alias("most"))
    return (keys.join(hubs.filter("b < most").select("key", "b"), "key")
            .filter("class_id <> b").select(F.col("class_id").alias("a"), "b").distinct())


def _groups(sets: list[np.ndarray], percent: int, known: np.ndarray) -> np.ndarray:
    """A group label per set: sets linked by a similarity of ``percent`` or more share one.

    Sets with equal ``known`` labels are connected from the start, and connected sets need no
    comparison. Each set outside the largest component so far is compared with all sets of a
    fitting size, so no link between components is missed.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    names, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(names), dtype=np.int32)
    label = np.unique(known[order], return_inverse=True)[1]
    members = np.bincount(label)
    largest = int(members.argmax()) if members.max() > 1 else -1
    done = np.zeros(len(sets), dtype=bool)
    while True:
        todo = np.flatnonzero(~done & (label != largest))
        if not len(todo):
            labels = np.empty(len(sets), dtype=np.int64)
            labels[order] = label
            return labels
        q = int(todo[0] if largest >= 0 else todo[len(todo) // 2])
        done[q] = True
        low = int(np.searchsorted(sizes * 100, percent * sizes[q], side="left"))
        high = int(np.searchsorted(sizes * percent, 100 * sizes[q], side="right"))
        mark[flat[bounds[q]:bounds[q + 1]]] = 1
        common = np.add.reduceat(mark[flat[bounds[low]:bounds[high]]], bounds[low:high] - bounds[low])
        mark[flat[bounds[q]:bounds[q + 1]]] = 0
        union = sizes[low:high] + sizes[q] - common
        for y in (np.flatnonzero(100 * common >= percent * union) + low).tolist():
            if label[y] != label[q]:
                label[label == label[y]] = label[q]
        largest = int(np.bincount(label).argmax())


_BLOCK = ["clump", "level", "part"]


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Place the classes of each clump in blocks ``(clump, level, part)`` that fit into a task.

    A clump of up to a million shingles is one block. Larger ones are split by set size, into
    levels so wide that similar sets are at most one level apart, and each level by hash.
    """
    totals = members.groupBy("clump").agg((F.sum("n_shingles") > BLOCK_SHINGLES).alias("large"))
    level = F.floor(F.log("n_shingles") / math.log(101 / percent)).cast("int")
    levelled = members.join(totals, "clump").withColumn("level", F.when(F.col("large"), level).otherwise(0))
    parts = levelled.groupBy("clump", "level").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_parts"))
    part = F.pmod(F.xxhash64("class_id"), F.col("n_parts")).cast("int")
    return levelled.join(parts, ["clump", "level"]).withColumn("part", part).drop("n_parts")


def _centres(large: DataFrame) -> DataFrame:
    """``clump, centre``: the class whose minhash groups most others of its clump share.

    Copies that each changed the original differ more from each other than from it, so the
    original is the text to compare them with.
    """
    held = large.select("clump", "class_id", F.posexplode("parts").alias("slot", "value"))
    shared = held.groupBy("clump", "slot", "value").agg(F.count("*").alias("n"))
    return (held.join(shared, ["clump", "slot", "value"])
            .groupBy("clump", "class_id").agg(F.sum("n").alias("n"))
            .groupBy("clump").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("centre")))


def _compared(texts: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare the texts of each block and chunk: ``a, b, apart``.

    ``placed``: clump, level, part, chunk, class_id, centre (null in small clumps) and root, the
    class that this one is already linked to, or itself. Roots ``a`` found to be connected point
    at one root ``b``, the centre where they reach it. Those of large clumps that do not reach
    it are marked ``apart`` and listed even if they point at themselves.
    """
    keys = [*_BLOCK, "chunk"]
    grouped = (texts.select(F.col("row").alias("class_id"), "text").join(placed, "class_id")
               .select(*keys, "centre", "root", "text")
               .repartition(*keys).sortWithinPartitions(*keys))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in B.groups(batches, keys):
            root, centre = group["root"].to_numpy(), group["centre"][0].as_py()
            sets = [np.unique(s) for _, _, data, offsets in B.text_pieces(group["text"])
                    for s in B.shingle_hashes(*B.lower_words(data, offsets), shingle_words)]
            _, place = np.unique(_groups(sets, percent, root), return_inverse=True)
            least = np.full(len(root), np.iinfo(np.int64).max)
            np.minimum.at(least, place, root)
            apart = np.full(len(root), centre is not None)
            if centre is not None:
                reached = np.unique(place[root == centre])
                least[reached] = centre
                apart = ~np.isin(place, reached)
            told = (root != least[place]) | apart
            yield pa.RecordBatch.from_arrays(
                [pa.array(root[told], pa.int64()), pa.array(least[place][told], pa.int64()),
                 pa.array(apart[told])], names=["a", "b", "apart"])

    return grouped.mapInArrow(compare, "a bigint, b bigint, apart boolean")


def confirmed_links(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int
                    ) -> DataFrame:
    """Edges ``(a, b)`` that connect the classes of a clump whose full sets are similar enough.

    ``members``: class_id, clump, n_shingles and the minhash groups ``parts``. A clump that fits
    into one block is compared in one task. In a larger one every block also gets the clump's
    centre, so near copies of one text are linked after a single pass over them. Only classes
    that do not reach the centre in their own block visit the other blocks of fitting sizes.
    """
    placed = _blocks(members, percent).checkpoint()
    large = placed.filter("large")
    centres = _centres(large)
    own = placed.join(centres, "clump", "left").select(*_BLOCK, "class_id", "n_shingles", "centre").checkpoint()
    guests = (own.filter("centre IS NOT NULL").select(*_BLOCK, "centre").distinct()
              .join(own.filter("class_id = centre").select("clump", *[F.col(c).alias(f"own_{c}") for c in _BLOCK[1:]]),
                    "clump")
              .filter("level <> own_level OR part <> own_part")
              .select(*_BLOCK, F.col("centre").alias("class_id"), "centre"))
    first = (own.select(*_BLOCK, "class_id", "centre").union(guests)
             .withColumn("root", F.col("class_id")).withColumn("chunk", F.lit(0)))
    found = _compared(texts, first, shingle_words, percent).checkpoint()
    apart = found.filter("apart").select(F.col("a").alias("class_id"), F.col("b").alias("root"))
    links = found.filter("a <> b").select("a", "b")
    if apart.isEmpty():
        return links

    hosts = (own.filter("centre IS NOT NULL").join(apart, "class_id", "left")
             .withColumn("apart", F.col("root").isNotNull())
             .withColumn("root", F.coalesce("root", "centre")).checkpoint())
    loose = hosts.filter("apart")
    chunks = loose.groupBy("clump", "level").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_chunks"))
    # A chunk is named by its number and its own level, so that chunks of two levels stay apart.
    chunk = F.pmod(F.xxhash64("class_id"), F.col("n_chunks")).cast("int") * 3 + F.col("step") + 1
    visits = (loose.join(chunks, ["clump", "level"])
              .withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
              .select("clump", (F.col("level") + F.col("step")).alias("level"), chunk.alias("chunk"),
                      "class_id", "centre", "root", F.col("level").alias("own_level"), F.col("part").alias("own_part"))
              .join(hosts.select(*_BLOCK).distinct(), ["clump", "level"])
              .filter("level <> own_level OR part <> own_part"))
    columns = [*_BLOCK, "chunk", "class_id", "centre", "root"]
    second = (hosts.join(visits.select(*_BLOCK, "chunk").distinct(), _BLOCK).select(*columns)
              .union(visits.select(*columns)))
    return links.union(_compared(texts, second, shingle_words, percent).filter("a <> b").select("a", "b"))


def similar_groups(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``row, n_shingles, root`` for numbered texts (row, text): the least row of each group.

    Texts with equal sets form one class first, so thousands of exact copies cost one
    comparison. Candidates come from shared table keys: two sets at a threshold of 0.85 miss
    each other with a chance of about 0.03 %. Each link is confirmed on the full sets.
    """
    signed = signatures(texts, shingle_words).checkpoint()
    classes = (signed.filter("n_shingles > 0").groupBy("digest")
               .agg(F.min("row").alias("class_id"), F.first("parts").alias("parts"),
                    F.first("n_shingles").alias("n_shingles")).checkpoint())
    clumps = connected_components(candidate_edges(classes)).withColumnRenamed("component", "clump")
    members = (classes.join(clumps, classes["class_id"] == clumps["node"])
               .select("class_id", "n_shingles", "clump", "parts"))
    found = connected_components(confirmed_links(texts, members, shingle_words, percent))
    roots = (classes.join(found, classes["class_id"] == found["node"], "left")
             .select("digest", F.coalesce("component", "class_id").alias("root")))
    full = signed.filter("n_shingles > 0").join(roots, "digest").select("row", "n_shingles", "root")
    return full.union(signed.filter("n_shingles = 0").select("row", "n_shingles", "row"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    ASCII white space and A-Z counts as a-z. A text with fewer than ``shingle_words`` words is
    one shingle; a text without words (or null) is linked with nothing, not even its equals.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept. Exactly one row of a group is kept, the one with the smallest doc_id; of
    rows that repeat an id one stays, and rows with a null id only where nothing else does.
    """
    texts = numbered(docs.select("doc_id", "text"))
    names = texts.select("row", F.col("doc_id").cast("bigint").alias("doc_id"))
    heads = names.select(F.col("row").alias("root"), F.col("doc_id").alias("component_id"))
    return (similar_groups(texts, shingle_words, percent).join(names, "row").join(heads, "root")
            .select("doc_id", "n_shingles", "component_id", (F.col("row") == F.col("root")).alias("kept")))


def near_duplicate_report(spark, base_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity 0.85 or more."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85)
