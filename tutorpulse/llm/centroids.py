"""Centroid clustering of embeddings in whole numbers, with bisector tests in place of distances.

The points as near to one centroid as to another lie on a plane. Which side a vector is on is the
sign of one linear expression, whose normal and threshold are worked out once per pair. A vector
finds its centroid in a tournament: the winner so far meets the next centroid, and each test
eliminates one of the two. Everything is a whole number, so results don't depend on how Spark
splits or orders the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.session import new_run_dir

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Beyond this, squared distances of 64 components may not fit into 64 bits.
LARGEST_COMPONENT = 1 << 27
_PIECE_ROWS = 4096


class Tournament:
    """Integer normals and thresholds of the planes halfway between centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid; of equally near ones, the smallest."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        apart = vectors - self.centroids[winner]
        return np.einsum("nd,nd->n", apart, apart)


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: every usable embedding as packed 32-bit integers ``floor(scale * x)``.

    Left out are embeddings that are null, of another length, or have a component that is null,
    not finite or too large for exact distances (``LARGEST_COMPONENT``).
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), dimensions), False)
            batch = batch.filter(fits)
            # Nulls turn into NaN.
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            scaled = np.floor(values.reshape(-1, dimensions) * scale)
            usable = (np.abs(scaled) <= LARGEST_COMPONENT).all(1)
            packed = scaled[usable].astype(np.int32)
            ends = np.arange(len(packed) + 1, dtype=np.int32) * (4 * dimensions)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(pa.array(usable)),
                 pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(packed)])],
                names=["vec_id", "vector"])

    return embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        pack, "vec_id bigint, vector binary")


def _pieces(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    for first in range(0, len(column), _PIECE_ROWS):
        part = column.slice(first, _PIECE_ROWS)
        yield np.frombuffer(b"".join(part.to_pylist()), dtype=np.int32).reshape(-1, dimensions).astype(np.int64)


def cluster_sums(vectors: DataFrame, tournament: Tournament) -> dict[int, tuple[int, int, list[int]]]:
    """``cluster: (vectors, summed distance, componentwise sums)`` over all vectors, exact.

    A task adds up its own vectors, Spark adds up the tasks, and only one number per cluster and
    component reaches Spark's driver.
    """
    k, dimensions = tournament.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), dtype=np.int64)  # the last column counts
        apart = [0] * k  # unbounded Python integers
        for batch in batches:
            for own in _pieces(batch["vector"], dimensions):
                winner = tournament.nearest(own)
                distances = tournament.distances(own, winner)
                for c in np.unique(winner).tolist():
                    mine = winner == c
                    sums[c, :-1] += own[mine].sum(0)
                    sums[c, -1] += mine.sum()
                    apart[c] += sum(distances[mine].tolist())
        totals = [[*row, d] for row, d in zip(sums.tolist(), apart)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), dimensions + 2), pa.int32()),
             pa.array(np.tile(np.arange(dimensions + 2), k), pa.int32()),
             pa.array([str(v) for row in totals for v in row])], names=["cluster", "place", "total"])

    totals = (vectors.select("vector").mapInArrow(add_up, "cluster int, place int, total string")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found = {(r.cluster, r.place): int(r.total) for r in totals.collect()}
    return {c: (found.get((c, dimensions), 0), found.get((c, dimensions + 1), 0),
                [found.get((c, d), 0) for d in range(dimensions)]) for c in range(k)}


def first_centroids(vectors: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose hashed ids are smallest; fewer if there aren't as many."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    return np.array([np.frombuffer(r.vector, dtype=np.int32) for r in rows], dtype=np.int64).reshape(-1, dimensions)


def cluster_embeddings(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                       seed: int = SEED, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Each round assigns all vectors, then moves every centroid to the rounded-down mean of its
    vectors; a centroid without vectors stays. Unusable embeddings have no row (see
    ``whole_vectors``), repeated rows count each time, and an empty table gives no rows. The packed
    vectors are written once to the shared folder, as every round reads them.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "whole-vectors")
    whole_vectors(embeddings, dimensions, scale).write.parquet(folder)
    vectors = spark.read.schema("vec_id bigint, vector binary").parquet(folder)
    centroids = first_centroids(vectors, clusters, seed, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        for c, (n, _, sums) in cluster_sums(vectors, Tournament(centroids)).items():
            if n:
                centroids[c] = [total // n for total in sums]
    tournament = Tournament(centroids)
    inertia = [d for _, d, _ in cluster_sums(vectors, tournament).values()] if len(centroids) else []
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for own in _pieces(batch["vector"], dimensions):
                winner = tournament.nearest(own)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].slice(at, len(own)), pa.array(winner, pa.int32()),
                     pa.array(tournament.distances(own, winner)),
                     pa.array([inertia[c] for c in winner.tolist()], pa.int64()),
                     pa.array([sum(inertia)] * len(own), pa.int64()),
                     pa.array([names[c] for c in winner.tolist()], pa.string())],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])
                at += len(own)

    return vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
                                      "inertia bigint, centroid_sha256 string")


def cluster_report(spark, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with how tight the clusters are."""
    return cluster_embeddings(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
