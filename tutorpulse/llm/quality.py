"""Document quality from a small convolutional network over bytes, written in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B
from tutorpulse.llm.labelled import drawn, held_out, training_rows

FILTERS = 8
WIDTH = 4
CHUNK = 128
STRIDE = 96
SAMPLE_PER_LABEL = 1500


@dataclass
class QualityModel:
    """``taps[j][byte]`` is what a byte at place j of a filter's window adds to each filter."""

    taps: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every byte; windows reach past the end into zero bytes."""
        padded = np.concatenate([data, np.zeros(WIDTH - 1, dtype=np.uint8)])
        out = self.taps[0][padded[:len(data)]]
        for j in range(1, WIDTH):
            out += self.taps[j][padded[j:j + len(data)]]
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One probability per document from the chunks that cover it, and from nothing else."""
        lengths = np.diff(offsets)
        n_chunks = np.maximum(1, -(-(lengths - (CHUNK - STRIDE)) // STRIDE))
        doc = np.repeat(np.arange(len(lengths)), n_chunks)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
        data, first, last = B.set_apart(data, offsets, WIDTH - 1, 0)
        starts = first[doc] + place * STRIDE
        ends = np.minimum(starts + CHUNK, last[doc])
        logits = np.zeros(len(doc))
        full = np.flatnonzero(ends > starts)
        if len(full):
            seen = np.concatenate([self.responses(data), np.zeros((1, FILTERS), np.float32)])
            borders = np.stack([starts[full], ends[full]], axis=1).reshape(-1)
            pooled = np.maximum.reduceat(seen, borders, axis=0)[::2]
            # Not a matrix product, whose rounding may depend on the number of rows.
            logits[full] = (np.maximum(pooled, 0) * self.weights).sum(1)
        mean = np.bincount(doc, logits, len(lengths)) / n_chunks
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -40, 40)))


def fit(rows: list[tuple[str, int]], steps: int = 1500, batch: int = 32, chunks: int = 4,
        rate: float = 0.02, seed: int = 4) -> QualityModel:
    """Adam on random chunks of random documents, equally many of either label.

    Scores are therefore chances as if both labels were equally common, however rare one is.
    """
    rng = np.random.default_rng(seed)
    texts = [np.frombuffer(t.encode(), dtype=np.uint8) for t, _ in rows]
    labels = np.array([int(label) for _, label in rows])
    usable = [np.flatnonzero((labels == k) & np.array([len(t) > 0 for t in texts], dtype=bool)) for k in (0, 1)]
    theta = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    moment, spread = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    if not all(len(u) for u in usable):
        rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS),
                            float(np.log(rate_of_ones / (1 - rate_of_ones))))
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(u, batch // 2) for u in usable])
        windows = np.zeros((batch, chunks, CHUNK + WIDTH - 1), dtype=np.uint8)
        for i, d in enumerate(picked):
            for c in range(chunks):
                first = int(rng.integers(0, max(1, len(texts[d]) - CHUNK + 1)))
                piece = texts[d][first:first + CHUNK]
                windows[i, c, :len(piece)] = piece
        seen = sum(theta[0][j][windows[..., j:j + CHUNK]] for j in range(WIDTH))
        best = seen.argmax(2)
        pooled = np.take_along_axis(seen, best[:, :, None], 2)[:, :, 0]
        active = np.maximum(pooled, 0)
        p = 1 / (1 + np.exp(-np.clip((active @ theta[1]).mean(1) + theta[2], -40, 40)))
        error = (p - labels[picked]) / batch
        back = error[:, None, None] / chunks * theta[1] * (pooled > 0)
        grads = [np.zeros_like(theta[0]), (error[:, None, None] / chunks * active).sum((0, 1)),
                 np.array([error.sum()])]
        filters = np.broadcast_to(np.arange(FILTERS), best.shape)
        for j in range(WIDTH):
            at = np.take_along_axis(windows, best + j, 2)
            np.add.at(grads[0][j], (at, filters), back)
        for k, g in enumerate(grads):
            g = g + 1e-5 * theta[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            theta[k] -= rate * (1 - step / (steps + 1)) * moment[k] / (1 - 0.9 ** step) / (
                np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(theta[0].astype(np.float32), theta[1], float(theta[2][0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1) of each whole text; null counts as empty.

    A text's score depends on nothing but the text, so equal texts get equal scores. Repeated rows
    are scored each time, and an empty table gives no rows.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in B.text_pieces(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(model.scores(data, offsets))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id bigint, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn ``labels.quality`` from a bounded sample of labelled texts outside the test rows.

    The sample is drawn from ids alone, so that texts are never shuffled: its about
    ``2 * per_label`` ids are broadcast to the scan of the documents. Of an id's differing
    labels the lower one counts.
    """
    marks = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    present = marks.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = F.broadcast(drawn(present, "quality", per_label))
    return fit(training_rows(docs.select("doc_id", "text").dropna().join(sample, "doc_id"), "quality"))


def quality_report(spark, base_dir: str) -> DataFrame:
    """Quality score of every document, with the rows set aside for testing marked."""
    base = base_dir.rstrip("/")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
