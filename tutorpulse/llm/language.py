"""Language identification from averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tutorpulse.llm import buffers as B
from tutorpulse.llm.labelled import drawn, held_out, training_rows

BUCKETS = 1 << 15
DIMENSIONS = 16
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 500


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3- and 4-byte strings at each position, and which of them count.

    Strings may begin or end with white space (a word's border) but not contain it inside.
    """
    low = LOWER_SPACED[data].astype(np.uint32)
    padded = np.concatenate([low, np.full(4, 32, dtype=np.uint32)])
    three = padded[:-4] | padded[1:-3] << np.uint32(8) | padded[2:-2] << np.uint32(16)
    four = three | padded[3:-1] << np.uint32(24)
    inner = padded[1:-3] != 32
    both = np.stack([three * np.uint32(2654435761), four * np.uint32(2246822519)])
    return both >> np.uint32(17), np.stack([inner, inner & (padded[2:-2] != 32)])


LOWER_SPACED = np.where(B.SPACED, B.LOWER, 32).astype(np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per bucket, its share in each language's logit
    temperature: float
    least_confidence: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of averaged logits for each document of a piece, from its own text alone."""
        data, starts, ends = B.set_apart(data, offsets, 4, 32)
        buckets, valid = subwords(data)
        out = np.zeros((len(starts), len(self.languages)))
        full = np.flatnonzero(ends > starts)
        if len(full):
            borders = np.stack([starts[full], ends[full]], axis=1).reshape(-1)
            n = np.add.reduceat(valid.sum(0), borders)[::2]
            for k in range(len(self.languages)):
                own = self.scores[:, k]
                sums = np.add.reduceat((own[buckets] * valid).sum(0), borders)[::2]
                out[full, k] = sums / np.maximum(n, 1)
        return out

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        e = np.exp((logits - logits.max(1, keepdims=True)) / self.temperature)
        return e / e.sum(1, keepdims=True)


def fit(rows: list[tuple[str, str]], epochs: int = 6, rate: float = 0.6, seed: int = 3
        ) -> LanguageModel:
    """Train by stochastic gradient descent on spans of random length, then calibrate.

    A fifth of the rows is kept back: it sets the softmax temperature (smallest log loss) and
    the confidence below which a text is rejected (one in a thousand right answers at most).
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in rows})
    texts = [(np.frombuffer(t.encode(), dtype=np.uint8), languages.index(lang)) for t, lang in rows if t]
    order = rng.permutation(len(texts))
    kept_back, used = order[:len(texts) // 5], order[len(texts) // 5:]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            data, label = texts[i]
            span = int(min(len(data), 20 * 2 ** rng.uniform(0, 7)))
            first = int(rng.integers(0, len(data) - span + 1))
            buckets, valid = subwords(data[first:first + span])
            found, counts = np.unique(buckets[valid], return_counts=True)
            if not len(found):
                continue
            share = counts / counts.sum()
            hidden = share @ embed[found]
            z = hidden @ output
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            embed[found] -= step * len(found) ** 0.5 * share[:, None] * back
    model = LanguageModel(languages, (embed @ output).astype(np.float32), 1.0, 0.0)
    held = [texts[i] for i in kept_back]
    if held:
        logits = np.concatenate([model.logits(d, np.array([0, len(d)])) for d, _ in held])
        truth = np.array([label for _, label in held])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.05, 5, 40), key=loss)
        p = model.probabilities(logits)
        right = p.max(1)[p.argmax(1) == truth]
        if len(right):
            model.least_confidence = float(min(0.5, np.quantile(right, 0.001)))
    return model


LANGUAGE_TYPE = T.StructType([T.StructField("lang_pred", T.StringType()),
                              T.StructField("score", T.DoubleType()),
                              T.StructField("rejected", T.BooleanType())])


def language_of(model: LanguageModel | None, text: str = "text") -> Column:
    """``lang_pred, score, rejected`` of a whole text, as one column.

    A text's result depends on nothing but the text, so equal texts get equal results. Null texts
    and texts without letters are ``und`` with score 0, as is everything when there was nothing to
    learn from (``model`` is None). Of equally likely languages the first in the alphabet counts. ``rejected`` also marks texts whose
    calibrated confidence is below the model's threshold; they keep their best guess.
    """
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for first, last, data, offsets in B.text_pieces(texts):
            own = texts.slice(first, last - first).to_pylist()
            known = np.array([model is not None and t is not None and any(map(str.isalpha, t))
                              for t in own])
            name, score = np.full(len(own), UNKNOWN, dtype=object), np.zeros(len(own))
            if known.any():
                p = model.probabilities(model.logits(data, offsets))
                name[known] = np.array(model.languages, dtype=object)[p.argmax(1)][known]
                score[known] = p.max(1)[known]
            names.append(name)
            scores.append(score)
            rejected.append(~known | (score < (model.least_confidence if model else 0.0)))
        columns = [np.concatenate(c) if c else np.zeros(0) for c in (names, scores, rejected)]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.float64(), pa.bool_()])],
            names=["lang_pred", "score", "rejected"])

    return arrow_udf(predict, LANGUAGE_TYPE)(F.col(text))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every document."""
    return (docs.select("doc_id", language_of(model).alias("found"))
            .select("doc_id", "found.lang_pred", "found.score", "found.rejected"))


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages labelled in ``docs.lang``, from a bounded sample of each."""
    rows = training_rows(drawn(docs.select("doc_id", "text", "lang"), "lang", per_language), "lang")
    return fit(rows) if rows else None


def language_report(spark, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the rows set aside for testing marked."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    found = identify(docs, fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
