"""Document fingerprints by winnowing: the least k-gram hash of every window, with its place.

Two texts that share a passage of at least ``WINDOW + GRAM - 1`` bytes share at least one
selected hash, wherever the passage stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tutorpulse.llm import buffers as B

GRAM = 8
WINDOW = 32
_PLACE_BITS = np.uint64(24)


def select_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, position, hash)`` of the selected grams of a piece, in order.

    Of equal hashes in a window the rightmost counts. A text too short for a full window keeps
    all its grams, and a text shorter than a gram is one gram.
    """
    hashes = B.gram_hashes(data, GRAM) >> _PLACE_BITS
    lengths = np.diff(offsets)
    doc, position = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(hashes) >= WINDOW:
        # Hash and place in one number: the minimum is the least hash, rightmost if tied.
        low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
        places = low - np.arange(len(hashes), dtype=np.uint64) % (low + np.uint64(1))
        least = hashes << _PLACE_BITS | places
        step = 1
        while step < WINDOW:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        full = lengths >= GRAM + WINDOW - 1
        counts = np.where(full, lengths - (GRAM + WINDOW - 2), 0)
        of = np.repeat(np.arange(len(lengths)), counts)
        start = offsets[:-1][of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        offset = (low - (least[start] & low)).astype(np.int64)
        at = start + (offset - start) % (1 << int(_PLACE_BITS))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (of[1:] != of[:-1])
        doc.append(of[new])
        position.append(at[new])
    short = np.flatnonzero((lengths >= GRAM) & (lengths < GRAM + WINDOW - 1))
    for d in short.tolist():
        own = np.arange(offsets[d], offsets[d + 1] - GRAM + 1)
        doc.append(np.full(len(own), d))
        position.append(own)
    doc, position = np.concatenate(doc), np.concatenate(position)
    chosen = hashes[position] if len(position) else np.zeros(0, np.uint64)
    tiny = np.flatnonzero((lengths > 0) & (lengths < GRAM))
    doc = np.concatenate([doc, tiny])
    position = np.concatenate([position, offsets[:-1][tiny]])
    chosen = np.concatenate([chosen, B.span_hashes(data, offsets[:-1][tiny], offsets[1:][tiny]) >> _PLACE_BITS])
    order = np.lexsort((position, doc))
    doc, position, chosen = doc[order], position[order], chosen[order]
    return doc, position - offsets[:-1][doc], chosen


PRINT_TYPE = T.StructType([T.StructField("hashes", T.ArrayType(T.LongType())),
                           T.StructField("positions", T.ArrayType(T.IntegerType()))])


@arrow_udf(PRINT_TYPE)
def winnow(texts: pa.Array) -> pa.Array:
    """Selected hashes (40 bits each) and their byte positions for every text.

    Null and empty texts select nothing. Equal texts give equal results.
    """
    counts, hashes, positions = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for first, last, data, offsets in B.text_pieces(texts):
        doc, position, chosen = select_grams(data, offsets)
        counts.append(np.bincount(doc, minlength=last - first))
        hashes.append(chosen.astype(np.int64))
        positions.append(position.astype(np.int32))
    ends = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(hashes))),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(positions)))],
        names=["hashes", "positions"])


def hashes_of(texts: pa.Array) -> list[list[int]]:
    """The selected hashes of every text, in the order of their places."""
    out = []
    for first, last, data, offsets in B.text_pieces(texts):
        doc, _, chosen = select_grams(data, offsets)
        ends = np.searchsorted(doc, np.arange(last - first), side="right").tolist()
        chosen = chosen.tolist()
        out += [chosen[a:b] for a, b in zip([0, *ends], ends)]
    return out


def shared_part(one: list[int], two: list[int]) -> float:
    """Share (0 to 1) of two fingerprints' distinct hashes that both have; 1 if both are empty."""
    all_hashes = set(one) | set(two)
    return len(set(one) & set(two)) / len(all_hashes) if all_hashes else 1.0


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, hashes, positions`` of every whole text.

    Hashes are in the order of their byte positions. Null and empty texts have none, equal texts
    equal ones, repeated rows a row each, and an empty table gives no rows.
    """
    return docs.select("doc_id", winnow("text").alias("print")).select("doc_id", "print.*")
