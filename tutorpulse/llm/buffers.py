"""Vectorized work on the UTF-8 bytes of many documents at once.

Arrow hands a batch's texts over as one byte buffer plus offsets. The helpers here split a
batch into pieces of bounded size (so memory does not depend on the batch) and find and hash
the words of a whole piece with a few numpy passes instead of one Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of a word when words are separated by space, tab, line feed, VT, FF and CR.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of a word when words consist of digits, a-z and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for an ordered pair of 64-bit names."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + mix(right))


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, last row + 1, bytes, offsets)`` pieces.

    A piece holds about ``limit`` bytes; a longer text makes a piece of its own. Nulls count
    as empty texts. ``offsets`` has one entry more than the piece has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None
            else np.zeros(0, dtype=np.uint8))
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def set_apart(data: np.ndarray, offsets: np.ndarray, gap: int, fill: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends)`` of a piece with ``gap`` bytes ``fill`` behind every document.

    Windows of up to ``gap + 1`` bytes that begin in one document then never see the next.
    """
    lengths = np.diff(offsets)
    shifts = gap * np.arange(len(lengths))
    spaced = np.full(len(data) + gap * len(lengths), fill, dtype=np.uint8)
    spaced[np.arange(len(data)) + np.repeat(shifts, lengths)] = data
    return spaced, offsets[:-1] + shifts, offsets[1:] + shifts


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, per document first word)`` of all maximal runs of ``word_bytes``.

    Words never cross from one document into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edge = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[0::2], bounds[1::2]
    if len(joined):
        starts = np.sort(np.concatenate([starts, joined]))
        ends = np.sort(np.concatenate([ends, joined]))
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        inverse = pow(_STEP, -1, 1 << 64)
        for name, base in (("up", _STEP), ("down", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, from one running sum."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length``-byte string of ``data``, by start position."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:len(data) + 1 - length])


def shingle_hashes(word_hashes: np.ndarray, first_word: np.ndarray, size: int
                   ) -> list[np.ndarray]:
    """Per document, one hash for each run of ``size`` words, in order, repeats included.

    A document with fewer words has one shingle, its whole word sequence; one without words
    has none. ``first_word`` holds the documents' word offsets.
    """
    n = len(word_hashes) - size + 1
    rolled = word_hashes[:max(n, 0)]
    for i in range(1, size):
        rolled = pair(rolled, word_hashes[i:n + i] if n > 0 else word_hashes[:0])
    out = []
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
        if b - a >= size:
            out.append(rolled[a:b - size + 1])
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for i in range(a, b):
                whole = pair(whole, word_hashes[i:i + 1])
            out.append(whole)
        else:
            out.append(word_hashes[:0])
    return out


def lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word hashes, per document first word)`` of space-separated words, A-Z lower-cased."""
    starts, ends, first_word = word_spans(data, offsets, SPACED)
    return span_hashes(LOWER[data], starts, ends), first_word


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each, across batch borders.

    The input must be sorted (or at least clustered) by ``keys``, none of them null.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch[k].to_numpy(zero_copy_only=False)) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            now = tuple(c[a] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)
