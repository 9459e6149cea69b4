"""License scans with templates compiled to token automata.

A template is license wording with two kinds of mark-up: ``[words]`` may be missing, and
``{n}`` stands for up to n words of any kind (a name, a year). The rest is mandatory and must
appear word for word; case and punctuation don't count. Optional parts may not be nested.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorpulse.llm import buffers as B
from tutorpulse.llm.license_texts import LICENSE_TEXTS

#: Short names whose every occurrence counts.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

#: Longer wording: short notices, then whole texts, with their optional and replaceable parts.
TEMPLATES = {
    "apache-2.0": "apache license [version] 2 [0]",
    "gpl-2.0": "gnu general public license [as published by the free software foundation either] version 2",
    "gpl-3.0": "gnu general public license [as published by the free software foundation either] version 3",
    "cc-by-nc-4.0": "licensed under [a] [creative commons] cc by nc 4 [0]",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files [the software] to deal in the software "
        "without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons "
        "to whom the software is furnished to do so subject to the following conditions the "
        "above copyright notice and this permission notice [including the next paragraph] shall "
        "be included in all copies or substantial portions of the software"),
    "copyright-notice": "[copyright] [c] {4} all rights reserved",
    **LICENSE_TEXTS,
}

ANY = -1
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Automaton:
    """States are places in the wording; ``moves[state]`` maps a word to the next states."""

    def __init__(self, wording: str, word_ids: dict[str, int]):
        self.moves: list[list[tuple[int, int]]] = [[]]
        self.skips: dict[int, int] = {}
        for optional, free, plain in re.findall(r"\[([^]]*)\]|\{(\d+)\}|([^\s\[\]{}]+)", wording):
            first = len(self.moves) - 1
            for word in _WORD.findall((optional or plain).translate(_LOWER)):
                self._append(word_ids.setdefault(word, len(word_ids)))
            for _ in range(int(free or 0)):
                self.skips[len(self.moves) - 1] = len(self.moves)
                self._append(ANY)
            if optional:
                self.skips[first] = len(self.moves) - 1
        self.final = len(self.moves) - 1
        self.first_words = {word for state in self._reach({0}) for word, _ in self.moves[state]}

    def _append(self, word: int) -> None:
        self.moves[-1].append((word, len(self.moves)))
        self.moves.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            to = self.skips.get(todo.pop())
            if to is not None and to not in states:
                states.add(to)
                todo.append(to)
        return states

    def match(self, words: list[int]) -> int:
        """Length of the longest accepted run of words from the first one; 0 if none."""
        states, longest = self._reach({0}), 0
        for n, word in enumerate(words, 1):
            states = self._reach({to for s in states for want, to in self.moves[s] if want in (word, ANY)})
            if self.final in states:
                longest = n
            if not states:
                break
        return longest


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License wording in every whole text.

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased. Returns
    per document: doc_id, n_words, n_base (places of all phrases), first_word and last_word
    (smallest and largest start of those, from 0; null without any), base_labels, labels
    (phrases' and templates'; distinct, sorted, comma-joined, empty without any) and score, the
    largest share of a wording's length that a match covers. Null counts as an empty text.
    """
    word_ids: dict[str, int] = {}
    base = {label: Automaton(text, word_ids) for label, text in phrases.items()}
    more = {label: Automaton(text, word_ids) for label, text in templates.items()}
    vocabulary = [w.encode() for w in word_ids]
    ends = np.cumsum([len(w) for w in vocabulary])
    hashes = B.span_hashes(np.frombuffer(b"".join(vocabulary), dtype=np.uint8),
                           ends - [len(w) for w in vocabulary], ends)
    order = np.argsort(hashes)
    known = hashes[order]
    first_words = np.array(sorted(set().union(*(a.first_words for a in [*base.values(), *more.values()]))))

    def scan_one(words: np.ndarray, starts: list[int]) -> tuple:
        places, base_labels, labels, score = [], set(), set(), 0.0
        for start in starts:
            begin = int(words[start])
            for group in (base, more):
                for label, automaton in group.items():
                    if begin in automaton.first_words and (
                            n := automaton.match(words[start:start + automaton.final].tolist())):
                        labels.add(label)
                        score = max(score, n / automaton.final)
                        if group is base:
                            places.append(start)
                            base_labels.add(label)
        return (len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(labels)), score)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in B.text_pieces(batch["text"]):
                low = B.LOWER[data]
                starts, stops, first_word = B.word_spans(low, offsets, B.ALPHANUMERIC)
                found = B.span_hashes(low, starts, stops)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                words = np.where(known[place] == found, order[place], len(order))
                begins = np.flatnonzero(np.isin(words, first_words))
                cuts = np.searchsorted(begins, first_word)
                rows = [scan_one(words[a:b], (begins[i:j] - a).tolist()) if j > i
                        else (0, None, None, "", "", 0.0)
                        for a, b, i, j in zip(first_word[:-1], first_word[1:], cuts[:-1], cuts[1:])]
                types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(np.diff(first_word), pa.int64()),
                     *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word",
                           "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


def license_report(spark, base_dir: str) -> DataFrame:
    """License wording found in every document."""
    return scan_licenses(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
