"""WARC archives, clustering and importance resampling against plain versions, on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tutorpulse.llm import centroids, importance, warc

PAGES = "page_id bigint, url string, html string, digest string, size int, original bigint"


def inner_record(text):
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n"


@pytest.fixture(scope="module")
def page_rows():
    rng = random.Random(4)
    tricky = ["", None, "WARC/1.1\r\n", "a" * 3000, "é\r\n\r\nñ\n" * 30, inner_record("trap"),
              "x" + inner_record("one") + inner_record("two") + "WARC/1.1\r\n", inner_record("y" * 9000)[:-9],
              "HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n", "Content-Length: 3\r\nWARC/1.1\r\nContent-Length: -4\r\n\r\n"]
    texts = tricky + tricky[3:7] + ["copy"] * 40 + ["<p>" + "z" * rng.randrange(500) for _ in range(60)]
    rows = [(i, None if i % 7 == 0 else f"http://example.com/{i} x", t, "clash", 1, 2) for i, t in enumerate(texts)]
    return rows + [(500, "u", "twice", None, None, None)] * 2 + [(None, "u", "twice", None, None, None), (None, "u", "alone", None, None, None)]


def expected_records(rows, least_bytes=0):
    largest = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", -1))
    out = []
    for page_id, _, html, *_ in rows:
        raw, top = (html or "").encode(), largest.get(html or "")
        again = len(raw) >= least_bytes and top is not None and (page_id is None or page_id < top)
        out.append((page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                    "revisit" if again else "response", top if again else None))
    return Counter(out)


@pytest.mark.parametrize("least_bytes,block", [(0, "128m"), (5, "777b"), (0, "3000b")])
def test_archives_round_trip(spark, page_rows, least_bytes, block):
    """Also when files are read in many small blocks, whose borders fall anywhere."""
    pages = spark.createDataFrame(page_rows, PAGES).repartition(3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = warc.archive_round_trip(pages, least_bytes).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, got)) == expected_records(page_rows, least_bytes)


def test_archives_keep_every_byte(spark, page_rows, tmp_path):
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(page_rows, PAGES).coalesce(1), folder)
    got = warc.read_archives(spark, folder, with_payload=True).filter("record_type = 'response'").collect()
    assert {bytes(r.payload).decode() for r in got} == {r[2] or "" for r in page_rows}
    raw = next((tmp_path / "warc").glob("part-*")).read_bytes()
    at = 0  # a plain reader, record after record
    for n in range(len(page_rows)):
        head, _, rest = raw[at:].partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        at += len(head) + 8 + int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert raw[at - 4:at] == b"\r\n\r\n"
    assert at == len(raw)


def test_no_pages(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], PAGES)).count() == 0


def nearest(vector, centers):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centers))


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1, 0, 1]) / 2 + rng.gauss(0, 0.01) for _ in range(64)]) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 400)]                  # many equal vectors
    rows += [(400, None), (401, [0.1] * 63), (402, [0.1] * 63 + [None]), (403, [0.1] * 63 + [math.inf]),
             (404, [math.nan] * 64), (405, []), (406, [1e30] * 64), (7, rows[7][1]), (None, rows[8][1])]
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is None or i < 400]
    order = sorted((v for v in kept if v[0] is not None), key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centers = [v for _, v in order[:8]]
    for _ in range(10):
        groups = [[] for _ in centers]
        for _, v in kept:
            groups[nearest(v, centers)[1]].append(v)
        centers = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centers)]
    found = [(i, *nearest(v, centers)) for i, v in kept]
    total = Counter()
    for _, distance, c in found:
        total[c] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    got = centroids.cluster_embeddings(frame).collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, c, d, total[c], sum(total.values()), names[c]) for i, d, c in found)


def test_ties_and_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0] * 64), (2, [0.0] * 64)], "vec_id bigint, embedding array<float>")
    assert {r.cluster for r in centroids.cluster_embeddings(frame).collect()} == {0}
    assert centroids.cluster_embeddings(frame.limit(0)).count() == 0
    middle = centroids.Tournament(np.array([[4, 0], [0, 0], [2, 2]]))
    assert middle.nearest(np.array([[2, 0], [2, 1], [1, 2]])).tolist() == [0, 2, 2]


def word_list(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(8)
    vocabulary = ["Data", "École", "x" * 90, "naïve", "spark", "ÀÉ", "7up", "the", "of"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "!?", "word-" * 5000, "the " * 20, "the " * 19]
    docs = [(i * 977 - 5000, t) for i, t in enumerate(texts)]
    target = ["the data of data", None, "École 7UP"]
    counts = [Counter(zlib.crc32(w.encode()) % 10000 for t in part for w in word_list(t)) for part in (texts, target)]
    s, t = counts
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in range(10000)]
    want = []
    for doc_id, text in docs:
        own = word_list(text)
        weight = sum(gain[zlib.crc32(w.encode()) % 10000] for w in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[3], r[0]) for r in want if r[1] >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:len(able) * 10 // 100])}
    got = importance.resample(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4),
                              spark.createDataFrame([(x,) for x in target], "text string"))
    assert {tuple(r) for r in got.collect()} == {(*r, ranks.get(r[0])) for r in want}


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "a " * 30)], "doc_id bigint, text string")
    target = spark.createDataFrame([], "text string")
    assert sorted(r.n_features for r in importance.resample(docs, target).collect()) == [0, 30]
    assert importance.resample(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("bits,block", [(11, 5), (14, 1 << 17)])
def test_radix_positions_sort(spark, bits, block):
    rng = random.Random(9)
    rows = [(rng.choice([-(1 << 62), -3, 0, 5, 5, 5, 1 << 50]), rng.randrange(-40, 40)) for _ in range(300)]
    frame = spark.createDataFrame(rows, "a bigint, b bigint").repartition(4)
    from pyspark.sql import functions as F
    keys = {"first": importance.sort_key(F.col("a"), descending=True), "second": importance.sort_key(F.col("b"))}
    got = importance.radix_positions(frame, keys, bits, block).orderBy("position").collect()
    assert [r.position for r in got] == list(range(300))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1]))
