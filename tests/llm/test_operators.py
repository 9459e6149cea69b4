"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows include nulls, empty and very long texts, repeated rows and ids, and extra columns with
names that the operators use themselves.
"""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tutorpulse.llm import buffers, decontamination, language, licenses, near_duplicates, quality
from tutorpulse.llm import repeated_passages, source_mix, token_counts, url_filter, winnowing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int"
WORDS = [a + b for a in "ba ko li mu ne po ra su ti vé".split() for b in "da fe gi lo nu rs".split()]


def words(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base, shared = words(rng, 120), words(rng, 60)
    out = [base, base, base + " end", base.upper(), None, "", " \n ", "one", "One", "two words"]
    for k in range(12):
        copy = base.split()
        for _ in range(k // 2):
            copy[rng.randrange(120)] = rng.choice(WORDS)
        out += [" ".join(copy), words(rng, 30) + " " + shared + "\n" + words(rng, 20)]
    out += ["ab" * 150, words(rng, 20000), words(rng, 40)]
    return [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", None, "clash", 7) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text, k):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


@pytest.mark.parametrize("k,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, k, percent):
    sets = {r[0]: shingles(r[1], k) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs, k, percent).collect()}
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Copies of one text, of a shorter cut of it and of a relative, split into small blocks."""
    rng = random.Random(4)
    base = words(rng, 150).split()
    relative = base[:11] + words(rng, 12).split() + base[23:]
    texts = []
    for source in (base, base[:128], relative):
        for k in range(25):
            copy = list(source)
            for _ in range(k % 5):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for percent in (80, 90, 97):
        sets = [shingles(t, 3) for t in texts]
        group = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if g == old else g for g in group]
        # All texts as one clump, whatever their minhashes say.
        signed = near_duplicates.signatures(docs.withColumnRenamed("doc_id", "row"), 3)
        members = signed.selectExpr("row class_id", "n_shingles", "7L clump", "parts")
        for block in (300, 2000, 1 << 20):
            monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
            links = near_duplicates.confirmed_links(
                docs.withColumnRenamed("doc_id", "row"), members, 3, percent)
            found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
            assert [found.get(i, i) for i in range(len(texts))] == group


def test_one_row_stays_of_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x")], "doc_id bigint, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 1, False), (1, 1, False), (1, 1, True)]


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = set()
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(raw[p:p + 100])
        want[i] = (len(raw), len(gone), sum(p - 1 not in gone for p in gone),
                   bytes(b for p, b in enumerate(raw) if p not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == want


def test_benchmark_leaks(spark, docs, rows):
    rng = random.Random(2)
    item = words(rng, 40)
    changed = item.split()
    changed[0] = "other"
    more = [(100, words(rng, 9) + " " + item.replace("a", "A") + " " + words(rng, 9)), (101, " ".join(changed)),
            (102, words(rng, 80)), (103, "short item")]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short item")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_leaks(texts, items).collect()}
    assert got == {(100, 1, 9), (101, 1, 0), (103, 4, 0)}
    assert decontamination.benchmark_leaks(texts, items.limit(0)).collect() == []


def test_source_mix(docs, rows):
    got = source_mix.mixed_documents(docs).collect()
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size
    assert sum(r.taken for r in got) == pytest.approx(sum(sizes.values()), abs=3)
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mixed_documents(docs.repartition(5)).collect()))


def test_source_mix_tells_the_order(docs):
    served = {}
    got = source_mix.mixed_documents(docs).collect()
    assert all((r.finish is None) == (r.taken == 0) for r in got)
    for r in sorted((r for r in got if r.taken), key=lambda r: r.finish):
        served[r.source] = min(served.get(r.source, 0) + r["size"], round(r.target))
        assert r.finish == pytest.approx(served[r.source] / r.target)


def test_winnowing_finds_shared_passages(spark):
    rng = random.Random(3)
    shared = words(rng, 12)
    texts = [words(rng, 50) + shared + words(rng, 9), shared + words(rng, 99), "tiny", "tiny", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in winnowing.document_fingerprints(docs).collect()}
    assert set(got[0].hashes) & set(got[1].hashes)
    assert got[2].hashes == got[3].hashes and len(got[2].hashes) == 1 and not got[4].hashes and not got[5].hashes
    assert winnowing.hashes_of(pa.array(texts)) == [got[i].hashes for i in range(6)]
    assert winnowing.document_fingerprints(docs.limit(0)).count() == 0
    places = got[0].positions
    assert max(b - a for a, b in zip(places, places[1:])) <= winnowing.WINDOW


def test_url_rules(spark):
    urls = ["https://a.com/x", "https://Example.COM/en/1?q", "http://www.example.com/en/1", "http://example.com",
            "http://b.net/es/1", "http://b.net/de/", "notexample", None, "http://spam-farm.example.org/a",
            "x://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("com/", "allow"), 1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"),
                   3: (None, "allow"), 4: ("net/es/", "block"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "block"), 9: ("com/", "allow")}
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_blocked_domains_cover_subdomains(spark):
    urls = ["http://www.casino-win.example.org/a", "http://spam-farm.example.org", "http://a.b.free-bets.example.net/",
            "http://m.ads-track.example.com", "http://notspam-farm.example.org/", "http://example.org/",
            "http://spam-farm.example.org.test/", "http://www.casino-win.example.com/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4
    none = url_filter.judge_urls(pages, blocked_domains=())
    assert {r.verdict for r in none.collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filter.build_cascade(universe.filter("rand(1) < 0.1").checkpoint(), universe)
    listed = universe.filter("rand(1) < 0.1").collect()
    got = universe.filter(url_filter.is_listed(levels, F.col("key"))).collect()
    assert len(levels) > 1 and set(got) == set(listed)


def test_license_templates(spark):
    texts = ["Released under the MIT License. mit\nlicense", "Apache License, Version 2.0", "apache license 2",
             "Copyright (c) 2020 Some One. All rights reserved", "copyright a b c d e all rights reserved",
             "permit license", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(8)] == [
        "mit", "apache,apache-2.0", "apache,apache-2.0", "copyright-notice", "copyright-notice", "", "", ""]
    assert got[3].score > got[4].score
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].n_words) == (2, 3, 5, 7)
    assert got[7].n_words == 0 and got[7].first_word is None
    assert all(r.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").lower()))
               for i, r in got.items())


def test_reserved_rights_need_no_copyright_words(spark):
    texts = ["Some text.\nAll rights reserved.", "(c) 2020 Some One, all rights reserved", "all rights", "copyright 2020"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: "copyright-notice", 1: "copyright-notice", 2: "", 3: ""}
    strict = {"notice": "copyright {4} all rights reserved"}
    docs = spark.createDataFrame([(4, "copyright a b c d all rights reserved"),
                                  (5, "copyright a b c d e all rights reserved")], "doc_id int, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, templates=strict).collect()}
    assert got == {4: "notice", 5: ""}


def test_whole_license_texts(spark):
    def filled(text, optional, name):
        """The license as a made-up project would print it, in a comment."""
        text = re.sub(r"\[([^]]*)\]", r"\1" if optional else "", text)
        return "// " + re.sub(r"\{\d+\}", name, text).strip().replace("\n", "\n// ")

    wordings = licenses.LICENSE_TEXTS
    texts, want = [], []
    for label, text in wordings.items():
        for optional, name in ((True, "Acme"), (False, "")):
            texts.append("Some words before. " + filled(text, optional, name) + " And after.")
            want.append(label)
        words = filled(text, True, "Acme").split()
        texts.append(" ".join(words[:-2] + ["never"] + words[-2:]))  # mandatory wording is broken
        want.append(None)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: set(r.labels.split(",")) & set(wordings) for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [{label} if label else set() for label in want]


@pytest.fixture(scope="module")
def two_tongues(spark):
    """Made-up texts of two languages, and of two qualities: one language is in capitals."""
    rng = random.Random(4)
    tongues = {"aa": "bada kofe ligi".split(), "bb": "muta nesu pori".split()}
    made = [(i, " ".join(rng.choice(tongues[t]) + rng.choice("nrs") for _ in range(5 + i % 40)), t)
            for i in range(400) for t in ["aa" if i % 2 else "bb"]]
    docs = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 34 !", "aa")], "doc_id int, text string, lang string")
    unseen = {i: t for i, _, t in made if zlib.crc32(str(i).encode()) % 4 == 2}
    return docs, unseen


def test_language_of_documents_not_learned_from(spark, two_tongues):
    docs, unseen = two_tongues
    got = {r.doc_id: r for r in language.identify(docs, language.fit_languages(docs)).collect()}
    assert len(unseen) > 80 and sum(got[i].lang_pred == t for i, t in unseen.items()) >= 0.98 * len(unseen)
    assert sum(got[i].rejected for i in unseen) <= 3
    assert (got[900].lang_pred, got[901].lang_pred, got[901].score, got[901].rejected) == ("und", "und", 0.0, True)
    assert {r.lang_pred for r in language.identify(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_quality_of_documents_not_learned_from(spark, two_tongues):
    docs, unseen = two_tongues
    bad = docs.withColumn("text", F.when(F.col("lang") == "aa", F.upper("text")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("lang") == "bb").cast("int").alias("quality"))
    model = quality.fit_quality(bad, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(bad, model).collect()}
    assert sum((scores[i] > 0.5) == (t == "bb") for i, t in unseen.items()) >= 0.98 * len(unseen)
    assert 0 <= scores[900] <= 1
    assert quality.score_quality(bad.limit(0), model).count() == 0


def test_scores_depend_on_the_own_text_alone():
    rng = random.Random(7)
    texts = ["ok", "", "bada", "ok", "x" * 97, "né", " a ", "kofe ligi " * 400] + [words(rng, n) for n in (1, 9, 30, 200)]
    tongue = language.fit([(words(rng, 30), "aa") for _ in range(20)] + [("zyx wvu " * 9, "bb")] * 20)
    marks = quality.fit([(words(rng, 30), 1) for _ in range(20)] + [("ZYX WVU " * 9, 0)] * 20, steps=30)

    def scored(order):
        column = pa.array([texts[i] for i in order])
        out = {}
        for first, last, data, offsets in buffers.text_pieces(column, limit=3000):
            logits = tongue.logits(data, offsets)
            rows = np.column_stack([logits, tongue.probabilities(logits), marks.scores(data, offsets)])
            out |= {order[first + k]: rows[k].tolist() for k in range(last - first)}
        return out

    alone = {i: scored([i])[i] for i in range(len(texts))}
    assert alone[0] == alone[3]
    for _ in range(20):
        assert scored(rng.sample(range(len(texts)), len(texts))) == alone


def test_token_totals_do_not_count_a_batch_twice(spark, tmp_path):
    single_bytes = {"bytes": {bytes([b]): b for b in range(256)}}
    kinds, table = "sign int, source string, lang string, text string", str(tmp_path / "totals")
    load = spark.createDataFrame([(1, "s", "en", "abcd"), (1, "s", "en", None), (1, None, "en", "xy")], kinds)
    change = spark.createDataFrame([(-1, "s", "en", "abcd"), (1, "s", "en", "abcdef")], kinds)
    token_counts.commit_batch(token_counts.token_deltas(load, single_bytes), table, "1")
    for _ in range(2):
        token_counts.commit_batch(token_counts.token_deltas(change, single_bytes), table, "2")
    got = {(r.source, r.documents, r.tokens) for r in token_counts.token_totals(spark, table).collect()}
    assert got == {("s", 2, 6), (None, 1, 2)}


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, "no such text in any document")], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == docs.columns
        mix = corpus_pipeline.mix_sources(spark, table, str(tmp_path))
        assert (mix.count() > 0) == (table.count() > 0) and "taken" in mix.columns
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert {0, 4, 5}.issubset({r.doc_id for r in kept.collect()}) and kept.filter("doc_id = 1").count() == 0


def test_pipeline_mix_holds_what_is_taken(spark, docs, rows, tmp_path):
    texts = {r[0]: r[1] for r in rows}
    taken = {r.doc_id: r.taken for r in source_mix.mixed_documents(docs).collect()}
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    held = dict.fromkeys(taken, 0)
    for r in mix:
        assert len(r.text.encode().split()) == r.taken > 0
        assert r.text == texts[r.doc_id] if r.taken == r["size"] else r.text in texts[r.doc_id]
        held[r.doc_id] += r.taken
    assert held == taken
    assert any(texts[i] and texts[i].strip() and not n for i, n in taken.items())
    assert len({(r.doc_id, r["pass"]) for r in mix}) == len(mix) > len({r.doc_id for r in mix})
    assert any(r.taken < r["size"] for r in mix)
    assert [r.finish for r in mix] == sorted(r.finish for r in mix)
