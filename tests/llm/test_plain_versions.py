"""Corpus operators against plain Python versions, on random rows made up for the tests."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from tutorpulse.llm import licenses, source_mix, url_filter


def plain_targets(sizes, weights, passes):
    """Share all words by weight; sources above their cap keep it, and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = Fraction(sum(sizes.values())), set(sizes), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > passes * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = Fraction(passes * sizes[s])
            left -= target[s]
        free -= over
    return target


def test_source_targets(spark):
    rng = random.Random(5)
    cases = [{"a": 5, "b": 5000, "c": 7, None: 1}, {"only": 9}, {"a": 0, "b": 4}, {None: 3, "É": 100, "Z": 1, "a": 40}]
    cases += [{f"s{k}": int(10 ** rng.uniform(0, 4)) for k in range(rng.randrange(2, 9))} for _ in range(6)]
    for sizes in cases:
        for weights, passes in (((1, 2, 3), 3), ((5, 1), 1)):
            table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
            got = {r.source: r.target for r in source_mix.source_targets(table, weights, passes).collect()}
            want = plain_targets(sizes, weights, passes)
            assert got.keys() == want.keys()
            assert all(abs(got[s] - float(want[s])) < 1e-6 * max(1, want[s]) for s in want), sizes


def plain_verdict(url, rules, domains):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule in rules:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append(rule)
    rule = max(fitting, key=len, default=None)
    listed = any(host == d or host.endswith("." + d) for d in domains)
    return host, path, rule, rules[rule] if rule else "block" if listed else "allow"


def test_url_verdicts(spark):
    rng = random.Random(6)
    hosts = ["com", "example.com", "www.Example.com", "example", "www", "net", "Ads", "É", "spam-farm", "org", ""]
    pieces = ["/en/", "/es/", "/fr", "/", "?q=/en/", "#x", "en/", "://", "\n", " "]
    urls = [None, "", "://", "http:/example.com/en/"]
    for _ in range(1500):
        host = ".".join(rng.choice(hosts) for _ in range(rng.randrange(1, 5)))
        host = rng.choice([host, rng.choice(hosts)])
        urls.append(rng.choice(["http://", "HTTPS://", "://", ""]) + host
                    + "".join(rng.choice(pieces) for _ in range(rng.randrange(4))))
    domains = ("ads.net", "spam-farm.example.org", "org")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").repartition(3)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, blocked_domains=domains).collect()}
    want = {i: plain_verdict(u, url_filter.RULES, domains) for i, u in enumerate(urls)}
    assert got == want
    assert {v[2] for v in want.values()} == {None, *url_filter.RULES}

    # The same list as a table, among names that no page has.
    rows = [(d.upper(),) for d in domains] + [(d,) for d in domains] + [(None,), ("",)]
    rows += [(f"a{i}.b{i % 7}.example",) for i in range(20_000)]
    table = spark.createDataFrame(rows, "domain string")
    listed = url_filter.judge_urls(pages, blocked_domains=table).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in listed} == want
    none = url_filter.judge_urls(pages, blocked_domains=table.limit(0)).collect()
    assert {r.page_id: r.verdict for r in none} == {
        i: plain_verdict(u, url_filter.RULES, ())[3] for i, u in enumerate(urls)}


def test_license_phrases(spark):
    rng = random.Random(8)
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    vocabulary = ["MIT", "mit", "License", "license", "apache", "general", "Public", "émit", "mit2", "the"]
    gaps = [" ", "\n", ", ", " - ", "7", "_"]
    texts = [None, "", "license mit", "mit license" * 2]
    texts += ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for label, phrase in phrases.items() for k in range(len(found))
                  if found[k:k + len(phrase)] == phrase]
        starts = [k for k, _ in places]
        assert got[i] == (len(found), len(places), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted({label for _, label in places}))), text
