"""URL filtering with exact Bloom filter cascades, in native expressions only.

A Bloom filter of the listed keys also lets some unlisted keys pass. All keys that will ever
be asked about are known here (the corpus's own URLs), so a second filter can encode exactly
those false positives, a third the listed keys that pass the second by mistake, and so on until
none are left. The level at which a key first fails then tells whether it is listed, without
error and without a join.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules are a host, with all its subdomains, and the start of a path. The longest one wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Advertising domains; they count, with all their subdomains, where no rule fits.
BLOCKED_DOMAINS = tuple(
    f"{name}.example.{ending}" for ending in ("com", "net", "org")
    for name in ("ads-track", "adult-x", "casino", "casino-win", "cheap-pills", "free-bets", "spam-farm"))


def _lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased, and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class BloomFilter:
    """Bits of a Bloom filter in 32-bit words; ``rounds`` bits are set for each key."""

    words: list[int]
    level: int
    rounds: int

    @staticmethod
    def places(key: Column, level: int, rounds: int, n_words: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(32 * n_words))
                for i in range(rounds)]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, false_positives: float, level: int) -> BloomFilter:
        """Built by the cluster; only the finished words, not the keys, reach the driver."""
        rounds = max(1, round(-math.log2(false_positives)))
        n_words = max(1, math.ceil(1.45 * rounds * n_keys / 32))
        place = F.explode(F.array(*cls.places(F.col("key"), level, rounds, n_words))).alias("place")
        filled = (keys.select(place).groupBy(F.floor(F.col("place") / 32).alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 AS int))")).alias("bits")))
        words = [0] * n_words
        for row in filled.collect():
            words[row["word"]] = row["bits"]
        return cls(words, level, rounds)

    def may_hold(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for place in self.places(key, self.level, self.rounds, len(self.words)):
            word = F.get(words, F.floor(place / 32).cast("int"))
            found = found & (F.getbit(word, F.pmod(place, F.lit(32)).cast("int")) == 1)
        return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell listed from unlisted among the ``key`` column of ``universe``.

    ``universe`` must hold distinct keys. The first filter lets about as many unlisted keys
    pass as there are listed ones, which bounds the whole cascade by a few dozen bits for each
    listed key; each further level halves what is left.
    """
    inside = universe.join(listed, "key", "left_semi").checkpoint()
    outside = universe.join(listed, "key", "left_anti")
    n_inside, levels = inside.count(), []
    share = min(0.5, max(1, n_inside) / max(1, universe.count()))
    while n_inside:
        levels.append(BloomFilter.of(inside, n_inside, share, len(levels)))
        passing = outside.filter(levels[-1].may_hold(F.col("key"))).checkpoint()
        inside, outside, n_inside, share = passing, inside, passing.count(), 0.5
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Exact membership for keys of the cascade's universe; false for null."""
    answer = F.lit(len(levels) % 2 == 1)
    for n, level in reversed(list(enumerate(levels))):
        answer = F.when(level.may_hold(key), answer).otherwise(F.lit(n % 2 == 1))
    return F.coalesce(answer, F.lit(False))


def _rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every piece of a URL that could be a rule, longest first.

    Rules have few shapes (labels of the host, length of the path), and a URL has one candidate
    for each shape it is long enough for.
    """
    shapes = sorted({(r.split("/", 1)[0].count(".") + 1, len(r) - r.index("/")) for r in rules})
    labels = F.split(host, r"\.")
    pieces = [F.when((F.size(labels) >= n) & (F.length(path) >= size),
                     F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, size)))
              for n, size in shapes]
    return F.reverse(F.array_sort(F.transform(
        F.array_compact(F.array(*pieces)),
        lambda key: F.struct(F.length(key).alias("length"), key.alias("key")))))


def _domains(host: Column, sizes: list[int]) -> Column:
    """The host and the domains above it, of the given numbers of labels."""
    labels = F.split(host, r"\.")
    return F.array_compact(F.array(*[
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sizes]).cast("array<string>"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES,
               blocked_domains: DataFrame | Sequence[str] = BLOCKED_DOMAINS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for the ``url`` of every page.

    ``rules`` map a host and the start of a path to ``allow`` or ``block``; the longest that
    fits decides. URLs without a fitting rule are blocked if their host is a blocked domain or
    a subdomain of one, else allowed. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Any number of pages may share a host.

    ``blocked_domains`` may also be a table with a column ``domain``, such as a public block list of
    millions of names; case, null and repeated rows don't matter. Filters hold only the names that
    occur among the pages, in a few dozen bits each.
    """
    spark = pages.sparkSession

    def listing(keys: Sequence[str]) -> DataFrame:
        return spark.range(1).select(F.explode(F.lit(list(keys)).cast("array<string>")).alias("key"))

    listed = (blocked_domains.select(_lower(F.col("domain")).alias("key")).filter("key <> ''")
              if isinstance(blocked_domains, DataFrame) else listing(blocked_domains))
    # A name has at most 127 labels, so this stays short whatever the list.
    sizes = sorted(r[0] for r in listed.select(F.size(F.split("key", r"\."))).distinct().collect())
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    candidates = (parts.withColumn("candidates", _rule_keys(F.col("host"), F.col("path"), list(rules)))
                  .withColumn("domains", _domains(F.col("host"), sizes)))
    universe = (candidates.select(F.explode("candidates.key").alias("key"))
                .union(candidates.select(F.explode("domains"))).distinct().checkpoint())

    allowed = build_cascade(listing([k for k, v in rules.items() if v == "allow"]), universe)
    blocked = build_cascade(listing([k for k, v in rules.items() if v == "block"]), universe)
    domains = build_cascade(listed, universe)
    fitting = F.filter("candidates.key", lambda key: is_listed(allowed, key) | is_listed(blocked, key))
    judged = candidates.select("page_id", "host", "path", F.get(fitting, F.lit(0)).alias("rule"), "domains")
    return judged.withColumn(
        "verdict", F.when(is_listed(allowed, F.col("rule")), "allow")
        .when(is_listed(blocked, F.col("rule"))
              | F.exists("domains", lambda domain: is_listed(domains, domain)), "block")
        .otherwise("allow")).drop("domains")


def url_report(spark, base_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its URL."""
    return judge_urls(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
