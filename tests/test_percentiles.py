"""Exact nearest-rank percentiles against a brute-force answer."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tutorpulse.functions.percentiles import nearest_rank

PS = {"p_01": 0.01, "p_25": 0.25, "p_50": 0.5, "p_95": 0.95, "p_100": 1.0}


def brute(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    out = {}
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        out[g] = (n, {name: vals[max(1, math.ceil(p * n)) - 1] for name, p in PS.items()})
    return out


def check(df, rows):
    got = {r.g: (r.n, {name: r[name] for name in PS}) for r in
           nearest_rank(df, ["g"], "v", PS).collect()}
    assert got == brute(rows)


def test_large_skewed_groups_with_ties(spark):
    # One group holds 60% of the rows; values repeat, so ranks fall inside runs of ties.
    df = spark.range(200_000).select(
        F.when(F.col("id") < 120_000, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 5003 - 2000).cast("double").alias("v"))
    rows = [(r.g, r.v) for r in df.collect()]
    check(df, rows)


def test_small_groups_nulls_and_null_group(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, rnd.choice([None, float(rnd.randint(-5, 5))])))
    rows.append(("c", 3.0))
    df = spark.createDataFrame(rows, "g string, v double")
    check(df, rows)
