"""Exact nearest-rank percentiles per group without sorting a whole group in one task.

For percentile p of a group of n values the answer is the k-th smallest value with
k = ceil(p * n), computed in integer arithmetic. A group may hold a third of all rows, so the
k-th value is found by refinement rather than by ranking the group:

1. Rows are counted per (group, value) with a partial aggregate.
2. A quantile sketch per group (``percentile_approx``, rank error at most n / accuracy)
   brackets the answer between the values at p - d and p + d, with d a few times the sketch
   error.
3. Exact counts below and inside each bracket are aggregated; where a bracket fails to
   contain rank k (possible only for tiny groups or p near 0 or 1) it is widened to the
   whole group.
4. Only the distinct values inside the bracket, about 2 d n of them, are ranked in a window,
   and the value reaching rank k is kept.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.session import shared_dir

SKETCH_ACCURACY = 10_000
BRACKET = 4.0 / SKETCH_ACCURACY


def _join_groups(left: DataFrame, right: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join on the group columns, NULL matching NULL; keeps the left side's group columns."""
    renamed = right.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                           *[c for c in right.columns if c not in group_cols])
    cond = F.lit(True)
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return left.join(renamed, cond).drop(*[f"_g{i}" for i in range(len(group_cols))])


def nearest_rank(df: DataFrame, group_cols: list[str], value_col: str,
                 percentiles: dict[str, float], count_col: str = "n") -> DataFrame:
    """One row per group with a non-NULL value: ``count_col`` and one column per percentile."""
    # The values feed the counts and the sketch; writing the narrow projection once to the
    # shared checkpoint folder keeps an expensive input (a ledger of joins) from being
    # evaluated once per branch.
    shared_dir(df.sparkSession)
    values = (df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
              .checkpoint(eager=True))
    counts = values.groupBy(*group_cols, value_col).agg(F.count("*").alias("_c"))

    probes = []
    for p in percentiles.values():
        probes += [max(p - BRACKET, 0.0), min(p + BRACKET, 1.0)]
    sketch = values.groupBy(*group_cols).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(value_col, probes, SKETCH_ACCURACY).alias("_q"))
    per_p = []
    for i, (name, p) in enumerate(percentiles.items()):
        frac = Fraction(str(p))
        k = F.floor((F.col("_n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
        lo = F.when(F.lit(p - BRACKET > 0.0), F.col("_q")[2 * i])
        hi = F.when(F.lit(p + BRACKET < 1.0), F.col("_q")[2 * i + 1])
        per_p.append(F.struct(F.lit(name).alias("_p"), k.cast("long").alias("_k"),
                              lo.alias("_lo"), hi.alias("_hi")))
    bounds = sketch.select(*group_cols, "_n", F.explode(F.array(*per_p)).alias("_b")) \
        .select(*group_cols, "_n", "_b.*")

    v = F.col(value_col)
    below_lo = F.col("_lo").isNotNull() & (v < F.col("_lo"))
    inside = (F.col("_lo").isNull() | (v >= F.col("_lo"))) & \
        (F.col("_hi").isNull() | (v <= F.col("_hi")))
    joined = _join_groups(counts, bounds, group_cols)
    checked = (joined.groupBy(*group_cols, "_p", "_k", "_lo", "_hi")
               .agg(F.sum(F.when(below_lo, F.col("_c")).otherwise(0)).alias("_below"),
                    F.sum(F.when(inside, F.col("_c")).otherwise(0)).alias("_inside")))
    ok = (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside"))
    final_bounds = checked.select(
        *group_cols, "_p", "_k",
        F.when(ok, F.col("_lo")).alias("_lo"), F.when(ok, F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(0).alias("_below"))

    candidates = _join_groups(counts, final_bounds, group_cols).filter(inside)
    ordered = Window.partitionBy(*group_cols, "_p").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("_cum", F.col("_below") + F.sum("_c").over(ordered))
    hits = ranked.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    picked = hits.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("_p") == name, F.col(value_col))).alias(name)
        for name in percentiles])
    sizes = sketch.select(*group_cols, F.col("_n").alias(count_col))
    return _join_groups(sizes, picked, group_cols).select(*group_cols, count_col, *percentiles)
