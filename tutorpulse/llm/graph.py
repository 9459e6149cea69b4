"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, node: str, other: str, towards_larger: bool) -> DataFrame:
    """Point the neighbours ``other`` of every ``node`` at the smallest node among them."""
    least = edges.groupBy(F.col(node).alias("hub")).agg(F.min(other).alias("least"))
    least = least.select("hub", F.least("hub", "least").alias("least"))
    linked = edges.select(F.col(node).alias("hub"), F.col(other).alias("far")).join(least, "hub")
    if towards_larger:
        return linked.filter(F.col("far") > F.col("hub")).select(
            F.col("far").alias("a"), F.col("least").alias("b"))
    return (linked.select(F.col("far").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("hub").alias("a"), F.col("least").alias("b"))))


def _settled(edges: DataFrame) -> bool:
    """Whether every component is a star: each node has one edge, to a node that has none."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
            .filter("out + into > 1").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for edges ``(a, b)``: the smallest node each one can reach.

    Alternates large-star and small-star steps (every node links to the smallest node it
    sees) until every component is a star around its smallest node, which takes about log(nodes) rounds. A hub with very
    many neighbours is one row of an aggregate joined to its edges, a join that adaptive
    execution splits. Each round is cut off with a reliable checkpoint. Edges with a null end
    are ignored; no edges give no rows.
    """
    current = (edges.select("a", "b").dropna().filter("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    while not _settled(current):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, "a", "b", towards_larger=True)
        current = (_star(large, "a", "b", towards_larger=False)
                   .filter("a > b").distinct().checkpoint())
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
