"""Mixing sources to target weights by weighted fair queueing, in native expressions only.

Every source is a queue of its documents in a fixed random order, served up to three times
over. An entry's virtual finish time is the number of words its queue has served by then,
divided by the source's target. Sorting all entries by that time interleaves the sources in
the wanted proportions from the first entry on, and all queues reach virtual time 1 together,
exactly when the total budget is used up: truncating there needs no running total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.llm.rows import numbered

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
BUCKET_ROWS = 4096


def word_count(text: str = "text") -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """``text`` from its first word to the ``n``-th, with the white space that follows each."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target``: the words each source contributes.

    Sources in code-point order (null last) take the weights in turn and share all words by
    weight. A target stops at ``max_passes`` times the source's size; the excess is shared
    again by weight. Sorted by the share at which they fill up, the full sources come first,
    so running sums over the (few) sources give the final share directly.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * F.lit(float(max_passes))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    later = by_fill.rowsBetween(0, Window.unboundedFollowing)
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    return (totals.withColumn("weight", F.get(turns, F.pmod(place, F.lit(len(weights)))))
            .withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(later))
            .withColumn("level", F.max(F.when(F.col("fill") > F.col("share"), F.col("share")))
                        .over(everything))
            .select("source", "source_size",
                    F.when(F.col("level").isNull(), F.col("cap"))
                    .otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target")))


def fair_queues(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """Each numbered document's place in its source's queue: ``row, doc_id, source, size, source_size,
    target, start`` (words queued before it in one pass).

    The running sum over a source is taken in two steps, inside small random buckets and over
    the buckets' totals, so a source with most of the rows is spread over many tasks.
    """
    sizes = (docs.select("row", "doc_id", "source", word_count().alias("size")).checkpoint()
             .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")))
    n_buckets = sizes.count() // BUCKET_ROWS + 1
    sizes = sizes.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
               .select("source", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    targets = source_targets(sizes, weights, max_passes)
    within = (Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    steps = (offsets.join(targets, offsets["source"].eqNullSafe(targets["source"]))
             .select(offsets["source"].alias("of"), F.col("bucket").alias("step"), "offset",
                     "source_size", "target"))
    queued = sizes.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (queued.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("step")))
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    (F.col("offset") + F.col("ahead")).alias("start")))


def playlist(queues: DataFrame) -> DataFrame:
    """Entries of the mix in the order of their virtual finish time.

    One row per document and pass, with ``words`` taken of its ``size``. The entry that a
    source's target falls into is cut there, so every source gives its target to the word.
    """
    goal = F.round("target").cast("bigint")
    passes = F.ceil((goal - F.col("start")) / F.col("source_size")).cast("int")
    served = F.col("start") + F.col("pass") * F.col("source_size")
    return (queues.filter((F.col("size") > 0) & (F.col("start") < goal))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
            .withColumn("words", F.least(F.col("size"), goal - served))
            .withColumn("finish", (served + F.col("words")) / F.col("target"))
            .select("row", "doc_id", "source", "size", "source_size", "target", "pass", "words", "finish")
            .orderBy("finish", "source", "doc_id", "row"))


def taken_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES
                ) -> DataFrame:
    """``row, doc_id, source, size, source_size, target, taken, finish`` of numbered documents."""
    queues = fair_queues(docs, weights, max_passes).checkpoint()
    taken = playlist(queues).groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("finish").alias("finish"))
    return (queues.join(taken, "row", "left")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "finish"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    max_passes: int = MAX_PASSES) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, taken, finish``.

    ``taken`` counts the words the mix takes from the document, repeats included. Taking the
    documents by ``finish`` (null if not taken) keeps the sources in proportion from the first
    one on; a repeat's finish is later by ``source_size / target`` for each pass. Null or
    empty texts have size 0 and are never taken; null sources form a source of their own.
    Repeated rows are separate documents. The same rows always give the same mix. Only
    doc_id, text and source are read. No rows give no rows.
    """
    return taken_words(numbered(docs.select("doc_id", "text", "source")), weights, max_passes).drop("row")


def source_mix_report(spark, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return mixed_documents(docs)
