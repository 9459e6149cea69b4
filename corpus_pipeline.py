"""A corpus pipeline: from raw documents to a deduplicated, clean and balanced training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns documents; between stages the result is
written as Parquet and read again, so a lost executor or a restart repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.llm.decontamination import benchmark_leaks
from tutorpulse.llm.language import fit_languages, language_of
from tutorpulse.llm.near_duplicates import similar_groups
from tutorpulse.llm.repeated_passages import cut_passages
from tutorpulse.llm.rows import free_name, numbered
from tutorpulse.llm.source_mix import fair_queues, first_words, playlist
from tutorpulse.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no learned language fits: no text, no letters, or unlike them all."""
    return docs.filter(~language_of(fit_languages(docs))["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word shingles, similarity 0.8)."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    texts = rows.select(F.col(row).alias("row"), "text")
    kept = similar_groups(texts, 5, 80).filter("row = root").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 100 bytes and more that an earlier document has too.

    A character that is cut in half goes as a whole (and with it any U+FFFD, the mark of such
    damage, in a text that is cut). Documents stay, even if nothing is left.
    """
    row, kept = free_name(docs, "row"), free_name(docs, "kept")
    rows = numbered(docs, row)
    cut = (cut_passages(rows.select(F.col(row).alias("row"), "text"))
           .select(F.col("row").alias(row), F.when(F.col("n_removed") > 0, F.col("kept")).alias(kept)))
    text = F.when(F.col(kept).isNull(), F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit("")))
    return (rows.join(cut, row).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = benchmark_leaks(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return (rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti")
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: one row each time a document is taken, in the order of ``finish``.

    Documents beyond their source's target are left out, and those of a small source come again
    with the next ``pass``. The document that reaches the target is cut there. ``taken`` counts
    the words of each row.
    """
    rows = numbered(docs.select(*COLUMNS)).select("row", *COLUMNS)
    mix = playlist(fair_queues(rows.select("row", "doc_id", "text", "source"))).select(
        "row", "size", "source_size", "target", "pass", F.col("words").alias("taken"), "finish")
    is_cut = F.col("taken") < F.col("size")
    text = F.when(is_cut, first_words(F.col("text"), F.col("taken"))).otherwise(F.col("text"))
    n_chars = F.when(is_cut, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return (rows.join(mix, "row").withColumn("text", text).withColumn("n_chars", n_chars)
            .orderBy("finish", "source", "doc_id", "row").drop("row"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the mix."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
