"""Documents on their way to training sequences.

Each stage takes the documents that the one before it kept: those in a known
language, without recurring lines, one of each group of near duplicates, free of
benchmark passages, packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.llm import decontamination, language_id, line_dedup, ngram_join, packing
from ironledger.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    return language_id.in_known_languages(docs)


def recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents; n_chars follows the text."""
    cleaned = line_dedup.without_recurring_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that passages of the benchmark contaminate."""
    return decontamination.without_contamination(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.packed(docs, packing.vocabulary())


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", recurring_lines),
    ("ngram_join", near_duplicates),
    ("decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
