"""Prepare a documents table for training: filter, deduplicate, decontaminate and mix.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the input tables, and returns the documents
it keeps, with the same columns; the last adds how often to take each one.
``run`` writes every stage's result to the session's shared folder and reads
it back, so a lost executor never costs an earlier stage again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.decontamination import without_benchmark
from hirelake.llm.mixing import mix
from hirelake.llm.ngram_join import without_near_duplicates
from hirelake.llm.quality_rules import kept_documents
from hirelake.llm.repeated_lines import without_repeats
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut failing lines, and drop documents that fail the rules."""
    return kept_documents(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of nothing else go."""
    cut = without_repeats(docs)
    return cut.where((F.col("n_chars_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add rates and copies that give each language an equal share of the tokens.

    Scarce languages are repeated; no document is thinned out to make room.
    """
    return mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), keep_all=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("source mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), fresh_folder(spark, "stage"))
    return docs
