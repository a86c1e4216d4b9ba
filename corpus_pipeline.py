"""Prepares a corpus for training: five stages, each over all that the one before kept.

Every stage is a function of (spark, docs, folder).  `docs` has the columns
of the documents table, and so have all results but the last, which holds
token ids.  The folder has the tables of labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm import bpe, decontamination, line_dedup, quality_model, simhash
from gridscore.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return quality_model.drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out lines that an earlier line repeats, but for a few characters."""
    return line_dedup.drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold too much of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes each document: its `doc_id`, `n_tokens` and `ids` (packed 32-bit numbers)."""
    return bpe.with_ids(docs.select("doc_id", "text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
