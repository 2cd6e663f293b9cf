"""The training-corpus pipeline: from raw documents to a mix of clean, distinct ones.

Each stage takes (spark, docs, sf_dir), works on everything its predecessor kept, and returns a
DataFrame that is written as Parquet and read again as the next stage's documents. ``sf_dir``
holds the tables a stage needs besides: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.decontaminate import drop_leaks
from panelspark.llm.mixing import mix_sources
from panelspark.llm.near_duplicates import drop_near_duplicates
from panelspark.llm.secret_scan import redact_secrets
from panelspark.llm.storage import read_table, store
from panelspark.llm.toxicity import drop_toxic, train_toxicity


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the evaluation benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets that look live masked."""
    return redact_secrets(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the source mix takes, with how many of their words it takes, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", toxicity_stage),
    ("near_duplicates", near_duplicate_stage),
    ("benchmark", benchmark_stage),
    ("secrets", secret_stage),
    ("mixing", mixing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
