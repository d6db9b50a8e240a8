"""The whole preparation of a text corpus: filter, deduplicate, decontaminate and mix ``documents``.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. Its result is written as
Parquet before the next stage reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homegrid.llm import decontamination, exact_dedup, language, mixing, near_dedup
from homegrid.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in no known language go."""
    return language.drop_unreadable(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text stays."""
    return exact_dedup.new_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return near_dedup.drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat passages of the benchmark go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources are mixed to their target weights."""
    return mixing.sample_mix(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", decontaminate),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
