"""The corpus jobs over a folder of landed tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homegrid.llm import (
    chat,
    decontamination,
    exact_dedup,
    fill_in_middle,
    hard_negatives,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    tokens,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of three and more sentences or lines that an earlier document holds."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of one and a half times the corpus takes."""
    return mixing.mix_report(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.label_copies(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent and more."""
    return near_dedup.near_groups(_table(spark, root, "documents"), words=4)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document are passages of the benchmark."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.language_report(_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to be toxic."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return tokens.token_report(_table(spark, root, "documents"))


def participant_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered for training from the view of each participant."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For sampled vectors and their nearest ones of the same label, the hardest vectors of other labels."""
    return hard_negatives.mining_report(_table(spark, root, "embeddings"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training."""
    return fill_in_middle.infilling_report(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.packing_report(_table(spark, root, "documents"))
