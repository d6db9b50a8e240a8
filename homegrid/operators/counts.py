"""Counting operators: rows, distinct values, repeats and conflicting keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``."""
    return df.agg(F.count("*").alias("rows"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, null included as one value."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Number of distinct values of ``col``; a null counts as one value when present."""
    c = F.col(col)
    has_null = F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    return df.agg((F.count_distinct(c) + has_null).cast("bigint").alias("distinct_values"))


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``rows, distinct_rows, duplicate_rows`` over ``cols`` (all columns by default).

    One shuffle on the key columns with map-side counting; nulls and NaN compare equal.
    """
    keys = [F.col(f"`{c}`") for c in (cols or df.columns)]
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def key_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that carry more than one distinct non-null value.

    Returns ``key, <value>_count, <value>s, rows``: the values sorted, and the
    rows with that key and a value. The values per key are distinct, so the
    collected list is bounded by the number of values, not rows.
    """
    pairs = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count("*").alias("_n"))
    )
    per_key = pairs.groupBy(key).agg(
        F.count("*").alias(f"{value}_count"),
        F.array_sort(F.collect_list(value)).alias(f"{value}s"),
        F.sum("_n").alias("rows"),
    )
    return per_key.where(F.col(f"{value}_count") > 1)
