"""Per-site coverage: first and last instant and the number of distinct instants.

All three figures come from one aggregate over the parsed instant. The
distinct count plans as two hash aggregates: the first shuffles on
``(site, instant)`` and so stays balanced even when one site holds a third of
the rows; the second merges one partial row per site and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homegrid.functions.timestamps import format_millis, parse_utc

#: Relative standard deviation of the distinct-count sketch in approximate reports.
APPROX_RSD = 0.01


def _instants(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    return df.select(*[F.col(k) for k in keys], parse_utc(date_col).alias("_instant")).where(
        F.col("_instant").isNotNull()
    )


def coverage(
    df: DataFrame,
    keys: str | Sequence[str] = "ICP",
    date_col: str = "Date",
    approx: bool = False,
) -> DataFrame:
    """``keys, Start_date, End_date, Count`` per group of valid dated rows."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    counted = (
        F.approx_count_distinct("_instant", APPROX_RSD) if approx else F.count_distinct("_instant")
    )
    return _instants(df, ks, date_col).groupBy(*ks).agg(
        format_millis(F.min("_instant")).alias("Start_date"),
        format_millis(F.max("_instant")).alias("End_date"),
        counted.cast("bigint").alias("Count"),
    )


def time_span(df: DataFrame, keys: str | Sequence[str] = "ICP", date_col: str = "Date") -> DataFrame:
    """First and last instant per group, as ``Start_date`` and ``End_date``."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    return _instants(df, ks, date_col).groupBy(*ks).agg(
        format_millis(F.min("_instant")).alias("Start_date"),
        format_millis(F.max("_instant")).alias("End_date"),
    )


def distinct_instants(df: DataFrame, keys: str | Sequence[str] = "ICP", date_col: str = "Date") -> DataFrame:
    """Exact number of distinct valid instants per group, as ``Count``."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    return _instants(df, ks, date_col).groupBy(*ks).agg(F.count_distinct("_instant").alias("Count"))
