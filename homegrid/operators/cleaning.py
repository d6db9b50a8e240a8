"""Row-level cleaning: projections, null and value filters, date checks, deduplication.

Filters are plain predicates, so Catalyst pushes them below deduplication and
into the Parquet scan. Deduplication is a hash aggregate over all projected
columns: partial aggregation runs before the shuffle and the full-row hash
spreads even a site holding a third of the rows evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homegrid.functions.timestamps import DEFAULT_ZONE, localize, parse_utc


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column."""
    return df.dropna(how="all")


def exclude_values(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Remove rows whose value is listed; rows with a null value are removed too."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def valid_date(col: str) -> Column:
    """True when ``col`` holds strict UTC date text on a real day."""
    return parse_utc(col).isNotNull()


def reject_bad_timestamps(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose date text is valid."""
    return df.where(valid_date(col))


def bad_timestamp_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose date text is missing or malformed; with :func:`reject_bad_timestamps` a partition."""
    return df.where(parse_utc(col).isNull())


def add_local_time(df: DataFrame, col: str, out: str = "DateTransformed", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Append the local-time text of UTC date column ``col`` (dotted names are taken literally)."""
    return df.withColumn(out, localize(F.col(f"`{col}`"), zone))


def dedup_projected(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols``, then drop repeats, so readings that differ only in ids collapse."""
    return df.select(*[F.col(f"`{c}`") for c in cols]).distinct()


def resolve_property(code: Column | str = "Property", name: Column | str = "PropertyName") -> Column:
    """The signal code when present, else its display name, else null; spelling kept."""
    c = F.col(code) if isinstance(code, str) else code
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c, n)
