"""Ordering: newest-first extracts and deterministic previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homegrid.functions.timestamps import parse_utc


def newest_first(df: DataFrame, date_col: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global sort on the UTC instant of ``date_col``, newest first, then ``tie_breakers`` ascending."""
    return df.orderBy(parse_utc(date_col).desc(), *[F.col(c).asc_nulls_first() for c in tie_breakers])


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
