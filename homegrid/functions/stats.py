"""Statistics helpers shared by the profilers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def nan_to_null(c: Column, data_type: DataType) -> Column:
    """Treat NaN as missing for floating columns; other types pass through."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def round_stat(c: Column, digits: int = 3) -> Column:
    """Round a statistic half to even, as the profile reports it."""
    return F.bround(c, digits)
