"""Column profiles of a table.

Every statistic of every column is one expression of a single ``agg``; the
one-row result is turned into one row per column with ``inline`` (no driver
loop over columns). Exact distinct counts take a second scan that expands each
row once per column; ``approx=True`` swaps them for HyperLogLog sketches in
the same single ``agg``, which merge in fixed memory however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from homegrid.functions.stats import nan_to_null, round_stat

#: A sketch for distinct counts has 2 to this power cells, which keeps its error near 1%.
SKETCH_BITS = 13

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def is_numeric(data_type: DataType) -> bool:
    """True for integer, decimal and floating types."""
    return isinstance(data_type, NUMERIC_TYPES)


def _value(df: DataFrame, name: str) -> tuple[Column, DataType]:
    field = df.schema[name]
    return nan_to_null(F.col(f"`{name}`"), field.dataType), field.dataType


def _to_rows(summary: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn the one-row summary into one row per column, in table order."""
    return summary.select(F.inline(F.array(*structs)))


def column_types(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` for every column, as stored."""
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _to_rows(df.agg(F.count("*").alias("_rows")), structs)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: values that are neither null nor NaN, and the rest."""
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        value, _ = _value(df, name)
        aggs.append(F.count(value).alias(f"n{i}"))
    summary = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("non_empty"),
            (F.col("_rows") - F.col(f"n{i}")).alias("empty"),
        )
        for i, name in enumerate(df.columns)
    ]
    return _to_rows(summary, structs)


def _as_key(df: DataFrame, name: str) -> Column:
    """A text form of the value that is equal exactly when the values are equal."""
    value, data_type = _value(df, name)
    if isinstance(data_type, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # folds -0.0 into 0.0, as equality does
    return value.cast("string")


def _estimated_distinct(df: DataFrame, name: str) -> Column:
    """Estimated distinct non-null values; the sketch is a single buffer however exact it is."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_as_key(df, name), F.lit(SKETCH_BITS))), F.lit(0))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``position, unique_count`` per column: distinct non-null values (NaN counts as null).

    The table is unpivoted to ``(position, value)``, and the distinct pairs are shuffled.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("position"), _as_key(df, n).alias("value")) for i, n in enumerate(df.columns)])
        ).alias("kv")
    ).select("kv.position", "kv.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("position").agg(F.count("*").alias("unique_count"))
    positions = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("position"))
    return positions.join(counts, "position", "left").select(
        "position", F.coalesce(F.col("unique_count"), F.lit(0)).cast("bigint").alias("unique_count")
    )


def unique_counts(df: DataFrame, approx: bool = False) -> DataFrame:
    """Per column: distinct non-null values (NaN counts as null)."""
    aggs = []
    for i, name in enumerate(df.columns):
        value, _ = _value(df, name)
        counted = _estimated_distinct(df, name) if approx else F.count_distinct(value)
        aggs.append(counted.cast("bigint").alias(f"u{i}"))
    summary = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"u{i}").alias("unique_count"))
        for i, name in enumerate(df.columns)
    ]
    return _to_rows(summary, structs)


def _numeric_aggs(value: Column, i: int) -> list[Column]:
    as_double = value.cast("double")
    return [
        F.min(as_double).alias(f"min{i}"),
        F.max(as_double).alias(f"max{i}"),
        round_stat(F.avg(as_double)).alias(f"mean{i}"),
        round_stat(F.stddev_samp(as_double)).alias(f"std{i}"),
    ]


def _numeric_fields(i: int, numeric: bool) -> list[Column]:
    if numeric:
        return [
            F.col(f"min{i}").alias("min_value"),
            F.col(f"max{i}").alias("max_value"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std_dev"),
        ]
    empty = F.lit(None).cast("double")
    return [empty.alias("min_value"), empty.alias("max_value"), empty.alias("mean"), empty.alias("std_dev")]


def numeric_stats(df: DataFrame) -> DataFrame:
    """Per column: min, max, mean and sample deviation of numeric values; null for other types."""
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        value, data_type = _value(df, name)
        if is_numeric(data_type):
            aggs.extend(_numeric_aggs(value, i))
    summary = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("column_name"), *_numeric_fields(i, is_numeric(df.schema[name].dataType)))
        for i, name in enumerate(df.columns)
    ]
    return _to_rows(summary, structs)


def length_stats(df: DataFrame) -> DataFrame:
    """Per text column: shortest and longest value length in characters."""
    text_cols = [name for name in df.columns if isinstance(df.schema[name].dataType, StringType)]
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(text_cols):
        length = F.length(F.col(f"`{name}`"))
        aggs += [F.min(length).alias(f"lmin{i}"), F.max(length).alias(f"lmax{i}")]
    summary = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"lmin{i}").cast("int").alias("min_length"),
            F.col(f"lmax{i}").cast("int").alias("max_length"),
        )
        for i, name in enumerate(text_cols)
    ]
    return _to_rows(summary, structs)


def profile_table(df: DataFrame, approx: bool = False, with_lengths: bool = True) -> DataFrame:
    """Full profile, one row per column in table order.

    ``data_type, row_count, unique_count, non_empty, empty, min_value,
    max_value, mean, std_dev`` and, with ``with_lengths``, ``min_length,
    max_length`` (text columns only). NaN counts as null; mean and deviation
    are rounded to 3 decimals, ties to even.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, name in enumerate(df.columns):
        value, data_type = _value(df, name)
        aggs.append(F.count(value).alias(f"n{i}"))
        if approx:
            aggs.append(_estimated_distinct(df, name).alias(f"u{i}"))
        if is_numeric(data_type):
            aggs.extend(_numeric_aggs(value, i))
        if with_lengths and isinstance(data_type, StringType):
            aggs += [F.min(F.length(value)).alias(f"lmin{i}"), F.max(F.length(value)).alias(f"lmax{i}")]
    summary = df.agg(*aggs)
    structs = []
    for i, field in enumerate(df.schema.fields):
        parts = [
            F.lit(i).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"n{i}").alias("non_empty"),
            (F.col("_rows") - F.col(f"n{i}")).alias("empty"),
            *_numeric_fields(i, is_numeric(field.dataType)),
        ]
        if approx:
            parts.append(F.col(f"u{i}").alias("unique_count"))
        if with_lengths:
            if isinstance(field.dataType, StringType):
                parts += [F.col(f"lmin{i}").cast("int").alias("min_length"), F.col(f"lmax{i}").cast("int").alias("max_length")]
            else:
                parts += [F.lit(None).cast("int").alias("min_length"), F.lit(None).cast("int").alias("max_length")]
        structs.append(F.struct(*parts))
    stats = _to_rows(summary, structs)
    if not approx:
        # Both sides have one row per column.
        stats = stats.join(distinct_counts(df), "position")
    joined = stats.orderBy("position")
    ordered = ["column_name", "data_type", "row_count", "unique_count", "non_empty", "empty",
               "min_value", "max_value", "mean", "std_dev"]
    if with_lengths:
        ordered += ["min_length", "max_length"]
    return joined.select(*ordered)
