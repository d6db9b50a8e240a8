"""CSV export files: reading by position or header, union by name, per-file profiles.

The ``export_lines`` table holds every line of every exported CSV file
(``file_path, line_no, line``); :func:`homegrid.sources.csv_lines.read_csv_files_as_lines`
produces the same shape from files on storage. Parsing is Spark's native
CSV parser applied per line, so all files are handled in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.stats import round_stat
from homegrid.functions.text import NUMBER_REGEX, dataset_name
from homegrid.plans.outputs import output_path
from homegrid.sources import csv_lines, schemas, sinks

#: A whole number that a bigint and a double both hold exactly, written without leading zeros.
INTEGER_REGEX = r"^(0|-?[1-9][0-9]{0,14})\z"
#: A decimal number without leading zeros.
DECIMAL_REGEX = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "export_lines")


def ensure_outside(out: str, input_dir: str) -> None:
    """Refuse an output path inside the folder being read, so a rerun never reads its own output."""
    norm_out = out.rstrip("/") + "/"
    norm_in = input_dir.rstrip("/") + "/"
    if norm_out.startswith(norm_in):
        raise ValueError(f"output path {out} lies inside the input folder {input_dir}")


def combine_lines(spark: SparkSession, lines: DataFrame, out: str, input_dir: str | None = None) -> DataFrame:
    """Union all files of ``lines`` by header name, write one headed CSV file at ``out``.

    The written header keeps the original dotted names; the returned table
    uses underscores. Fails if ``out`` exists or lies inside ``input_dir``.
    """
    if input_dir is not None:
        ensure_outside(out, input_dir)
    combined, columns = csv_lines.combine_csv_lines(lines)
    written = session.materialize(spark, combined, "combined_exports")
    sinks.sink_csv_single(written, out, header_names=[original for _, original in columns], stored=True)
    return written


def combine_csv_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All export files unioned by header name, also written as one CSV file."""
    return combine_lines(spark, _lines(spark, root), output_path(spark, out_dir, "combined_exports"), root)


def profile_lines(lines: DataFrame) -> DataFrame:
    """One profile row per file and column, labelled with the file's dataset name.

    A column is ``double`` when every non-empty field is a number. The long
    field table is grouped per file and column, so the work of one group is
    bounded by one file.
    """
    fields, header_cols = csv_lines.long_fields(lines)
    value = F.col("value")
    as_double = F.when(value.rlike(NUMBER_REGEX), value.cast("double"))
    stats = fields.groupBy("file_path", "position").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(value).alias("unique_count"),
        F.count(value).alias("non_empty"),
        F.bool_and(value.isNull() | value.rlike(NUMBER_REGEX)).alias("_numeric"),
        F.min(as_double).alias("_min"),
        F.max(as_double).alias("_max"),
        round_stat(F.avg(as_double)).alias("_mean"),
        round_stat(F.stddev_samp(as_double)).alias("_std"),
        F.min(F.length(value)).cast("int").alias("min_length"),
        F.max(F.length(value)).cast("int").alias("max_length"),
    )
    joined = header_cols.join(stats, ["file_path", "position"], "left")
    numeric = F.coalesce(F.col("_numeric"), F.lit(True))
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    non_empty = F.coalesce(F.col("non_empty"), F.lit(0)).cast("bigint")
    return joined.select(
        dataset_name("file_path").alias("dataset"),
        "column_name",
        F.when(numeric, "double").otherwise("string").alias("data_type"),
        row_count.alias("row_count"),
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("bigint").alias("unique_count"),
        non_empty.alias("non_empty"),
        (row_count - non_empty).alias("empty"),
        F.when(numeric, F.col("_min")).alias("min_value"),
        F.when(numeric, F.col("_max")).alias("max_value"),
        F.when(numeric, F.col("_mean")).alias("mean"),
        F.when(numeric, F.col("_std")).alias("std_dev"),
        "min_length",
        "max_length",
    )


def profile_directory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile every export file, also written as a headed CSV table."""
    profile = profile_lines(_lines(spark, root))
    written = session.materialize(spark, profile, "export_profiles")
    sinks.sink_csv(written, output_path(spark, out_dir, "export_profiles"))
    return written


def combine_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Union every CSV file under ``folder`` by header name and write one CSV file at ``out``."""
    session.prepare(spark)
    return combine_lines(spark, csv_lines.read_csv_files_as_lines(spark, folder), out, folder)


def profile_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every CSV file under ``folder``: one row per file and column."""
    session.prepare(spark)
    return profile_lines(csv_lines.read_csv_files_as_lines(spark, folder))


def read_headerless_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every export line, header lines included, bound by position to the fixed export schema."""
    return csv_lines.parse_with_schema(_lines(spark, root), schemas.EXPORT_FIXED, skip_header=False)


def read_csv_with_header(spark: SparkSession, root: str) -> DataFrame:
    """Export data lines (headers skipped) bound by position to the fixed export schema."""
    return csv_lines.parse_with_schema(_lines(spark, root), schemas.EXPORT_FIXED, skip_header=True)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to ``bigint`` or ``double`` when every non-empty value allows it.

    Codes stay text: a column with leading zeros or whole numbers of more than 15 digits is not
    a number. One aggregate decides all columns; only one row of flags reaches the driver.
    """
    flags = []
    for i, name in enumerate(df.columns):
        value = F.col(f"`{name}`")
        whole = value.isNull() | value.rlike(INTEGER_REGEX)
        flags += [F.bool_and(whole).alias(f"i{i}"), F.bool_and(whole | value.rlike(DECIMAL_REGEX)).alias(f"d{i}")]
    found = df.agg(*flags).first()
    kinds = ["bigint" if found[f"i{i}"] else "double" if found[f"d{i}"] else "string" for i in range(len(df.columns))]
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in zip(df.columns, kinds)])


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Export files with names from their headers and inferred column types."""
    combined, _ = csv_lines.combine_csv_lines(_lines(spark, root))
    return infer_types(combined)
