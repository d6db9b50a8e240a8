"""CSV export files handled as lines: parse, bind by header name, union.

Exported CSV files do not share one header: column sets and their order
differ between files. One multi-file CSV read would bind every file by the
first file's header and put values under the wrong names. Here every file is
a set of lines ``(file_path, line_no, line)``; each line is parsed with the
native ``from_csv`` expression and bound to the header of its own file, so
all files are read in a single distributed pass. Only the distinct header
layouts (a handful, however many files there are) reach the driver, to fix
the output column order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homegrid.session import materialize

#: CSV dialect of the exports: comma, double quote, doubled quote as escape,
#: outer spaces kept, empty fields missing.
CSV_PARSE_OPTIONS: dict[str, str] = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv_files_as_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into ``(file_path, line_no, line)``.

    ``line_no`` is 1 for each file's first line (its header) and larger and
    unique for the other lines of the file, which may leave gaps. No task
    ever holds a whole file: the first line is the earliest row read from the
    file's first split, found with per-file aggregates that combine map-side.
    Values must not contain line breaks (a quoted break would split a record
    in two); exports with such values are read with
    :func:`homegrid.sources.feeds.scan_csv_header` and ``multi_line=True``.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    per_file = raw.groupBy("file_path").agg(
        F.min("seq").alias("_first_seq"),
        F.min(F.when(F.col("block_start") == 0, F.col("seq"))).alias("_head_seq"),
    )
    numbered = raw.join(materialize(spark, per_file, "csv_files"), "file_path").select(
        "file_path",
        F.when(F.col("seq") == F.col("_head_seq"), F.lit(1))
        .otherwise(F.col("seq") - F.col("_first_seq") + 2)
        .cast("bigint")
        .alias("line_no"),
        "line",
    )
    return numbered


def parse_fields(line: Column, width: int) -> Column:
    """Split one CSV line into an array of ``width`` text fields (missing ones null)."""
    ddl = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, ddl, CSV_PARSE_OPTIONS)
    return F.array(*[parsed.getField(f"f{i}") for i in range(width)])


def parse_with_schema(lines: DataFrame, schema: StructType, skip_header: bool) -> DataFrame:
    """Bind every line's fields to ``schema`` by position.

    Missing trailing fields and empty fields are null, extra fields are
    ignored, and a field that does not parse as its type is null while the
    rest of its row is kept.
    """
    source = lines.where(F.col("line_no") > 1) if skip_header else lines
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col("line"), ddl, CSV_PARSE_OPTIONS)
    return source.select(parsed.alias("row")).select("row.*")


def header_width(lines: DataFrame) -> int:
    """Upper bound of the number of header fields over all files (one small aggregate)."""
    width = (
        lines.where(F.col("line_no") == 1)
        .agg(F.max(F.size(F.split(F.col("line"), ",", -1))).alias("w"))
        .first()["w"]
    )
    return int(width or 1)


def file_headers(lines: DataFrame, width: int) -> DataFrame:
    """One row per file: its header names as an array (positions kept, blanks null).

    The headers are written once, so that their size is known and a join with them
    needs no shuffle of the lines unless there are very many files.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_path", parse_fields(F.col("line"), width).alias("names"))
    return materialize(lines.sparkSession, headers, "csv_headers")


def union_columns(headers: DataFrame, rename: Callable[[str], str]) -> dict[str, list[str]]:
    """Output columns and the header names of each, in first-seen order over files sorted by path.

    Collects only the distinct header layouts with their first file.
    """
    layouts = headers.groupBy("names").agg(F.min("file_path").alias("first_file")).collect()
    layouts.sort(key=lambda r: r["first_file"])
    seen: dict[str, list[str]] = {}
    for layout in layouts:
        names = [name for name in layout["names"] if name is not None]
        if len({rename(name) for name in names}) < len(names):
            raise ValueError(f"{layout['first_file']}: several of the headers {names} name the same column")
        for original in names:
            originals = seen.setdefault(rename(original), [])
            if original not in originals:
                originals.append(original)
    return seen


def dotted_to_underscore(name: str) -> str:
    """Column name for a dotted header name: dots become underscores."""
    return name.replace(".", "_")


def combine_csv_lines(
    lines: DataFrame, rename: Callable[[str], str] = dotted_to_underscore
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Union all files by header name; returns the table and its ``(column, header)`` pairs.

    Every value is text; a column a file lacks is null. Header names that give the same column
    name share that column, under the first of them; a file that holds two of them is an error.
    """
    width = header_width(lines)
    headers = file_headers(lines, width)
    columns = union_columns(headers, rename)
    data = lines.where(F.col("line_no") > 1).select("file_path", "line")
    bound = data.join(headers, "file_path").select(
        "names", parse_fields(F.col("line"), width).alias("fields")
    )
    out = []
    for name, originals in columns.items():
        place = [F.nullif(F.array_position("names", F.lit(original)), F.lit(0)) for original in originals]
        out.append(F.element_at("fields", F.coalesce(*place).cast("int")).alias(name))
    return bound.select(*out), [(name, originals[0]) for name, originals in columns.items()]


def long_fields(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every data field as ``(file_path, position, column_name, value)``, plus the header columns.

    Returns the long field table and the ``(file_path, position, column_name)``
    table of header columns, so files without data lines still list their columns.
    """
    width = header_width(lines)
    headers = file_headers(lines, width)
    header_cols = headers.select("file_path", F.posexplode("names").alias("position", "column_name")).where(
        F.col("column_name").isNotNull()
    )
    data = lines.where(F.col("line_no") > 1).select("file_path", "line")
    bound = data.join(headers, "file_path").select(
        "file_path", F.arrays_zip("names", parse_fields(F.col("line"), width).alias("fields")).alias("fields")
    )
    long = bound.select("file_path", F.posexplode("fields").alias("position", "field")).select(
        "file_path", "position", F.col("field.names").alias("column_name"), F.col("field.fields").alias("value")
    )
    return long.where(F.col("column_name").isNotNull()), header_cols
