"""CSV, JSON and table sinks.

Sinks fail when the target exists unless told otherwise, so a rerun never
silently mixes old and new files. CSV output uses doubled quotes, keeps outer
spaces and writes timestamps with microseconds, so it reads back unchanged
with :data:`homegrid.sources.feeds.CSV_OPTIONS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Writer options matching the readers in :mod:`homegrid.sources.feeds`.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_header_names(df: DataFrame, header_names: Sequence[str] | None) -> DataFrame:
    """Rename columns for the written header (for example ``_source_date`` to ``_source.date``)."""
    if header_names is None:
        return df
    return df.toDF(*header_names)


def sink_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    header_names: Sequence[str] | None = None,
) -> str:
    """Write a partitioned CSV table with a header line in every file."""
    writer = with_header_names(df, header_names).write.options(**CSV_WRITE_OPTIONS).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def sink_csv_single(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    mode: str = "errorifexists",
    header_names: Sequence[str] | None = None,
    stored: bool = False,
) -> str:
    """Write exactly one headed CSV data file, rows in ``order_by`` order.

    One file is written by one task, which also sorts the rows and spills to
    disk beyond its memory. The rows are shuffled to it, so upstream stages
    keep their parallelism. With ``stored``, for a ``df`` that only reads
    (and maps) a Parquet table, the task reads that table itself: the files of
    a cleaned feed are about a third of its shuffled rows. Use :func:`sink_csv`
    for tables of any size.
    """
    out = df.coalesce(1) if stored else df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out = with_header_names(out, header_names)
    out.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)
    return path


def sink_csv_per_group(
    df: DataFrame,
    path: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str] = (),
    mode: str = "errorifexists",
    kept: Sequence[str] = (),
) -> str:
    """Write exactly one headed CSV file per group (folder ``<col>=<value>/...``), rows in order.

    One job writes every group: rows are hash-partitioned on the group
    columns, so each group is written by one task into one file, sorted
    within the task. The files hold only the group columns that are ``kept``, whose folders
    are named ``by_<col>=<value>``.
    """
    keys = [F.col(c) for c in group_cols]
    copies = {f"by_{c}": F.col(c) for c in kept}
    (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(copies)
        .write.options(**CSV_WRITE_OPTIONS)
        .mode(mode)
        .partitionBy(*[f"by_{c}" if c in kept else c for c in group_cols])
        .csv(path)
    )
    return path


def sink_csv_per_index(df: DataFrame, path: str, index_col: str = "_index", mode: str = "errorifexists") -> str:
    """Write one headed CSV table (folder) per index value; a null index gets its own folder.

    Rows are brought together by index first, so an index is written by as many tasks as its
    size needs rather than by every task that held a few of its rows.
    """
    df.hint("rebalance", index_col).write.options(**CSV_WRITE_OPTIONS).mode(mode).partitionBy(index_col).csv(path)
    return path


def sink_json_batches(
    df: DataFrame, path: str, index_col: str = "_index", batch_size: int = 10000, folder_col: str = "index"
) -> str:
    """Write one JSON document per line, one folder per index, at most ``batch_size`` per file.

    Documents keep their own ``index_col``; the folder ``<folder_col>=<index>``
    is a copy of it. Only the folders of the indices present in ``df`` are
    replaced (dynamic partition overwrite); other index folders under ``path``
    stay as they are. Every task writes its own files, so a huge index is
    written in parallel rather than by one task.
    """
    (
        df.withColumn(folder_col, F.col(index_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", int(batch_size))
        .option("ignoreNullFields", "false")
        .partitionBy(folder_col)
        .json(path)
    )
    return path
