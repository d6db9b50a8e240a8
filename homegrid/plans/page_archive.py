"""The whole document run: from landed page files of any feeds to tables, error pages and a profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.functions.text import index_folder
from homegrid.operators.profiling import profile_table
from homegrid.sources import pages, sinks

#: The column that names a document's folder in the combined table.
FOLDER = "index_name"


def flat_by_folder(page_rows: DataFrame) -> DataFrame:
    """One row per document: its folder and every field under its dotted path, in code-point order."""
    folder = index_folder("page_file").alias("folder")
    documents = page_rows.select(folder, F.explode("hits.hits").alias("document"))
    leaves = pages.leaf_fields(documents.select("document.*").schema)
    columns = {".".join(path): F.col("document").getField(path[0]) for path, _ in leaves}
    for path, _ in leaves:
        for part in path[1:]:
            columns[".".join(path)] = columns[".".join(path)].getField(part)
    return documents.select(F.col("folder").alias(FOLDER), *[columns[name].alias(name) for name in sorted(columns)])


def folder_report(page_rows: DataFrame, combined: DataFrame) -> DataFrame:
    """Per folder: documents, error and empty pages, and the fields that have a value in some document."""
    found = F.coalesce(F.size("hits.hits"), F.lit(0))
    per_folder = page_rows.groupBy(index_folder("page_file").alias(FOLDER)).agg(
        F.sum(F.greatest(found, F.lit(0))).cast("long").alias("documents"),
        F.count_if(F.col("hits").isNull()).alias("error_pages"),
        F.count_if(F.col("hits").isNotNull() & (found <= 0)).alias("empty_pages"),
    )
    names = combined.columns[1:]
    has_value = [F.when(F.count(F.col(f"`{name}`")) > 0, F.lit(name)) for name in names]
    fields = combined.groupBy(FOLDER).agg(F.array_compact(F.array(*has_value)).alias("fields"))
    none = F.array().cast("array<string>")
    return per_folder.join(fields, FOLDER, "left").withColumn("fields", F.coalesce("fields", none))


def archive_pages(spark: SparkSession, pages_root: str, out: str) -> DataFrame:
    """Turn all page files under ``pages_root`` into tables under the new folder ``out``.

    Fields are discovered from the pages, and all tables have the same columns. Writes
    ``combined`` (Parquet, with the folder of each document), ``tables`` (one headed CSV table per
    folder), ``error_pages`` (whole, with their file names) and ``profile`` (a row per column of the
    combined table). A corrupt page fails the run before anything is written. Returns :func:`folder_report`.
    """
    session.prepare(spark)
    page_rows = session.materialize(spark, pages.scan_pages(spark, pages_root), "pages")
    flat_by_folder(page_rows).write.parquet(f"{out}/combined")
    combined = spark.read.parquet(f"{out}/combined")
    sinks.sink_csv_per_index(pages.arrays_to_json(combined), f"{out}/tables", index_col=FOLDER)
    errors = page_rows.where("hits IS NULL").drop("hits")
    sinks.sink_csv(pages.arrays_to_json(pages.flatten_structs(errors, sep=".")), f"{out}/error_pages")
    sinks.sink_csv_single(profile_table(combined), f"{out}/profile")
    return folder_report(page_rows, combined)
