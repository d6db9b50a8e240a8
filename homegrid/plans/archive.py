"""One archive of the meter documents from downloads that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.plans.outputs import output_path
from homegrid.versioned import SlicedTable

#: What identifies a document.
DOCUMENT_KEY = ["Index", "ID"]
#: The newest version of a document has the greatest of these, compared in turn, then of all other columns.
NEWEST_FIRST = ["InsertedDate", "KinesisSeq", "Value"]


def newest_versions(documents: DataFrame) -> DataFrame:
    """One row per document: its newest version, whole. Null is lowest, NaN highest."""
    compared = NEWEST_FIRST + [c for c in documents.columns if c not in DOCUMENT_KEY + NEWEST_FIRST]
    newest = documents.groupBy(*DOCUMENT_KEY).agg(F.max(F.struct(*compared)).alias("newest"))
    return newest.select(*DOCUMENT_KEY, "newest.*").select(*documents.columns)


def meter_archive(spark: SparkSession, path: str) -> SlicedTable:
    """The archive stored at ``path``, one slice per index."""
    return SlicedTable(spark, path, "`Index`")


def merge_download(archive: SlicedTable, download: DataFrame) -> None:
    """Merge a download into the archive.

    Only the indices in the download are read and written. The archive is the same in whatever
    order downloads are merged, and merging one again changes nothing.
    """
    indices = archive.slices_of(download)
    known = archive.read(indices)
    archive.replace(newest_versions(download if known is None else known.unionByName(download)), indices)


def meter_archive_merge(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """The archive after merging the meter feed, download by download.

    Documents stored in one year are one download, so that a merge never handles more than a year.
    """
    session.prepare(spark)
    feed = read_table(spark, root, "meter_readings")
    archive = meter_archive(spark, output_path(spark, archive_path, "meter_archive"))
    year = F.year("InsertedDate")
    for row in feed.select(year.alias("year")).distinct().orderBy("year").collect():
        merge_download(archive, feed.where(year.eqNullSafe(F.lit(row["year"]))))
    merged = archive.read()
    return feed if merged is None else merged


_ORDER = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in [
        "InsertedDate", "KinesisSeq", "Value", "Score", "Channel", "Connector", "Date", "Delta", "Device", "ICP", "Property",
        "PropertyName", "SiteName", "StreamName", "Synthetic", "Unit", "UnitType", "Type", "Latest_id", "t", "tsr_actual", "tsr_end", "tsrEnd",
    ]
)

#: DuckDB check SQL: the newest version of every document.
METER_ARCHIVE_MERGE_SQL = (
    f'SELECT * FROM meter_readings QUALIFY row_number() OVER (PARTITION BY "Index", ID ORDER BY {_ORDER}) = 1'
)
