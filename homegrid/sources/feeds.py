"""Reading landed CSV feeds against fixed schemas.

Feeds arrive as CSV files, either headerless (bound to the schema by
position) or with a header line that is skipped while names still come from
the schema. Reads are ``PERMISSIVE``: a value that does not parse as its
column type becomes null and the rest of the row is kept, so one bad field
never drops or fails a 100-million-row load. Scans stay lazy and splittable;
``spark.sql.files.maxPartitionBytes`` sizes the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Options that make CSV text round-trip: doubled quotes, no trimming, micro timestamps.
#: A bare empty field is null and a quoted ``""`` is empty text: the null marker
#: is set to a control character so Spark does not fold the two together.
CSV_OPTIONS: dict[str, str] = {
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "PERMISSIVE",
}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read headerless CSV, binding fields to ``schema`` by position.

    Files are split across tasks; ``multi_line=True`` allows quoted line
    breaks inside values but reads each file in one task.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("header", "false")
        .schema(schema)
        .csv(_paths(paths))
    )


def scan_csv_header(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV that has a header: skip it and bind by position to ``schema``."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("header", "true")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(_paths(paths))
    )


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed CSV taking names from the header and inferring types (costs an extra pass)."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("multiLine", "true")
        .option("inferSchema", "true")
        .csv(_paths(paths))
    )
