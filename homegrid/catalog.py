"""Loading the landed tables of one data set from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homegrid.sources import schemas

#: Fixed schemas of the feed tables, by table name.
FEED_SCHEMAS: dict[str, StructType] = {
    "site_registry": schemas.REGISTRY,
    "inverter_readings": schemas.INVERTER,
    "meter_readings": schemas.METER,
    "hot_water_readings": schemas.HOT_WATER,
    "energy_readings": schemas.METER,
    "search_pages": schemas.SEARCH_PAGE_TABLE,
    "export_lines": schemas.EXPORT_LINES,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fixed_schema: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``.

    Feeds are bound to their fixed schema by name. With ``fixed_schema`` off the table has
    every column that any of its files holds, which profiles and catalogs need.
    """
    if fixed_schema and name in FEED_SCHEMAS:
        return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(root, name))
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
