"""The hand-kept site registry: loading and key checks.

The registry maps a site (ICP) to its inverter serial, location and grid exit
point. It is typed by hand, so it has empty rows and nothing enforces unique
keys; joins against it keep plain join semantics and this module reports
repeated keys before they multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.operators import cleaning

#: Key columns of the registry.
KEY_COLUMNS = ["ICP", "Inverter_SN"]


def clean(registry: DataFrame) -> DataFrame:
    """Registry rows with at least one value; repeats stay."""
    return cleaning.drop_empty_rows(registry)


def load(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned registry read with its fixed four-column schema."""
    session.prepare(spark)
    return clean(read_table(spark, root, "site_registry"))


def site_registry_clean(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows that are not empty in every column."""
    return load(spark, root)


def key_check(registry: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """Per key column: rows with a key, distinct keys, keys on several rows, all-null rows."""
    filled = [F.col(c).isNotNull() for c in registry.columns]
    all_null = ~(F.greatest(*filled) if len(filled) > 1 else filled[0])
    stacked = registry.select(
        all_null.alias("all_null"),
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value")) for k in keys])
        ).alias("kv"),
    ).select("kv.key_column", "kv.value", "all_null")
    per_value = stacked.groupBy("key_column", "value").agg(
        F.count("*").alias("n"), F.sum(F.col("all_null").cast("int")).alias("null_rows")
    )
    return per_value.groupBy("key_column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_with_key"),
        F.count("value").cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col("value").isNotNull() & (F.col("n") > 1), 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("bigint").alias("all_null_rows"),
    )


def registry_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness check of the registry's site ids and serials."""
    session.prepare(spark)
    return key_check(read_table(spark, root, "site_registry"))


#: DuckDB check SQL: non-empty registry rows.
SITE_REGISTRY_CLEAN_SQL = (
    "SELECT * FROM site_registry WHERE NOT (ICP IS NULL AND Inverter_SN IS NULL AND Location IS NULL AND GXP IS NULL)"
)

#: DuckDB check SQL: registry key check.
REGISTRY_KEY_CHECK_SQL = """
WITH k AS (
  SELECT 'ICP' AS key_column, ICP AS v FROM site_registry
  UNION ALL SELECT 'Inverter_SN', Inverter_SN FROM site_registry
), c AS (SELECT key_column, v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY ALL),
nulls AS (SELECT count(*) AS z FROM site_registry
          WHERE ICP IS NULL AND Inverter_SN IS NULL AND Location IS NULL AND GXP IS NULL)
SELECT key_column, sum(n)::BIGINT AS rows_with_key, count(*)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys, (SELECT z FROM nulls) AS all_null_rows
FROM c GROUP BY key_column
"""
