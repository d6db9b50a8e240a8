"""Inverter feed: cleaning, distinct measurements and the registry's site.

The feed is wide: one row per device and instant, one column per measure.
Its own site id (``icp``) can be missing or wrong, so the site comes from the
registry by inverter serial. Serials missing from the registry are excluded;
this is the data-driven form of an exclusion list (a semi join against the
registry, broadcast after a size check).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import DEFAULT_ZONE, localize, parse_utc
from homegrid.operators import cleaning, counts, joins
from homegrid.plans import registry as registry_plan
from homegrid.plans import sql
from homegrid.plans.outputs import output_path, publish
from homegrid.sources import sinks

#: Measurement columns that define a distinct inverter reading.
MEASUREMENT_COLUMNS = [
    "icp",
    "inverterSN",
    "pvPower",
    "date",
    "acLoadPower",
    "backupPower",
    "batteryAvailable",
    "batteryPower",
    "batterySoC",
    "gridPower",
    "inverterMode",
    "batteryStatus",
]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows with an id and valid date text."""
    return feed.where(F.col("id").isNotNull() & parse_utc("date").isNotNull())


def registered_rows(feed: DataFrame, registry: DataFrame, excluded: Sequence[str] | None = None) -> DataFrame:
    """Valid rows of registered serials, or of serials not in ``excluded`` when a list is given."""
    rows = valid_rows(feed)
    if excluded is not None:
        return cleaning.exclude_values(rows, "inverterSN", excluded)
    return joins.keep_known_serials(rows, registry)


def clean(
    feed: DataFrame, registry: DataFrame, excluded: Sequence[str] | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Distinct valid rows without excluded serials, plus ``DateTransformed``."""
    return cleaning.add_local_time(registered_rows(feed, registry, excluded).dropDuplicates(), "date", zone=zone)


def measurements(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct measurements of ``rows``: ids, scores and versions projected away."""
    return cleaning.dedup_projected(rows, MEASUREMENT_COLUMNS).withColumn("DateTransformed", localize("date", zone))


def with_site(feed: DataFrame, registry: DataFrame, excluded: Sequence[str] | None = None) -> DataFrame:
    """Distinct measurements of the cleaned feed with the registry's ``ICP1`` and ``Inverter_SN``.

    Deduplication runs before the feed ``icp`` is dropped, so rows that
    differed only in ``icp`` repeat.
    """
    distinct = measurements(registered_rows(feed, registry, excluded))
    return joins.backfill_site(distinct, registry_plan.clean(registry))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, root, "inverter_readings"), read_table(spark, root, "site_registry")


def inverter_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned inverter rows, also written as a headed CSV table."""
    feed, registry = _inputs(spark, root)
    out = output_path(spark, out_dir, "inverter_clean")
    return publish(spark, clean(feed, registry), "inverter_clean", [lambda d: sinks.sink_csv(d, out)])


def inverter_with_site(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct measurements with the registry site, also written as one headed CSV file."""
    feed, registry = _inputs(spark, root)
    out = output_path(spark, out_dir, "inverter_with_site")
    return publish(
        spark, with_site(feed, registry), "inverter_with_site", [lambda d: sinks.sink_csv_single(d, out, stored=True)]
    )


def inverter_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct measurements before any serial exclusion."""
    feed, _ = _inputs(spark, root)
    return measurements(valid_rows(feed))


def unmatched_serials(spark: SparkSession, root: str) -> DataFrame:
    """Serials in the feed but not the registry, and registered serials never seen in the feed."""
    feed, registry = _inputs(spark, root)
    feed_counts = (
        feed.where(F.col("inverterSN").isNotNull())
        .groupBy(F.col("inverterSN").alias("serial"))
        .agg(F.count("*").alias("feed_rows"))
    )
    reg = registry.where(F.col("Inverter_SN").isNotNull()).select(F.col("Inverter_SN").alias("serial")).distinct()
    feed_only = feed_counts.join(reg, "serial", "left_anti").select(
        "serial", F.lit("feed_only").alias("side"), "feed_rows"
    )
    registry_only = reg.join(feed_counts, "serial", "left_anti").select(
        "serial", F.lit("registry_only").alias("side"), F.lit(0).cast("bigint").alias("feed_rows")
    )
    return feed_only.unionByName(registry_only)


def serial_icp_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Serials reporting more than one site id, with the ids and row count."""
    feed, _ = _inputs(spark, root)
    return counts.key_conflicts(feed, "inverterSN", "icp")


_VALID = f"id IS NOT NULL AND {sql.instant('date')} IS NOT NULL"
_REGISTERED = f"{_VALID} AND inverterSN IN (SELECT Inverter_SN FROM site_registry WHERE Inverter_SN IS NOT NULL)"

#: DuckDB check SQL: cleaned inverter rows.
INVERTER_CLEAN_SQL = (
    f"SELECT *, {sql.local_text('date')} AS DateTransformed FROM "
    f"(SELECT DISTINCT * FROM inverter_readings WHERE {_REGISTERED})"
)

_MEASURES = ", ".join(MEASUREMENT_COLUMNS)

#: DuckDB check SQL: distinct measurements before exclusion.
INVERTER_MEASUREMENTS_SQL = (
    f"SELECT DISTINCT {_MEASURES}, {sql.local_text('date')} AS DateTransformed FROM inverter_readings WHERE {_VALID}"
)

#: DuckDB check SQL: measurements with the registry site.
INVERTER_WITH_SITE_SQL = f"""
WITH m AS (SELECT DISTINCT {_MEASURES}, {sql.local_text('date')} AS DateTransformed
           FROM inverter_readings WHERE {_REGISTERED}),
r AS (SELECT ICP AS ICP1, Inverter_SN FROM site_registry WHERE Inverter_SN IS NOT NULL)
SELECT inverterSN, pvPower, date, acLoadPower, backupPower, batteryAvailable, batteryPower, batterySoC,
       gridPower, inverterMode, batteryStatus, DateTransformed, ICP1, r.Inverter_SN
FROM m LEFT JOIN r ON m.inverterSN = r.Inverter_SN
"""

#: DuckDB check SQL: serials on one side only.
UNMATCHED_SERIALS_SQL = """
WITH f AS (SELECT inverterSN AS serial, count(*) AS feed_rows FROM inverter_readings
           WHERE inverterSN IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT Inverter_SN AS serial FROM site_registry WHERE Inverter_SN IS NOT NULL)
SELECT serial, 'feed_only' AS side, feed_rows FROM f WHERE serial NOT IN (SELECT serial FROM r)
UNION ALL
SELECT serial, 'registry_only', 0::BIGINT FROM r WHERE serial NOT IN (SELECT serial FROM f)
"""

#: DuckDB check SQL: serials with several site ids.
SERIAL_ICP_CONFLICTS_SQL = """
SELECT inverterSN, count(DISTINCT icp) AS icp_count, list_sort(list(DISTINCT icp)) AS icps, count(*) AS rows
FROM inverter_readings WHERE inverterSN IS NOT NULL AND icp IS NOT NULL
GROUP BY inverterSN HAVING count(DISTINCT icp) > 1
"""
