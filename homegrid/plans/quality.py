"""Data-quality reports across the three feeds.

Counts that follow one cleaning path share a scan: a full-row aggregate
counts repeats, and the later filters become conditional counts over the
deduplicated rows, so a six-stage funnel needs two shuffles per feed rather
than six scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import parse_utc
from homegrid.operators import counts, coverage, joins
from homegrid.plans import hot_water, inverter, meter
from homegrid.plans import registry as registry_plan
from homegrid.plans import sql


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def _all(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def duplicate_counts(df: DataFrame, name: str) -> DataFrame:
    """``table_name, rows, distinct_rows, duplicate_rows`` of one table (nulls and NaN equal)."""
    return counts.duplicate_count(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "duplicate_rows")


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each raw feed."""
    names = ["inverter_readings", "meter_readings", "hot_water_readings"]
    parts = [duplicate_counts(_read(spark, root, n), n) for n in names]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_with_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct values of one column, a null counting as one value."""
    return counts.distinct_count(df, column).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "distinct_values"
    )


def distinct_site_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site or device ids per feed, counting a missing id as one value."""
    inv = _read(spark, root, "inverter_readings")
    parts = [
        distinct_with_null(inv, "inverter_readings", "inverterSN"),
        distinct_with_null(inv, "inverter_readings", "icp"),
        distinct_with_null(_read(spark, root, "meter_readings"), "meter_readings", "ICP"),
        distinct_with_null(_read(spark, root, "hot_water_readings"), "hot_water_readings", "ICP"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stages(feed: str, parts: list[DataFrame], labels: list[str]) -> DataFrame:
    """One row per stage from one-row aggregates whose columns are ``s1..sN`` in order."""
    out = None
    for counts in parts:
        structs = [
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(int(c[1:])).alias("step"),
                F.lit(labels[int(c[1:]) - 1]).alias("stage"),
                F.col(c).cast("bigint").alias("rows"),
            )
            for c in counts.columns
        ]
        rows = counts.select(F.inline(F.array(*structs)))
        out = rows if out is None else out.unionByName(rows)
    return out


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


def inverter_funnel(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Inverter rows after each cleaning step, from one full-row aggregate and one measurement aggregate."""
    reg = registry.where(F.col("Inverter_SN").isNotNull()).select(F.col("Inverter_SN").alias("_sn")).distinct()
    reg = reg.withColumn("_registered", F.lit(1))
    flagged = feed.join(reg, F.col("inverterSN") == F.col("_sn"), "left").drop("_sn")
    per_row = flagged.groupBy(*_all(flagged)).agg(F.count("*").alias("_n"))
    with_id = F.col("id").isNotNull()
    dated = with_id & parse_utc("date").isNotNull()
    first = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("s1"),
        F.count("*").alias("s2"),
        F.count(F.when(with_id, 1)).alias("s3"),
        F.count(F.when(dated, 1)).alias("s4"),
        F.count(F.when(dated & F.col("_registered").isNotNull(), 1)).alias("s5"),
    )
    last = _count_rows(inverter.with_site(feed, registry), "s6")
    labels = ["raw", "deduplicated", "with_id", "valid_date", "registered", "distinct_measurements"]
    return _stages("inverter", [first, last], labels)


def meter_funnel(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Meter rows after each cleaning step, from one scan aggregate and one distinct-readings aggregate."""
    known = F.col("ICP").isNotNull() & ~F.col("ICP").isin(meter.PLACEHOLDERS)
    first = feed.agg(
        F.count("*").alias("s1"),
        F.count(F.when(known, 1)).alias("s2"),
        F.count(F.when(known & parse_utc("Date").isNotNull(), 1)).alias("s3"),
    )
    # Enrichment repeats a reading once per registry row of its site (at least once), so the
    # enriched count comes from the same distinct readings and per-site registry row counts.
    matches = (
        registry_plan.clean(registry)
        .where(F.col("ICP").isNotNull())
        .groupBy(F.col("ICP").alias("_reg_icp"))
        .agg(F.count("*").alias("_matches"))
    )
    distinct = meter.distinct_readings(feed).join(matches, F.col("ICP") == F.col("_reg_icp"), "left")
    named = F.col("Property_Name").isNotNull()
    second = distinct.agg(
        F.count("*").alias("s4"),
        F.count(F.when(named, 1)).alias("s5"),
        F.coalesce(
            F.sum(F.when(named & (F.col("Type") == "readings"), F.coalesce(F.col("_matches"), F.lit(1)))), F.lit(0)
        ).alias("s6"),
    )
    labels = ["raw", "known_site", "valid_date", "distinct_readings", "named", "readings_type"]
    return _stages("meter", [first, second], labels)


def hot_water_funnel(feed: DataFrame) -> DataFrame:
    """Hot-water rows after each cleaning step, from one full-row aggregate and the series."""
    per_row = feed.groupBy(*_all(feed)).agg(F.count("*").alias("_n"))
    with_id = F.col("ID").isNotNull()
    dated = with_id & parse_utc("Date").isNotNull()
    first = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("s1"),
        F.count("*").alias("s2"),
        F.count(F.when(with_id, 1)).alias("s3"),
        F.count(F.when(dated, 1)).alias("s4"),
        F.count(F.when(dated & (F.col("ReadType") == hot_water.GENERATION), 1)).alias("s5"),
    )
    last = _count_rows(hot_water.series(feed), "s6")
    labels = ["raw", "deduplicated", "with_id", "valid_date", "generation", "generation_distinct"]
    return _stages("hot_water", [first, last], labels)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning step of the three feeds."""
    registry = _read(spark, root, "site_registry")
    return (
        inverter_funnel(_read(spark, root, "inverter_readings"), registry)
        .unionByName(meter_funnel(_read(spark, root, "meter_readings"), registry))
        .unionByName(hot_water_funnel(_read(spark, root, "hot_water_readings")))
    )


def site_coverage_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and site: first and last instant and distinct instants."""
    registry = _read(spark, root, "site_registry")
    inv_rows = inverter.registered_rows(_read(spark, root, "inverter_readings"), registry).select("inverterSN", "date")
    inv_sites = joins.backfill_site(inv_rows.withColumn("icp", F.lit(None).cast("string")), registry)
    parts = [
        ("inverter", inv_sites.where(F.col("ICP1").isNotNull()).select(F.col("ICP1").alias("ICP"), F.col("date").alias("Date"))),
        ("meter", meter.valid_rows(_read(spark, root, "meter_readings")).select("ICP", "Date")),
        ("hot_water", hot_water.valid_rows(_read(spark, root, "hot_water_readings")).select("ICP", "Date")),
    ]
    out = None
    for feed, rows in parts:
        report = coverage.coverage(rows.where(F.col("ICP").isNotNull()), "ICP", "Date").select(
            F.lit(feed).alias("feed"), "ICP", "Start_date", "End_date", "Count"
        )
        out = report if out is None else out.unionByName(report)
    return out


def registered_site_activity(spark: SparkSession, root: str) -> DataFrame:
    """For each registered site: meter and inverter row counts and the meter time span."""
    registry = _read(spark, root, "site_registry")
    meter_stats = (
        meter.valid_rows(_read(spark, root, "meter_readings"))
        .select(F.col("ICP").alias("_m_icp"), parse_utc("Date").alias("_instant"))
        .groupBy("_m_icp")
        .agg(F.count("*").alias("meter_rows"), F.min("_instant").alias("_first"), F.max("_instant").alias("_last"))
    )
    inv_stats = (
        inverter.clean(_read(spark, root, "inverter_readings"), registry)
        .groupBy(F.col("inverterSN").alias("_i_sn"))
        .agg(F.count("*").alias("inverter_rows"))
    )
    sites = registry.where(F.col("ICP").isNotNull())
    joined = sites.join(meter_stats, F.col("ICP") == F.col("_m_icp"), "left").join(
        inv_stats, F.col("Inverter_SN") == F.col("_i_sn"), "left"
    )
    return joined.select(
        "ICP",
        "Inverter_SN",
        "Location",
        F.coalesce(F.col("meter_rows"), F.lit(0)).cast("bigint").alias("meter_rows"),
        F.coalesce(F.col("inverter_rows"), F.lit(0)).cast("bigint").alias("inverter_rows"),
        F.date_format("_first", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("first_meter_date"),
        F.date_format("_last", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("last_meter_date"),
    )


def distinct_sites_per_index_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate (1% relative error) of distinct sites per meter index."""
    return (
        _read(spark, root, "meter_readings")
        .groupBy("Index")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("ICP", 0.01).cast("bigint").alias("sites"))
    )


#: DuckDB check SQL: repeats per feed.
DUPLICATE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ["inverter_readings", "meter_readings", "hot_water_readings"]
)
#: DuckDB check SQL: distinct ids per feed, null counting once.
DISTINCT_SITE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM {t}"
    for t, c in [
        ("inverter_readings", "inverterSN"),
        ("inverter_readings", "icp"),
        ("meter_readings", "ICP"),
        ("hot_water_readings", "ICP"),
    ]
)
_METER_VALID = f"ICP IS NOT NULL AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP') AND {sql.instant('Date')} IS NOT NULL"
_INV_REGISTERED = (
    f"id IS NOT NULL AND {sql.instant('date')} IS NOT NULL AND inverterSN IN "
    "(SELECT Inverter_SN FROM site_registry WHERE Inverter_SN IS NOT NULL)"
)
#: DuckDB check SQL: coverage per feed and site.
SITE_COVERAGE_ALL_FEEDS_SQL = f"""
WITH rows AS (
  SELECT 'inverter' AS feed, r.ICP AS ICP, {sql.instant('i.date')} AS ts
  FROM inverter_readings i JOIN site_registry r ON i.inverterSN = r.Inverter_SN
  WHERE {_INV_REGISTERED.replace('id IS', 'i.id IS')} AND r.ICP IS NOT NULL
  UNION ALL
  SELECT 'meter', ICP, {sql.instant('Date')} FROM meter_readings WHERE {_METER_VALID}
  UNION ALL
  SELECT 'hot_water', ICP, {sql.instant('Date')} FROM hot_water_readings
  WHERE ID IS NOT NULL AND {sql.instant('Date')} IS NOT NULL AND ICP IS NOT NULL
)
SELECT feed, ICP, {sql.millis_text('min(ts)')} AS Start_date, {sql.millis_text('max(ts)')} AS End_date,
       count(DISTINCT ts) AS Count
FROM rows GROUP BY feed, ICP
"""
#: DuckDB check SQL: activity of registered sites.
REGISTERED_SITE_ACTIVITY_SQL = f"""
WITH m AS (SELECT ICP AS m_icp, count(*) AS meter_rows, min({sql.instant('Date')}) AS f, max({sql.instant('Date')}) AS l
           FROM meter_readings WHERE {_METER_VALID} GROUP BY ICP),
i AS (SELECT inverterSN AS sn, count(*) AS inverter_rows
      FROM (SELECT DISTINCT * FROM inverter_readings WHERE {_INV_REGISTERED}) GROUP BY inverterSN)
SELECT ICP, Inverter_SN, Location, coalesce(meter_rows, 0)::BIGINT AS meter_rows,
       coalesce(inverter_rows, 0)::BIGINT AS inverter_rows,
       {sql.millis_text('f')} AS first_meter_date, {sql.millis_text('l')} AS last_meter_date
FROM site_registry LEFT JOIN m ON ICP = m_icp LEFT JOIN i ON Inverter_SN = sn
WHERE ICP IS NOT NULL
"""
#: DuckDB check SQL: rows after each cleaning step.
CLEANING_FUNNEL_SQL = f"""
WITH inv_d AS (SELECT DISTINCT * FROM inverter_readings),
hw_d AS (SELECT DISTINCT * FROM hot_water_readings),
m_d AS (SELECT DISTINCT ICP, Delta, Date, Property, PropertyName, Value, Unit, UnitType, Type
        FROM meter_readings WHERE {_METER_VALID}),
inv_m AS (SELECT DISTINCT icp, inverterSN, pvPower, date, acLoadPower, backupPower, batteryAvailable, batteryPower,
                 batterySoC, gridPower, inverterMode, batteryStatus FROM inverter_readings WHERE {_INV_REGISTERED}),
reg AS (SELECT * FROM site_registry WHERE NOT (ICP IS NULL AND Inverter_SN IS NULL AND Location IS NULL AND GXP IS NULL))
SELECT 'inverter' AS feed, 1 AS step, 'raw' AS stage, (SELECT count(*) FROM inverter_readings) AS rows
UNION ALL SELECT 'inverter', 2, 'deduplicated', (SELECT count(*) FROM inv_d)
UNION ALL SELECT 'inverter', 3, 'with_id', (SELECT count(*) FROM inv_d WHERE id IS NOT NULL)
UNION ALL SELECT 'inverter', 4, 'valid_date', (SELECT count(*) FROM inv_d WHERE id IS NOT NULL AND {sql.instant('date')} IS NOT NULL)
UNION ALL SELECT 'inverter', 5, 'registered', (SELECT count(*) FROM inv_d WHERE {_INV_REGISTERED})
UNION ALL SELECT 'inverter', 6, 'distinct_measurements',
  (SELECT count(*) FROM inv_m LEFT JOIN reg ON inv_m.inverterSN = reg.Inverter_SN)
UNION ALL SELECT 'meter', 1, 'raw', (SELECT count(*) FROM meter_readings)
UNION ALL SELECT 'meter', 2, 'known_site', (SELECT count(*) FROM meter_readings
  WHERE ICP IS NOT NULL AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP'))
UNION ALL SELECT 'meter', 3, 'valid_date', (SELECT count(*) FROM meter_readings WHERE {_METER_VALID})
UNION ALL SELECT 'meter', 4, 'distinct_readings', (SELECT count(*) FROM m_d)
UNION ALL SELECT 'meter', 5, 'named', (SELECT count(*) FROM m_d WHERE coalesce(Property, PropertyName) IS NOT NULL)
UNION ALL SELECT 'meter', 6, 'readings_type', (SELECT count(*) FROM m_d LEFT JOIN (SELECT ICP AS r_icp FROM reg WHERE ICP IS NOT NULL) ON ICP = r_icp
  WHERE coalesce(Property, PropertyName) IS NOT NULL AND Type = 'readings')
UNION ALL SELECT 'hot_water', 1, 'raw', (SELECT count(*) FROM hot_water_readings)
UNION ALL SELECT 'hot_water', 2, 'deduplicated', (SELECT count(*) FROM hw_d)
UNION ALL SELECT 'hot_water', 3, 'with_id', (SELECT count(*) FROM hw_d WHERE ID IS NOT NULL)
UNION ALL SELECT 'hot_water', 4, 'valid_date', (SELECT count(*) FROM hw_d WHERE ID IS NOT NULL AND {sql.instant('Date')} IS NOT NULL)
UNION ALL SELECT 'hot_water', 5, 'generation', (SELECT count(*) FROM hw_d WHERE ID IS NOT NULL AND {sql.instant('Date')} IS NOT NULL AND ReadType = 'generation')
UNION ALL SELECT 'hot_water', 6, 'generation_distinct', (SELECT count(*) FROM (SELECT DISTINCT Date, ICP, ReadType, Value
  FROM hot_water_readings WHERE ID IS NOT NULL AND {sql.instant('Date')} IS NOT NULL AND ReadType = 'generation'))
"""
