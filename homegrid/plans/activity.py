"""Site activity reports for analysis: reporting gaps and daily inverter summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.stats import nan_to_null
from homegrid.functions.timestamps import format_millis, parse_utc, utc_to_local
from homegrid.functions.text import is_number
from homegrid.operators import cleaning
from homegrid.plans import hot_water, inverter, meter, sql

#: Gaps shorter than this many minutes are normal reporting.
GAP_MINUTES = 60


def silences(rows: DataFrame, key: str = "ICP", date_col: str = "Date", min_minutes: int = GAP_MINUTES) -> DataFrame:
    """``key``, start and end of each stretch longer than ``min_minutes`` between a site's consecutive distinct instants.

    Windows never span a whole site: gaps inside a UTC day come from a window
    per (site, day), gaps across days from a window over the per-day first
    and last instants (one row per site and day).
    """
    instants = (
        rows.select(F.col(key).alias("_key"), parse_utc(date_col).alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .distinct()
        .withColumn("_day", F.to_date("_ts"))
    )
    in_day = (
        instants.withColumn("_prev", F.lag("_ts").over(Window.partitionBy("_key", "_day").orderBy("_ts")))
        .where(F.col("_prev").isNotNull())
        .select("_key", F.col("_prev").alias("_start"), F.col("_ts").alias("_end"))
    )
    bounds = instants.groupBy("_key", "_day").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    across = (
        bounds.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy("_key").orderBy("_day")))
        .where(F.col("_prev_last").isNotNull())
        .select("_key", F.col("_prev_last").alias("_start"), F.col("_first").alias("_end"))
    )
    gaps = in_day.unionByName(across).select(F.col("_key").alias(key), F.col("_start").alias("start"), F.col("_end").alias("end"))
    return gaps.where(F.unix_micros("end") - F.unix_micros("start") > F.lit(min_minutes * 60_000_000))


def reporting_gaps(rows: DataFrame, key: str = "ICP", date_col: str = "Date", min_minutes: int = GAP_MINUTES) -> DataFrame:
    """The :func:`silences` of each site as text, with their length."""
    return silences(rows, key, date_col, min_minutes).select(
        key,
        format_millis("start").alias("gap_start"),
        format_millis("end").alias("gap_end"),
        ((F.unix_micros("end") - F.unix_micros("start")) / F.lit(60_000_000.0)).alias("gap_minutes"),
    )


def site_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per meter site: stretches of more than an hour without any cleaned reading."""
    session.prepare(spark)
    return reporting_gaps(meter.valid_rows(read_table(spark, root, "meter_readings")))


def site_measurements(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct inverter measurements with each registered site of their serial (``ICP1``).

    The feed's own site id is left out before repeats are dropped, so a measurement sent under
    two ids counts once, and so does a repeated registry row.
    """
    columns = [c for c in inverter.MEASUREMENT_COLUMNS if c != "icp"]
    distinct = cleaning.dedup_projected(inverter.registered_rows(feed, registry), columns)
    sites = registry.where("ICP IS NOT NULL").select(F.col("ICP").alias("ICP1"), "Inverter_SN").distinct()
    return distinct.join(sites, F.col("inverterSN") == F.col("Inverter_SN"))


def daily_summary(with_site: DataFrame) -> DataFrame:
    """Per site and local calendar day: readings and PV, battery and grid figures."""
    local_day = F.date_format(utc_to_local(parse_utc("date")), "yyyy-MM-dd")
    pv = nan_to_null(F.col("pvPower"), with_site.schema["pvPower"].dataType)
    soc = nan_to_null(F.col("batterySoC"), with_site.schema["batterySoC"].dataType)
    grid = nan_to_null(F.col("gridPower"), with_site.schema["gridPower"].dataType)
    return (
        with_site.groupBy(F.col("ICP1").alias("ICP"), local_day.alias("local_day"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(pv).alias("mean_pv_power"),
            F.max(pv).alias("max_pv_power"),
            F.avg(soc).alias("mean_battery_soc"),
            F.min(soc).alias("min_battery_soc"),
            F.max(soc).alias("max_battery_soc"),
            F.avg(grid).alias("mean_grid_power"),
        )
    )


def inverter_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily PV, battery and grid summary of each registered site's inverter."""
    session.prepare(spark)
    feed = read_table(spark, root, "inverter_readings")
    registry = read_table(spark, root, "site_registry")
    return daily_summary(site_measurements(feed, registry))


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Per site, reading type and local hour of day: readings and the mean of numeric values.

    Works on cleaned rows; value texts that are not numbers count as
    readings but not in the mean.
    """
    hour = F.hour(utc_to_local(parse_utc("Date"))).alias("local_hour")
    value = F.when(is_number("Value"), F.col("Value").cast("double"))
    return clean.groupBy("ICP", "ReadType", hour).agg(
        F.count("*").alias("readings"),
        F.count(value).alias("numeric_readings"),
        F.avg(value).alias("mean_value"),
    )


def hot_water_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hot-water readings by local hour of day per site and type, for load-shifting analysis."""
    return hourly_profile(hot_water.clean(hot_water.load_feed(spark, root)))


_METER_VALID = f"ICP IS NOT NULL AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP') AND {sql.instant('Date')} IS NOT NULL"

#: DuckDB check SQL: reporting gaps of meter sites.
SITE_REPORTING_GAPS_SQL = f"""
WITH i AS (SELECT DISTINCT ICP, {sql.instant('Date')} AS ts FROM meter_readings WHERE {_METER_VALID}),
g AS (SELECT ICP, lag(ts) OVER (PARTITION BY ICP ORDER BY ts) AS s, ts AS e FROM i)
SELECT ICP, {sql.millis_text('s')} AS gap_start, {sql.millis_text('e')} AS gap_end,
       (epoch_us(e) - epoch_us(s)) / 60000000.0 AS gap_minutes
FROM g WHERE s IS NOT NULL AND epoch_us(e) - epoch_us(s) > {GAP_MINUTES * 60_000_000}
"""

#: DuckDB check SQL: daily inverter summary per registered site.
INVERTER_DAILY_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT {', '.join(c for c in inverter.MEASUREMENT_COLUMNS if c != 'icp')} FROM inverter_readings
           WHERE id IS NOT NULL AND {sql.instant('date')} IS NOT NULL
             AND inverterSN IN (SELECT Inverter_SN FROM site_registry WHERE Inverter_SN IS NOT NULL)),
j AS (SELECT r.ICP AS ICP, strftime(timezone('Pacific/Auckland', timezone('UTC', {sql.instant('m.date')})), '%Y-%m-%d') AS local_day,
             CASE WHEN lower(pvPower::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE pvPower END AS pv,
             CASE WHEN lower(batterySoC::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE batterySoC END AS soc,
             CASE WHEN lower(gridPower::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE gridPower END AS grid
      FROM m JOIN (SELECT DISTINCT ICP, Inverter_SN FROM site_registry) r ON m.inverterSN = r.Inverter_SN
      WHERE r.ICP IS NOT NULL)
SELECT ICP, local_day, count(*) AS readings, avg(pv) AS mean_pv_power, max(pv) AS max_pv_power,
       avg(soc) AS mean_battery_soc, min(soc) AS min_battery_soc, max(soc) AS max_battery_soc,
       avg(grid) AS mean_grid_power
FROM j GROUP BY ICP, local_day
"""

#: DuckDB check SQL: hourly hot-water profile.
HOT_WATER_HOURLY_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM hot_water_readings WHERE ID IS NOT NULL AND {sql.instant('Date')} IS NOT NULL),
v AS (SELECT ICP, ReadType, hour(timezone('Pacific/Auckland', timezone('UTC', {sql.instant('Date')}))) AS local_hour,
             CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN Value::DOUBLE END AS x
      FROM c)
SELECT ICP, ReadType, local_hour::INTEGER AS local_hour, count(*) AS readings, count(x) AS numeric_readings,
       avg(x) AS mean_value
FROM v GROUP BY ICP, ReadType, local_hour
"""
