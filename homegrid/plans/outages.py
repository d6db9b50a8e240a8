"""What inverters reported while the meter feed of a home was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid.catalog import read_table
from homegrid.functions.timestamps import format_millis
from homegrid.plans import activity, meter, sql, trial


def readings_within(intervals: DataFrame, readings: DataFrame, key: str) -> DataFrame:
    """Join readings with the intervals of their ``key`` that hold their instant, ends excluded.

    ``intervals`` has key, start and end, and ``readings`` has key and instant. Both are spread over
    UTC days: an interval is listed once for every day it touches, so the join runs on key and day,
    and no key's whole history meets in one task.
    """
    days = F.sequence(F.to_date("start"), F.to_date("end"))
    listed = intervals.select("*", F.explode(days).alias("_day"))
    found = readings.withColumn("_day", F.to_date("instant")).join(listed, [key, "_day"])
    return found.where((F.col("instant") > F.col("start")) & (F.col("instant") < F.col("end"))).drop("_day")


def outage_check(meter_feed: DataFrame, readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every outage of a registered home's meter feed, with what its inverters reported meanwhile.

    ``readings`` holds distinct inverterSN, instant, gridPower and batterySoC.
    """
    homes = registry.where("ICP IS NOT NULL").select("ICP").distinct()
    outages = activity.silences(meter.valid_rows(meter_feed).join(homes, "ICP", "left_semi"))
    at_home = trial.by_registry(readings, registry, "ICP").where("ICP IS NOT NULL")
    # Readings that repeat with another charge level count once in the mean.
    per_value = (
        readings_within(outages, at_home, "ICP")
        .groupBy("ICP", "start", "instant", "inverterSN", "gridPower")
        .agg(F.min("batterySoC").alias("low"))
    )
    per_instant = per_value.groupBy("ICP", "start", "instant").agg(
        F.sum("gridPower").alias("power"), F.count("gridPower").alias("values"), F.min("low").alias("low")
    )
    seen = per_instant.groupBy("ICP", "start").agg(
        F.count("*").alias("inverter_instants"),
        F.try_divide(F.sum("power"), F.sum("values")).alias("grid_power"),
        F.min("low").alias("lowest_soc"),
    )
    return outages.join(seen, ["ICP", "start"], "left").select(
        "ICP",
        format_millis("start").alias("start_date"),
        format_millis("end").alias("end_date"),
        F.coalesce("inverter_instants", F.lit(0)).cast("long").alias("inverter_instants"),
        "grid_power",
        "lowest_soc",
    )


def meter_outage_check(spark: SparkSession, root: str) -> DataFrame:
    """For every outage of a home's meter feed, what its inverter reported meanwhile, to tell lost data from power cuts."""
    feed = meter.load_feed(spark, root)
    registry = read_table(spark, root, "site_registry")
    readings = trial.power_readings(read_table(spark, root, "inverter_readings"), registry, ["gridPower", "batterySoC"])
    return outage_check(feed, readings, registry)


#: DuckDB check SQL: outages and the inverter readings within them.
METER_OUTAGE_CHECK_SQL = f"""
WITH homes AS (SELECT DISTINCT ICP FROM site_registry WHERE ICP IS NOT NULL),
t AS (SELECT DISTINCT ICP, {sql.instant('Date')} AS ts FROM meter_readings
      WHERE ICP IN (SELECT ICP FROM homes) AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP') AND {sql.instant('Date')} IS NOT NULL),
g AS (SELECT ICP, lag(ts) OVER (PARTITION BY ICP ORDER BY ts) AS s, ts AS e FROM t),
o AS (SELECT * FROM g WHERE e - s > INTERVAL 1 HOUR),
r AS (SELECT DISTINCT h.ICP, inverterSN, {sql.instant('date')} AS ts,
             CASE WHEN lower(gridPower::VARCHAR) NOT IN ('nan', '-nan') THEN gridPower END AS p,
             CASE WHEN lower(batterySoC::VARCHAR) NOT IN ('nan', '-nan') THEN batterySoC END AS soc
      FROM inverter_readings i JOIN site_registry h ON i.inverterSN = h.Inverter_SN
      WHERE id IS NOT NULL AND {sql.instant('date')} IS NOT NULL AND h.ICP IS NOT NULL),
p AS (SELECT o.ICP, o.s, avg(p) AS p FROM o JOIN (SELECT DISTINCT ICP, inverterSN, ts, p FROM r) r
      ON r.ICP = o.ICP AND ts > s AND ts < e GROUP BY 1, 2),
q AS (SELECT o.ICP, o.s, count(DISTINCT ts) AS n, min(soc) AS soc FROM o JOIN r ON r.ICP = o.ICP AND ts > s AND ts < e GROUP BY 1, 2)
SELECT o.ICP, {sql.millis_text('o.s')} AS start_date, {sql.millis_text('o.e')} AS end_date, coalesce(q.n, 0)::BIGINT AS inverter_instants,
       p.p AS grid_power, q.soc AS lowest_soc
FROM o LEFT JOIN p ON o.ICP = p.ICP AND o.s = p.s LEFT JOIN q ON o.ICP = q.ICP AND o.s = q.s
"""
