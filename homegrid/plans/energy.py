"""Energy per site and day from registers that report running totals or deltas."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import format_millis, parse_utc, utc_to_local
from homegrid.plans import meter, sql
from homegrid.plans.outputs import output_path
from homegrid.versioned import SlicedTable

IMPORTED, EXPORTED = "market_import", "market_export"
#: A running total says nothing about a day's energy when the one before is older than this.
LONGEST_GAP_HOURS = 24
#: A half hour in microseconds.
HALF_HOUR = 1_800_000_000


#: What tells registers apart.
REGISTER = ["ICP", "Channel", "StreamName"]
RECENT = f"INTERVAL {LONGEST_GAP_HOURS} HOURS"


def counting_readings(feed: DataFrame) -> DataFrame:
    """One reading per register and instant: of those sent again the last stored one, as a struct."""
    reading = F.struct("InsertedDate", "Value", F.coalesce(F.col("Delta") == "True", F.lit(False)).alias("is_delta"))
    rows = (
        meter.valid_rows(feed)
        .where(F.col("StreamName").isin(IMPORTED, EXPORTED) & (F.col("Type") == "readings"))
        .where(F.col("Value").isNotNull() & ~F.isnan("Value"))
        .select(*REGISTER, parse_utc("Date").alias("instant"), reading.alias("reading"))
    )
    return latest_readings(rows)


def latest_readings(rows: DataFrame) -> DataFrame:
    """The last stored reading of every register and instant."""
    return rows.groupBy(*REGISTER, "instant").agg(F.max("reading").alias("reading"))


def register_energy(feed: DataFrame) -> DataFrame:
    """The energy of every reading: ICP, StreamName, instant and kWh.

    A running total gives its rise since the one before, or 0 after a long gap or when the register
    started again. A window holds one register, which has at most one reading per instant.
    """
    readings = counting_readings(feed).select(*REGISTER, "instant", "reading.Value", "reading.is_delta")
    before = Window.partitionBy(*REGISTER, "is_delta").orderBy("instant")
    rise = F.col("Value") - F.lag("Value").over(before)
    recent = F.lag("instant").over(before) >= F.col("instant") - F.expr(RECENT)
    risen = F.when(recent & (rise > 0), rise).otherwise(0.0)
    return readings.select("ICP", "StreamName", "instant", F.when(F.col("is_delta"), F.col("Value")).otherwise(risen).alias("kwh"))


def half_hour_sums(readings: DataFrame) -> DataFrame:
    """Energy per ICP and half hour from :func:`counting_readings`.

    A reading's energy is spread evenly over the time since the reading it is measured from. A
    delta without one in the last 24 hours belongs to the half hour of its instant.
    """
    readings = readings.select(*REGISTER, "instant", "reading.Value", "reading.is_delta")
    same_kind = Window.partitionBy(*REGISTER, "is_delta").orderBy("instant")
    either_kind = Window.partitionBy(*REGISTER).orderBy("instant")
    since = F.when(F.col("is_delta"), F.lag("instant").over(either_kind)).otherwise(F.lag("instant").over(same_kind))
    measured = readings.select(
        "*", since.alias("since"), (F.col("Value") - F.lag("Value").over(same_kind)).alias("rise")
    ).withColumn("since", F.when(F.col("since") >= F.col("instant") - F.expr(RECENT), F.col("since")))
    measured = measured.where(F.col("is_delta") | (F.col("since").isNotNull() & (F.col("rise") >= 0)))
    end, start = F.unix_micros("instant"), F.unix_micros("since")
    first = F.floor(F.coalesce(start, end) / HALF_HOUR)
    last = F.when(start.isNull(), first).otherwise(F.floor((end - 1) / HALF_HOUR))
    spread = measured.select(
        "ICP",
        "StreamName",
        F.when(F.col("is_delta"), F.col("Value")).otherwise(F.col("rise")).alias("kwh"),
        start.alias("start"),
        end.alias("end"),
        F.explode(F.sequence(first, last)).alias("number"),
    )
    begins = F.col("number") * HALF_HOUR
    held = F.least(F.col("end"), begins + HALF_HOUR) - F.greatest(F.col("start"), begins)
    share = F.when(F.col("start").isNull(), 1.0).otherwise(held / (F.col("end") - F.col("start")))
    of = lambda stream: F.sum(F.when(F.col("StreamName") == stream, F.col("kwh") * share))
    sums = spread.groupBy("ICP", "number").agg(of(IMPORTED).alias("imported_kwh"), of(EXPORTED).alias("exported_kwh"))
    return sums.select("ICP", F.timestamp_micros(begins).alias("half_hour"), "imported_kwh", "exported_kwh")


class HalfHourEnergy:
    """The table of half-hourly energy stored at ``path``, kept current download by download.

    The counting readings are stored with it, in slices by UTC day like the result. A download
    changes the energy of its own days and those next to them, as energy is spread over up to 24
    hours. Only these are computed again. A stopped update leaves the old result readable; run it
    again to complete it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = SlicedTable(spark, f"{path}/readings", "to_date(instant)")
        self.sums = SlicedTable(spark, f"{path}/half_hours", "to_date(half_hour)")

    def update(self, download: DataFrame) -> None:
        """Bring the table up to date with new, late and corrected readings."""
        new = session.materialize(download.sparkSession, counting_readings(download), "counting_readings")
        days = self.readings.slices_of(new)
        known = self.readings.read(days)
        self.readings.replace(new if known is None else latest_readings(known.unionByName(new)), days)
        nearby = self.readings.read(_days_around(days, 2))
        changed = _days_around(days, 1)
        self.sums.replace(half_hour_sums(new if nearby is None else nearby), changed)

    def read(self) -> DataFrame | None:
        """ICP, half_hour (its start), imported_kwh and exported_kwh; None before the first energy."""
        return self.sums.read()


def _days_around(slices: list[str], reach: int) -> list[str]:
    """The slices of the given days and of up to ``reach`` days before and after them."""
    days = [datetime.date.fromisoformat(name[1:]) for name in slices]
    return sorted({f"s{day + datetime.timedelta(days=n)}" for day in days for n in range(-reach, reach + 1)})


def half_hour_energy(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Imported and exported energy of every site per half hour, from a table that later downloads update."""
    session.prepare(spark)
    feed = read_table(spark, root, "energy_readings")
    table = HalfHourEnergy(spark, output_path(spark, table_path, "half_hour_energy"))
    table.update(feed)
    sums = table.read()
    sums = half_hour_sums(counting_readings(feed.limit(0))) if sums is None else sums
    return sums.select("ICP", format_millis("half_hour").alias("half_hour_start"), "imported_kwh", "exported_kwh")


def daily_site_energy(spark: SparkSession, root: str) -> DataFrame:
    """Imported and exported energy of every site per local calendar day."""
    session.prepare(spark)
    energy = register_energy(read_table(spark, root, "energy_readings"))
    of = lambda stream: F.sum(F.when(F.col("StreamName") == stream, F.col("kwh")))
    return energy.groupBy("ICP", F.to_date(utc_to_local(F.col("instant"))).alias("local_day")).agg(
        of(IMPORTED).alias("imported_kwh"), of(EXPORTED).alias("exported_kwh")
    )


_READINGS_SQL = f"""
WITH r AS (SELECT ICP, Channel, StreamName, {sql.instant('Date')} AS ts, Value, InsertedDate, coalesce(Delta = 'True', false) AS is_delta
           FROM energy_readings
           WHERE ICP IS NOT NULL AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP') AND {sql.instant('Date')} IS NOT NULL
             AND Type = 'readings' AND StreamName IN ('market_import', 'market_export')
             AND Value IS NOT NULL AND lower(Value::VARCHAR) NOT IN ('nan', '-nan')),
last AS (SELECT * FROM r QUALIFY row_number() OVER (
           PARTITION BY ICP, Channel, StreamName, ts ORDER BY InsertedDate DESC NULLS LAST, Value DESC, is_delta DESC) = 1),
e AS (SELECT *, lag(Value) OVER w AS before, lag(ts) OVER w AS earlier,
             lag(ts) OVER (PARTITION BY ICP, Channel, StreamName ORDER BY ts) AS any_earlier FROM last
      WINDOW w AS (PARTITION BY ICP, Channel, StreamName, is_delta ORDER BY ts))"""

#: DuckDB check SQL: energy per site and local day.
DAILY_SITE_ENERGY_SQL = f"""{_READINGS_SQL},
k AS (SELECT ICP, StreamName, timezone('Pacific/Auckland', timezone('UTC', ts))::DATE AS local_day,
             CASE WHEN is_delta THEN Value WHEN earlier >= ts - INTERVAL 24 HOURS AND Value > before THEN Value - before ELSE 0 END AS kwh
      FROM e)
SELECT ICP, local_day, sum(kwh) FILTER (WHERE StreamName = 'market_import') AS imported_kwh,
       sum(kwh) FILTER (WHERE StreamName = 'market_export') AS exported_kwh
FROM k GROUP BY ICP, local_day
"""

#: DuckDB check SQL: energy per site and half hour.
HALF_HOUR_ENERGY_SQL = f"""{_READINGS_SQL},
s AS (SELECT ICP, StreamName, ts, CASE WHEN is_delta THEN Value ELSE Value - before END AS kwh,
             CASE WHEN NOT is_delta THEN earlier WHEN any_earlier >= ts - INTERVAL 24 HOURS THEN any_earlier END AS since
      FROM e WHERE is_delta OR (earlier >= ts - INTERVAL 24 HOURS AND Value >= before)),
h AS (SELECT *, unnest(CASE WHEN since IS NULL THEN [time_bucket(INTERVAL 30 MINUTES, ts)] ELSE generate_series(
             time_bucket(INTERVAL 30 MINUTES, since), time_bucket(INTERVAL 30 MINUTES, ts - INTERVAL 1 MICROSECOND), INTERVAL 30 MINUTES)
             END) AS start FROM s),
k AS (SELECT ICP, StreamName, start, kwh * CASE WHEN since IS NULL THEN 1 ELSE
             (epoch_us(least(ts, start + INTERVAL 30 MINUTES)) - epoch_us(greatest(since, start))) / (epoch_us(ts) - epoch_us(since)) END AS kwh
      FROM h)
SELECT ICP, {sql.millis_text('start')} AS half_hour_start, sum(kwh) FILTER (WHERE StreamName = 'market_import') AS imported_kwh,
       sum(kwh) FILTER (WHERE StreamName = 'market_export') AS exported_kwh
FROM k GROUP BY ICP, start
"""
