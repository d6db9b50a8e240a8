"""Live alarms for homes that neither their meter nor their inverter has reported for.

What is kept per home are the stretches in which it reported without a long break. They hold all
that alarms need: a late reading can only lengthen, join or add stretches, so the result is the same
in whatever order readings arrive, and the state grows with the silences, not with the readings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import format_millis, parse_utc
from homegrid.plans import inverter, meter, sql
from homegrid.plans.outputs import output_path
from homegrid.streaming.feeds import read_stream
from homegrid.versioned import complete_versions

#: A home silent for longer than this raises an alarm.
LONGEST_SILENCE = "INTERVAL 1 HOUR"


def seen_instants(meter_feed: DataFrame, inverter_feed: DataFrame, registry: DataFrame) -> DataFrame:
    """ICP and instant of every cleaned meter and inverter reading of a registered home."""
    homes = registry.where("ICP IS NOT NULL").select("ICP").distinct()
    listed = registry.where("ICP IS NOT NULL AND Inverter_SN IS NOT NULL").select("ICP", F.col("Inverter_SN").alias("inverterSN")).distinct()
    metered = meter.valid_rows(meter_feed).select("ICP", parse_utc("Date").alias("instant")).join(homes, "ICP", "left_semi")
    inverted = inverter.valid_rows(inverter_feed).select("inverterSN", parse_utc("date").alias("instant")).join(listed, "inverterSN")
    return metered.unionByName(inverted.select("ICP", "instant"))


def join_stretches(stretches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join stretches (start, end) of one group that overlap or have no long silence between them."""
    order = Window.partitionBy(*by).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached + F.expr(LONGEST_SILENCE), F.lit(True))
    numbered = stretches.withColumn("_begins", begins).withColumn("_number", F.count_if("_begins").over(order))
    return numbered.groupBy(*by, "_number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_number")


def keep_stretches(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps the stretches under ``table`` current.

    Each batch writes a new version. A version counts once it is complete, and a batch replayed
    after that changes nothing, so a stop at any point loses and repeats nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = complete_versions(spark, table)
        if versions and versions[-1][0] >= batch_id:
            return
        instants = batch.select("ICP", F.to_date("instant").alias("day"), F.col("instant").alias("start"), F.col("instant").alias("end"))
        # A busy home's readings are joined day by day first, by many tasks.
        stretches = join_stretches(instants.distinct(), ["ICP", "day"]).drop("day")
        if versions:
            stretches = stretches.unionByName(batch.sparkSession.read.parquet(versions[-1][1]))
        join_stretches(stretches, ["ICP"]).write.parquet(f"{table}/{batch_id:012d}-{uuid.uuid4().hex}")

    return merge


def alarms_from(stretches: DataFrame) -> DataFrame:
    """ICP, last_seen and back_at of every long silence; back_at is null while it lasts."""
    latest = stretches.agg(F.max("end").alias("latest"))
    following = F.lead("start").over(Window.partitionBy("ICP").orderBy("start"))
    ended = stretches.select("ICP", "end", following.alias("next")).join(F.broadcast(latest))
    silent = F.col("next").isNotNull() | (F.col("latest") > F.col("end") + F.expr(LONGEST_SILENCE))
    return ended.where(silent).select("ICP", format_millis("end").alias("last_seen"), format_millis("next").alias("back_at"))


def _version(spark: SparkSession, table: str, back: int) -> DataFrame:
    """The alarms of the newest version, or of the one ``back`` versions before."""
    versions = complete_versions(spark, table)
    if len(versions) <= back:
        return spark.createDataFrame([], "ICP string, last_seen string, back_at string")
    return alarms_from(spark.read.parquet(versions[-1 - back][1]))


def current_alarms(spark: SparkSession, table: str) -> DataFrame:
    """All alarms as of the readings that have arrived."""
    return _version(spark, table, 0)


def alarm_changes(spark: SparkSession, table: str) -> DataFrame:
    """What the last batch changed: alarms with ``change`` raised or withdrawn.

    A corrected alarm is withdrawn as it was and raised as it is.
    """
    new, old = _version(spark, table, 0), _version(spark, table, 1)
    raised = new.exceptAll(old).withColumn("change", F.lit("raised"))
    return raised.unionByName(old.exceptAll(new).withColumn("change", F.lit("withdrawn")))


def home_silence_alarms(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Follow both feeds until all files are read, and return the alarms; a later call goes on from there."""
    session.prepare(spark)
    base = output_path(spark, out_dir, "home_silence_alarms")
    feeds = [read_stream(spark, root, name) for name in ("meter_readings", "inverter_readings")]
    query = (
        seen_instants(*feeds, read_table(spark, root, "site_registry"))
        .writeStream.foreachBatch(keep_stretches(spark, f"{base}/stretches"))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alarms(spark, f"{base}/stretches")


#: DuckDB check SQL: silences of homes over both feeds.
HOME_SILENCE_ALARMS_SQL = f"""
WITH t AS (SELECT ICP, {sql.instant('Date')} AS ts FROM meter_readings
           WHERE ICP IN (SELECT ICP FROM site_registry WHERE ICP IS NOT NULL) AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP')
           UNION SELECT r.ICP, {sql.instant('date')} FROM inverter_readings i JOIN site_registry r ON i.inverterSN = r.Inverter_SN
           WHERE r.ICP IS NOT NULL AND i.id IS NOT NULL),
n AS (SELECT ICP, ts, lead(ts) OVER (PARTITION BY ICP ORDER BY ts) AS next, max(ts) OVER () AS latest FROM t WHERE ts IS NOT NULL)
SELECT ICP, {sql.millis_text('ts')} AS last_seen, {sql.millis_text('next')} AS back_at
FROM n WHERE coalesce(next, latest) > ts + INTERVAL 1 HOUR
"""
