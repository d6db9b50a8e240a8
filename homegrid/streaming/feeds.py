"""Streaming cleaning, extraction and coverage over landed feed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homegrid import session
from homegrid.catalog import FEED_SCHEMAS, read_table
from homegrid.functions.timestamps import format_millis, localize, parse_utc
from homegrid.operators import cleaning, joins
from homegrid.plans import hot_water, inverter, meter
from homegrid.plans import registry as registry_plan
from homegrid.plans.outputs import output_path
from homegrid.versioned import complete_versions

#: State store that keeps deduplication keys off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB with changelog commits.

    Only effective for queries started afterwards; a restarted query keeps the
    provider recorded in its checkpoint. Changelog checkpointing writes the
    keys a batch changed rather than a state snapshot at every commit.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int = 64) -> DataFrame:
    """Stream the Parquet files of ``table`` as they are appended.

    When ``<folder>/<table>.parquet`` is a folder, every file appended to it
    is read; otherwise the files directly under ``folder`` named
    ``<table>*.parquet`` are.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    table_dir = f"{folder.rstrip('/')}/{table}.parquet"
    if session.is_directory(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def start_file_sink(df: DataFrame, target: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet table; the sink's log makes each batch land exactly once."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(target)


def clean_meter_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct cleaned meter rows with local time, and the rows with bad dates."""
    clean = meter.valid_rows(stream).dropDuplicates()
    quarantine = cleaning.bad_timestamp_rows(stream, "Date")
    return cleaning.add_local_time(clean, "Date"), quarantine


def clean_hot_water_stream(stream: DataFrame) -> DataFrame:
    """Distinct hot-water rows with an ID and a valid date, plus local time."""
    return cleaning.add_local_time(hot_water.valid_rows(stream).dropDuplicates(), "Date")


def new_generation_instants(stream: DataFrame) -> DataFrame:
    """Each ``(ICP, instant)`` of the generation series once, the first time it arrives."""
    rows = hot_water.generation_rows(stream).select("ICP", parse_utc("Date").alias("instant"))
    return rows.dropDuplicates(["ICP", "instant"])


def merge_coverage(spark: SparkSession, table: str):
    """``foreachBatch`` function that keeps the per-site coverage table under ``table`` current.

    Each batch writes a new version of the table (one row per site) from the newest complete one:
    earlier start, later end, added counts. A version counts only once it is complete, so a
    crash at any point leaves the earlier one in force, and a batch replayed after its version
    was completed changes nothing. Versions before the newest can be deleted at any time.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = complete_versions(spark, table)
        if versions and versions[-1][0] >= batch_id:
            return
        rows = batch.select("ICP", F.col("instant").alias("start"), F.col("instant").alias("end"), F.lit(1).cast("long").alias("count"))
        if versions:
            rows = rows.unionByName(batch.sparkSession.read.parquet(versions[-1][1]))
        merged = rows.groupBy("ICP").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("count").alias("count"))
        merged.write.parquet(f"{table}/{batch_id:012d}-{uuid.uuid4().hex}")

    return merge


def coverage_table(spark: SparkSession, table: str) -> DataFrame:
    """The current per-site coverage report."""
    versions = complete_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "ICP string, Start_date string, End_date string, Count bigint")
    return spark.read.parquet(versions[-1][1]).select(
        "ICP",
        format_millis("start").alias("Start_date"),
        format_millis("end").alias("End_date"),
        F.col("count").cast("bigint").alias("Count"),
    )


def demand_response_rows(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct demand-response readings of registered sites with a location."""
    names = meter.DEMAND_RESPONSE
    rows = meter.valid_rows(stream).select(*meter.READING_COLUMNS).where(
        (F.col("Type") == "readings") & cleaning.resolve_property("Property", "PropertyName").isin(names)
    )
    distinct = rows.dropDuplicates().withColumn("DateTransformed", localize("Date")).withColumn(
        "Property_Name", cleaning.resolve_property("Property", "PropertyName")
    )
    located = registry_plan.clean(registry).where(F.col("ICP").isNotNull() & F.col("Location").isNotNull()).select(
        F.col("ICP").alias("_reg_icp"), "Location"
    )
    joined = distinct.join(located, F.col("ICP") == F.col("_reg_icp"))
    return joined.select(*meter.ENRICHED_COLUMNS)


def inverter_site_rows(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct measurements of registered serials with the registry site."""
    registered = joins.keep_known_serials(inverter.valid_rows(stream), registry)
    distinct = registered.select(*inverter.MEASUREMENT_COLUMNS).dropDuplicates().withColumn(
        "DateTransformed", localize("date")
    )
    return joins.backfill_site(distinct, registry_plan.clean(registry))


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def meter_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the meter feed continuously; returns the clean table once all files are read."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    base = output_path(spark, out_dir, "meter_stream")
    clean, quarantine = clean_meter_stream(read_stream(spark, root, "meter_readings"))
    _run(
        [
            start_file_sink(clean, f"{base}/clean", f"{base}/_checkpoints/clean"),
            start_file_sink(quarantine, f"{base}/quarantine", f"{base}/_checkpoints/quarantine"),
        ]
    )
    return spark.read.schema(clean.schema).parquet(f"{base}/clean")


def hot_water_stream_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the hot-water feed continuously into a table of distinct rows."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    base = output_path(spark, out_dir, "hot_water_stream")
    clean = clean_hot_water_stream(read_stream(spark, root, "hot_water_readings"))
    _run([start_file_sink(clean, f"{base}/clean", f"{base}/_checkpoints/clean")])
    return spark.read.schema(clean.schema).parquet(f"{base}/clean")


def generation_coverage_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the per-site generation coverage report current as readings stream in."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    base = output_path(spark, out_dir, "generation_coverage_stream")
    table = f"{base}/coverage"
    instants = new_generation_instants(read_stream(spark, root, "hot_water_readings"))
    query = (
        instants.writeStream.foreachBatch(merge_coverage(spark, table))
        .option("checkpointLocation", f"{base}/_checkpoints/coverage")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run([query])
    return coverage_table(spark, table)


def demand_response_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract demand-response readings continuously, one output table (folder) per location."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    base = output_path(spark, out_dir, "demand_response_stream")
    rows = demand_response_rows(read_stream(spark, root, "meter_readings"), read_table(spark, root, "site_registry"))
    _run([start_file_sink(rows, f"{base}/extract", f"{base}/_checkpoints/extract", partition_by=["Location"])])
    return spark.read.schema(rows.schema).parquet(f"{base}/extract").select(*meter.ENRICHED_COLUMNS)


def inverter_stream_with_site(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Attach registry sites to distinct inverter measurements continuously."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    base = output_path(spark, out_dir, "inverter_stream")
    rows = inverter_site_rows(read_stream(spark, root, "inverter_readings"), read_table(spark, root, "site_registry"))
    _run([start_file_sink(rows, f"{base}/with_site", f"{base}/_checkpoints/with_site")])
    return spark.read.schema(rows.schema).parquet(f"{base}/with_site")
