"""Whole runs over landed CSV files: read with fixed schemas, clean, enrich, write.

These are the batch jobs a data team schedules. Each reads the feed files
once, materialises the cleaned rows once as Parquet in the shared folder
(cutting lineage, so a lost executor costs a re-read rather than a re-parse
of CSV), and derives every written file from that table. ``multi_line`` reads
values with quoted line breaks, at the price of one task per file. Rows dropped at
each cleaning step are counted with ``observe`` during writes that run
anyway, so the report costs no extra pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.functions.timestamps import parse_utc
from homegrid.operators import cleaning, coverage, joins
from homegrid.plans import hot_water, inverter, meter
from homegrid.plans import registry as registry_plan
from homegrid.sources import feeds, schemas, sinks

log = logging.getLogger(__name__)

#: Columns of the coverage report.
COVERAGE_COLUMNS = ["ICP", "Start_date", "End_date", "Count"]


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _write(df: DataFrame, path: str, single_file: bool, order_by=None) -> None:
    """Write a stored table as one headed CSV file, or as a partitioned one when ``single_file`` is off.

    A single file is written by one task; for feeds of many terabytes turn it
    off so every task writes its own part.
    """
    if single_file:
        sinks.sink_csv_single(df, path, order_by=order_by, stored=True)
    else:
        sinks.sink_csv(df, path)


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _write_report(spark: SparkSession, tables: dict[str, list[tuple[str, int]]], path: str) -> DataFrame:
    """Write the row counts after each step of each input (a handful of numbers) as one CSV file."""
    rows = []
    for table, stages in tables.items():
        previous = None
        for step, (stage, n) in enumerate(stages, start=1):
            rows.append((table, step, stage, int(n), None if previous is None else int(previous - n)))
            previous = n
    report = spark.createDataFrame(rows, "table string, step int, stage string, rows bigint, dropped bigint")
    sinks.sink_csv_single(report, path, order_by=["table", "step"])
    for table, step, stage, n, dropped in rows:
        log.info("%s step %d %s: %d rows (%s dropped)", table, step, stage, n, dropped)
    return report


def registry_counts(registry_raw: DataFrame) -> list[tuple[str, int]]:
    """Rows of the registry as read and after dropping all-empty rows (one small aggregate)."""
    filled = F.greatest(*[F.col(c).isNotNull() for c in registry_raw.columns])
    row = registry_raw.agg(F.count("*").alias("raw"), F.count(F.when(filled, 1)).alias("kept")).first()
    return [("raw", row["raw"]), ("non_empty", row["kept"])]


def read_registry_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless registry files with the fixed four-column schema, empty rows dropped."""
    return registry_plan.clean(feeds.scan_csv(spark, paths, schemas.REGISTRY))


def hot_water_clean_job(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    out_dir: str,
    single_file: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read the headerless hot-water feed by position, clean it, write one headed CSV file."""
    session.prepare(spark)
    feed = feeds.scan_csv(spark, feed_paths, schemas.HOT_WATER, multi_line)
    clean = session.materialize(spark, hot_water.clean(feed), "hot_water_clean")
    _write(clean, _path(out_dir, "hot_water_clean"), single_file)
    return clean


def hot_water_coverage_job(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    out_dir: str,
    single_file: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Clean the headerless hot-water feed, then write the cleaned rows, the generation
    series and the per-site coverage report, one headed CSV file each."""
    clean = hot_water_clean_job(spark, feed_paths, out_dir, single_file, multi_line)
    series = session.materialize(spark, hot_water.series(clean), "generation_series")
    _write(series, _path(out_dir, "generation_series"), single_file)
    report = session.materialize(
        spark, coverage.coverage(series, "ICP", "Date").select(*COVERAGE_COLUMNS), "generation_coverage"
    )
    sinks.sink_csv_single(report, _path(out_dir, "generation_coverage"), order_by=[F.col("ICP").asc_nulls_first()])
    return report


def _observed_inverter_clean(
    feed: DataFrame, registry: DataFrame
) -> tuple[DataFrame, list[tuple[str, Observation]]]:
    """The inverter cleaning steps with a row count observed after each."""
    obs = [Observation(f"inverter_{i}") for i in range(5)]
    raw = feed.observe(obs[0], _count("n"))
    dedup = raw.dropDuplicates().observe(obs[1], _count("n"))
    with_id = dedup.where(F.col("id").isNotNull()).observe(obs[2], _count("n"))
    dated = with_id.where(parse_utc("date").isNotNull()).observe(obs[3], _count("n"))
    registered = joins.keep_known_serials(dated, registry).observe(obs[4], _count("n"))
    clean = cleaning.add_local_time(registered, "date")
    labels = ["raw", "deduplicated", "with_id", "valid_date", "registered"]
    return clean, list(zip(labels, obs))


def inverter_clean_job(
    spark: SparkSession,
    registry_paths: str | Sequence[str],
    feed_paths: str | Sequence[str],
    out_dir: str,
    single_file: bool = False,
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame, dict[str, list[tuple[str, int]]]]:
    """Read registry and headerless inverter feed; write the cleaned 24-column feed as CSV.

    Returns the cleaned registry, the cleaned rows and the row counts after
    each step, per input.
    """
    session.prepare(spark)
    registry_raw = feeds.scan_csv(spark, registry_paths, schemas.REGISTRY)
    registry = registry_plan.clean(registry_raw)
    feed = feeds.scan_csv(spark, feed_paths, schemas.INVERTER, multi_line)
    clean, observed = _observed_inverter_clean(feed, registry)
    written = session.materialize(spark, clean, "inverter_clean")
    _write(written, _path(out_dir, "inverter_clean"), single_file)
    stages = {
        "site_registry": registry_counts(registry_raw),
        "inverter_readings": [(label, o.get["n"]) for label, o in observed],
    }
    return registry, written, stages


def inverter_site_job(
    spark: SparkSession,
    registry_paths: str | Sequence[str],
    feed_paths: str | Sequence[str],
    out_dir: str,
    single_file: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Whole inverter run: clean the feed, attach registry sites, write both files and a step report."""
    registry, clean, stages = inverter_clean_job(spark, registry_paths, feed_paths, out_dir, single_file, multi_line)
    with_site = session.materialize(spark, joins.backfill_site(inverter.measurements(clean), registry), "inverter_with_site")
    _write(with_site, _path(out_dir, "inverter_with_site"), single_file)
    stages["inverter_readings"].append(("distinct_measurements", with_site.count()))
    _write_report(spark, stages, _path(out_dir, "inverter_report"))
    return with_site


def meter_clean_job(
    spark: SparkSession, feed_paths: str | Sequence[str], out_dir: str, multi_line: bool = False
) -> DataFrame:
    """Read the headed meter feed with its fixed schema, clean it, write a partitioned headed CSV table."""
    session.prepare(spark)
    feed = feeds.scan_csv_header(spark, feed_paths, schemas.METER, multi_line)
    clean = session.materialize(spark, meter.clean(feed), "meter_clean")
    sinks.sink_csv(clean, _path(out_dir, "meter_clean"))
    return clean


def meter_extracts_job(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    registry_paths: str | Sequence[str],
    out_dir: str,
    locations: Sequence[str] = meter.LOCATIONS,
    multi_line: bool = False,
) -> DataFrame:
    """Whole meter run: clean, enrich, write an extract per signal and location, report delta readings."""
    clean = meter_clean_job(spark, feed_paths, out_dir, multi_line)
    registry = read_registry_files(spark, registry_paths)
    enriched = session.materialize(spark, meter.enriched(clean, registry), "meter_enriched")
    signal = (
        F.when(F.col("Property_Name").isin(meter.DEMAND_RESPONSE), "demand_response")
        .when(F.col("Property_Name").isin(meter.DIGITAL_INPUT), "digital_input")
    )
    extracts = enriched.withColumn("signal", signal).where(
        F.col("signal").isNotNull() & F.col("Location").isin(list(locations))
    )
    sinks.sink_csv_per_group(extracts, _path(out_dir, "extracts"), ["signal", "Location"], [parse_utc("Date").desc()], kept=["Location"])
    deltas = meter.delta(clean).groupBy("Property_Name").agg(F.count("*").alias("readings"))
    summary = session.materialize(spark, deltas, "delta_summary")
    sinks.sink_csv_single(summary, _path(out_dir, "delta_summary"), order_by=[F.col("Property_Name").asc_nulls_first()])
    # One row per property name: a bounded result.
    names = summary.collect()
    log.info("delta readings: %d over %d property names", sum(r["readings"] for r in names), len(names))
    return enriched


def localize_csv_job(
    spark: SparkSession, paths: str | Sequence[str], out: str, date_col: str, new_col: str = "new_date"
) -> DataFrame:
    """Add local time to headed CSV files: every column kept as text, ``new_col`` appended.

    Invalid or missing date text gives an empty ``new_col``; rows keep their
    values and the written header keeps the original column names.
    """
    session.prepare(spark)
    table = (
        spark.read.options(**feeds.CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    if date_col not in table.columns:
        raise ValueError(f"{date_col} is not a column of {paths}")
    localized = cleaning.add_local_time(table, date_col, out=new_col).select(
        *[F.col(f"`{c}`") for c in table.columns], F.col(new_col)
    )
    sinks.sink_csv(localized, out)
    return localized
