"""Hot-water feed: cleaning, the generation series and per-site coverage.

The feed has one row per site, device, reading type and instant. Cleaning
removes exact repeats, rows without an ID and rows with invalid date text,
and adds local time. The coverage report answers: over what period did each
site report generation, and how many distinct instants arrived?

Plans read only the columns they need. Generation series and coverage skip
the full-row deduplication: a projection's distinct rows, and minimum,
maximum and distinct counts, are the same with or without it, so each needs
a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.text import is_number
from homegrid.functions.timestamps import DEFAULT_ZONE, format_millis, localize, parse_utc, utc_month
from homegrid.operators import cleaning, coverage
from homegrid.plans import sql
from homegrid.plans.outputs import output_path, publish
from homegrid.sources import sinks

#: Reading type of the generation series (exact, case-sensitive).
GENERATION = "generation"
#: Columns of the generation series, in output order.
SERIES_COLUMNS = ["Date", "ICP", "ReadType", "Value", "DateTransformed"]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows that have an ID and valid date text (row-level part of cleaning)."""
    return feed.where(F.col("ID").isNotNull() & parse_utc("Date").isNotNull())


def clean(feed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct rows with an ID and a valid date, plus ``DateTransformed`` local time."""
    return cleaning.add_local_time(valid_rows(feed).dropDuplicates(), "Date", zone=zone)


def generation_rows(feed: DataFrame) -> DataFrame:
    """Valid rows of the generation reading type."""
    return valid_rows(feed).where(F.col("ReadType") == GENERATION)


def series(feed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct generation readings ``Date, ICP, ReadType, Value, DateTransformed``."""
    distinct = generation_rows(feed).select("Date", "ICP", "ReadType", "Value").distinct()
    return distinct.withColumn("DateTransformed", localize("Date", zone))


def generation_coverage_of(feed: DataFrame, approx: bool = False) -> DataFrame:
    """Per site: first and last generation instant and the number of distinct instants."""
    return coverage.coverage(generation_rows(feed), "ICP", "Date", approx=approx).select(
        "ICP", "Start_date", "End_date", "Count"
    )


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed table under ``root`` with its fixed schema, in a prepared session."""
    session.prepare(spark)
    return read_table(spark, root, "hot_water_readings")


def hot_water_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned hot-water rows, also written as one headed CSV file."""
    out = output_path(spark, out_dir, "hot_water_clean")
    return publish(
        spark, clean(load_feed(spark, root)), "hot_water_clean", [lambda d: sinks.sink_csv_single(d, out, stored=True)]
    )


def generation_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct generation readings, also written as one headed CSV file."""
    out = output_path(spark, out_dir, "generation_series")
    return publish(
        spark, series(load_feed(spark, root)), "generation_series", [lambda d: sinks.sink_csv_single(d, out, stored=True)]
    )


def generation_coverage(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The per-site generation coverage report, also written as one headed CSV file."""
    out = output_path(spark, out_dir, "generation_coverage")
    report = generation_coverage_of(load_feed(spark, root))
    return publish(
        spark,
        report,
        "generation_coverage",
        [lambda d: sinks.sink_csv_single(d, out, order_by=[F.col("ICP").asc_nulls_first()])],
    )


def generation_coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    """Coverage with a HyperLogLog++ estimate (1% relative error) of distinct instants."""
    return generation_coverage_of(load_feed(spark, root), approx=True)


def site_time_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last instant of each site over all reading types of the cleaned feed."""
    return coverage.time_span(valid_rows(load_feed(spark, root)), "ICP", "Date")


def monthly_generation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct generation instants per site and UTC month."""
    rows = generation_rows(load_feed(spark, root)).select("ICP", parse_utc("Date").alias("_instant"))
    return (
        rows.groupBy("ICP", utc_month("_instant").alias("month"))
        .agg(F.count_distinct("_instant").alias("Count"))
    )


def generation_instant_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Site instants where the generation series holds more than one distinct value text."""
    rows = generation_rows(load_feed(spark, root)).select("ICP", parse_utc("Date").alias("_instant"), "Value")
    distinct = rows.distinct()
    grouped = distinct.groupBy("ICP", "_instant").agg(
        F.count("*").alias("value_count"),
        F.array_sort(F.collect_list("Value")).alias("values_list"),
    )
    return grouped.where(F.col("value_count") > 1).select(
        "ICP", format_millis("_instant").alias("instant"), "value_count", "values_list"
    )


def hot_water_unparsable_values(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings whose value text is not a number, counted per site, type and text."""
    rows = clean(load_feed(spark, root)).where(F.col("Value").isNotNull() & ~is_number("Value"))
    return rows.groupBy("ICP", "ReadType", "Value").agg(F.count("*").alias("rows"))


def hot_water_read_types(spark: SparkSession, root: str) -> DataFrame:
    """Reading types of the cleaned feed with row and site counts and their time span."""
    rows = clean(load_feed(spark, root)).select("ReadType", "ICP", parse_utc("Date").alias("_instant"))
    return rows.groupBy("ReadType").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ICP").alias("sites"),
        format_millis(F.min("_instant")).alias("first_date"),
        format_millis(F.max("_instant")).alias("last_date"),
    )


def localize_readings(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every hot-water row, invalid ones included, plus ``new_date`` local time text."""
    return cleaning.add_local_time(load_feed(spark, root), "Date", out="new_date", zone=zone)


_CLEAN_SQL_BODY = (
    "SELECT DISTINCT * FROM hot_water_readings WHERE ID IS NOT NULL AND "
    + sql.instant("Date")
    + " IS NOT NULL"
)

#: DuckDB check SQL: cleaned hot-water rows.
HOT_WATER_CLEAN_SQL = f"SELECT *, {sql.local_text('Date')} AS DateTransformed FROM ({_CLEAN_SQL_BODY})"

#: DuckDB check SQL: distinct generation readings.
GENERATION_SERIES_SQL = (
    f"SELECT DISTINCT Date, ICP, ReadType, Value, {sql.local_text('Date')} AS DateTransformed "
    f"FROM ({_CLEAN_SQL_BODY}) WHERE ReadType = 'generation'"
)

#: DuckDB check SQL: per-site generation coverage.
GENERATION_COVERAGE_SQL = (
    f"SELECT ICP, {sql.millis_text('min(ts)')} AS Start_date, {sql.millis_text('max(ts)')} AS End_date, "
    f"count(DISTINCT ts) AS Count FROM (SELECT ICP, {sql.instant('Date')} AS ts FROM ({_CLEAN_SQL_BODY}) "
    "WHERE ReadType = 'generation') GROUP BY ICP"
)

#: DuckDB check SQL: time span per site over all reading types.
SITE_TIME_SPAN_SQL = (
    f"SELECT ICP, {sql.millis_text('min(ts)')} AS Start_date, {sql.millis_text('max(ts)')} AS End_date "
    f"FROM (SELECT ICP, {sql.instant('Date')} AS ts FROM ({_CLEAN_SQL_BODY})) GROUP BY ICP"
)

#: DuckDB check SQL: distinct generation instants per site and month.
MONTHLY_GENERATION_COVERAGE_SQL = (
    "SELECT ICP, strftime(ts, '%Y-%m') AS month, count(DISTINCT ts) AS Count FROM "
    f"(SELECT ICP, {sql.instant('Date')} AS ts FROM ({_CLEAN_SQL_BODY}) WHERE ReadType = 'generation') "
    "GROUP BY ICP, month"
)

#: DuckDB check SQL: site instants with several generation values.
GENERATION_INSTANT_CONFLICTS_SQL = (
    f"SELECT ICP, {sql.millis_text('ts')} AS instant, count(*) AS value_count, "
    "list_sort(list(Value) FILTER (WHERE Value IS NOT NULL)) AS values_list FROM "
    f"(SELECT DISTINCT ICP, {sql.instant('Date')} AS ts, Value FROM ({_CLEAN_SQL_BODY}) "
    "WHERE ReadType = 'generation') GROUP BY ICP, ts HAVING count(*) > 1"
)

#: DuckDB check SQL: non-numeric value texts per site and type.
HOT_WATER_UNPARSABLE_VALUES_SQL = (
    f"SELECT ICP, ReadType, Value, count(*) AS rows FROM ({_CLEAN_SQL_BODY}) WHERE Value IS NOT NULL "
    "AND NOT regexp_full_match(Value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "GROUP BY ICP, ReadType, Value"
)

#: DuckDB check SQL: reading types with counts and span.
HOT_WATER_READ_TYPES_SQL = (
    f"SELECT ReadType, count(*) AS rows, count(DISTINCT ICP) AS sites, {sql.millis_text('min(ts)')} AS first_date, "
    f"{sql.millis_text('max(ts)')} AS last_date FROM (SELECT ReadType, ICP, {sql.instant('Date')} AS ts "
    f"FROM ({_CLEAN_SQL_BODY})) GROUP BY ReadType"
)

#: DuckDB check SQL: every row with local time.
LOCALIZE_READINGS_SQL = f"SELECT *, {sql.local_text('Date')} AS new_date FROM hot_water_readings"
