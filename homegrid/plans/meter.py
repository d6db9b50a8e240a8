"""Meter feed: cleaning, enrichment with the registry, signal extracts and quality reports.

The meter feed is the largest: one row per channel, property, stream and
instant, with one site holding about a tenth of all rows. Cleaning removes
placeholder and missing site ids and invalid dates but keeps repeats.
Enrichment projects to ten columns, deduplicates, merges the signal code and
display name into ``Property_Name`` and attaches the registry ``Location``.

Local time is a function of ``Date``, so deduplication runs on the nine
source columns and ``DateTransformed`` is computed afterwards; filters on
deduplicated columns (type, delta flag, name) are pushed below the shuffle
by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import DEFAULT_ZONE, format_millis, localize, parse_utc
from homegrid.operators import cleaning, joins, ordering
from homegrid.plans import registry as registry_plan
from homegrid.plans import sql
from homegrid.plans.outputs import output_path, publish
from homegrid.sources import sinks

#: Placeholder site ids that stand for an unassigned meter.
PLACEHOLDERS = ["000000000000000", "UNKNOWN-ICP"]
#: Columns that define a distinct meter reading (before local time is added).
READING_COLUMNS = ["ICP", "Delta", "Date", "Property", "PropertyName", "Value", "Unit", "UnitType", "Type"]
#: Output columns of the enriched readings, in order.
ENRICHED_COLUMNS = [
    "ICP",
    "Delta",
    "Date",
    "Property_Name",
    "Value",
    "Unit",
    "UnitType",
    "DateTransformed",
    "Type",
    "Location",
]
#: Both names of the demand-response mode signal.
DEMAND_RESPONSE = ["dred_output", "DRED mode"]
#: Both names of the digital-input register signal.
DIGITAL_INPUT = ["digital_register", "Inputs"]
#: Locations the extracts run for unless others are named.
LOCATIONS = ["North", "South"]


def valid_rows(feed: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Rows with a usable site id and valid date text; repeats kept."""
    return cleaning.exclude_values(feed, "ICP", placeholders).where(parse_utc("Date").isNotNull())


def clean(feed: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Cleaned meter rows with ``DateTransformed``; no deduplication."""
    return cleaning.add_local_time(valid_rows(feed, placeholders), "Date", zone=zone)


def distinct_readings(feed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct ten-column readings of the cleaned feed, plus ``Property_Name``."""
    distinct = cleaning.dedup_projected(valid_rows(feed), READING_COLUMNS)
    return distinct.withColumn("DateTransformed", localize("Date", zone)).withColumn(
        "Property_Name", cleaning.resolve_property("Property", "PropertyName")
    )


def enriched(feed: DataFrame, registry: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct named readings of type ``readings`` with the registry ``Location``."""
    named = distinct_readings(feed, zone).where(
        F.col("Property_Name").isNotNull() & (F.col("Type") == "readings")
    )
    return joins.attach_location(named, registry_plan.clean(registry)).select(*ENRICHED_COLUMNS)


def extract(rows: DataFrame, location: str, names: Sequence[str]) -> DataFrame:
    """Rows of one location and signal, newest first (ties in no set order)."""
    chosen = rows.where((F.col("Location") == location) & F.col("Property_Name").isin(list(names)))
    return ordering.newest_first(chosen, "Date")


def delta(feed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct readings whose ``Delta`` is exactly ``True``, before name and type filters."""
    return distinct_readings(feed, zone).where(F.col("Delta") == "True").select(
        *READING_COLUMNS, "DateTransformed", "Property_Name"
    )


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed table under ``root`` with its fixed schema, in a prepared session."""
    session.prepare(spark)
    return read_table(spark, root, "meter_readings")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_feed(spark, root), read_table(spark, root, "site_registry")


def meter_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned meter rows, also written as a partitioned headed CSV table."""
    out = output_path(spark, out_dir, "meter_clean")
    return publish(spark, clean(load_feed(spark, root)), "meter_clean", [lambda d: sinks.sink_csv(d, out)], materialize=False)


def meter_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Distinct named readings with their site's location."""
    feed, registry = _inputs(spark, root)
    return enriched(feed, registry)


def _signal_extract(
    spark: SparkSession, root: str, names: Sequence[str], name: str, out_dir: str | None, locations: Sequence[str]
) -> DataFrame:
    """One signal's enriched rows for every location: one file per location, both runs returned."""
    feed, registry = _inputs(spark, root)
    rows = enriched(feed, registry).where(F.col("Property_Name").isin(list(names)) & F.col("Location").isNotNull())
    written = session.materialize(spark, rows, name)
    sinks.sink_csv_per_group(
        written.where(F.col("Location").isin(list(locations))),
        output_path(spark, out_dir, name),
        ["Location"],
        [parse_utc("Date").desc()],
        kept=["Location"],
    )
    runs = [extract(written, location, names) for location in locations]
    result = runs[0]
    for run in runs[1:]:
        result = result.union(run)
    return result


def demand_response_extract(
    spark: SparkSession, root: str, out_dir: str | None = None, locations: Sequence[str] = LOCATIONS
) -> DataFrame:
    """Demand-response mode readings per location, newest first; one CSV file per location."""
    return _signal_extract(spark, root, DEMAND_RESPONSE, "demand_response", out_dir, locations)


def digital_input_extract(
    spark: SparkSession, root: str, out_dir: str | None = None, locations: Sequence[str] = LOCATIONS
) -> DataFrame:
    """Digital-input register readings per location, newest first; one CSV file per location."""
    return _signal_extract(spark, root, DIGITAL_INPUT, "digital_input", out_dir, locations)


def delta_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings flagged as deltas."""
    return delta(load_feed(spark, root))


def delta_property_summary(spark: SparkSession, root: str) -> DataFrame:
    """Delta readings per property name with their distinct sites."""
    return delta(load_feed(spark, root)).groupBy("Property_Name").agg(
        F.count("*").alias("readings"), F.count_distinct("ICP").alias("sites")
    )


def keep_registered_meter(spark: SparkSession, root: str) -> DataFrame:
    """Raw meter rows whose site is registered with a location; rows never multiply."""
    feed, registry = _inputs(spark, root)
    return joins.keep_registered(feed, registry, "ICP", "ICP")


def unmatched_meter_sites(spark: SparkSession, root: str) -> DataFrame:
    """Meter site ids with no registry entry, with row counts and date text range."""
    feed, registry = _inputs(spark, root)
    # Text minimum and maximum plan as a sort-based aggregate; counting per
    # (site, date text) first is a hash aggregate, so only the distinct pairs are sorted.
    per_date = feed.where(F.col("ICP").isNotNull()).groupBy("ICP", "Date").agg(F.count("*").alias("_n"))
    per_site = per_date.groupBy("ICP").agg(
        F.sum("_n").alias("rows"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")
    )
    reg = registry.where(F.col("ICP").isNotNull()).select(F.col("ICP").alias("_reg_icp"))
    return per_site.join(reg, F.col("ICP") == F.col("_reg_icp"), "left_anti")


def meter_distinct_units(spark: SparkSession, root: str) -> DataFrame:
    """Units present in the enriched readings, with their row counts."""
    feed, registry = _inputs(spark, root)
    return enriched(feed, registry).groupBy("Unit").agg(F.count("*").alias("readings"))


def property_units(spark: SparkSession, root: str) -> DataFrame:
    """Per property name: its distinct units, their number, rows without unit, all rows."""
    feed, registry = _inputs(spark, root)
    per_unit = enriched(feed, registry).groupBy("Property_Name", "Unit").agg(F.count("*").alias("n"))
    return per_unit.groupBy("Property_Name").agg(
        F.array_sort(F.collect_list("Unit")).alias("units"),
        F.count("Unit").cast("int").alias("unit_count"),
        F.coalesce(F.sum(F.when(F.col("Unit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_unit_rows"),
        F.sum("n").cast("bigint").alias("readings"),
    )


def missing_property_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows lacking the signal code, the display name, or both."""
    rows = valid_rows(load_feed(spark, root))
    return rows.agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("Property").isNull(), 1)).alias("property_null"),
        F.count(F.when(F.col("PropertyName").isNull(), 1)).alias("property_name_null"),
        F.count(F.when(F.col("Property").isNull() & F.col("PropertyName").isNull(), 1)).alias("both_null"),
    )


def site_distinct_instants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading instants per meter site of the cleaned feed."""
    rows = valid_rows(load_feed(spark, root)).select("ICP", parse_utc("Date").alias("_instant"))
    return rows.groupBy("ICP").agg(F.count_distinct("_instant").alias("Count"))


def misfiled_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under an index whose month differs from the reading's UTC month."""
    feed = load_feed(spark, root)
    instant = parse_utc("Date")
    rows = feed.where(instant.isNotNull() & F.col("Index").isNotNull()).select(
        "ID",
        "Index",
        "ICP",
        "Date",
        "InsertedDate",
        F.substring(F.col("Index"), -7, 7).alias("index_month"),
        F.date_format(instant, "yyyy-MM").alias("date_month"),
        F.floor(
            (F.unix_micros(F.col("InsertedDate")) - F.unix_micros(instant)) / F.lit(86_400_000_000)
        ).cast("bigint").alias("lag_days"),
    )
    return rows.where(F.col("index_month") != F.col("date_month"))


def quality_by_site(feed: DataFrame) -> DataFrame:
    """Per site: rows, exact repeats, bad dates, unnamed rows and non-reading rows.

    Repeats come from one shuffle on the full row (count per distinct row),
    then a second aggregate per site merges one partial row per task.
    """
    flags = feed.select(
        *[F.col(f"`{c}`") for c in feed.columns],
        parse_utc("Date").isNull().cast("int").alias("_bad_date"),
        (F.col("Property").isNull() & F.col("PropertyName").isNull()).cast("int").alias("_unnamed"),
        F.when(F.col("Type") == "readings", 0).otherwise(1).alias("_other_type"),
    )
    per_row = flags.groupBy(*[F.col(f"`{c}`") for c in feed.columns], "_bad_date", "_unnamed", "_other_type").agg(
        F.count("*").alias("_n")
    )
    return per_row.groupBy("ICP").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.sum(F.col("_bad_date") * F.col("_n")).cast("bigint").alias("bad_date_rows"),
        F.sum(F.col("_unnamed") * F.col("_n")).cast("bigint").alias("unnamed_rows"),
        F.sum(F.col("_other_type") * F.col("_n")).cast("bigint").alias("other_type_rows"),
    )


def meter_quality_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Per meter site quality counts over the raw feed."""
    return quality_by_site(load_feed(spark, root))


def location_signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings per location and property name, with sites and newest instant."""
    feed, registry = _inputs(spark, root)
    rows = enriched(feed, registry).select("Location", "Property_Name", "ICP", parse_utc("Date").alias("_instant"))
    return rows.groupBy("Location", "Property_Name").agg(
        F.count("*").alias("readings"),
        F.count_distinct("ICP").alias("sites"),
        format_millis(F.max("_instant")).alias("newest_date"),
    )


#: Sort keys that make the newest-first preview a total order.
PREVIEW_ORDER = ["Date", "ICP", "Property_Name", "Value", "Delta", "Unit", "UnitType", "Type", "Location"]


def newest_readings_preview(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The ``n`` newest enriched readings in a fixed total order (a top-k, not a full sort)."""
    feed, registry = _inputs(spark, root)
    order = [parse_utc("Date").desc()] + [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    return ordering.preview(enriched(feed, registry), n, order)


def bad_timestamp_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows with missing or malformed date text, written apart from the valid rows.

    Both parts are written as Parquet tables (``quarantine`` and ``valid``);
    together they partition the input exactly.
    """
    feed = load_feed(spark, root)
    quarantine = cleaning.bad_timestamp_rows(feed, "Date")
    quarantine.write.parquet(output_path(spark, out_dir, "meter_quarantine"))
    cleaning.reject_bad_timestamps(feed, "Date").write.parquet(output_path(spark, out_dir, "meter_valid_dates"))
    return quarantine


_VALID = f"ICP IS NOT NULL AND ICP NOT IN ('000000000000000', 'UNKNOWN-ICP') AND {sql.instant('Date')} IS NOT NULL"
_DISTINCT = (
    "SELECT DISTINCT ICP, Delta, Date, Property, PropertyName, Value, Unit, UnitType, Type "
    f"FROM meter_readings WHERE {_VALID}"
)
_ENRICHED_BODY = f"""
WITH d AS ({_DISTINCT}),
r AS (SELECT ICP AS reg_icp, Location FROM site_registry WHERE ICP IS NOT NULL)
SELECT ICP, Delta, Date, coalesce(Property, PropertyName) AS Property_Name, Value, Unit, UnitType,
       {sql.local_text('Date')} AS DateTransformed, Type, Location
FROM d LEFT JOIN r ON d.ICP = r.reg_icp
WHERE coalesce(Property, PropertyName) IS NOT NULL AND Type = 'readings'
"""

#: DuckDB check SQL: cleaned meter rows.
METER_CLEAN_SQL = f"SELECT *, {sql.local_text('Date')} AS DateTransformed FROM meter_readings WHERE {_VALID}"
#: DuckDB check SQL: enriched readings.
METER_ENRICHED_SQL = _ENRICHED_BODY
#: DuckDB check SQL: demand-response rows of both locations.
DEMAND_RESPONSE_EXTRACT_SQL = (
    f"SELECT * FROM ({_ENRICHED_BODY}) WHERE Location IN ('North', 'South') "
    "AND Property_Name IN ('dred_output', 'DRED mode')"
)
#: DuckDB check SQL: digital-input rows of both locations.
DIGITAL_INPUT_EXTRACT_SQL = (
    f"SELECT * FROM ({_ENRICHED_BODY}) WHERE Location IN ('North', 'South') "
    "AND Property_Name IN ('digital_register', 'Inputs')"
)
#: DuckDB check SQL: delta readings.
DELTA_READINGS_SQL = (
    f"SELECT ICP, Delta, Date, Property, PropertyName, Value, Unit, UnitType, Type, "
    f"{sql.local_text('Date')} AS DateTransformed, coalesce(Property, PropertyName) AS Property_Name "
    f"FROM ({_DISTINCT}) WHERE Delta = 'True'"
)
#: DuckDB check SQL: delta readings per property name.
DELTA_PROPERTY_SUMMARY_SQL = (
    "SELECT coalesce(Property, PropertyName) AS Property_Name, count(*) AS readings, count(DISTINCT ICP) AS sites "
    f"FROM ({_DISTINCT}) WHERE Delta = 'True' GROUP BY 1"
)
#: DuckDB check SQL: rows of registered sites with a location.
KEEP_REGISTERED_METER_SQL = (
    "SELECT * FROM meter_readings WHERE ICP IN (SELECT ICP FROM site_registry WHERE Location IS NOT NULL AND ICP IS NOT NULL)"
)
#: DuckDB check SQL: unregistered meter sites.
UNMATCHED_METER_SITES_SQL = (
    "SELECT ICP, count(*) AS rows, min(Date) AS first_date, max(Date) AS last_date FROM meter_readings "
    "WHERE ICP IS NOT NULL AND ICP NOT IN (SELECT ICP FROM site_registry WHERE ICP IS NOT NULL) GROUP BY ICP"
)
#: DuckDB check SQL: units of the enriched readings.
METER_DISTINCT_UNITS_SQL = f"SELECT Unit, count(*) AS readings FROM ({_ENRICHED_BODY}) GROUP BY Unit"
#: DuckDB check SQL: units per property name.
PROPERTY_UNITS_SQL = f"""
SELECT Property_Name, coalesce(list_sort(list(DISTINCT Unit) FILTER (WHERE Unit IS NOT NULL)), []) AS units,
       count(DISTINCT Unit)::INTEGER AS unit_count, count(*) FILTER (WHERE Unit IS NULL) AS null_unit_rows,
       count(*) AS readings
FROM ({_ENRICHED_BODY}) GROUP BY Property_Name
"""
#: DuckDB check SQL: missing property counts.
MISSING_PROPERTY_COUNTS_SQL = (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE Property IS NULL) AS property_null, "
    "count(*) FILTER (WHERE PropertyName IS NULL) AS property_name_null, "
    "count(*) FILTER (WHERE Property IS NULL AND PropertyName IS NULL) AS both_null "
    f"FROM meter_readings WHERE {_VALID}"
)
#: DuckDB check SQL: distinct instants per meter site.
SITE_DISTINCT_INSTANTS_SQL = (
    f"SELECT ICP, count(DISTINCT {sql.instant('Date')}) AS Count FROM meter_readings WHERE {_VALID} GROUP BY ICP"
)
#: DuckDB check SQL: misfiled rows.
MISFILED_INDEX_ROWS_SQL = f"""
SELECT ID, "Index", ICP, Date, InsertedDate, right("Index", 7) AS index_month,
       strftime({sql.instant('Date')}, '%Y-%m') AS date_month,
       floor((epoch_us(InsertedDate) - epoch_us(timezone('UTC', {sql.instant('Date')}))) / 86400000000)::BIGINT AS lag_days
FROM meter_readings
WHERE {sql.instant('Date')} IS NOT NULL AND "Index" IS NOT NULL
  AND right("Index", 7) <> strftime({sql.instant('Date')}, '%Y-%m')
"""
#: DuckDB check SQL: quality counts per site.
METER_QUALITY_BY_SITE_SQL = f"""
WITH g AS (
  SELECT ICP, count(*) AS n, max(CASE WHEN {sql.instant('Date')} IS NULL THEN 1 ELSE 0 END) AS bad,
         max(CASE WHEN Property IS NULL AND PropertyName IS NULL THEN 1 ELSE 0 END) AS unnamed,
         max(CASE WHEN Type = 'readings' THEN 0 ELSE 1 END) AS other
  FROM meter_readings GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT ICP, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS duplicate_rows,
       sum(bad * n)::BIGINT AS bad_date_rows, sum(unnamed * n)::BIGINT AS unnamed_rows,
       sum(other * n)::BIGINT AS other_type_rows
FROM g GROUP BY ICP
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    'ID, "Index", Score, Channel, Connector, Date, Delta, Device, ICP, InsertedDate, KinesisSeq, Property, '
    "PropertyName, SiteName, StreamName, Synthetic, Unit, UnitType, Value, Type, Latest_id, t, tsr_actual, "
    "tsr_end, tsrEnd",
)
#: DuckDB check SQL: readings per location and property name.
LOCATION_SIGNAL_COUNTS_SQL = (
    "SELECT Location, Property_Name, count(*) AS readings, count(DISTINCT ICP) AS sites, "
    f"{sql.millis_text('max(' + sql.instant('Date') + ')')} AS newest_date "
    f"FROM ({_ENRICHED_BODY}) GROUP BY Location, Property_Name"
)
#: DuckDB check SQL: newest readings preview.
NEWEST_READINGS_PREVIEW_SQL = (
    f"SELECT * FROM ({_ENRICHED_BODY}) ORDER BY {sql.instant('Date')} DESC, Date ASC NULLS FIRST, ICP ASC NULLS FIRST, "
    "Property_Name ASC NULLS FIRST, Value ASC NULLS FIRST, Delta ASC NULLS FIRST, Unit ASC NULLS FIRST, "
    "UnitType ASC NULLS FIRST, Type ASC NULLS FIRST, Location ASC NULLS FIRST LIMIT 25"
)
#: DuckDB check SQL: quarantined rows.
BAD_TIMESTAMP_ROWS_SQL = f"SELECT * FROM meter_readings WHERE {sql.instant('Date')} IS NULL"
#: DuckDB check SQL: distinct cleaned rows (what a continuous ingest keeps).
METER_CLEAN_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({METER_CLEAN_SQL})"
