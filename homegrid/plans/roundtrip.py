"""Writing results as CSV and reading them back unchanged.

These jobs exercise the CSV sinks on real results: a partitioned table with
a header in every file, exactly one ordered file, and one table per index.
Each reads its output back with the writer's schema, so what is returned is
what landed on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid.plans import hot_water, meter
from homegrid.plans.outputs import output_path
from homegrid.sources import feeds, sinks


def write_partitioned_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned hot-water rows as a headed, partitioned CSV table and read it back."""
    clean = hot_water.clean(hot_water.load_feed(spark, root))
    out = output_path(spark, out_dir, "hot_water_clean_table")
    sinks.sink_csv(clean, out)
    return feeds.scan_csv_header(spark, out, clean.schema, multi_line=True)


def write_single_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the coverage report as exactly one headed CSV file ordered by site, and read it back."""
    report = hot_water.generation_coverage_of(hot_water.load_feed(spark, root))
    order = [F.col("ICP").asc_nulls_first()]
    out = output_path(spark, out_dir, "generation_coverage_file")
    sinks.sink_csv_single(report, out, order_by=order)
    # One file is one sorted stream; the sort here only restates that order for the reader.
    return feeds.scan_csv_header(spark, out, report.schema, multi_line=True).orderBy(*order)


def write_csv_per_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned meter rows as one headed CSV table per ``Index`` and read all back."""
    clean = meter.clean(meter.load_feed(spark, root))
    out = output_path(spark, out_dir, "meter_by_index")
    data_cols = [c for c in clean.columns if c != "Index"]
    sinks.sink_csv_per_index(clean.select(*data_cols, "Index"), out, index_col="Index")
    schema = clean.select(*data_cols, "Index").schema
    return feeds.scan_csv_header(spark, out, schema, multi_line=True).select(*clean.columns)


#: DuckDB check SQL: the cleaned hot-water rows.
WRITE_PARTITIONED_CSV_SQL = hot_water.HOT_WATER_CLEAN_SQL
#: DuckDB check SQL: the coverage report in site order.
WRITE_SINGLE_CSV_SQL = hot_water.GENERATION_COVERAGE_SQL + " ORDER BY ICP NULLS FIRST"
#: DuckDB check SQL: the cleaned meter rows.
WRITE_CSV_PER_INDEX_SQL = meter.METER_CLEAN_SQL
