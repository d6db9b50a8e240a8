"""Invariants that hold on any input."""

from __future__ import annotations

from conftest import as_multiset
from pyspark.sql import functions as F

from homegrid.catalog import read_table
from homegrid.operators import coverage, documents, joins, profiling
from homegrid.plans import hot_water, inverter, registry


def test_deduplication_is_idempotent(spark, sf_dir):
    clean = hot_water.clean(read_table(spark, sf_dir, "hot_water_readings"))
    once = clean.count()
    assert clean.dropDuplicates().count() == once
    assert hot_water.clean(clean.drop("DateTransformed")).count() == once


def test_left_joins_keep_rows_when_keys_are_unique(spark, sf_dir):
    reg = registry.clean(read_table(spark, sf_dir, "site_registry"))
    unique = reg.dropDuplicates(["Inverter_SN"]).dropDuplicates(["ICP"])
    measurements = inverter.measurements(inverter.valid_rows(read_table(spark, sf_dir, "inverter_readings")))
    assert joins.backfill_site(measurements, unique).count() == measurements.count()
    readings = read_table(spark, sf_dir, "meter_readings")
    assert joins.attach_location(readings, unique).count() == readings.count()


def test_filled_plus_empty_is_all_rows(spark, sf_dir):
    feed = read_table(spark, sf_dir, "meter_readings")
    rows = feed.count()
    for r in profiling.null_counts(feed).collect():
        assert r["non_empty"] + r["empty"] == rows


def test_page_counts_sum_to_index_totals(spark, sf_dir):
    pages = read_table(spark, sf_dir, "search_pages")
    per_page = documents.page_counts(pages)
    sums = per_page.groupBy("index_name").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("s"), F.first("index_total").alias("t")
    )
    assert sums.where(F.col("s") != F.col("t")).count() == 0
    catalog = {r["index_name"]: r["documents"] for r in documents.index_catalog(pages).collect()}
    assert catalog == {r["index_name"]: r["s"] for r in sums.collect()}


def test_coverage_is_span_joined_with_distinct_instants(spark, sf_dir):
    rows = hot_water.generation_rows(read_table(spark, sf_dir, "hot_water_readings"))
    joined = joins.join_summaries(coverage.time_span(rows), coverage.distinct_instants(rows), "ICP")
    assert as_multiset(joined.select("ICP", "Start_date", "End_date", "Count").collect()) == as_multiset(
        coverage.coverage(rows).collect()
    )
