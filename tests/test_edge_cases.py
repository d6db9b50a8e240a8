"""Edge cases of reading and ordering."""

from __future__ import annotations

from homegrid.catalog import read_table
from homegrid.plans import hot_water, meter
from homegrid.sources import feeds, schemas
from homegrid.sources.sinks import CSV_WRITE_OPTIONS


def test_header_read_as_data_is_removed_by_cleaning(spark, sf_dir, tmp_path):
    out = str(tmp_path / "headed")
    read_table(spark, sf_dir, "hot_water_readings").write.options(**CSV_WRITE_OPTIONS).csv(out)
    raw = feeds.scan_csv(spark, out, schemas.HOT_WATER)
    assert raw.where("ID = 'ID' AND Date = 'Date'").count() >= 1
    clean = hot_water.clean(raw)
    assert clean.where("ID = 'ID'").count() == 0
    expected = hot_water.clean(read_table(spark, sf_dir, "hot_water_readings"))
    assert clean.count() == expected.count()


def test_preview_is_the_same_under_any_partitioning(spark, sf_dir):
    first = [tuple(r) for r in meter.newest_readings_preview(spark, sf_dir).collect()]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = [tuple(r) for r in meter.newest_readings_preview(spark, sf_dir).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second and len(first) == 25
