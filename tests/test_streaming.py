"""Continuous jobs: same final rows as the batch jobs, and no loss or repeat across a restart."""

from __future__ import annotations

import shutil
from pathlib import Path

from conftest import as_multiset
from pyspark.sql import functions as F

from homegrid.catalog import read_table
from homegrid.functions.timestamps import parse_utc
from homegrid.plans import hot_water, inverter, meter
from homegrid.streaming import feeds as streams
from homegrid.versioned import complete_versions


def _land_in_parts(spark, source: str, table: str, folder: Path, parts: int) -> list[Path]:
    """Split a table into ``parts`` Parquet files named ``<table>_<n>.parquet`` (not yet visible)."""
    df = read_table(spark, source, table)
    pieces = df.randomSplit([1.0] * parts, seed=7)
    staged = []
    for i, piece in enumerate(pieces):
        tmp = folder / f"stage_{table}_{i}"
        piece.coalesce(1).write.parquet(str(tmp))
        staged.append(next(tmp.glob("*.parquet")))
    return staged


def _publish(staged: Path, folder: Path, table: str, i: int) -> None:
    """Make one staged file visible to the stream as a newly arrived file."""
    shutil.copyfile(staged, folder / f"{table}_{i}.parquet")


def test_hot_water_stream_restart(spark, sf_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _land_in_parts(spark, sf_dir, "hot_water_readings", tmp_path, 3)
    out = str(tmp_path / "out")
    _publish(staged[0], landing, "hot_water_readings", 0)
    first = streams.hot_water_stream_clean(spark, str(landing), out).count()
    for i in (1, 2):
        _publish(staged[i], landing, "hot_water_readings", i)
    final = streams.hot_water_stream_clean(spark, str(landing), out)
    batch = hot_water.clean(read_table(spark, sf_dir, "hot_water_readings"))
    assert 0 < first < final.count()
    assert as_multiset(final.collect()) == as_multiset(batch.collect())


def test_coverage_stream_moves_start_back(spark, sf_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _land_in_parts(spark, sf_dir, "hot_water_readings", tmp_path, 2)
    out = str(tmp_path / "out")
    _publish(staged[0], landing, "hot_water_readings", 0)
    streams.generation_coverage_stream(spark, str(landing), out)
    _publish(staged[1], landing, "hot_water_readings", 1)
    final = streams.generation_coverage_stream(spark, str(landing), out)
    batch = hot_water.generation_coverage_of(read_table(spark, sf_dir, "hot_water_readings"))
    assert as_multiset(final.collect()) == as_multiset(batch.collect())


def test_meter_and_inverter_streams_match_batch(spark, sf_dir, tmp_path):
    ingest = streams.meter_stream_ingest(spark, sf_dir, str(tmp_path / "m"))
    assert as_multiset(ingest.collect()) == as_multiset(meter.clean(read_table(spark, sf_dir, "meter_readings")).distinct().collect())
    registry = read_table(spark, sf_dir, "site_registry")
    dred = streams.demand_response_stream(spark, sf_dir, str(tmp_path / "d"))
    enriched = meter.enriched(read_table(spark, sf_dir, "meter_readings"), registry)
    expected = enriched.where(enriched.Location.isNotNull() & enriched.Property_Name.isin(meter.DEMAND_RESPONSE))
    assert as_multiset(dred.collect()) == as_multiset(expected.collect())
    sites = streams.inverter_stream_with_site(spark, sf_dir, str(tmp_path / "i"))
    assert as_multiset(sites.collect()) == as_multiset(
        inverter.with_site(read_table(spark, sf_dir, "inverter_readings"), registry).collect()
    )
    quarantine = spark.read.parquet(str(tmp_path / "m" / "meter_stream" / "quarantine"))
    assert quarantine.count() == meter.bad_timestamp_rows(spark, sf_dir, str(tmp_path / "q")).count()


def test_meter_ingest_restart_neither_loses_nor_repeats(spark, sf_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _land_in_parts(spark, sf_dir, "meter_readings", tmp_path, 3)
    out = str(tmp_path / "out")
    _publish(staged[0], landing, "meter_readings", 0)
    streams.meter_stream_ingest(spark, str(landing), out)
    _publish(staged[1], landing, "meter_readings", 1)
    streams.meter_stream_ingest(spark, str(landing), out)
    _publish(staged[2], landing, "meter_readings", 2)
    final = streams.meter_stream_ingest(spark, str(landing), out)
    feed = read_table(spark, sf_dir, "meter_readings")
    assert as_multiset(final.collect()) == as_multiset(meter.clean(feed).distinct().collect())
    quarantine = spark.read.parquet(f"{out}/meter_stream/quarantine")
    assert quarantine.count() == feed.where(parse_utc("Date").isNull()).count()


def test_coverage_merge_replay_counts_once(spark, tmp_path):
    table = str(tmp_path / "coverage")
    merge = streams.merge_coverage(spark, table)
    batch = spark.createDataFrame(
        [("S1", "2018-01-01 00:00:00"), ("S1", "2018-01-01 00:05:00"), (None, "2018-01-02 00:00:00")],
        "ICP string, instant string",
    ).select("ICP", F.to_timestamp("instant").alias("instant"))
    merge(batch, 0)
    merge(batch, 0)
    late = spark.createDataFrame([("S1", "2017-12-31 23:55:00")], "ICP string, instant string").select(
        "ICP", F.to_timestamp("instant").alias("instant")
    )
    merge(late, 1)
    merge(late, 1)
    rows = {r["ICP"]: r for r in streams.coverage_table(spark, table).collect()}
    assert (rows["S1"]["Count"], rows["S1"]["Start_date"]) == (3, "2017-12-31T23:55:00.000Z")
    assert rows[None]["Count"] == 1


def test_coverage_survives_a_crash_while_writing(spark, tmp_path):
    table = tmp_path / "coverage"
    merge = streams.merge_coverage(spark, str(table))
    rows = lambda text: spark.createDataFrame([("S1", text)], "ICP string, instant string").select("ICP", F.to_timestamp("instant").alias("instant"))
    merge(rows("2018-01-01 00:00:00"), 0)
    merge(rows("2018-01-02 00:00:00"), 1)
    newest = Path(complete_versions(spark, str(table))[-1][1])
    (newest / "_SUCCESS").unlink()
    assert streams.coverage_table(spark, str(table)).first()["Count"] == 1
    merge(rows("2018-01-02 00:00:00"), 1)
    merge(rows("2018-01-03 00:00:00"), 2)
    assert streams.coverage_table(spark, str(table)).first()["Count"] == 3


def test_stream_reads_a_table_folder(spark, sf_dir, tmp_path):
    root = tmp_path / "landed"
    read_table(spark, sf_dir, "hot_water_readings").repartition(3).write.parquet(str(root / "hot_water_readings.parquet"))
    final = streams.hot_water_stream_clean(spark, str(root), str(tmp_path / "out"))
    batch = hot_water.clean(read_table(spark, sf_dir, "hot_water_readings"))
    assert as_multiset(final.collect()) == as_multiset(batch.collect())
