"""Whole runs over CSV feed files the test writes from the odd tables."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from conftest import as_multiset

from homegrid.catalog import read_table
from homegrid.plans import hot_water, inverter, jobs, meter
from homegrid.sources.sinks import CSV_WRITE_OPTIONS


@pytest.fixture(scope="module")
def odd_dir(data_root: Path) -> str:
    path = data_root / "odd"
    if not path.exists():
        pytest.skip("odd tables are absent")
    return str(path)


def _land(spark, root: str, table: str, folder: Path, header: bool) -> str:
    out = str(folder / table)
    (
        read_table(spark, root, table)
        .repartition(3)
        .write.options(**CSV_WRITE_OPTIONS)
        .option("header", "true" if header else "false")
        .csv(out)
    )
    return out


def _single_csv(folder: Path) -> Path:
    files = [p for p in folder.glob("*.csv")]
    assert len(files) == 1
    return files[0]


def _stages_per_job(spark, run) -> list[int]:
    """The number of stages of every Spark job that ``run`` starts, in order."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return [len(tracker.getJobInfo(job).stageIds) for job in sorted(tracker.getJobIdsForGroup(group))]


def test_inverter_files_are_written_without_a_shuffle(spark, odd_dir, tmp_path):
    stages = _stages_per_job(spark, lambda: inverter.inverter_with_site(spark, odd_dir, str(tmp_path / "plan")))
    assert stages[-1] == 1
    stored = str(tmp_path / "stored")
    read_table(spark, odd_dir, "inverter_readings").write.parquet(stored)
    copy = spark.read.parquet(stored)
    assert _stages_per_job(spark, lambda: jobs._write(copy, str(tmp_path / "one"), single_file=True)) == [1]


def test_clean_hot_water_file_is_written_without_a_shuffle(spark, odd_dir, tmp_path):
    feed = _land(spark, odd_dir, "hot_water_readings", tmp_path / "in", header=False)
    assert _stages_per_job(spark, lambda: jobs.hot_water_clean_job(spark, feed, str(tmp_path / "job")))[-1] == 1
    assert _stages_per_job(spark, lambda: hot_water.hot_water_clean(spark, odd_dir, str(tmp_path / "plan")))[-1] == 1


def test_generation_series_file_is_written_without_a_shuffle(spark, odd_dir, tmp_path):
    assert _stages_per_job(spark, lambda: hot_water.generation_series(spark, odd_dir, str(tmp_path / "plan")))[-1] == 1


def test_hot_water_coverage_job(spark, odd_dir, tmp_path):
    feed = _land(spark, odd_dir, "hot_water_readings", tmp_path / "in", header=False)
    out = tmp_path / "out"
    report = jobs.hot_water_coverage_job(spark, feed, str(out))
    expected = hot_water.generation_coverage_of(read_table(spark, odd_dir, "hot_water_readings"))
    assert as_multiset(report.collect()) == as_multiset(expected.collect())
    for name in ("hot_water_clean", "generation_series", "generation_coverage"):
        assert _single_csv(out / name).read_text().split("\n", 1)[0].startswith(("ID,", "Date,", "ICP,"))


def test_inverter_site_job_reports_steps(spark, odd_dir, tmp_path):
    reg = _land(spark, odd_dir, "site_registry", tmp_path / "in", header=False)
    feed = _land(spark, odd_dir, "inverter_readings", tmp_path / "in", header=False)
    out = tmp_path / "out"
    rows = jobs.inverter_site_job(spark, reg, feed, str(out))
    registry = read_table(spark, odd_dir, "site_registry")
    expected = inverter.with_site(read_table(spark, odd_dir, "inverter_readings"), registry)
    assert as_multiset(rows.collect()) == as_multiset(expected.collect())
    report = _single_csv(out / "inverter_report").read_text().splitlines()
    assert report[0] == "table,step,stage,rows,dropped" and len(report) == 9
    raw = read_table(spark, odd_dir, "inverter_readings").count()
    assert f"inverter_readings,1,raw,{raw}," in report
    registry_rows = read_table(spark, odd_dir, "site_registry")
    kept = registry_rows.dropna(how="all").count()
    assert f"site_registry,2,non_empty,{kept},{registry_rows.count() - kept}" in report
    assert len(_single_csv(out / "inverter_clean").read_text().splitlines()[0].split(",")) == 24


def test_meter_extracts_job(spark, odd_dir, tmp_path):
    feed = _land(spark, odd_dir, "meter_readings", tmp_path / "in", header=True)
    reg = _land(spark, odd_dir, "site_registry", tmp_path / "in", header=False)
    out = tmp_path / "out"
    enriched = jobs.meter_extracts_job(spark, feed, reg, str(out))
    registry = read_table(spark, odd_dir, "site_registry")
    expected = meter.enriched(read_table(spark, odd_dir, "meter_readings"), registry)
    assert as_multiset(enriched.collect()) == as_multiset(expected.collect())
    for signal in ("demand_response", "digital_input"):
        for location in meter.LOCATIONS:
            lines = _single_csv(out / "extracts" / f"signal={signal}" / f"by_Location={location}").read_text().splitlines()
            assert lines[0].split(",") == meter.ENRICHED_COLUMNS
            dates = [line.split(",")[2] for line in lines[1:]]
            assert len(dates) > 0 and dates == sorted(dates, reverse=True)
    assert len(list((out / "meter_clean").glob("*.csv"))) >= 1


def test_partitioned_output_for_large_feeds(spark, odd_dir, tmp_path):
    feed = _land(spark, odd_dir, "hot_water_readings", tmp_path / "in", header=False)
    out = tmp_path / "out"
    report = jobs.hot_water_coverage_job(spark, feed, str(out), single_file=False)
    expected = hot_water.generation_coverage_of(read_table(spark, odd_dir, "hot_water_readings"))
    assert as_multiset(report.collect()) == as_multiset(expected.collect())
    assert len(list((out / "hot_water_clean").glob("*.csv"))) >= 1
    _single_csv(out / "generation_coverage")


def test_command_line_runs(spark, odd_dir, tmp_path, capsys):
    from homegrid import cli

    feed = _land(spark, odd_dir, "hot_water_readings", tmp_path / "in", header=False)
    out = tmp_path / "cli"
    assert cli.main(["hot-water", "--feed", feed, "--out", str(out)], spark=spark) == 0
    assert "hot-water:" in capsys.readouterr().out
    _single_csv(out / "generation_coverage")


def test_localize_csv_files(spark, tmp_path):
    from homegrid import cli

    src = tmp_path / "in"
    src.mkdir()
    (src / "a.csv").write_text("_id,_source.date\nx,2018-09-29T14:00:00.000Z\ny,2018-02-30T00:00:00.000Z\nz,\n")
    out = tmp_path / "out"
    assert cli.main(["localize", "--csv", str(src), "--date-column", "_source.date", "--out", str(out)], spark=spark) == 0
    lines = sorted(line for f in out.glob("*.csv") for line in f.read_text().splitlines()[1:])
    assert lines == ["x,2018-09-29T14:00:00.000Z,2018-09-30T03:00:00.000000Z", "y,2018-02-30T00:00:00.000Z,", "z,,"]
    header = next(out.glob("*.csv")).read_text().splitlines()[0]
    assert header == "_id,_source.date,new_date"


def test_command_line_file_tools(spark, tmp_path):
    import json

    from homegrid import cli

    src = tmp_path / "exports"
    src.mkdir()
    (src / "a_000.csv").write_text("x,y\n1,u\n")
    (src / "b_001.csv").write_text("y,z\nv,2\n")
    assert cli.main(["combine", "--input", str(src), "--out", str(tmp_path / "c")], spark=spark) == 0
    lines = _single_csv(tmp_path / "c").read_text().splitlines()
    assert lines[0] == "x,y,z" and sorted(lines[1:]) == [",v,2", "1,u,"]
    assert cli.main(["profile", "--input", str(src), "--out", str(tmp_path / "p")], spark=spark) == 0
    assert sum(len(f.read_text().splitlines()) - 1 for f in (tmp_path / "p").glob("*.csv")) == 4
    pages = tmp_path / "pages" / "m-2018-04"
    pages.mkdir(parents=True)
    doc = {"_index": "m-2018-04", "_type": "readings", "_id": "d1", "_score": 1.0, "_source": {"icp": "S1"}}
    (pages / "m-2018-04_scroll_00001.json").write_text(json.dumps({"hits": {"total": 1, "hits": [doc]}}) + "\n")
    assert cli.main(["flatten-pages", "--input", str(tmp_path / "pages"), "--out", str(tmp_path / "f")], spark=spark) == 0
    assert "_source.icp" in _single_csv(tmp_path / "f").read_text().splitlines()[0]
