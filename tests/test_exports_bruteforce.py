"""CSV export queries against a plain-Python parse of the same lines, and sketches against exact counts."""

from __future__ import annotations

import csv
import math
import re
import statistics
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import as_multiset

from homegrid.plans import exports, hot_water, profiles, quality

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _files(sf_dir: str) -> dict[str, list[tuple[int, list[str | None]]]]:
    lines = pd.read_parquet(f"{sf_dir}/export_lines.parquet")
    out: dict[str, list[tuple[int, list[str | None]]]] = {}
    for path, line_no, line in lines.itertuples(index=False):
        fields = next(csv.reader([line])) if line else [""]
        out.setdefault(path, []).append((line_no, [f if f != "" else None for f in fields]))
    return out


def _header(rows):
    return next(fields for no, fields in rows if no == 1)


def _data(rows):
    return [fields for no, fields in rows if no > 1]


def test_combine_matches_python(spark, sf_dir):
    files = _files(sf_dir)
    columns: list[str] = []
    expected = []
    for path in sorted(files):
        header = [h.replace(".", "_") for h in _header(files[path])]
        columns += [h for h in header if h not in columns]
        for fields in _data(files[path]):
            expected.append(dict(zip(header, fields)))
    combined = exports.combine_csv_exports(spark, sf_dir)
    assert combined.columns == columns
    assert as_multiset(combined.collect()) == as_multiset([tuple(r.get(c) for c in columns) for r in expected])


def _typed(value, kind):
    if value is None:
        return None
    if kind == "double":
        return float(value) if NUMBER.fullmatch(value) or value in ("NaN", "Infinity", "-Infinity") else None
    return value


def test_positional_reads_match_python(spark, sf_dir):
    files = _files(sf_dir)
    kinds = ["string", "string", "double", "string", "string", "string", "string", "double", "string"]
    every, data_only = [], []
    for path, rows in files.items():
        for no, fields in rows:
            padded = (fields + [None] * 9)[:9]
            row = tuple(_typed(v, k) for v, k in zip(padded, kinds))
            every.append(row)
            if no > 1:
                data_only.append(row)
    assert as_multiset(exports.read_headerless_csv(spark, sf_dir).collect()) == as_multiset(every)
    assert as_multiset(exports.read_csv_with_header(spark, sf_dir).collect()) == as_multiset(data_only)


def _round3(x):
    return None if x is None else round(x, 3)


def test_profile_directory_matches_python(spark, sf_dir):
    expected = []
    for path, rows in _files(sf_dir).items():
        header = _header(rows)
        data = _data(rows)
        for i, name in enumerate(header):
            values = [(fields[i] if i < len(fields) else None) for fields in data]
            present = [v for v in values if v is not None]
            numeric = all(NUMBER.fullmatch(v) for v in present)
            nums = [float(v) for v in present] if numeric else []
            expected.append(
                (
                    Path(path).name.split(".")[0],
                    name,
                    "double" if numeric else "string",
                    len(values),
                    len(set(present)),
                    len(present),
                    len(values) - len(present),
                    min(nums) if nums else None,
                    max(nums) if nums else None,
                    _round3(statistics.fmean(nums)) if nums else None,
                    _round3(statistics.stdev(nums)) if len(nums) > 1 else None,
                    min((len(v) for v in present), default=None),
                    max((len(v) for v in present), default=None),
                )
            )
    got = exports.profile_directory(spark, sf_dir).collect()
    assert as_multiset(got) == as_multiset(expected)


@pytest.fixture(scope="module")
def big_dir(data_root: Path) -> str:
    path = data_root / "sf0.1"
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


def _within(estimates: dict, exact: dict, share: float = 0.95, tolerance: float = 0.05) -> bool:
    close = [k for k, n in exact.items() if abs(estimates[k] - n) <= tolerance * n]
    return len(close) >= math.ceil(share * len(exact))


def test_approximate_coverage(spark, big_dir):
    exact = {r["ICP"]: r for r in hot_water.generation_coverage_of(hot_water.load_feed(spark, big_dir)).collect()}
    approx = {r["ICP"]: r for r in hot_water.generation_coverage_approx(spark, big_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k]["Count"] > 0 for k in approx)
    assert all(approx[k]["Start_date"] == exact[k]["Start_date"] for k in exact)
    assert _within({k: r["Count"] for k, r in approx.items()}, {k: r["Count"] for k, r in exact.items()})


def test_approximate_profile_and_sites(spark, big_dir):
    exact = {r["column_name"]: r["unique_count"] for r in profiles.profile_table(spark, big_dir).collect()}
    approx = {r["column_name"]: r["unique_count"] for r in profiles.profile_table_approx(spark, big_dir).collect()}
    assert all(approx[k] > 0 for k, n in exact.items() if n > 0)
    assert _within(approx, exact)
    sites = quality.distinct_sites_per_index_approx(spark, big_dir).collect()
    meter = spark.read.parquet(f"{big_dir}/meter_readings.parquet")
    truth = {r["Index"]: r["n"] for r in meter.groupBy("Index").agg(F.count_distinct("ICP").alias("n")).collect()}
    assert _within({r["Index"]: r["sites"] for r in sites}, truth)
