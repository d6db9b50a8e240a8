"""Analyses without check SQL, against numpy and plain loops over the given tables and over small made-up ones."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from homegrid.catalog import read_table
from homegrid.plans import percentiles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def solved(rows):
    """Coefficients and share explained by a plain solver, None where they aren't determined."""
    data = np.array(rows, float)
    x, y = np.column_stack([np.ones(len(data)), data[:, :-1]]), data[:, -1]
    scale = np.abs(x).max(axis=0) + (x == 0).all(axis=0)
    found, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=1e-9)
    if rank < x.shape[1]:
        return None
    error, spread = ((y - x / scale @ found) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    return [*(found / scale), 1 - error / spread if spread > 0 else None]


def shares_below(values, result):
    return sum(v < result for v in values) / len(values), sum(v <= result for v in values) / len(values)


def test_monthly_percentiles_are_close_in_rank(spark, folder):
    values = defaultdict(list)
    for row in percentiles.signal_values(read_table(spark, folder, "meter_readings")).collect():
        values[row["Property_Name"], row["instant"].strftime("%Y-%m")].append(row["Value"])
    found = {(r["Property_Name"], r["month"]): r for r in percentiles.signal_percentiles(spark, folder).collect()}
    assert found.keys() == values.keys()
    for key, row in found.items():
        assert row["readings"] == len(values[key]) and row["p05"] <= row["p50"] <= row["p95"]
        for name, share in percentiles.SHARES.items():
            below, upto = shares_below(values[key], row[name])
            assert below <= share + 0.01 and upto >= share - 0.01


def test_summaries_serve_other_periods(spark):
    """Values made up for the test: a skewed signal over forty days, read back for ten of them."""
    rng = np.random.default_rng(2)
    start = datetime.datetime(2018, 1, 1)
    rows = [(f"s{i % 3}", start + datetime.timedelta(minutes=i * 3), "v", float(x)) for i, x in enumerate(rng.lognormal(0, 2, 19200))]
    table = spark.createDataFrame(rows, "ICP string, instant timestamp, Property_Name string, Value double")
    summaries = percentiles.daily_summaries(table)
    assert summaries.count() == 40
    chosen = summaries.where(F.col("day").between("2018-01-11", "2018-01-20"))
    row = percentiles.percentiles(percentiles.merged_summaries(chosen, ["Property_Name"]), {"p99": 0.99, "p01": 0.01}).first()
    values = [r[3] for r in rows if 11 <= r[1].day <= 20 and r[1].month == 1]
    assert row["readings"] == len(values)
    for name, share in (("p99", 0.99), ("p01", 0.01)):
        below, upto = shares_below(values, row[name])
        assert below <= share + 0.01 and upto >= share - 0.01 and math.isfinite(row[name])
