"""Half-hourly energy: updates with late and corrected readings give what a full run gives."""

from __future__ import annotations

import pytest
from conftest import as_multiset
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.plans import energy
from homegrid.session import scratch_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_updates_equal_a_full_run(spark, folder):
    session.prepare(spark)
    feed = read_table(spark, folder, "energy_readings")
    table = energy.HalfHourEnergy(spark, scratch_path(spark, "energy"))
    late = F.pmod(F.xxhash64("ID"), F.lit(5)) == 0
    corrected = F.coalesce(F.col("InsertedDate") > "2018-09-01", F.lit(False))
    table.update(feed.where(~late & ~corrected))
    before = dict(table.sums._current()[1])
    one_day = feed.where(late & F.col("Date").startswith("2018-07"))
    table.update(one_day)
    after = table.sums._current()[1]
    touched = {name for name in after if before.get(name) != after[name]}
    assert touched <= {f"s2018-{month}" for month in ("06-29", "06-30", "08-01", "08-02")} | {f"s2018-07-{d:02d}" for d in range(1, 32)}
    table.update(feed.where(corrected))
    table.update(feed.where(late))
    full = energy.half_hour_sums(energy.counting_readings(feed))
    assert as_multiset(table.read().collect()) == as_multiset(full.collect())


def test_sums_equal_those_of_days(spark, folder):
    total = lambda df: df.groupBy("ICP").agg(F.round(F.sum("imported_kwh"), 4), F.round(F.sum("exported_kwh"), 4)).collect()
    halves, days = total(energy.half_hour_energy(spark, folder)), total(energy.daily_site_energy(spark, folder))
    exact = {r[0]: [x or 0 for x in r[1:]] for r in days}
    assert all([x or 0 for x in r[1:]] == pytest.approx(exact[r[0]], abs=1e-3) for r in halves)
    assert all(sum(exact[site]) == 0 for site in exact.keys() - {r[0] for r in halves})
