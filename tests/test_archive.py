"""The meter archive: any split and order of downloads gives the same archive, and a stopped merge changes nothing."""

from __future__ import annotations

import random

import pytest
from conftest import as_multiset

from homegrid.catalog import read_table
from homegrid.plans import archive
from homegrid.session import scratch_path
from homegrid.versioned import SlicedTable, complete_versions


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, str(data_root / "odd"), "meter_readings").limit(3000).cache()


@pytest.mark.parametrize("seed", [1, 2])
def test_splits_and_order_do_not_matter(spark, feed, seed):
    pick = random.Random(seed)
    store = archive.meter_archive(spark, scratch_path(spark, "archive"))
    parts = feed.randomSplit([pick.random() + 0.1 for _ in range(3)], seed)
    for part in [*pick.sample(parts, 3), parts[0]]:
        archive.merge_download(store, part)
    assert as_multiset(store.read().collect()) == as_multiset(archive.newest_versions(feed).collect())


def test_untouched_slices_keep_their_files(spark):
    """Rows made up for the test; slices have odd names."""
    store = SlicedTable(spark, scratch_path(spark, "sliced"), "day")
    first = spark.createDataFrame([("2018-01-01", 1), ("a/b =c", 2), (None, 3), ("", 4)], "day string, n int")
    assert store.read() is None
    store.replace(first, store.slices_of(first))
    assert as_multiset(store.read().collect()) == as_multiset(first.collect())
    files = set(store.read(["s2018-01-01", "n", "s"]).inputFiles())
    second = spark.createDataFrame([("a/b =c", 5), ("a/b =c", 6)], "day string, n int")
    store.replace(second, store.slices_of(second))
    assert sorted(r["n"] for r in store.read().collect()) == [1, 3, 4, 5, 6]
    assert set(store.read(["s2018-01-01"]).inputFiles()) <= files
    store.replace(first.limit(0), ["n"])
    assert sorted(r["n"] for r in store.read().collect()) == [1, 4, 5, 6]


def test_a_stopped_update_leaves_the_table_readable(spark, monkeypatch):
    store = SlicedTable(spark, scratch_path(spark, "sliced"), "day")
    rows = spark.createDataFrame([("x", 1)], "day string, n int")
    store.replace(rows, ["sx"])
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace(rows.selectExpr("day", "2 AS n"), ["sx"])
    assert [r["n"] for r in store.read().collect()] == [1]
    store.replace(rows.selectExpr("day", "3 AS n"), ["sx"])
    assert [r["n"] for r in store.read().collect()] == [3]
    assert [number for number, _ in complete_versions(spark, f"{store.path}/versions")] == [1, 2]
