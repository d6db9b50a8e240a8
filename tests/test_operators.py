"""Small operators: unions, counts, conflicts, ordering, reading named indices."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from homegrid.operators import counts, ordering, unions
from homegrid.sources import pages


def test_unions_keep_repeats_and_fill_missing(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, k int")
    u = unions.union_by_name([a, b])
    assert u.columns == ["k", "a", "b"] and u.count() == 3
    assert unions.union_sorted_columns([b, a]).columns == ["a", "b", "k"]


def test_counts(spark):
    df = spark.createDataFrame([("s", "i1"), ("s", "i2"), ("s", "i2"), ("t", "i1"), (None, "i3"), ("u", None)], "sn string, icp string")
    assert counts.duplicate_count(df).first().asDict() == {"rows": 6, "distinct_rows": 5, "duplicate_rows": 1}
    assert counts.distinct_count(df, "sn").first()["distinct_values"] == 4
    conflicts = counts.key_conflicts(df, "sn", "icp").collect()
    assert [(r["sn"], r["icp_count"], r["icps"], r["rows"]) for r in conflicts] == [("s", 2, ["i1", "i2"], 3)]
    assert counts.row_count(df).first()["rows"] == 6


def test_newest_first_and_preview(spark):
    df = spark.createDataFrame(
        [("2018-01-01T00:00:00.5Z", "b"), ("2018-01-01T00:00:00.500Z", "a"), ("2019-01-01T00:00:00.0Z", "c"), ("bad", "d")],
        "Date string, k string",
    )
    assert [r["k"] for r in ordering.newest_first(df, "Date", ["k"]).collect()] == ["c", "a", "b", "d"]
    assert [r["k"] for r in ordering.preview(df, 2, [F.col("k").desc()]).collect()] == ["d", "c"]


def test_scan_indices_reads_only_named_folders(spark, tmp_path):
    for name in ["m-2018-04", "m-2018-04-01"]:
        (tmp_path / name).mkdir()
        page = {"hits": {"total": 1, "hits": [{"_index": name, "_type": "readings", "_id": name, "_source": {"icp": "S"}}]}}
        (tmp_path / name / f"{name}_scroll_00001.json").write_text(json.dumps(page) + "\n")
    docs = pages.scan_indices(spark, str(tmp_path), ["m-2018-04"])
    assert [r["_id"] for r in docs.collect()] == ["m-2018-04"]


def test_top_buckets_break_ties_by_key_and_skip_nulls(spark):
    from homegrid.operators import documents

    rows = (
        [("b", "s1")] * 3 + [("a", "s2")] * 3 + [("c", "s3")] * 2 + [(None, "s1")] * 9
        + [("b", "s2")] * 2 + [("b", None)] * 5 + [("b", "s0")] * 2
    )
    docs = spark.createDataFrame(rows, "_index string, icp string").selectExpr(
        "_index", "named_struct('icp', icp) AS _source"
    )
    got = [tuple(r) for r in documents.top_buckets(docs, size=2).orderBy("_index", "rank").collect()]
    assert got == [("a", 3, "s2", 3, 1), ("b", 12, "s1", 3, 1), ("b", 12, "s0", 2, 2)]
