"""CSV and JSON sinks: round trips, single files, per-index folders, overwrite scope."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from homegrid.sources import feeds, sinks

SCHEMA = "t string, v double, ts timestamp, idx string"
# Made-up text with commas, quotes, outer spaces, non-ASCII, a line break and empty text.
ROWS = [
    ("a,b", 1.5, None, "m-2018-04"),
    (' "quoted" ', float("nan"), None, "m-2018-04-01"),
    ("héllo\nworld", -0.25, None, None),
    ("", None, None, "m-2018-04"),
    (None, 1e7, None, "m-2018-04"),
]


@pytest.fixture()
def df(spark):
    base = spark.createDataFrame(ROWS, SCHEMA)
    return base.withColumn("ts", F.to_timestamp(F.lit("2018-04-01 10:11:12.123456")))


def data_files(path: str, suffix: str) -> list[Path]:
    return [p for p in Path(path).rglob(f"*{suffix}") if not p.name.startswith(".")]


def _multiset(rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)


def test_partitioned_csv_round_trip(spark, df, tmp_path):
    out = str(tmp_path / "table")
    sinks.sink_csv(df.repartition(3), out)
    back = feeds.scan_csv_header(spark, out, df.schema, multi_line=True)
    assert _multiset(back.collect()) == _multiset(df.collect())
    for f in data_files(out, ".csv"):
        assert f.read_text().startswith("t,v,ts,idx")
    with pytest.raises(AnalysisException):
        sinks.sink_csv(df, out)


def test_single_file_in_order(spark, df, tmp_path):
    out = str(tmp_path / "one")
    sinks.sink_csv_single(df.repartition(4), out, order_by=[F.col("idx").asc_nulls_first(), "t"])
    files = data_files(out, ".csv")
    assert len(files) == 1
    back = feeds.scan_csv_header(spark, out, df.schema, multi_line=True).collect()
    assert [r["idx"] for r in back] == [None, "m-2018-04", "m-2018-04", "m-2018-04", "m-2018-04-01"]


@pytest.mark.parametrize("rows", [0, 5])
def test_single_file_from_a_stored_table(spark, df, tmp_path, rows):
    stored, out = str(tmp_path / "stored"), str(tmp_path / "one")
    df.limit(rows).repartition(3).write.parquet(stored)
    sinks.sink_csv_single(spark.read.parquet(stored), out, stored=True)
    (file,) = data_files(out, ".csv")
    assert file.read_text().startswith("t,v,ts,idx")
    back = feeds.scan_csv_header(spark, out, df.schema, multi_line=True)
    assert _multiset(back.collect()) == _multiset(df.limit(rows).collect())


def test_per_index_tables(spark, df, tmp_path):
    out = str(tmp_path / "by_index")
    sinks.sink_csv_per_index(df.select("t", "v", "ts", "idx"), out, index_col="idx")
    folders = sorted(os.listdir(out))
    assert "idx=m-2018-04" in folders and "idx=m-2018-04-01" in folders and "idx=__HIVE_DEFAULT_PARTITION__" in folders
    back = feeds.scan_csv_header(spark, out, df.schema, multi_line=True)
    assert _multiset(back.collect()) == _multiset(df.collect())
    one = back.where(F.col("idx") == "m-2018-04")
    assert one.count() == 3


def test_json_batches_replace_only_written_indices(spark, tmp_path):
    out = str(tmp_path / "json")
    docs = spark.range(25).select(
        F.when(F.col("id") < 20, "m-2018-04").otherwise("m-2018-04-01").alias("_index"), F.col("id").alias("n")
    )
    sinks.sink_json_batches(docs, out, batch_size=7)
    for f in data_files(out, ".json"):
        assert len(f.read_text().splitlines()) <= 7
    sinks.sink_json_batches(docs.where(F.col("_index") == "m-2018-04-01").limit(2), out, batch_size=7)
    back = spark.read.json(out)
    counts = {r["_index"]: r["count"] for r in back.groupBy("_index").count().collect()}
    assert counts == {"m-2018-04": 20, "m-2018-04-01": 2}


def test_single_line_reads_split_files(spark, tmp_path):
    out = str(tmp_path / "plain")
    rows = [(f"r{i}", float(i), None, "m") for i in range(1000)]
    df = spark.createDataFrame(rows, SCHEMA)
    sinks.sink_csv(df.coalesce(1), out)
    back = feeds.scan_csv_header(spark, out, df.schema)
    assert back.count() == 1000


def test_one_file_per_group_in_order(spark, tmp_path):
    out = str(tmp_path / "groups")
    df = spark.range(100).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("n"))
    sinks.sink_csv_per_group(df.repartition(7), out, ["g"], [F.col("n").desc()])
    for g in ("0", "1", "2"):
        files = data_files(f"{out}/g={g}", ".csv")
        assert len(files) == 1
        values = [int(line) for line in files[0].read_text().splitlines()[1:]]
        assert values == sorted(values, reverse=True)


def test_random_text_round_trips_exactly(spark, tmp_path):
    import random

    rng = random.Random(5)
    alphabet = ['a', 'Z', '0', ',', '"', "'", ' ', '\t', '\n', '\r\n', ';', '\\', 'é', 'ß', '中', '🙂', '=', '#']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(400)]
    rows = [(t, float(i) / 7, t[::-1] if i % 3 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, b double, c string")
    out = str(tmp_path / "random")
    sinks.sink_csv(df.repartition(4), out)
    back = feeds.scan_csv_header(spark, out, df.schema, multi_line=True)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
