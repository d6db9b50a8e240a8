"""Column profiles on mixed, text-only, empty and NaN-bearing tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from homegrid.operators import profiling
from homegrid.plans import profiles
from homegrid.plans import quality


def test_null_is_one_value_in_distinct_counts_but_not_in_unique_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "ICP string")
    assert quality.distinct_with_null(df, "t", "ICP").first()["distinct_values"] == 2
    assert profiling.unique_counts(df).first()["unique_count"] == 1
    assert profiling.distinct_counts(df).first()["unique_count"] == 1


def test_mixed_profile(spark):
    df = spark.createDataFrame(
        [(0.0, "x", 1), (0.125, "yy", None), (float("nan"), None, 3), (None, "", 3)], "v double, s string, i int"
    )
    rows = {r["column_name"]: r for r in profiling.profile_table(df).collect()}
    v = rows["v"]
    assert (v["row_count"], v["non_empty"], v["empty"], v["unique_count"]) == (4, 2, 2, 2)
    assert v["mean"] == 0.062  # 0.0625 rounds half to even
    assert v["min_length"] is None
    s = rows["s"]
    assert (s["non_empty"], s["unique_count"], s["min_length"], s["max_length"], s["mean"]) == (3, 3, 0, 2, None)
    i = rows["i"]
    assert (i["data_type"], i["min_value"], i["max_value"], i["unique_count"]) == ("int", 1.0, 3.0, 2)
    assert [r["column_name"] for r in profiling.profile_table(df).collect()] == ["v", "s", "i"]


def test_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], "v double, s string")
    rows = profiling.profile_table(empty).collect()
    assert [(r["row_count"], r["unique_count"], r["mean"], r["min_length"]) for r in rows] == [(0, 0, None, None), (0, 0, None, None)]
    one = spark.createDataFrame([(2.0,)], "v double")
    r = profiling.numeric_stats(one).first()
    assert (r["mean"], r["std_dev"]) == (2.0, None)


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    profile = profiling.profile_table(df, approx=True)
    assert "Generate explode" not in profile._jdf.queryExecution().executedPlan().toString()
    approx = {r["column_name"]: r["unique_count"] for r in profile.collect()}
    assert {r["column_name"]: r["unique_count"] for r in profiling.profile_table(df).collect()} == {"a": 50_000, "b": 7}
    assert abs(approx["a"] - 50_000) <= 2_500 and approx["b"] == 7


def test_column_added_to_a_feed_is_profiled(spark, tmp_path):
    table = tmp_path / "inverter_readings.parquet"
    spark.createDataFrame([("x", 1.0)], "id string, pvPower double").write.parquet(str(table / "day=1"))
    spark.createDataFrame([("y", 2.0, "new")], "id string, pvPower double, firmware string").write.parquet(str(table / "day=2"))
    types = {r["column_name"]: r["data_type"] for r in profiles.column_types(spark, str(tmp_path)).collect()}
    assert types == {"id": "string", "pvPower": "double", "firmware": "string", "day": "int"}
    counts = {r["column_name"]: r["non_empty"] for r in profiles.null_counts(spark, str(tmp_path)).collect()}
    assert counts["firmware"] == 1 and counts["id"] == 2
