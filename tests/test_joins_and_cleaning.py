"""Registry joins and cleaning rules on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from homegrid.operators import cleaning, joins
from homegrid.plans import meter, registry

REGISTRY = [
    ("SITE1", "SN1", "North", "G1"),
    ("SITE2", "SN2", "South", None),
    ("SITE3", "SN2", "South", "G2"),
    ("SITE4", "SN4", None, None),
    (None, None, None, None),
]


def _registry(spark):
    return spark.createDataFrame(REGISTRY, "ICP string, Inverter_SN string, Location string, GXP string")


def test_registry_replaces_feed_site_and_repeats_on_repeated_serial(spark):
    feed = spark.createDataFrame(
        [("SN1", "WRONG", 1.0), ("SN2", None, 2.0), ("SN9", "SITE9", 3.0), (None, "SITE1", 4.0)],
        "inverterSN string, icp string, pvPower double",
    )
    out = joins.backfill_site(feed, registry.clean(_registry(spark)))
    rows = sorted((r["pvPower"], r["ICP1"]) for r in out.collect())
    assert rows == [(1.0, "SITE1"), (2.0, "SITE2"), (2.0, "SITE3"), (3.0, None), (4.0, None)]
    assert "icp" not in out.columns


def test_keep_registered_never_multiplies(spark):
    reg = spark.createDataFrame(REGISTRY + [("SITE1", "SNX", "North", "G1")], "ICP string, Inverter_SN string, Location string, GXP string")
    feed = spark.createDataFrame([("SITE1",), ("SITE1",), ("SITE4",), (None,), ("SITE9",)], "ICP string")
    assert joins.keep_registered(feed, reg).count() == 2


def test_exclusion_drops_null_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r["k"] for r in cleaning.exclude_values(df, "k", ["b"]).collect()] == ["a"]


def test_property_name_resolution(spark):
    df = spark.createDataFrame([("c", "n"), (None, "n"), ("c", None), (None, None)], "Property string, PropertyName string")
    got = [r[0] for r in df.select(cleaning.resolve_property()).collect()]
    assert got == ["c", "n", "c", None]


def test_registry_key_check_reports_repeats(spark):
    rows = {r["key_column"]: r for r in registry.key_check(_registry(spark)).collect()}
    assert (rows["Inverter_SN"]["rows_with_key"], rows["Inverter_SN"]["distinct_keys"], rows["Inverter_SN"]["repeated_keys"]) == (4, 3, 1)
    assert rows["ICP"]["repeated_keys"] == 0 and rows["ICP"]["all_null_rows"] == 1


def test_meter_enrichment_rules(spark):
    # Made-up meter rows: a placeholder site, a bad date, a repeat, a name-less row, a non-reading row.
    cols = meter.READING_COLUMNS
    base = ("SITE1", "True", "2018-04-01T00:00:00.000Z", "dred_output", "DRED mode", 1.0, "DRM", "magnitude", "readings")
    rows = [
        base,
        base,
        ("SITE1", "False", "2018-04-01T00:00:00.000Z", None, "DRED mode", 2.0, "DRM", None, "readings"),
        ("SITE1", None, "2018-04-01T00:05:00.000Z", None, None, 3.0, None, None, "readings"),
        ("SITE1", None, "2018-04-01T00:10:00.000Z", "x", None, 4.0, None, None, "latest"),
        ("UNKNOWN-ICP", None, "2018-04-01T00:10:00.000Z", "x", None, 5.0, None, None, "readings"),
        ("SITE9", None, "2018-04-01T00:10:00Z", "x", None, 6.0, None, None, "readings"),
        ("SITE9", None, "2018-04-01T00:10:00.000Z", "x", None, float("nan"), None, None, "readings"),
        ("SITE9", None, "2018-04-01T00:10:00.000Z", "x", None, float("nan"), None, None, "readings"),
    ]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'Value' else 'string'}" for c in cols))
    enriched = meter.enriched(feed, _registry(spark)).collect()
    values = sorted((r["Value"], r["Location"]) for r in enriched if r["Value"] == r["Value"])
    assert values == [(1.0, "North"), (2.0, "North")]
    assert sum(1 for r in enriched if r["Value"] != r["Value"]) == 1
    assert meter.delta(feed).count() == 1
    assert meter.clean(feed).count() == 7
    assert feed.where(F.col("ICP") == "SITE9").count() == 3


def test_only_a_small_registry_is_broadcast(spark, tmp_path):
    columns = "ICP string, Inverter_SN string, Location string, GXP string"
    spark.createDataFrame([("S1", "N1", "North", None)], columns).write.parquet(str(tmp_path / "small"))
    feed = spark.range(100).select(F.col("id").cast("string").alias("ICP"))
    plan = lambda registry: joins.attach_location(feed, registry)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(spark.read.parquet(str(tmp_path / "small")))
    unknown = spark.range(0, 50_000_000).selectExpr("cast(id AS string) ICP", "'x' Inverter_SN", "'North' Location", "'g' GXP")
    assert "SortMergeJoin" in plan(unknown)
