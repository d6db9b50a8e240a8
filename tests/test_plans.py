"""Physical plans: pruned scans, pushed filters, broadcast registry joins, no Python rows."""

from __future__ import annotations

import re

from homegrid.catalog import read_table
from homegrid.plans import hot_water, meter


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_coverage_scans_once_with_pruned_columns(spark, sf_dir):
    plan = _plan(hot_water.generation_coverage_of(read_table(spark, sf_dir, "hot_water_readings")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "ReadSchema: struct<ID:string,Date:string,ICP:string,ReadType:string>" in plan
    assert "EqualTo(ReadType,generation)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_registry_join_is_broadcast(spark, sf_dir):
    df = meter.enriched(read_table(spark, sf_dir, "meter_readings"), read_table(spark, sf_dir, "site_registry"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "EqualTo(Type,readings)" in plan


def test_preview_is_a_top_k(spark, sf_dir):
    df = meter.newest_readings_preview(spark, sf_dir)
    assert "TakeOrderedAndProject" in _plan(df)
