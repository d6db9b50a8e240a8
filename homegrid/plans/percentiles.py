"""Percentiles of meter signals from stored daily summaries.

A day's values of a signal are kept as one quantile sketch of a few kilobytes. Sketches merge, so
the percentiles of any longer period come from the summaries alone, without its readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.catalog import read_table
from homegrid.functions.timestamps import parse_utc
from homegrid.operators.cleaning import resolve_property
from homegrid.plans import meter
from homegrid.plans.outputs import output_path

#: Size of a sketch: shares are then right to within about 0.4 percentage points.
SKETCH_SIZE = 800
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def signal_values(feed: DataFrame) -> DataFrame:
    """Each named reading once: ICP, instant, Property_Name and Value."""
    name = resolve_property("Property", "PropertyName")
    rows = meter.valid_rows(feed).where((F.col("Type") == "readings") & name.isNotNull())
    values = rows.where(F.col("Value").isNotNull() & ~F.isnan("Value"))
    return values.select("ICP", parse_utc("Date").alias("instant"), name.alias("Property_Name"), "Value").distinct()


def daily_summaries(values: DataFrame) -> DataFrame:
    """Per Property_Name and UTC day: readings and a sketch of their values.

    A signal's day is first summarised per site, so a busy day is not one task's work.
    """
    sketch = F.kll_sketch_agg_double("Value", F.lit(SKETCH_SIZE)).alias("sketch")
    figures = [F.count("*").alias("readings"), F.min("Value").alias("low"), F.max("Value").alias("high"), sketch]
    per_site = values.groupBy("Property_Name", F.to_date("instant").alias("day"), "ICP").agg(*figures)
    return merged_summaries(per_site, ["Property_Name", "day"])


def merged_summaries(summaries: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Summaries of larger groups from those of smaller ones."""
    return summaries.groupBy(*by).agg(
        F.sum("readings").alias("readings"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )


def percentiles(summaries: DataFrame, shares: dict[str, float] = SHARES) -> DataFrame:
    """Replace the sketches by the percentiles they hold, one column per share."""
    within = lambda value: F.least(F.greatest(value, F.col("low")), F.col("high"))
    found = {name: within(F.kll_sketch_get_quantile_double("sketch", F.lit(share))) for name, share in shares.items()}
    return summaries.withColumns(found).drop("sketch", "low", "high")


def signal_percentiles(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Monthly low, middle and high values of every meter signal.

    The daily summaries are stored at ``summary_path`` and serve any other period too.
    """
    session.prepare(spark)
    path = output_path(spark, summary_path, "signal_summaries")
    daily_summaries(signal_values(read_table(spark, root, "meter_readings"))).write.parquet(path)
    month = F.date_format("day", "yyyy-MM").alias("month")
    return percentiles(merged_summaries(spark.read.parquet(path), ["Property_Name", month]))
