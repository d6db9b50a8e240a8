"""Day-ahead forecast of what each home will import from the grid, for scheduling its battery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homegrid.functions.timestamps import parse_utc, utc_to_local
from homegrid.plans import energy

#: A forecast is made this long before its half hour begins.
AHEAD = 24 * 3600
#: Habits of this long ago still say what a home does now.
RECENT = 28 * 24 * 3600


def forecast_imports(half_hours: DataFrame) -> DataFrame:
    """Add ``forecast_kwh`` to every half hour (ICP, half_hour_start, imported_kwh) whose import is known.

    Homes follow the clock on the wall, so a forecast is the median of the home's imports at the same
    local time in the last four weeks, or else the mean of all earlier ones at that time, or else the
    mean of all its earlier imports. Earlier means that they began 24 hours before or more; without
    any, the forecast is null. Windows hold one home, which has at most 48 half hours a day.
    """
    start = parse_utc("half_hour_start")
    local = utc_to_local(start)
    known = half_hours.where("imported_kwh IS NOT NULL").select(
        "ICP", "half_hour_start", "imported_kwh", F.unix_seconds(start).alias("second"), F.date_format(local, "HH:mm").alias("clock")
    )
    home = Window.partitionBy("ICP").orderBy("second")
    same_clock = Window.partitionBy("ICP", "clock").orderBy("second")
    everything = F.avg("imported_kwh").over(home.rangeBetween(Window.unboundedPreceding, -AHEAD))
    usual = F.avg("imported_kwh").over(same_clock.rangeBetween(Window.unboundedPreceding, -AHEAD))
    recent = F.percentile("imported_kwh", F.lit(0.5)).over(same_clock.rangeBetween(-RECENT, -AHEAD))
    # The windows per home come first: their partitioning also serves those per home and time of day.
    averaged = known.withColumn("everything", everything)
    return averaged.select("ICP", "half_hour_start", "imported_kwh", F.coalesce(recent, usual, "everything").alias("forecast_kwh"))


def grid_import_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each home imported per half hour, and what was forecast for it a day ahead."""
    return forecast_imports(energy.half_hour_energy(spark, root))
