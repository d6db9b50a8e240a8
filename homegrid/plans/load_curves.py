"""Typical daily curves of grid import, and the one that each home followed on each day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session
from homegrid.functions.timestamps import parse_utc, utc_to_local
from homegrid.plans import energy

GROUPS = 4
#: The search for starting curves looks at about this many days; the groups themselves cover all days.
SAMPLE = 20_000
#: How many starts are tried on the sample.
STARTS = 30


def daily_curves(half_hours: DataFrame) -> DataFrame:
    """ICP, local_day and curve: the 48 imported values of each complete day of 24 hours, in order of time."""
    start = parse_utc("half_hour_start")
    local = utc_to_local(start)
    offset = F.unix_seconds(local.cast("timestamp")) - F.unix_seconds(start)
    value = F.struct(start.alias("start"), F.col("imported_kwh").alias("kwh"))
    days = half_hours.where("imported_kwh IS NOT NULL").groupBy("ICP", F.to_date(local).alias("local_day"))
    # The offset from UTC changes within a day that has 23 or 25 hours.
    found = days.agg(F.array_sort(F.collect_list(value)).alias("values"), F.min(offset).alias("least"), F.max(offset).alias("most"))
    return found.where((F.size("values") == 48) & (F.col("least") == F.col("most"))).select("ICP", "local_day", F.col("values.kwh").alias("curve"))


def starting_curves(curves: np.ndarray, groups: int, starts: int = STARTS) -> np.ndarray:
    """The best of several groupings of a few curves; fewer groups where there are fewer different curves."""
    distinct = np.unique(curves, axis=0)
    if len(distinct) <= groups:
        return distinct
    best, least = distinct[:groups], np.inf
    for seed in range(starts):
        draw = np.random.default_rng(seed)
        centres = distinct[[draw.integers(len(distinct))]]
        while len(centres) < groups:  # each next start is likely to lie far from those before
            gap = ((curves[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, curves[draw.choice(len(curves), p=gap / gap.sum())]])
        while True:
            gap = ((curves[:, None] - centres) ** 2).sum(axis=2)
            group = gap.argmin(axis=1)
            moved = np.array([curves[group == k].mean(axis=0) if (group == k).any() else centres[k] for k in range(groups)])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        if (total := gap.min(axis=1).sum()) < least * (1 - 1e-9):
            best, least = centres, total
    return best


def nearest(curve: Column, centres: np.ndarray) -> Column:
    """The number (from 1) of the centre with the smallest sum of squared differences."""
    apart = lambda centre: F.aggregate(
        F.zip_with(curve, F.array(*[F.lit(float(x)) for x in centre]), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b
    )
    gaps = F.array(*[apart(centre) for centre in centres])
    return F.array_position(gaps, F.array_min(gaps)).cast("int")


def group_curves(curves: DataFrame, groups: int = GROUPS, sample: int = SAMPLE) -> DataFrame:
    """Add ``curve_group`` and ``typical_curve``, the mean curve of the group, to every day.

    The groups start from the best ones found on a sample, chosen by a hash of home and day.
    Then all days move to the nearest mean until none changes; each step is one aggregate, and only
    the means reach the driver.
    """
    spark = curves.sparkSession
    stored = session.materialize(spark, curves, "daily_curves")
    share = sample / max(stored.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("ICP", "local_day"), 1) / F.lit(float(1 << 63))
    chosen = stored.where(draw < share).orderBy("ICP", "local_day").select("curve").collect()
    if not chosen:
        return stored.select("ICP", "local_day", F.lit(None).cast("int").alias("curve_group"), F.col("curve").alias("typical_curve"))
    centres = starting_curves(np.array([row["curve"] for row in chosen]), groups)
    size = centres.shape[1]
    while True:
        means = F.array(*[F.avg(F.get("curve", F.lit(i))) for i in range(size)]).alias("mean")
        moved = centres.copy()
        for row in stored.groupBy(nearest(F.col("curve"), centres).alias("group")).agg(means).collect():
            moved[row["group"] - 1] = row["mean"]
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    typical = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in moved])
    grouped = stored.withColumn("curve_group", nearest(F.col("curve"), moved))
    return grouped.select("ICP", "local_day", "curve_group", F.get(typical, F.col("curve_group") - 1).alias("typical_curve"))


def typical_load_curves(spark: SparkSession, root: str) -> DataFrame:
    """The typical daily curves of grid import, and which of them each home followed on each day."""
    return group_curves(daily_curves(energy.half_hour_energy(spark, root)))
