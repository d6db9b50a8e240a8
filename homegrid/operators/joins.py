"""Joins against dimension tables.

The site registry is hand-kept and small, but nothing enforces that, so no join forces a
broadcast: the optimizer broadcasts a side whose size it knows to be small, and adaptive
execution does so from measured shuffle sizes and splits skewed partitions (one site may
hold a third of the rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backfill_site(df: DataFrame, registry: DataFrame, serial_col: str = "inverterSN", icp_col: str = "icp") -> DataFrame:
    """Replace the feed's site with the registry's, looked up by serial.

    The feed column ``icp_col`` is dropped; ``ICP1`` and ``Inverter_SN`` come
    from every non-empty registry row with that serial (a repeated serial
    repeats the row, an unknown serial keeps it with nulls).
    """
    reg = registry.dropna(how="all").where(F.col("Inverter_SN").isNotNull()).select(
        F.col("ICP").alias("ICP1"), F.col("Inverter_SN")
    )
    base = df.drop(icp_col)
    joined = base.join(reg, F.col(serial_col) == F.col("Inverter_SN"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in base.columns], "ICP1", "Inverter_SN")


def attach_location(df: DataFrame, registry: DataFrame, key: str = "ICP") -> DataFrame:
    """Add the registry ``Location`` of every registry row with the same site; unknown sites get null."""
    reg = registry.dropna(how="all").where(F.col("ICP").isNotNull()).select(
        F.col("ICP").alias("_reg_icp"), "Location"
    )
    joined = df.join(reg, F.col(key) == F.col("_reg_icp"), "left")
    return joined.drop("_reg_icp")


def join_summaries(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left-join two per-key aggregates (null keys match each other)."""
    keys = [key] if isinstance(key, str) else list(key)
    cond = None
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def keep_registered(df: DataFrame, registry: DataFrame, key: str = "ICP", registry_key: str = "ICP") -> DataFrame:
    """Keep rows whose key matches a registry row that has a location; rows are never multiplied."""
    reg = registry.where(F.col("Location").isNotNull() & F.col(registry_key).isNotNull()).select(
        F.col(registry_key).alias("_reg_key")
    )
    return df.join(reg, F.col(key) == F.col("_reg_key"), "left_semi")


def keep_known_serials(df: DataFrame, registry: DataFrame, serial_col: str = "inverterSN") -> DataFrame:
    """Keep rows whose serial is listed in the registry (drops unknown and null serials)."""
    reg = registry.where(F.col("Inverter_SN").isNotNull()).select(F.col("Inverter_SN").alias("_reg_sn"))
    return df.join(reg, F.col(serial_col) == F.col("_reg_sn"), "left_semi")
