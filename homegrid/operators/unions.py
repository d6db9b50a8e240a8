"""Unions of tables whose columns differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Align by column name, fill absent columns with null, keep first-seen column order; repeats kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_sorted_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """As :func:`union_by_name`, with columns sorted by name."""
    out = union_by_name(dfs)
    return out.select(*[f"`{c}`" for c in sorted(out.columns)])
