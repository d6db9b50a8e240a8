"""Publishing job results: write once, then feed every sink from the written table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homegrid import session


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``<out_dir>/<name>`` when a folder is given, else a fresh path in the shared folder."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return session.scratch_path(spark, name)


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    sinks: list[Callable[[DataFrame], object]],
    materialize: bool = True,
) -> DataFrame:
    """Run every sink on ``df`` and return it.

    With ``materialize`` (for plans that shuffle) ``df`` is first written once
    to the shared folder: the plan runs once however many files are written,
    and the returned DataFrame reads the written table, so collecting it does
    not recompute shuffles. Map-only plans (scan, filter, project) skip that
    copy; recomputing them costs no more than reading it back.
    """
    written = session.materialize(spark, df, name) if materialize else df
    for sink in sinks:
        sink(written)
    return written
