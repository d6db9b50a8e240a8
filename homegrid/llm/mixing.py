"""Mixing sources to target weights by capped water-filling.

A mix shares a total number of words among sources by weight. A source whose share
exceeds its own size times the largest number of epochs is held there, and the excess goes
to the others in proportion to their weights until none is above its cap. A source's
target is then met by whole repetitions of all its documents and one more repetition of a
seeded random part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homegrid.llm.text import word_count
from homegrid.session import materialize

#: The leading bits of a draw that name its range; ranges show where a source's last repetition ends.
RANGE_BITS = 12


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The targets add up to ``share`` times all sizes, or to all caps when those are less.
    The windows see one row per source, never documents. A source with no weight or no
    words gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("_ratio").asc(), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    live = (F.col("weight") > 0) & (F.col("source_size") > 0)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    return (
        sources.withColumn("_weight", F.when(live, F.col("weight").cast("double")).otherwise(0.0))
        .withColumn("_cap", F.when(live, cap).otherwise(0.0))
        .withColumn("_ratio", F.when(live, cap / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", F.when(live, level))
        .withColumn("_fill", F.max(F.when(F.col("_ratio") >= F.col("_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(live, F.least("_cap", F.coalesce(F.col("_fill") * F.col("_weight"), "_cap"))).otherwise(0.0))
        .drop("_weight", "_cap", "_ratio", "_total", "_level", "_fill")
    )


def with_draws(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """Add each document's ``size`` and its seeded random ``draw``; repeated rows share a draw."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)
    return docs.withColumns({"size": size.cast("long"), "draw": draw})


def plan_mix(ledger: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and the draw up to which one more is taken.

    ``ledger`` has source, size and draw of every document; ``weights`` has one row per
    source (source, weight), and a source without one gets nothing. The last repetition takes
    documents in order of their draws and ends nearest to the target, so the taken words miss
    it by at most half a document. Only the range of draws in which a source's last
    repetition ends is sorted, so a source of any size spreads over all tasks.
    """
    spark = ledger.sparkSession
    in_range = F.shiftright(F.col("draw"), 63 - RANGE_BITS).cast("int").alias("range")
    ranges = materialize(spark, ledger.groupBy("source", in_range).agg(F.sum("size").alias("words")), "draw-ranges")
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = _join_source(totals, weights.select("source", "weight"), "left")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = fill_targets(weighted, share, max_epochs).withColumn("whole", epochs)
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = materialize(spark, targets, "mix-targets")

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    crossed = _join_source(
        ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))),
        targets.select("source", "rest"),
        "inner",
    ).where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
    crossed = crossed.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before", "rest")
    near = ledger.select("source", "size", "draw", in_range).join(
        crossed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))
    )
    upto = Window.partitionBy("source").orderBy("draw")
    last = (
        near.groupBy("source", "range", "before", "rest", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("_middle", F.col("before") + F.sum("words").over(upto) - F.col("words") / 2)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("_middle") <= F.col("rest"), F.col("draw"))).alias("_draw"),
            F.min(F.shiftleft(F.col("range").cast("long"), 63 - RANGE_BITS) - 1).alias("_earlier"),
        )
        .select("source", F.coalesce("_draw", "_earlier").alias("last_draw"))
    )
    return materialize(spark, _join_source(targets, last, "left").drop("rest"), "mix-plan")


def take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``repeats``, the number of times the mix takes a document."""
    again = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("long"), F.lit(0))
    mixed = _join_source(sized, plan.select("source", "source_size", "target", "whole", "last_draw"), "inner")
    return mixed.withColumn("repeats", F.col("whole") + again).drop("whole", "last_draw")


def weigh_in_turn(ledger: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, by code point with null last, the given weights over and over."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    return ledger.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """Size, source size, target and taken words of every document in a mix of one and a half times the corpus."""
    ledger = materialize(
        docs.sparkSession, with_draws(docs, word_count(F.col("text"))).select("doc_id", "source", "size", "draw"), "sizes"
    )
    mixed = take(ledger, plan_mix(ledger, weigh_in_turn(ledger)))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def sample_mix(docs: DataFrame) -> DataFrame:
    """The documents that the same mix takes, with ``repeats``, the number of times it takes each.

    ``repeats`` replaces a column of that name; all others are kept.
    """
    sized = with_draws(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc")), word_count(F.col("text")))
    ledger = materialize(docs.sparkSession, sized.select("source", "size", "draw"), "sizes")
    mixed = take(sized, plan_mix(ledger, weigh_in_turn(ledger))).where("repeats > 0")
    return mixed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "repeats"], "repeats")


def _join_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``source``, where null matches null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
