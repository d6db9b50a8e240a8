"""Mixing sources to target weights: targets by repeated clamping, and what the mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from homegrid.llm import mixing

COLUMNS = "doc_id long, text string, source string"


def poured(sizes, weights, share, epochs):
    """Targets by sharing what is left by weight and holding the sources above their caps, until none is."""
    held, left = {}, share * sum(sizes.values())
    live = {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    while live:
        each = left / sum(weights[s] for s in live)
        above = {s for s in live if each * weights[s] > epochs * sizes[s]}
        if not above:
            return held | {s: each * weights[s] for s in live}
        for s in above:
            held[s] = epochs * sizes[s]
            left -= held[s]
        live -= above
    return held


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_clamping(spark, seed):
    pick = random.Random(seed)
    sizes = {f"s{i}": pick.choice([0, 1, 10, 200, 5000]) for i in range(9)} | {None: 70}
    weights = {s: pick.choice([0, 1, 2, 5]) for s in sizes}
    table = spark.createDataFrame([(s, n, float(weights[s])) for s, n in sizes.items()], "source string, source_size long, weight double")
    out = mixing.fill_targets(table, 1.5, 2.0).collect()
    expected = poured(sizes, weights, 1.5, 2.0)
    assert {r["source"]: r["target"] for r in out} == pytest.approx({s: expected.get(s, 0.0) for s in sizes})


def corpus(spark):
    pick = random.Random(8)
    rows = [(i, "word " * pick.randrange(60), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    return spark.createDataFrame(rows + [(None, None, "a"), (None, "x", None), (3, rows[3][1], rows[3][2])], COLUMNS)


def test_taken_words_come_near_their_targets(spark):
    docs = corpus(spark)
    out = mixing.mix_report(docs)
    rows = out.collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    per_source = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"))
    found = {r["source"]: r for r in per_source.collect()}
    sizes = {s: r["size"] for s, r in found.items()}
    expected = poured(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 1.5, 2.0)
    for source, row in found.items():
        assert row["target"] == pytest.approx(expected[source])
        assert abs(row["taken"] - row["target"]) <= 60
    assert sum(expected.values()) == pytest.approx(1.5 * total)
    again = {(r["doc_id"], r["size"], r["taken"]) for r in mixing.mix_report(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["size"], r["taken"]) for r in rows}


def test_sample_keeps_columns_and_says_how_often(spark):
    docs = corpus(spark).withColumn("size", F.lit("own"))
    out = mixing.sample_mix(docs)
    assert out.columns == [*docs.columns, "repeats"]
    assert set(r["size"] for r in out.select("size").distinct().collect()) == {"own"}
    words = {(r["doc_id"], r["source"]): r["taken"] for r in mixing.mix_report(corpus(spark)).collect() if r["taken"]}
    taken = {(r["doc_id"], r["source"]) for r in out.where("text LIKE '%w%' OR text LIKE '%x%'").collect()}
    assert taken == set(words)


def test_tables_without_rows_or_words(spark):
    assert mixing.mix_report(spark.createDataFrame([], COLUMNS)).count() == 0
    out = mixing.mix_report(spark.createDataFrame([(1, None, "a"), (2, "", None)], COLUMNS)).collect()
    assert sorted((r["size"], r["target"], r["taken"]) for r in out) == [(0, 0.0, 0), (0, 0.0, 0)]
