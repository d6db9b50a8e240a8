"""Hard negatives against a double loop over all rows, and the tree's eliminations, on made-up vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from homegrid.llm import hard_negatives
from homegrid.llm.hyperplane_tree import grow


def clusters(n, width=8, groups=12, spread=6, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (groups, width))
    return np.floor(centres[rng.integers(0, groups, n)] + rng.normal(0, spread, (n, width)))


def expected_rows(rows, is_anchor, take=5):
    """All hard negatives by comparing every anchor with every row."""
    out = []
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        score = lambda r: int(sum(a * b for a, b in zip(anchor[2], r[2])))
        ranked = sorted((-score(r), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for minus, positive, _ in [r for r in ranked if r[2] == anchor[1]][:take]:
            fits = [r for r in ranked if r[2] != anchor[1] and 80 * -minus <= 100 * -r[0] <= 100 * -minus][:take]
            out += [(anchor[0], positive, rank, r[1], -minus, -r[0]) for rank, r in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture
def small_leaves(monkeypatch):
    """Many leaves and several passes, as large tables have them."""
    build = hard_negatives.build_index
    monkeypatch.setattr(hard_negatives, "build_index", lambda vectors: build(vectors, sample=400, leaf_rows=20))
    monkeypatch.setattr(hard_negatives, "SAMPLE", 100)


def test_same_rows_as_a_double_loop(spark, small_leaves):
    vectors = clusters(900)
    vectors[100:300] = vectors[100]  # many equal vectors, so that ties decide
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(np.random.default_rng(2).integers(0, 4, 900), vectors))]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, anchors=20)
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(rows, lambda i: i % 20 == 0)


def test_report_leaves_out_rows_that_are_not_whole(spark):
    rng = np.random.default_rng(4)
    rows = [[i, int(i % 3), (rng.normal(0, 1, 4) + 1).tolist()] for i in range(301)]
    rows[5][1] = rows[6][2] = None
    rows[7][2][1], rows[8][2][0], rows[9][2][2] = None, math.nan, math.inf
    rows[10][2] = rows[10][2][:2]
    rows[11][2] = []
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, leaf string")
    found = hard_negatives.mining_report(table)
    used = defaultdict(list)
    for vec_id, label, embedding in ((r["vec_id"], r["label"], r["embedding"]) for r in table.collect()):
        if label is None or embedding is None or not all(x is not None and math.isfinite(x) for x in embedding):
            continue
        whole = [math.floor(256 * x) for x in embedding]
        used["rows"].append((vec_id, (label + 1) % 10 if vec_id % 7 == 0 else label, whole + [0] * (4 - len(whole))))
    assert len(used["rows"]) == 296
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(used["rows"], lambda i: i % 100 == 0)
    assert hard_negatives.mining_report(table.limit(0)).count() == 0
    assert hard_negatives.mining_report(table.where("vec_id = 100")).count() == 0


def test_leaves_are_passed_over_only_without_matches():
    vectors = clusters(2000)
    tree = grow(vectors[::4], float((vectors**2).sum(axis=1).max()), leaves=40)
    lifted = tree.lift(vectors)
    for number, _, distance, choice in tree.descend(lifted):
        np.minimum.at(tree.nodes[number].near.T, choice, distance)
        np.maximum.at(tree.nodes[number].far.T, choice, distance)
    leaf = tree.leaves(vectors)
    queries = vectors[:50]
    best = np.sort(queries @ vectors.T, axis=1)[:, -20]
    low, high = 0.95 * best, best
    passed_over = 0
    for number in range(len(tree.paths)):
        is_open = tree.open_windows(number, queries, low, high)
        score = queries @ vectors[leaf == number].T
        holds = ((score >= low[:, None]) & (score <= high[:, None])).any(axis=1)
        assert not (holds & ~is_open).any()
        passed_over += (~is_open).sum()
    assert passed_over > 0.5 * len(tree.paths) * len(queries)
