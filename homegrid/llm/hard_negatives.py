"""Hard negatives: for an anchor and a positive, the nearest vectors of another label that are not nearer than the positive.

All vectors lie in the leaves of a hyperplane tree. Anchors are taken in passes of bounded size.
Each pass first finds the anchors' positives, then searches for the negatives in the window of
scores that every positive sets. A score is the inner product with the anchor; it is exact
while vectors hold whole numbers and scores stay below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homegrid.llm.hyperplane_tree import Tree, grow
from homegrid.session import materialize

#: The tree's split points come from about this many vectors; its leaves and distances cover all.
SAMPLE = 8192
#: Leaves are planned for about this many vectors; there are at most a few hundred leaves.
LEAF_ROWS = 1024
#: Anchors sent to the tasks at once.
ANCHORS = 16384
#: Scores compared at once by a task.
BLOCK = 1 << 21


class Search(NamedTuple):
    """One window of scores per row: rank ``take`` vectors whose label is (not) the anchor's."""

    anchor: np.ndarray
    vector: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    take: int


class Index(NamedTuple):
    """Vectors by ``leaf``, and the tree that leads to them."""

    rows: DataFrame
    tree: Tree
    width: int


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def build_index(vectors: DataFrame, sample: int = SAMPLE, leaf_rows: int = LEAF_ROWS) -> Index:
    """Index ``vectors``: vec_id long, label int and vector array<double>, none of them null."""
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.agg(F.count("*").alias("n"), F.max(squares).alias("reach"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    chosen = vectors.where(_draw() < F.lit(sample / max(size["n"], 1))).select("vec_id", "vector").toArrow().sort_by("vec_id")
    known = _matrix(chosen.column("vector").combine_chunks(), width) if len(chosen) else np.zeros((0, width))
    tree = grow(known, size["reach"] or 0.0, math.ceil(size["n"] / leaf_rows))
    planned = spark.sparkContext.broadcast(tree)

    def add_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(planned.value.leaves(_matrix(batch.column("vector"), width))))

    placed = vectors.select("vec_id", "label", "vector").mapInArrow(add_leaf, "vec_id long, label int, vector array<double>, leaf int")
    rows = materialize(spark, placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), "vector-index")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = planned.value.nodes
        near, far = [n.near.copy() for n in nodes], [n.far.copy() for n in nodes]
        for batch in batches:
            for number, _, distance, choice in planned.value.descend(planned.value.lift(_matrix(batch.column("vector"), width))):
                np.minimum.at(near[number].T, choice, distance)
                np.maximum.at(far[number].T, choice, distance)
        for number in range(len(nodes)):
            i, j = np.nonzero(np.isfinite(near[number]))
            columns = [np.full(len(i), number), i, j, near[number][i, j], far[number][i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "i", "j", "near", "far"])

    ranges = rows.mapInArrow(measure, "node long, i long, j long, near double, far double")
    for row in ranges.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.nodes[row["node"]].near[row["i"], row["j"]] = row["near"]
        tree.nodes[row["node"]].far[row["i"], row["j"]] = row["far"]
    return Index(rows, tree, width)


def _draw() -> Column:
    """A number from 0 to 1 that follows from the vector's id."""
    return F.shiftrightunsigned(F.xxhash64("vec_id"), 1) / F.lit(float(1 << 63))


class _Best:
    """The best matches of every window so far: higher scores first, ties by smaller id."""

    def __init__(self, search: Search) -> None:
        self.search, self.low = search, search.low.copy()
        shape = len(search.anchor), search.take
        self.score, self.match = np.full(shape, -np.inf), np.zeros(shape, np.int64)

    def compare(self, windows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some windows with all given vectors."""
        s = self.search
        anchors, own = np.unique(s.anchor[windows], return_index=True)
        score = (s.vector[windows[own]] @ vectors.T)[np.searchsorted(anchors, s.anchor[windows])]
        fits = (score >= self.low[windows, None]) & (score <= s.high[windows, None])
        fits &= (labels == s.label[windows, None]) == s.same_label
        fits &= ids != s.anchor[windows, None]
        row, column = np.nonzero(fits)
        if not len(row):
            return
        touched = np.unique(row)
        old = np.repeat(touched, s.take)
        window = np.concatenate([old, row])
        scores = np.concatenate([self.score[windows[touched]].ravel(), score[row, column]])
        match = np.concatenate([self.match[windows[touched]].ravel(), ids[column]])
        order = np.lexsort((match, -scores, window))
        window = window[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        order, window, rank = order[rank < s.take], windows[window[rank < s.take]], rank[rank < s.take]
        self.score[window, rank], self.match[window, rank] = scores[order], match[order]
        changed = windows[touched]
        self.low[changed] = np.maximum(self.low[changed], self.score[changed, -1])


def find(index: Index, search: Search, rows: DataFrame | None = None) -> DataFrame:
    """The first ``take`` matches of every window: window, rank (from 1), match_id and score.

    ``rows`` limits the search to some rows of the index.
    """
    tree, width, take = index.tree, index.width, search.take
    shared = index.rows.sparkSession.sparkContext.broadcast((tree, search))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, search = shared.value
        best = _Best(search)
        for batch in batches:
            vectors, leaf = _matrix(batch.column("vector"), width), batch.column("leaf").to_numpy()
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(leaf)) + 1).tolist(), len(leaf)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                windows = np.flatnonzero(tree.open_windows(leaf[first], search.vector, best.low, search.high)) if last > first else []
                step = max(1, BLOCK // max(last - first, 1))
                for at in range(0, len(windows), step):
                    best.compare(windows[at : at + step], ids[first:last], labels[first:last], vectors[first:last])
        window, rank = np.nonzero(best.score > -np.inf)
        columns = [window, best.match[window, rank], best.score[window, rank].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "match_id", "score"])

    found = (index.rows if rows is None else rows).mapInArrow(run, "window long, match_id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, anchors: int = ANCHORS
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has vec_id long, label int and vector array<double> without nulls. An anchor's
    positives are the best rows of its label. Negatives have another label and score from
    ``least_percent`` of the positive's score up to that score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. Rows that share the anchor's vec_id are neither;
    other repeated rows count each. An anchor whose vec_id repeats is taken once, with its smallest
    label and vector.
    """
    spark = vectors.sparkSession
    index = build_index(vectors)
    chosen = index.rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_first"))
    chosen = materialize(spark, chosen.select("vec_id", "_first.*"), "anchors")
    passes = max(1, math.ceil(chosen.count() / anchors))
    sampled = index.rows.where(_draw() < F.lit(SAMPLE / max(index.rows.count(), 1)))
    results = []
    for number in range(passes):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow().sort_by("vec_id")
        results.append(materialize(spark, _mine_pass(index, sampled, own, positives, negatives, least_percent), "hard-negatives"))
    return reduce(DataFrame.unionAll, results)


def _mine_pass(
    index: Index, sampled: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int
) -> DataFrame:
    """Hard negatives of anchors that the driver and every task can hold."""
    ids, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    vectors = _matrix(anchors.column("vector").combine_chunks(), index.width) if len(ids) else np.zeros((0, index.width))
    anywhere = np.full(len(ids), np.inf)
    search = Search(ids, vectors, labels, -anywhere, anywhere, True, positives)
    # The sample's last positive shows how near the real ones are at least.
    for row in find(index, search, sampled).where(F.col("rank") == positives).collect():
        search.low[row["window"]] = row["score"]
    found = find(index, search).toArrow().sort_by([("window", "ascending"), ("rank", "ascending")])
    owner, score = found.column("window").to_numpy(), found.column("score").to_numpy()
    least = -(-least_percent * score // 100)
    search = Search(ids[owner], vectors[owner], labels[owner], least.astype(float), score.astype(float), False, negatives)
    pairs = pa.table({
        "window": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": found.column("match_id"), "positive_score": score
    })
    spark = index.rows.sparkSession
    named = spark.createDataFrame(pairs)
    return find(index, search).join(F.broadcast(named), "window").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("match_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def whole_number_vectors(embedding: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for vectors with missing or endless components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def mining_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one.

    The moved labels stand for labelling errors. Rows without a label or a whole vector take no part.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings.select(F.col("vec_id").cast("long"), label.cast("int").alias("label"), whole_number_vectors(F.col("embedding")).alias("vector"))
    return mine(rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), F.col("vec_id") % 100 == 0)
