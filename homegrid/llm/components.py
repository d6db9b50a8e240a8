"""Connected components of a graph of links, by union-find in tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homegrid.session import materialize


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition: its links become one link from each node to its smallest node."""
    parent: dict = {}

    def find(node):
        root = node
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[node] != root:
            parent[node], node = root, parent[node]
        return root

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if schema is not None:
        nodes = list(parent)
        links = [(node, root) for node in nodes if (root := find(node)) != node]
        for i in range(0, len(links), 10_000):
            part = links[i : i + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in part], schema.field(k).type) for k in (0, 1)], schema=schema
            )


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it reaches: ``(node, root)``, roots left out.

    ``links`` has two columns of one orderable type. Each task first reduces its links to a
    forest; large-star and small-star steps then contract the forest until every node points
    at its root, which takes about the logarithm of the longest path. Each step is written to
    the shared folder, and minima are combined before they are shuffled, so a component that
    holds much of the graph doesn't meet in one task.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    stars = materialize(spark, pairs.mapInArrow(_local_roots, pairs.schema).distinct(), "links")
    state = None
    while (now := _state(stars)) != state:
        state = now
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = materialize(spark, small.union(least).distinct(), "links")
    return stars


def _state(stars: DataFrame) -> tuple:
    """A checksum of the links; it stops changing when every node points at its root."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
