"""Near-duplicate groups by SuperMinHash signatures, banding, verification and union-find.

A document is the set of its distinct word shingles (A-Z lower-cased). Documents with the
same set are one node. SuperMinHash gives each shingle a random permutation of the
signature's places and one rank per place, so a place is always filled by the shingle that
reaches it first; shingles stop contributing as soon as all places are filled. Nodes that
share a band of the signature are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homegrid.llm.components import components
from homegrid.llm.text import keep_documents, text_print
from homegrid.llm.textblocks import SPACED_WORDS, Words, blocks, mix, split_words
from homegrid.session import materialize

#: A pair at similarity 0.8 shares none of 20 bands of 4 places once in 38,000 times.
BANDS, BAND_SIZE = 20, 4
PLACES = BANDS * BAND_SIZE
#: Shingle frequencies are counted in this many bits' worth of hash slots.
SLOT_BITS = 18

_ODD = np.uint64(0xD1342543DE82EF95)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle, an empty one none."""
    n = len(words.hash)
    rolled = np.zeros(max(n - length + 1, 0), np.uint64)
    for k in range(length):
        rolled = rolled * _ODD + words.hash[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(words.per_text[:-1].tolist(), words.per_text[1:].tolist()):
        if last - first >= length:
            own = np.sort(rolled[first : last - length + 1])
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif last > first:
            one = np.full(1, last - first, np.uint64)
            for h in words.hash[first:last]:
                one = one * _ODD + h
            sets.append(mix(one))
        else:
            sets.append(words.hash[:0])
    return sets


def super_minhash(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """One signature row per set; level j of a signature holds what elements put in their j-th place."""
    size = np.array([len(s) for s in sets], np.int64)
    signature = np.full(len(sets) * places, _EMPTY, np.uint64)
    element = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.empty((0, places), np.uint8)
    for level in range(places):
        random = mix(element + np.uint64((level + 1) * int(_ODD) % 2**64))
        pick = level + ((random >> np.uint64(32)) % np.uint64(places - level)).astype(np.int64)
        rows = np.arange(len(element))
        place = order[rows, pick].astype(np.int64) if level else pick
        rank = np.uint64(level << 32) | (random & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, owner * places + place, rank)
        unfilled = signature.reshape(-1, places).max(axis=1) >= np.uint64((level + 1) << 32)
        going = unfilled[owner]
        if not going.any():
            break
        if level == 0:
            order = np.tile(np.arange(places, dtype=np.uint8), (int(going.sum()), 1))
        else:
            order = order[going]
        element, owner, pick = element[going], owner[going], pick[going]
        order[np.arange(len(element)), pick] = order[:, level]
    return signature.reshape(-1, places)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    banded = signatures.reshape(len(signatures), BANDS, BAND_SIZE)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys * _ODD + banded[:, :, k])
    return keys.view(np.int64)


def _node(shingles: np.ndarray) -> bytes | None:
    return hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None


def _print_batches(length: int) -> Callable:
    """Per document: its node (a digest of its set), the set's size and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = shingle_sets(split_words(block, SPACED_WORDS), length)
                filled = [s for s in sets if len(s)]
                keys = band_keys(super_minhash(filled)).ravel()
                offsets = np.concatenate([[0], np.cumsum([BANDS * bool(len(s)) for s in sets])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(sets)),
                        batch.column("print").slice(block.first, len(sets)),
                        pa.array([_node(s) for s in sets], pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys)),
                    ],
                    names=["doc_id", "print", "node", "n_shingles", "bands"],
                )

    return run


def _set_batches(length: int) -> Callable:
    """Per document that stands for its node: the node and its whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = shingle_sets(split_words(block, SPACED_WORDS), length)
                wanted = batch.column("node").slice(block.first, len(sets)).to_pylist()
                found = [(node, s.tobytes()) for node, s in zip(wanted, sets) if _node(s) == node]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], names=["node", "shingles"]
                )

    return run


def _similar_batches(percent: int) -> Callable:
    """Keep the pairs whose sets overlap by at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    links = joined.mapInArrow(_similar_batches(percent), "a binary, b binary")
    return materialize(pairs.sparkSession, links, "similar-pairs")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for value in batch.column("shingles"):
            np.add.at(total, _slots(np.frombuffer(value.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])


def _rare_shingle_batches(frequency: Broadcast, percent: int) -> Callable:
    """Per node, the rarest shingles of which any similar set must hold at least one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, row, place = [], [], []
            for i, value in enumerate(batch.column("shingles")):
                own = np.frombuffer(value.as_buffer(), np.uint64)
                order = np.lexsort((own, frequency.value[_slots(own)]))
                rare.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]])
                row.append(np.full(len(rare[-1]), i))
                place.append(np.arange(len(rare[-1])))
            if rare:
                found = [pa.array(np.concatenate(rare).view(np.int64)), pa.array(np.concatenate(place))]
                rows = batch.select(["node", "n", "root"]).take(pa.array(np.concatenate(row)))
                names = ["shingle", "place", "node", "n", "root"]
                yield pa.RecordBatch.from_arrays([*found, *rows.columns], names=names)

    return run


def _rare_shingle_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups that share one of their rarest shingles.

    In any common order, two similar sets share one of the first shingles of each, and the
    smaller set has it among still fewer (prefix filtering). Ordering by frequency keeps texts
    made from one template apart, as their rarest shingles are what each has of its own.
    Frequencies are counts of hash slots, a table of fixed size.
    """
    spark = apart.sparkSession
    apart = materialize(spark, apart, "open-sets")
    slots = apart.mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << SLOT_BITS, np.int64)
    frequency[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    rare = apart.mapInArrow(
        _rare_shingle_batches(spark.sparkContext.broadcast(frequency), percent),
        "shingle long, place long, node binary, n long, root binary",
    )
    first = F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent) - 1e-6)
    rare = materialize(spark, rare.withColumn("first", first), "rare-shingles")
    met = rare.groupBy("shingle").agg(F.min("root").alias("_a"), F.max("root").alias("_b"), F.max("first").alias("_first"))
    rare = rare.join(met.where("_a != _b AND _first").select("shingle"), "shingle")
    larger = rare.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "root", "place")])
    smaller = rare.where("first").select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "root", "place")])
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (
        larger.join(smaller, "shingle")
        .where("root_a != root_b AND (n_a > n_b OR n_a = n_b AND node_a > node_b)")
        .where((F.col("n_b") * 100 >= F.col("n_a") * percent))
        .where(shared * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct()
    )


def group_nodes(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Find the groups of linked nodes.

    Returns one row per document (doc_id, print, node, n_shingles) and one per node (node, root,
    component_id); ``component_id`` is the smallest doc_id of the node's group.

    Within a band, every node is first compared with the band's most central node, which joins a
    group of any size by as many pairs as it has members. Nodes that share a band but are
    still in different groups are then paired by their rarest shingles.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_print().alias("print"), "text")
    prints = materialize(
        spark,
        texts.mapInArrow(_print_batches(words), "doc_id long, print long, node binary, n_shingles long, bands array<long>"),
        "shingle-prints",
    )
    nodes = prints.where("node IS NOT NULL").groupBy("node", "n_shingles", "bands")
    nodes = nodes.agg(F.min("doc_id").alias("doc_id"), F.min("print").alias("print"), F.min_by("doc_id", "print").alias("print_id"))
    keyed = nodes.select(F.explode("bands").alias("key"), "node", F.col("n_shingles").alias("n"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    crowd = materialize(spark, keyed.join(sizes, "key"), "band-members")
    central = crowd.groupBy("node").agg(F.sum("size").alias("met"))
    crowd = crowd.join(central, "node").select("key", "node", "n", "met")
    lead = crowd.groupBy("key").agg(F.max(F.struct("met", "node", "n")).alias("lead"))
    members = materialize(spark, crowd.drop("met").join(lead, "key"), "band-members")

    close = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    pairs = members.where((F.col("node") != F.col("lead.node")) & close(F.col("n"), F.col("lead.n")))
    ends = F.greatest("lead.node", "node"), F.least("lead.node", "node")
    pairs = materialize(spark, pairs.select(ends[1].alias("a"), ends[0].alias("b")).distinct(), "pairs")
    sets = _sets_of(texts, nodes, members, words)
    links = _confirm(pairs, sets, percent)
    roots = components(links)

    grouped = members.join(roots, "node", "left").select("key", "node", "n", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a != _b")
    apart = grouped.join(split, "key", "left_semi").select("node", "n", "root").distinct()
    rest = _rare_shingle_pairs(apart.join(sets, "node"), percent).join(pairs, ["a", "b"], "left_anti")
    more = _confirm(materialize(spark, rest, "pairs"), sets, percent)
    if not more.isEmpty():
        roots = components(links.union(more))

    rooted = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints, materialize(spark, rooted.join(smallest, "root").select("node", "root", "component_id"), "groups")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id and kept for every row.

    Two documents are linked when their sets of ``words``-word shingles overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest doc_id reachable over links.
    Documents without words are linked with nothing.
    """
    prints, groups = group_nodes(docs, words, percent)
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    labelled = prints.select("doc_id", "node", "n_shingles").join(groups.drop("root"), "node", "left")
    labelled = labelled.select("doc_id", "n_shingles", own.alias("component_id"))
    return labelled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id (null last).

    Documents without words all stay.
    """
    prints, groups = group_nodes(docs, words, percent)
    known = prints.where("node IS NOT NULL").groupBy("node", "doc_id", "print").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "print", "rows")).alias("first")
    staying = known.join(groups, "node").groupBy("root").agg(first).select("first.doc_id", "first.print", "first.rows")
    empty = prints.where("node IS NULL").select("doc_id", "print", F.lit(1).cast("long").alias("rows")).distinct()
    return keep_documents(docs, staying.union(empty))


def _sets_of(texts: DataFrame, nodes: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the nodes that share a band, from the text of one document each.

    The document is found by its text's fingerprint and its id, so rows without an id don't all
    meet each other. When a row is repeated as a whole, its set is read several times and kept once.
    """
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select(F.col("print").alias("_print"), F.col("print_id").alias("_doc_id"), "node")
    same = (F.col("print") == F.col("_print")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    found = texts.join(wanted, same).select("text", "node")
    sets = materialize(texts.sparkSession, found.mapInArrow(_set_batches(words), "node binary, shingles binary"), "shingle-sets")
    if not sets.groupBy("node").count().where("count > 1").isEmpty():
        sets = materialize(texts.sparkSession, sets.dropDuplicates(["node"]), "shingle-sets")
    return sets
