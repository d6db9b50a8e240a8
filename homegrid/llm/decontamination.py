"""Benchmark passages in a corpus, found with an FM-index over every shard of documents.

Texts are lower-cased (A-Z) words of letters, digits and characters beyond ASCII. A phrase
is 13 consecutive words of a benchmark item, or a shorter item as a whole. Each task indexes its
documents shard by shard and searches all phrases of the benchmark in the index.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homegrid.llm.fm_index import FmIndex
from homegrid.llm.textblocks import PLAIN_WORDS, Block, annotate, blocks, mix, split_words
from homegrid.session import materialize

PHRASE = 13
#: Benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

#: Phrases looked up together in an index.
SEARCHED_AT_ONCE = 1 << 18
#: Text that one index covers.
SHARD_BYTES = 4 << 20

FOUND = "_n_words long, _items array<string>, _spans array<struct<first: long, last: long>>"


class Phrases(NamedTuple):
    """The distinct phrases of one length: where each starts in the words of the benchmark, and its items.

    The items of phrase ``k`` are ``item[bounds[k]:bounds[k + 1]]``.
    """

    start: np.ndarray
    item: np.ndarray
    bounds: np.ndarray


class Benchmark(NamedTuple):
    """Items to search for: the hashes of their words, their text as numbers (from 1) of those, names and phrases."""

    vocabulary: np.ndarray
    words: np.ndarray
    names: list[str]
    by_length: dict[int, Phrases]


def phrases_of(item_ids: list, texts: pa.Array | pa.ChunkedArray, length: int = PHRASE) -> Benchmark:
    """Cut items into phrases; items without words have none, and a null id counts as an empty one."""
    found = [split_words(block, PLAIN_WORDS) for block in blocks(texts)]
    hashes = np.concatenate([np.empty(0, np.uint64), *[words.hash for words in found]])
    count = np.concatenate([np.empty(0, np.int64), *[np.diff(words.per_text) for words in found]])
    vocabulary, number = np.unique(hashes, return_inverse=True)
    first = np.cumsum(count) - count
    by_length = {}
    for size in np.unique(np.minimum(count[count > 0], length)).tolist():
        items = np.flatnonzero(np.minimum(count, length) == size)
        windows = count[items] - size + 1
        start = np.repeat(first[items] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        by_length[size] = _distinct(hashes, start, np.repeat(items, windows), size)
    names = ["" if name is None else str(name) for name in item_ids]
    return Benchmark(vocabulary, (number + 1).astype(np.int32), names, by_length)


def _distinct(hashes: np.ndarray, start: np.ndarray, item: np.ndarray, size: int) -> Phrases:
    """Bring equal phrases together, told by a hash of the hashes of their words."""
    key = np.zeros(len(start), np.uint64)
    for k in range(size):
        key = mix(key + hashes[start + k])
    order = np.lexsort((item, key))
    key, item = key[order], item[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    kept = new | np.concatenate([[True], item[1:] != item[:-1]])
    bounds = np.append(np.flatnonzero(new[kept]), kept.sum())
    return Phrases(start[order[new]], item[kept].astype(np.int32), bounds)


def _runs(number: np.ndarray, per_text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The text to index and the word behind each of its symbols (-1 for the end of a run).

    No phrase has a word outside the vocabulary (number 0), so only runs of known words
    that are long enough for a phrase are indexed.
    """
    edge = np.zeros(len(number) + 1, bool)
    edge[per_text] = True
    known = number > 0
    start = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
    end = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = end - start >= shortest
    start, end = start[long], end[long]
    size = end - start + 1
    offset = np.cumsum(size) - size
    word = np.repeat(start - offset, size) + np.arange(size.sum())
    last = offset + size - 1
    word[last] = -1
    text = np.where(word >= 0, number[word], 0) if len(word) else np.empty(0, np.int64)
    return text.astype(np.int64), word


def _search(benchmark: Broadcast) -> Callable[[Block], list[pa.Array]]:
    """Per text: its number of words, the items found in it and the merged spans of words they cover."""

    def run(block: Block) -> list[pa.Array]:
        vocabulary = benchmark.value.vocabulary
        words = split_words(block, PLAIN_WORDS)
        count = len(words.per_text) - 1
        items: list[set[str]] = [set() for _ in range(count)]
        spans: list[list[dict]] = [[] for _ in range(count)]
        if len(vocabulary) and len(words.hash):
            place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            number = np.where(vocabulary[place] == words.hash, place + 1, 0)
            text, word = _runs(number, words.per_text, min(benchmark.value.by_length))
            if len(text):
                _mark(FmIndex(text), benchmark.value, word, words.per_text, items, spans)
        return [
            pa.array(np.diff(words.per_text), pa.int64()),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ]

    return run


def _mark(index: FmIndex, benchmark: Benchmark, word: np.ndarray, per_text: np.ndarray, items: list, spans: list) -> None:
    """Add what the index holds of the phrases to the items and spans of its texts."""
    change = np.zeros(int(per_text[-1]) + 1, np.int64)
    for length, phrases in benchmark.by_length.items():
        for begin in range(0, len(phrases.start), SEARCHED_AT_ONCE):
            start = phrases.start[begin : begin + SEARCHED_AT_ONCE]
            phrase, position = index.search(benchmark.words[start[:, None] + np.arange(length)])
            first = word[position]
            np.add.at(change, first, 1)
            np.add.at(change, first + length, -1)
            owner = np.searchsorted(per_text, first, side="right") - 1
            for i, k in np.unique(np.stack([owner, phrase + begin], axis=1), axis=0).tolist() if len(owner) else []:
                items[i].update(benchmark.names[j] for j in phrases.item[phrases.bounds[k] : phrases.bounds[k + 1]])
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    if len(hit):
        owner = np.searchsorted(per_text, hit, side="right") - 1
        cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner) != 0)) + 1
        for a, b in zip(np.concatenate([[0], cut]).tolist(), np.concatenate([cut, [len(hit)]]).tolist()):
            start = int(per_text[owner[a]])
            spans[owner[a]].append({"first": int(hit[a]) - start, "last": int(hit[b - 1]) - start})


def find_passages(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add to ``docs`` what its texts hold of the benchmark: ``_n_words``, ``_items`` and ``_spans``.

    Spans are of words, from 0; overlapping and adjoining occurrences are merged. The benchmark
    (item_id, text) is the stated query set: it is searched in passes of about ``PASS_BYTES`` of
    its text, which bounds what the driver and a task hold; what a pass found is written before the
    next one. A text that is null has no words.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        part = benchmark.where(share == k).select("item_id", "text").toArrow()
        phrases = phrases_of(part.column("item_id").to_pylist(), part.column("text"))
        search = _search(spark.sparkContext.broadcast(phrases))
        found = annotate(docs, search, FOUND, keep_text=keep_text or k + 1 < passes, size=SHARD_BYTES)
        if k:
            found = found.withColumns({"_items": F.array_union("_items", "_more"), "_spans": _merge("_spans", "_others")})
            found = found.drop("_more", "_others")
        if k + 1 < passes:
            found = found.withColumnsRenamed({"_items": "_more", "_spans": "_others"}).drop("_n_words")
            docs = materialize(spark, found, "searched")
    return found


def _merge(one: str, other: str) -> Column:
    """Merge two lists of spans."""
    numbers = F.transform(F.concat(one, other), lambda s: F.sequence(s["first"], s["last"]))
    hit = F.sort_array(F.array_distinct(F.flatten(numbers)))
    first = F.filter(hit, lambda x, i: (i == 0) | (F.get(hit, i - 1) != x - 1))
    last = F.filter(hit, lambda x, i: (i == F.size(hit) - 1) | (F.get(hit, i + 1) != x + 1))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def judge(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add to ``find_passages`` the words hit (``_n_hit``) and whether they are a twentieth of the text or more."""
    hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    judged = find_passages(docs, benchmark, keep_text).withColumn("_n_hit", hit)
    return judged.withColumn("_contaminated", (F.col("_n_hit") > 0) & (F.col("_n_hit") * 20 >= F.col("_n_words")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found (count and SHA-256 of their sorted ids) and the verdict."""
    return judge(docs.select("doc_id", "text"), benchmark, keep_text=False).select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("_items"), ","), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"),
        F.col("_spans").alias("spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which benchmark passages make up less than a twentieth."""
    return judge(docs, benchmark).where("NOT _contaminated").select(*docs.columns)
