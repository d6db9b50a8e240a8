"""Language identification by prediction by partial matching (PPM).

For every language, a context tree of bytes holds how often each byte followed the last
0 to 3 bytes. A byte's code length is taken from the longest context that has seen it; each
context that hasn't adds the price of its escape. Statistics are frozen after
training, so a text's code length is a plain sum of table entries, and the language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homegrid.llm.textblocks import Block, annotate, blocks
from homegrid.session import materialize

ORDER = 3
#: About this many documents of each language are learned from.
SAMPLE = 2000
UNKNOWN = "und"
#: A text that takes this many times the bits per byte of its language's known texts is in no known language.
FOREIGN = 3.0
#: Bits that are let pass, so that a few strange words don't decide over a short text.
ALLOWANCE = 128


def _folded_bytes() -> np.ndarray:
    """A-Z in lower case, and every ASCII byte but letters as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


FOLDED = _folded_bytes()


def _grams(block: Block) -> np.ndarray:
    """For every byte of a block, that byte after its context; each text starts after spaces."""
    count = len(block.bounds) - 1
    size = np.diff(block.bounds)
    padded = np.full(len(block.data) + ORDER * count, 32, np.uint32)
    place = np.arange(len(block.data)) + ORDER * np.repeat(np.arange(1, count + 1), size)
    padded[place] = FOLDED[block.data]
    gram = padded.copy()
    for k in range(1, ORDER + 1):
        gram[k:] |= padded[:-k] << np.uint32(8 * k)
    return gram[place]


class ContextTree:
    """Code lengths in bits of one language: per order, the known grams and the known contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.known, self.escape = [], []
        for order in range(ORDER + 1):
            gram, where = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(where, weights=counts)
            context, where = np.unique(gram >> np.uint32(8), return_inverse=True)
            distinct, total = np.bincount(where), np.bincount(where, weights=n)
            self.known.append((gram, np.log2((total + distinct)[where] / n)))
            self.escape.append((context, np.log2((total + distinct) / distinct)))
        #: Bits per byte of the texts learned from.
        self.usual = (self.bits(grams) * counts).sum() / max(counts.sum(), 1)

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The code length of the last byte of each gram after the bytes before it."""
        if order < 0:
            return np.full(len(grams), 8.0)
        own = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        cost, seen = _look_up(own, *self.known[order])
        missed = ~seen
        if missed.any():
            escape, _ = _look_up(own[missed] >> np.uint32(8), *self.escape[order])
            cost[missed] = escape + self.bits(grams[missed], order - 1)
        return cost


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    seen = known[place] == keys
    return np.where(seen, values[place], 0.0), seen


class Languages:
    """The context trees of all languages, with their code lengths of every known gram in one table."""

    def __init__(self, trees: dict[str, ContextTree]) -> None:
        self.names, self.trees = list(trees), list(trees.values())
        if trees:
            self.grams = np.unique(np.concatenate([tree.known[ORDER][0] for tree in self.trees]))
            self.table = [tree.bits(self.grams).astype(np.float32) for tree in self.trees]

    def code_lengths(self, block: Block) -> np.ndarray:
        """Bits per text (rows) and language (columns)."""
        grams = _grams(block)
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        missed = np.flatnonzero(self.grams[place] != grams)
        rare, where = np.unique(grams[missed], return_inverse=True)
        lengths = np.empty((len(block.bounds) - 1, len(self.names)))
        total = np.zeros(len(grams) + 1)
        for k, tree in enumerate(self.trees):
            cost = self.table[k][place]
            if len(missed):
                cost[missed] = tree.bits(rare)[where]
            np.cumsum(cost, out=total[1:], dtype=np.float64)
            lengths[:, k] = total[block.bounds[1:]] - total[block.bounds[:-1]]
        return lengths


def _has_letter(block: Block) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((FOLDED[block.data] != 32) & (block.data < 128))])
    found = ascii_letters[block.bounds[1:]] > ascii_letters[block.bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(block.bounds) > 0)):
        own = block.data[block.bounds[i] : block.bounds[i + 1]]
        found[i] = any(map(str.isalpha, own.tobytes().decode("utf-8", "replace")))
    return found


def _predict(model: Broadcast) -> Callable[[Block], list[pa.Array]]:
    def run(block: Block) -> list[pa.Array]:
        languages = model.value
        letters = _has_letter(block)
        if not languages.names:
            return [pa.array([UNKNOWN] * len(letters)), pa.array(np.zeros(len(letters)))]
        lengths = languages.code_lengths(block)
        best = lengths.argmin(axis=1)
        share = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
        names = [languages.names[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letters.tolist())]
        return [pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0))]

    return run


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for block in blocks(batch.column("text")):
            grams = _grams(block)
            owner = np.repeat(langs[block.first : block.first + len(block.bounds) - 1], np.diff(block.bounds))
            for lang in dict.fromkeys(langs[block.first : block.first + len(block.bounds) - 1]):
                gram, n = np.unique(grams[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )


def held_out() -> Column:
    """A third of the documents, by a checksum of their id; a null id belongs to neither part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn the languages of ``labelled`` (doc_id, text, lang) from about ``sample`` documents of each.

    Documents are chosen by a hash of their id. The number of documents per language is written
    first, so that the texts needn't be shuffled to join it. Grams are counted by Spark; what reaches
    the driver is bounded by the sample.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    counts = labelled.groupBy("lang").count().withColumnRenamed("lang", "_lang")
    counts = materialize(labelled.sparkSession, counts, "language-sizes")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(float(1 << 63))
    chosen = labelled.join(counts, F.col("lang") == F.col("_lang")).where(draw < sample / F.col("count"))
    counted = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang", "gram").toArrow()
    langs = np.array(table.column("lang").to_pylist(), dtype=object)
    grams, n = table.column("gram").to_numpy().astype(np.uint32), table.column("n").to_numpy()
    return Languages({lang: ContextTree(grams[langs == lang], n[langs == lang]) for lang in dict.fromkeys(langs)})


def identify(docs: DataFrame, languages: Languages, keep_text: bool = True) -> DataFrame:
    """Add ``_lang_pred`` and ``_lang_score``, the share of the best language, to every document.

    Texts that are null or have no letter are ``und`` with a score of 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)
    return annotate(docs, _predict(model), "_lang_pred string, _lang_score double", keep_text)


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language after learning from the labelled documents that aren't held out."""
    languages = learn(docs.select("doc_id", "text", "lang").where(~held_out()))
    return identify(docs.select("doc_id", "text"), languages, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), F.col("_lang_pred").alias("lang_pred"), F.col("_lang_score").alias("score")
    )


def _readable(model: Broadcast) -> Callable[[Block], list[pa.Array]]:
    """Whether texts have letters and are no stranger to their nearest language than its own texts can be."""

    def run(block: Block) -> list[pa.Array]:
        languages, size = model.value, np.diff(block.bounds)
        if not languages.names:
            return [pa.array(np.zeros(len(size), bool))]
        lengths = languages.code_lengths(block)
        usual = np.array([tree.usual for tree in languages.trees])[lengths.argmin(axis=1)]
        return [pa.array(_has_letter(block) & (lengths.min(axis=1) <= FOREIGN * usual * size + ALLOWANCE))]

    return run


def drop_unreadable(docs: DataFrame) -> DataFrame:
    """The documents in a learned language: others go, such as encoded data, markup or other scripts.

    Texts without any letter go too.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.select("doc_id", "text", "lang").where(~held_out())))
    return annotate(docs, _readable(model), "_readable boolean").where("_readable").select(*docs.columns)
