"""Packing tokenised documents into training sequences of fixed length.

Documents are encoded, closed with a separator, and cut only where they are longer than a
sequence. The pieces are dealt into groups of bounded size, and each group is packed by the
sum-of-squares rule: a piece goes where the squared numbers of open sequences per remaining
gap add up to the least. That keeps gaps of many sizes open, so that later pieces find one
that fits. Once all pieces left could fit into the open gaps, each takes the tightest one.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import string
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Encoding, Tokenizer

from homegrid.session import materialize

CAPACITY = 2048
#: The id that closes every document.
SEPARATOR = 0
#: About this many pieces are packed together by one task.
GROUP = 16384
#: Long texts are encoded in parts of about this many characters, cut at spaces.
PART = 1 << 20
#: A Python worker remembers the ids of words with this many characters in all.
REMEMBERED = 8 << 20
MARKS = ".,;:!?"
#: Western European letters, then one mark at most.
PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{MARKS}]?)")


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen.

    Valid for vocabularies that drop white space and never merge across it. Where a vocabulary
    ignores case and keeps marks apart, ``Word``, ``word`` and ``word,`` are encoded once.
    """

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_buffer(content)
        self.folds = _folds(self.tokenizer)
        #: The same merges without the steps before them, which leave small ASCII letters as they are.
        self.merges = Tokenizer(self.tokenizer.model)
        self.marks = {mark: _ids(self.tokenizer.encode(mark, add_special_tokens=False)) for mark in ["", *MARKS]}
        self.words: dict[str, bytes] = {}
        self.size = 0

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(self._encode_part(part) for part in _parts(text))

    def _encode_part(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if self.size > REMEMBERED:
            self.words, self.size = {}, 0
        self._learn([word for word in dict.fromkeys(words) if word not in self.words])
        return b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        new: dict[str, None] = {}
        composed = []
        for word in words:
            stem, mark = word, ""
            if self.folds and (found := PLAIN_WORD.fullmatch(word)):
                stem, mark = found[1].lower(), found[2]
            if stem != word:
                composed.append((word, stem, mark))
            if stem not in self.words:
                new[stem] = None
        letters = [stem for stem in new if self.folds and stem.isascii() and stem.isalpha()]
        others = list(new.keys() - set(letters))
        for tokenizer, stems in ((self.merges, letters), (self.tokenizer, others)):
            for stem, found in zip(stems, tokenizer.encode_batch_fast(stems, add_special_tokens=False)):
                self.words[stem] = _ids(found)
        for word, stem, mark in composed:
            self.words[word] = self.words[stem] + self.marks[mark]
        self.size += sum(map(len, new)) + sum(len(word) for word, _, _ in composed)


def _ids(found: Encoding) -> bytes:
    ids = array("I", found.ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def _folds(tokenizer: Tokenizer) -> bool:
    """Whether a vocabulary ignores case, parts a word from a mark and takes small ASCII letters as they are."""
    normalizer, cutter, letters = tokenizer.normalizer, tokenizer.pre_tokenizer, string.ascii_lowercase
    if normalizer is None or cutter is None:
        return False
    capitals = "".join(c for c in map(chr, range(256)) if c.isupper())
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return (
        normalizer.normalize_str(capitals + letters + MARKS) == capitals.lower() + letters + MARKS
        and all([part for part, _ in cutter.pre_tokenize_str(letters + mark)] == [letters, mark] for mark in MARKS)
        and not any(PLAIN_WORD.fullmatch(content) or content in MARKS for content in added)
    )


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART and (cut := text.find(" ", start + PART)) >= 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


_encoders: dict[str, WordEncoder] = {}


def _encoder(vocabulary: Broadcast) -> WordEncoder:
    """The encoder of this Python worker, made once per vocabulary."""
    key = hashlib.md5(vocabulary.value).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary.value)
    return _encoders[key]


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``text`` and cut it into pieces of at most ``capacity`` tokens.

    One row per piece: the other columns of ``docs``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Null and
    empty texts are a lone separator. ``vocabulary`` is a tokenizer file, by default one in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [f for f in docs.schema.fields if f.name not in ("text", "piece", "start", "length", "ids")]
    added = StructType.fromDDL("piece int, start long, length long, ids binary")
    closing = np.array([SEPARATOR], "<u4").tobytes()

    def rows(batch: pa.RecordBatch, first: int, found: list[bytes]) -> pa.RecordBatch:
        """The pieces of consecutive texts from row ``first`` on."""
        owner, piece, ids = [], [], []
        for row, tokens in enumerate(found, first):
            cuts = range(0, len(tokens), 4 * capacity)
            owner += [row] * len(cuts)
            piece += range(len(cuts))
            ids += [tokens[cut : cut + 4 * capacity] for cut in cuts]
        number = np.array(piece, np.int32)
        columns = batch.select([f.name for f in kept]).take(pa.array(owner, pa.int64())).columns
        length = np.array([len(part) // 4 for part in ids], np.int64)
        new = [pa.array(number), pa.array(number.astype(np.int64) * capacity), pa.array(length), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays([*columns, *new], names=[*(f.name for f in kept), *added.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            first, found, size = 0, [], 0
            for text in batch.column("text"):
                found.append(encoder.encode(text.as_py() or "") + closing)
                size += len(found[-1])
                if size >= 4 * PART:
                    yield rows(batch, first, found)
                    first, found, size = first + len(found), [], 0
            if found:
                yield rows(batch, first, found)

    return docs.mapInArrow(run, StructType([*kept, *added.fields]))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces, given longest first, and return the sequence and offset of each."""
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_count = np.zeros(capacity + 1)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, room, left = 0, 0, int(lengths.sum())
    for i, size in enumerate(lengths.tolist()):
        if left <= room and (fitting := open_count[size:] > 0).any():
            gap = size + int(fitting.argmax())
        else:
            # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
            change = open_count[: capacity + 1 - size] - open_count[size:] + 1
            change[0] = -open_count[size]  # a full sequence is no longer open
            change[open_count[size:] == 0] = np.inf
            change[capacity - size] = open_count[capacity - size] + 0.5 if size < capacity else 0
            gap = size + int(change.argmin())
        if gap == capacity:
            sequence[i], made = made, made + 1
            room += capacity
        else:
            sequence[i] = by_gap[gap].pop()
            open_count[gap] -= 1
        offset[i] = capacity - gap
        room -= size
        left -= size
        if gap > size:
            by_gap[gap - size].append(int(sequence[i]))
            open_count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    A sequence is filled without gaps from offset 0. Pieces are dealt evenly into groups by
    their place in the table, so equal keys do not meet in one task.
    """
    pieces = pieces.drop("sequence_id", "offset")
    written = materialize(pieces.sparkSession, pieces, "pieces")
    groups = max(1, math.ceil(written.count() / group))
    row = F.monotonically_increasing_id()
    dealt = written.withColumn("_row", row).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    names = written.columns
    result = StructType(written.schema.fields + StructType.fromDDL("sequence_id long, offset long").fields)

    def run(table: pa.Table) -> pa.Table:
        length = table.column("length").to_numpy()
        order = np.lexsort((table.column("_row").to_numpy(), -length))
        table = table.take(pa.array(order))
        sequence, offset = place(length[order], capacity)
        sequence += table.column("_group")[0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(run, result)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, the ids of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with a CRC-32 of its ids."""
    pieces = token_pieces(docs.select("doc_id", "text"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
