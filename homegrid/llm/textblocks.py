"""Vectorised word handling for Arrow batches of text.

Texts are processed as blocks of raw UTF-8 bytes: one table maps every byte to its
normalised form (0 for a byte between words), and words are hashed for the whole block
at once with a polynomial prefix hash. A block holds about ``BLOCK_BYTES`` of text, or
one text when that is longer, so a task's memory follows its longest text, not its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(is_word: np.ndarray) -> np.ndarray:
    """Map bytes to their A-Z-lower-cased form, and bytes outside words to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return np.where(is_word, table, 0).astype(np.uint8)


def _spaces() -> np.ndarray:
    outside = np.zeros(256, dtype=bool)
    outside[[0x20, *range(0x09, 0x0E)]] = True
    return outside


def _alphanumeric() -> np.ndarray:
    inside = np.zeros(256, dtype=bool)
    inside[0x30:0x3A] = inside[0x41:0x5B] = inside[0x61:0x7B] = inside[0x80:] = True
    return inside


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = byte_table(~_spaces())
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = byte_table(_alphanumeric())


class Block(NamedTuple):
    """Consecutive texts of one batch: rows ``first`` to ``first + len(bounds) - 1``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The words of a block; ``per_text`` bounds the words of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        stop = min(stop, len(texts))
        yield Block(row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            cls.up = np.full(size, _BASE, np.uint64)
            cls.down = np.full(size, _INVERSE, np.uint64)
            cls.up[0] = cls.down[0] = 1
            np.multiply.accumulate(cls.up, out=cls.up)
            np.multiply.accumulate(cls.down, out=cls.down)
        return cls.up[:n], cls.down[:n]


def split_words(block: Block, table: np.ndarray) -> Words:
    """Find and hash the words of every text in the block; no word spans two texts.

    Hashing takes many bytes of memory per byte of text, so a long block is worked through in
    pieces that end between words.
    """
    data = table[block.data]
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(block.bounds), np.int64))
    cuts = [0]
    text = data.tobytes() if n > BLOCK_BYTES else b""
    while n - cuts[-1] > BLOCK_BYTES and (cut := text.find(0, cuts[-1] + BLOCK_BYTES // 2)) >= 0:
        cuts.append(cut + 1)
    found = []
    for first, last in zip(cuts, [*cuts[1:], n]):
        bounds = block.bounds[np.searchsorted(block.bounds, first) : np.searchsorted(block.bounds, last, side="right")]
        start, end, hashes = _hash_words(data[first:last], bounds - first)
        found.append((start + first, end + first, hashes))
    start, end, hashes = found[0] if len(found) == 1 else (np.concatenate(part) for part in zip(*found))
    return Words(start, end, hashes, np.searchsorted(start, block.bounds))


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the words of some normalised bytes; a word ends at each of ``bounds``."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = data != 0
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    up, down = _Powers.upto(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=total[1:])
    return start, end, mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def annotate(
    docs: DataFrame, compute: Callable[[Block], list[pa.Array]], fields: str, keep_text: bool = True, size: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``fields`` (DDL) that ``compute`` derives from blocks of the column ``text``; other columns pass through."""
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    added = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in kept]
        for batch in batches:
            for block in blocks(batch.column("text"), size):
                rows = batch.select(names).slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, *compute(block)], names=[*names, *added.names])

    return docs.mapInArrow(run, StructType([*kept, *added.fields]))
