"""Token counts of documents, attributed to their sections by character offsets.

A document is encoded once as a whole. The tokens' spans are then joined with the sections'
intervals, and a token that crosses a boundary is given to one side by a stated rule.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homegrid.llm.textblocks import Block, annotate

#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space this long is encoded apart, as the pattern's engine gives up on much longer runs.
LONG_SPACE = 100_000

#: The byte of a token that decides which section it belongs to.
RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda start, end: start,
    "last": lambda start, end: end - 1,
    "middle": lambda start, end: (start + end - 1) // 2,
}

_encoders: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoder(ranks: Broadcast) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of each token, built once per Python worker.

    ``ranks`` holds a vocabulary file of lines ``base64 rank``.
    """
    key = hashlib.md5(ranks.value).hexdigest()
    if key not in _encoders:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        _encoders[key] = encoding, lengths
    return _encoders[key]


def encode(encoding: tiktoken.Encoding, text: str, long_space: int = LONG_SPACE) -> list[int]:
    """The tokens of ``text``, also where white space goes on for millions of characters.

    ``SPLIT`` takes a run of white space as one piece, but leaves its last character to a word
    that follows. Cutting there changes no token.
    """
    tokens, done = [], 0
    if len(text) > long_space:
        for run in regex.finditer(rf"\p{{White_Space}}{{{long_space},}}+", text):
            end = run.end() - (run.end() < len(text))
            tokens += encoding.encode_ordinary(text[done : run.start()])
            tokens += encoding._encode_single_piece(text[run.start() : end])
            done = end
    return tokens + encoding.encode_ordinary(text[done:])


def line_bounds(text: np.ndarray) -> np.ndarray:
    """Cut a text (UTF-8 bytes) into lines, each with its line break: first bytes and the end."""
    starts = np.flatnonzero(text == 0x0A) + 1
    return np.unique(np.concatenate([[0], starts, [len(text)]]))


def _count(ranks: Broadcast, sections: Callable[[np.ndarray], np.ndarray], rule: str) -> Callable[[Block], list[pa.Array]]:
    def run(block: Block) -> list[pa.Array]:
        encoding, lengths = _encoder(ranks)
        totals, parts = [], []
        for first, last in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            text = block.data[first:last]
            tokens = encode(encoding, text.tobytes().decode("utf-8", "replace"))
            end = np.cumsum(lengths[tokens])
            place = RULES[rule](end - lengths[tokens], end)
            totals.append(len(tokens))
            parts.append(np.diff(np.searchsorted(place, sections(text))) if last > first else np.empty(0, np.int64))
        return [pa.array(totals, pa.int64()), pa.array(parts, pa.list_(pa.int64()))]

    return run


def count_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    sections: Callable[[np.ndarray], np.ndarray] = line_bounds,
    rule: str = "first",
) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``section_tokens``, the tokens of each section in order.

    ``sections`` cuts a text into adjoining sections and defaults to its lines. A token belongs
    to the section that holds its ``first``, ``last`` or ``middle`` byte, so the sections always
    add up to the total. Null and empty texts have no tokens and no sections. ``vocabulary`` is
    a file of token ranks, by default one in the folder that TOKENIZER_DIR names; its content is
    sent to the tasks.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return annotate(docs, _count(ranks, sections, rule), "n_tokens long, section_tokens array<long>", keep_text=False)


def title_and_body(section_tokens: Column) -> tuple[Column, Column]:
    """Tokens of the first line and of all others."""
    total = F.aggregate(section_tokens, F.lit(0).cast("long"), lambda total, n: total + n)
    title = F.coalesce(F.get(section_tokens, 0), F.lit(0).cast("long"))
    return title, total - title


def token_report(docs: DataFrame) -> DataFrame:
    """Per document: all tokens, those of its first line and of the rest, and those of every line."""
    title, body = title_and_body(F.col("section_tokens"))
    counted = count_tokens(docs.select("doc_id", "source", "text"))
    return counted.select(
        "doc_id", "source", "n_tokens", title.alias("title_tokens"), body.alias("body_tokens"), F.col("section_tokens").alias("line_tokens")
    )
