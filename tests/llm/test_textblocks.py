"""Words of long texts, which are hashed in pieces."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from homegrid.llm import textblocks


def test_pieces_give_the_words_of_the_whole(monkeypatch):
    """Texts of random letters and gaps, one with a word longer than a piece, made up for the test."""
    pick = random.Random(4)
    texts = ["".join(pick.choice("abC é \n") for _ in range(pick.randrange(90))) for _ in range(60)]
    texts += ["", "x" * 500, None, " " * 300, "end"]
    for table in (textblocks.SPACED_WORDS, textblocks.PLAIN_WORDS):
        (block,) = textblocks.blocks(pa.array(texts))
        whole = textblocks.split_words(block, table)
        for size in (2, 7, 64, 1000):
            monkeypatch.setattr(textblocks, "BLOCK_BYTES", size)
            cut = textblocks.split_words(block, table)
            assert all(np.array_equal(a, b) for a, b in zip(whole, cut))
        monkeypatch.undo()
