"""Sequence packing and fill-in-the-middle texts, against plain recomputation on made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from homegrid.llm import fill_in_middle, packing

ODD_TEXTS = [
    None,
    "",
    " ",
    "one",
    "Grüße aus Köln 😀\n\nnaïve café",
    "it's 42\tof them　 <|endoftext|> x",
    "a<P>b<S>c<M>d",
    "same words",
    "same words",
    "<<S<M<P",
    "word " * 5000,
]


def odd_docs(spark):
    rows = [(i, text, "kept", i) for i, text in enumerate(ODD_TEXTS * 3)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_are_whole_documents_in_gapless_sequences(spark, tokenizer):
    docs = odd_docs(spark)
    pieces = packing.token_pieces(docs, capacity=64)
    packed = packing.pack(pieces, capacity=64, group=40).cache()
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        found[row["doc_id"]].append((row["piece"], row["start"], row["length"], bytes(row["ids"])))
        sequences[row["sequence_id"]].append((row["offset"], row["length"], bytes(row["ids"])))
    assert set(found) == set(texts)
    for doc_id, parts in found.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        parts.sort()
        assert [p[0] for p in parts] == list(range(math.ceil(len(ids) / 64)))
        assert [p[1] for p in parts] == list(range(0, len(ids), 64))
        assert b"".join(p[3] for p in parts) == np.array(ids, "<u4").tobytes()
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    joined = {row["sequence_id"]: bytes(row["ids"]) for row in packing.join_sequences(packed).collect()}
    assert joined == {key: b"".join(p[2] for p in parts) for key, parts in sequences.items()}


def test_packing_report_and_empty_table(spark, tokenizer):
    docs = odd_docs(spark)
    row = packing.packing_report(docs).where("doc_id = 4").first()
    ids = tokenizer.encode(ODD_TEXTS[4], add_special_tokens=False).ids + [0]
    assert row["length"] == len(ids) and row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert packing.packing_report(docs.limit(0)).count() == 0


def test_long_texts_are_encoded_in_parts_without_a_difference(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PART", 50)
    monkeypatch.setattr(packing, "REMEMBERED", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encoder = packing.WordEncoder(file.read())
    text = "Ein  längerer\nText, it's 3x so long!\r\n" * 40 + "end" * 60
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


class Counting:
    """A tokenizer that notes the texts it is given."""

    def __init__(self, tokenizer, seen):
        self.tokenizer, self.seen = tokenizer, seen

    def encode_batch_fast(self, texts, **options):
        self.seen += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_spellings_of_a_word_are_encoded_once(tokenizer):
    encoder, seen = packing.WordEncoder(tokenizer.to_str().encode()), []
    encoder.tokenizer = Counting(encoder.tokenizer, seen)
    encoder.merges = Counting(encoder.merges, seen)
    text = "House house, HOUSE. Über über! house"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(seen) == ["house", "über"]


@pytest.mark.parametrize("ignores_case", [True, False])
def test_words_of_all_kinds_get_the_ids_of_the_whole_text(tokenizer, ignores_case):
    """Made-up words of letters, marks, digits, joined accents and special tokens."""
    other = Tokenizer.from_str(tokenizer.to_str())
    if not ignores_case:
        other.normalizer = normalizers.NFC()
    encoder = packing.WordEncoder(other.to_str().encode())
    assert encoder.folds == ignores_case
    rng = np.random.default_rng(7)
    signs = [*"abEStzÄßÿØ×.,;:!?'-3²ªµΣςİ中", "e\u0301", "\u0301", "<|endoftext|>", "<|ENDOFTEXT|>", "'S", "\u212b"]
    text = " ".join("".join(rng.choice(signs, rng.integers(0, 6))) for _ in range(5000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("pieces", [1, 30, 3000])
def test_few_sequences_are_used(pieces):
    lengths = np.sort(np.random.default_rng(3).integers(1, 2049, pieces) // 3 + 1)[::-1]
    sequence, _ = packing.place(lengths, 2048)
    assert sequence.max() + 1 <= math.ceil(lengths.sum() / 2048) * 1.01 + 1


def test_each_piece_goes_where_the_squares_stay_least():
    """Every step but the closing ones, against trying all gaps."""
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 21, 200))[::-1]
    sequence, offset = packing.place(lengths, 20)
    gaps = {}
    for i, size in enumerate(lengths):
        left, room = lengths[i:].sum(), sum(gaps.values())
        if left <= room:
            break
        score = {}
        for gap in {20, *(g for g in gaps.values() if g >= size)}:
            after = [g for g in gaps.values()]
            if gap < 20:
                after.remove(gap)
            after.append(gap - size)
            score[gap] = sum(after.count(g) ** 2 for g in set(after) if g)
        used = 20 - offset[i]
        assert score[used] == min(score.values())
        gaps[sequence[i]] = used - size
        gaps = {key: g for key, g in gaps.items() if g}
    assert i > 50


def expected_output(text, doc_id):
    """The rearranged text written out step by step."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_texts_are_rearranged_and_restored(spark):
    docs = odd_docs(spark)
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    found = fill_in_middle.fill_in_middle(docs)
    assert found.columns == ["doc_id", "source", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = found.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected_output(text, row["doc_id"])
        assert row["restored"] == text and row["n"] == len(text)
    assert fill_in_middle.infilling_report(docs.limit(0)).count() == 0


def test_long_texts_and_other_units(monkeypatch):
    units = fill_in_middle.regex.compile(r"(?s)(.){1,3}")
    assert list(fill_in_middle.unit_ends("abcdefgh", units)) == list(range(9))
    words = fill_in_middle.regex.compile(r"(?s)(\S*\s+|\S+){1,2}")
    assert list(fill_in_middle.unit_ends("ab c  def", words)) == [0, 3, 6, 9]
    with pytest.raises(ValueError, match="character 2"):
        fill_in_middle.unit_ends("ab c", fill_in_middle.regex.compile(r"(\w){1,9}"))
