"""Benchmark passages in documents, against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np

from homegrid.llm import decontamination
from homegrid.llm.fm_index import FmIndex

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def judged(text, items, length=13):
    """What the report says of one text."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        phrase = words(item)
        for k in range(max(len(phrase) - length, 0) + 1 if phrase else 0):
            window = phrase[k : k + length]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add("" if item_id is None else str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def made_up_case():
    pick = random.Random(6)
    word = lambda: pick.choice(["Ünit", "a", "B2", "gamma", "d", "zeta", "etc"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 3, 13, 14, 30, 30, 60])]
    items += [(None, "only null id"), (20, None), (21, "..."), (5, items[5][1])]
    texts = [None, "", "...", "only NULL-id"]
    for _ in range(40):
        parts = []
        for _ in range(pick.randrange(6)):
            passage = words(pick.choice(items)[1])
            start = pick.randrange(len(passage) + 1)
            parts += passage[start : start + pick.randrange(25)] if pick.random() < 0.7 else passage
            parts += [f"x{pick.randrange(50)}" for _ in range(pick.randrange(60))]
        texts.append(pick.choice([" ", ", ", "\n"]).join(parts))
    return items, texts


def test_report_matches_brute_force(spark):
    items, texts = made_up_case()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in out] == [judged(text, items) for text in texts]
    assert all(sum(s["last"] - s["first"] + 1 for s in r["spans"]) == r["n_hit"] for r in out)


def test_passes_over_a_large_benchmark_agree_with_one(spark, monkeypatch):
    items, texts = made_up_case()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.contamination_report(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 300)
    assert decontamination.contamination_report(docs, benchmark).orderBy("doc_id").collect() == whole


def test_contaminated_documents_go_with_all_columns_kept(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, passage, "a"), (2, passage + " z" * 400, None), (3, None, "c"), (None, "clean", "d"), (1, passage, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(9, passage)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "None"]
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(2)
    text = pick.integers(0, 4, 500)
    text[-1] = 0
    index = FmIndex(text)
    phrases = pick.integers(1, 5, (60, 3))
    phrase, position = index.search(phrases)
    expected = {(p, i) for p in range(60) for i in range(498) if (text[i : i + 3] == phrases[p]).all()}
    assert set(zip(phrase.tolist(), position.tolist())) == expected
    assert len(phrase) == len(expected)
