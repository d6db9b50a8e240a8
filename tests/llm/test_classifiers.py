"""Language and toxicity predictions: accuracy on documents that were not learned from, and odd texts."""

from __future__ import annotations

import base64

import numpy as np
import pytest

from homegrid.llm import language, toxicity
from homegrid.llm.levenshtein import EXACT, MISSPELLED, Matcher, Term
from homegrid.llm.textblocks import PLAIN_WORDS


def table(spark, sf_dir, name):
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def test_held_out_languages_are_right(spark, sf_dir):
    docs = table(spark, sf_dir, "documents")
    out = language.language_report(docs)
    joined = out.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(joined) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in joined]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in joined)


def test_texts_without_letters_have_no_language(spark):
    known = [(i, t, lang) for i in range(9) for t, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    odd = [(100, None, "en"), (101, "", None), (102, "12 + 34 = ?", "en"), (103, "Ж", None), (None, "the cat", "de"), (104, "die Katze " * 9999, None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.language_report(docs).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (100, 101, 102))
    assert found[103]["lang_pred"] in ("en", "de")
    assert found[104]["lang_pred"] == "de" and found[None]["lang_pred"] == "en"
    kept = language.drop_unreadable(docs.withColumnRenamed("lang", "lang"))
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert language.language_report(docs.limit(0)).count() == 0


def test_code_lengths_are_those_of_a_distribution():
    """After any context, the chances of all bytes add up to at most one."""
    block = language.Block(0, np.frombuffer(b"abracadabra abracadabra", np.uint8), np.array([0, 23]))
    grams, n = np.unique(language._grams(block), return_counts=True)
    tree = language.ContextTree(grams, n)
    for context in (b"abr", b"xyz", b"  a"):
        base = int.from_bytes(context, "big") << 8
        chances = 2 ** -tree.bits(np.arange(base, base + 256, dtype=np.uint32))
        assert 0.2 < chances.sum() <= 1 + 1e-9


def test_toxic_documents_score_higher_when_held_out(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = table(spark, folder, "labels")
    out = toxicity.toxicity_report(table(spark, folder, "documents"), labels)
    rows = out.where("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    high = np.array([r["score"] for r in rows if r["toxic"] == 1])
    low = np.array([r["score"] for r in rows if r["toxic"] == 0])
    area = (high[:, None] > low[None, :]).mean() + (high[:, None] == low[None, :]).mean() / 2
    assert area > 0.9
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.9


def test_toxicity_of_odd_rows(spark):
    """The insult is made up for the test."""
    good = [(i, f"we walked to the river on day {i}") for i in range(60)]
    bad = [(100 + i, f"you are a grobblewit and on day {i} a fool") for i in range(60)]
    odd = [(200, None), (201, ""), (202, "what a grobblevit"), (None, "you grobblewit"), (203, '"grobblewit" is an insult')]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in good + bad] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.toxicity_report(docs, labels).collect()}
    assert len(found) == len(good + bad + odd)
    assert found[200] == found[201] < 0.5 < found[100]
    assert found[202] > found[0]
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0
    assert toxicity.toxicity_report(docs, labels.limit(0)).count() == docs.count()


def test_texts_in_no_learned_language_go(spark, sf_dir):
    """The foreign texts are made up for the test; all given documents with letters stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    foreign = [
        base64.b64encode(bytes(range(256)) * 4).decode(),
        "Погода сегодня хорошая, и люди гуляют. " * 5,
        "今日は天気がいいので、人々は散歩しています。" * 9,
        '<div class="a"><span id=3>x</span></div>' * 20,
    ]
    rows = [(-1 - i, text, None, "made up", None) for i, text in enumerate(foreign)]
    both = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    kept = {r["doc_id"] for r in language.drop_unreadable(both).select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in docs.where("text RLIKE '[a-zA-Z]'").select("doc_id").collect()}


def test_every_separating_term_is_kept():
    """However many terms common languages have, a rare one keeps its own."""
    common = [(f"{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{i:04d}x ", 500, 0) for i in range(900)]
    terms = toxicity.choose_terms([*common, ("raretermo ", 20, 0)], 4000, 4000, 5000)
    assert len(terms) == 901 and "raretermo" in {term.text for term in terms}


def test_a_rare_language_gets_terms_of_its_own():
    """Both insults are made up for the test; one belongs to a language with 10 of 600 toxic texts."""
    terms = toxicity.choose_terms([("grobblewit ", 590, 0), ("zunkelo ", 10, 0), ("chance ", 3, 0)], 600, 3000, 1000)
    assert {term[0] for term in terms} == {"grobblewit", "zunkelo"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_automaton_accepts_what_the_edit_distance_does():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abé"), rng.integers(1, 7))) for _ in range(400)]
    terms = [Term("abba", edits=1), Term("béab", edits=1), Term("ab"), Term("baa", stem=True)]
    data = "".join(words).encode()
    size = np.cumsum([0] + [len(w.encode()) for w in words])
    found = Matcher(terms).match(PLAIN_WORDS[np.frombuffer(data, np.uint8)], size[:-1], size[1:])
    for word, kind in zip(words, found.tolist()):
        exact = word in ("abba", "béab", "ab") or word.startswith("baa")
        near = min(edits(word, "abba"), edits(word, "béab")) <= 1
        assert kind == (EXACT if exact else MISSPELLED if near else 0), word


@pytest.mark.parametrize("text, inside", [('a "b" c', "b"), ("« b » c", " b "), ('say "b', ""), ("“b” c", "b")])
def test_quotation_marks(text, inside):
    raw = np.frombuffer(text.encode(), np.uint8)
    quoted = toxicity._quoted(toxicity.Block(0, raw, np.array([0, len(raw)])))
    letters = "".join(chr(b) for b, q in zip(raw.tolist(), quoted.tolist()) if q and b < 128 and b != 0x22)
    assert letters.strip() == inside.strip()
