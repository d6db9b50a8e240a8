"""Removal of repeated lines, exact copies and near copies, against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from homegrid.llm import exact_dedup, line_dedup, near_dedup
from homegrid.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, "s", None) for i, t in enumerate(texts)], DOCUMENTS)


def without_repeats(texts):
    """The texts left when every window of three lines may occur once, in order."""
    seen, left = set(), []
    for text in texts:
        lines, covered = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip():
                covered |= set(range(i, i + 3)) if window in seen else set()
                seen.add(window)
        left.append("\n".join(x for i, x in enumerate(lines) if i not in covered))
    return left


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(3)
    texts = ["\n".join(pick.choice("abc ") for _ in range(pick.randrange(1, 30))) for _ in range(60)]
    out = line_dedup.remove_repeated_lines(documents(spark, texts))
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == without_repeats(texts)


def test_repeated_lines_merge_into_spans(spark):
    passage = "one\ntwo\nthree\nfour\nfive"
    rows = [(1, passage), (2, f"new\n{passage}\nend"), (3, None), (4, ""), (None, passage), (5, "\n\n\n\n"), (6, "\n\n\n\n")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in out.collect()}
    assert found[2]["text"] == "new\nend" and found[2]["removed"] == [(1, 5)] and found[2]["n_removed"] == 5
    assert found[None]["text"] == "" and found[1]["text"] == passage
    assert found[3]["text"] is None and found[3]["n_lines"] == 0
    assert found[5]["text"] == found[6]["text"] == "\n\n\n\n"


def test_repeated_sentences_within_lines_go(spark):
    """A passage that starts and ends inside lines goes, and all around it stays as it was."""
    passage = "The ferry leaves the island at noon. Its crew \"knows every rock.\" Nobody has ever missed it twice!"
    wide = "渡し船は正午に島を出ます。船員はすべての岩を知っています。二度乗り遅れた人はいません。"
    texts = [
        f"An old guide begins like this. {passage} More follows in the guide.",
        f"A letter  quotes it in one line. {passage} Then it goes on,\tas letters do.\n\nYours, J. R. R. Hill ",
        f"A note ends its first line with it. {passage}\nThe second line is its own.",
        f"最初の案内はこう始まります。{wide}案内はまだ続きます、長く。",
        f"手紙はそれを引用しています。{wide}そして手紙は続いていきます。",
    ]
    out = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [
        texts[0],
        "A letter  quotes it in one line. Then it goes on,\tas letters do.\n\nYours, J. R. R. Hill ",
        "A note ends its first line with it.\nThe second line is its own.",
        texts[3],
        "手紙はそれを引用しています。そして手紙は続いていきます。",
    ]
    assert [r["n_removed"] for r in out] == [0, 3, 3, 0, 3]


def test_short_phrases_that_texts_share_by_chance_stay(spark):
    texts = [
        "The book by J. R. R. Hill, vol. 2, no. 3, is here. Yes. No. Yes.",
        "We met J. R. R. Hill, vol. 2, no. 3, in hand. Yes. No. Yes. That was all he said to us.",
    ]
    out = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == texts


def test_line_removal_keeps_columns_and_repeated_rows(spark):
    rows = [(1, "a\nb\nc", "x", 1)] * 2 + [(2, "a\nb\nc", None, 2)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, key string, first int"))
    assert out.columns == ["doc_id", "text", "key", "first", "n_lines", "n_removed", "removed"]
    assert sorted(r["text"] for r in out.collect()) == ["", "a\nb\nc", "a\nb\nc"]
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_exact_copies_match_brute_force(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choice("aAÄ ") for _ in range(pick.randrange(3))) for _ in range(80)] + [None]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    out = exact_dedup.label_copies(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in out} == expected


def test_one_of_repeated_rows_stays(spark):
    rows = [(7, "same"), (7, "same"), (None, "same"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = exact_dedup.label_copies(docs).collect()
    assert len(out) == 4
    assert sorted((str(r["doc_id"]), r["group_size"]) for r in out if r["kept"]) == [("7", 3), ("None", 1)]
    assert sorted(str(r["doc_id"]) for r in exact_dedup.new_texts(docs).collect()) == ["7", "None"]


def test_index_remembers_earlier_batches(spark):
    index = scratch_path(spark, "test-index")
    first = exact_dedup.new_texts(documents(spark, ["a", "B", "b"]), index)
    assert sorted(r["doc_id"] for r in first.collect()) == [0, 2]
    exact_dedup.remember(first, index)
    exact_dedup.remember(first, index)
    assert spark.read.parquet(index).count() == 2
    second = exact_dedup.new_texts(documents(spark, ["b", "c", "A", "c"], first=10), index)
    assert [r["doc_id"] for r in second.collect()] == [13]
    assert second.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert exact_dedup.new_texts(documents(spark, []), index).count() == 0


def test_texts_stay_new_until_they_are_stored(spark):
    """A run that stops before its documents are written loses none of them."""
    index = scratch_path(spark, "test-index")
    batch = documents(spark, ["a", "b", "b"])
    assert exact_dedup.new_texts(batch, index).count() == exact_dedup.new_texts(batch, index).count() == 2


def test_index_keeps_its_number_of_buckets(spark):
    path = scratch_path(spark, "test-index")
    batch = documents(spark, [str(i) for i in range(50)])
    with exact_dedup.DigestIndex(spark, path, buckets=4) as index:
        index.add(exact_dedup.group_copies(exact_dedup.digests(batch)))
    assert not spark.catalog.tableExists(index.table)
    assert exact_dedup.new_texts(batch, path).count() == 0
    with pytest.raises(ValueError, match="4 buckets"):
        exact_dedup.DigestIndex(spark, path, buckets=8)


def test_index_side_of_the_anti_join_is_not_shuffled(spark):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"))
    docs = documents(spark, ["a", "b"]).select(F.unhex(F.sha2("text", 256)).alias("digest"))
    plan = docs.join(spark.table(index.table).select("digest").hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange") == 1


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()


def smallest_linked(sets):
    """For every set, the number of the first set it reaches over overlaps of 80 percent and more."""
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in combinations(range(len(sets)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def varied_texts():
    """Chains of texts, each a small change of the one before, next to unrelated, short and empty ones."""
    pick = random.Random(5)
    texts = ["", None, "  \n", "one", "ONE", "one two", "two one", "one two three four"]
    for length in (12, 60, 120):
        words = [f"w{pick.randrange(400)}" for _ in range(length)]
        for _ in range(9):
            texts.append(" ".join(words))
            for _ in range(max(length // 60, 1)):
                words[pick.randrange(length)] = f"w{pick.randrange(400)}"
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("length", [4, 5])
def test_near_groups_match_brute_force(spark, length):
    texts = varied_texts()
    sets = [shingles(t, length) for t in texts]
    roots = smallest_linked(sets)
    out = near_dedup.near_groups(documents(spark, texts), words=length).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in out] == [len(s) for s in sets]
    assert [r["component_id"] for r in out] == roots
    assert [r["kept"] for r in out] == [i == root for i, root in enumerate(roots)]
    assert len(set(roots)) < len(texts) - 10


def test_one_document_of_each_near_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (3, text + " end"), (5, text), (3, text + " end"), (8, ""), (9, None), (10, "other")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 8, 9, 10]
    assert near_dedup.drop_near_copies(documents(spark, [])).count() == 0


def test_near_groups_without_ids_and_with_repeated_rows(spark):
    """Many different texts without an id, and rows repeated as a whole, are each compared once."""
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)]
    rows = [(None, t) for t in texts] + [(None, t + " end") for t in texts] + [(4, texts[0])] * 5 + [(6, texts[0] + " end")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = near_dedup.near_groups(docs).collect()
    assert len(out) == len(rows)
    assert {r["component_id"] for r in out if r["doc_id"] is not None} == {4}
    kept = near_dedup.drop_near_copies(docs).collect()
    assert len(kept) == 12 and {r["text"].split("x")[0] for r in kept} == {t.split("x")[0] for t in texts}


def test_signatures_agree_as_often_as_sets_overlap():
    import numpy as np

    pick = np.random.default_rng(1)
    values = pick.integers(1, 1 << 63, 300, dtype=np.uint64)
    agreed = []
    for k in range(40):
        own = values + np.uint64(k * 1000)
        pair = near_dedup.super_minhash([np.sort(own[:200]), np.sort(own[50:250])])
        agreed.append((pair[0] == pair[1]).mean())
    assert abs(np.mean(agreed) - 150 / 250) < 0.03
