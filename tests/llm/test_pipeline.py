"""The corpus pipeline: what each stage removes, and that all else stays."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    """Sentences are drawn from made-up words."""
    pick = random.Random(9)
    prose = lambda n: " ".join(f"{pick.choice(['ba', 'ko', 'mi'])}{pick.choice('aeiou')}{pick.randrange(999)}" for _ in range(n))
    clean = [(i, prose(80), "en", f"s{i % 3}", None) for i in range(60)]
    item = prose(30)
    near = clean[1][1].rsplit(" ", 1)[0] + " changed"
    dirty = [(100, "12 34", None, "s0", 5), (101, clean[0][1].upper(), "en", "s0", None), (102, near, "en", "s1", None), (103, item, "en", "s2", None)]
    spark.createDataFrame(clean + dirty, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        gone.append({r["doc_id"] for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()})
        docs = left
    assert gone == [{100}, {0}, {102}, {103}]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.where("repeats > 2").isEmpty() and {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in docs.collect()}
