"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

Terms are words, and stems with any ending, that labelled toxic documents use far more often
than others. Every word of a text runs through one automaton that accepts the terms and, for
longer ones, their misspellings. Around each match a window of the text tells quotation from
abuse: matches inside quotation marks count apart, and matches close to each other count more.
A logistic model of these counts gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homegrid.llm.language import held_out
from homegrid.llm.levenshtein import EXACT, MISSPELLED, Matcher, Term
from homegrid.llm.textblocks import PLAIN_WORDS, Block, annotate, split_words

#: About this many labelled documents of each class are learned from.
SAMPLE = 4000
#: Words on either side of a match that count as its context.
CONTEXT = 10
STEM_LENGTHS = range(4, 11)
#: A term must occur in this many different toxic texts, however rare its language is.
LEAST_TEXTS = 4
#: How many times as frequent a term must be in toxic texts; the best value is found by cross-validation.
FACTORS = (2, 3, 5, 10)
FOLDS = 3
THRESHOLD = 0.7
FEATURES = 5


class Model(NamedTuple):
    matcher: Matcher | None
    weights: np.ndarray


def _quoted(block: Block) -> np.ndarray:
    """For every byte, whether it stands between quotation marks of its text."""
    data, bounds = block.data, block.bounds
    pair = np.concatenate([data[:-1].astype(np.int32) << 8 | data[1:], [0]])
    third = np.concatenate([data[2:], [0, 0]])[: len(data)]
    opened = (pair == 0xC2AB) | ((pair == 0xE280) & (third == 0x9C))
    closed = (pair == 0xC2BB) | ((pair == 0xE280) & (third == 0x9D))
    depth = np.concatenate([[0], np.cumsum(opened.astype(np.int32) - closed)])
    plain = np.concatenate([[0], np.cumsum(data == 0x22)])
    size = np.diff(bounds)
    since = lambda total: total[1:] - np.repeat(total[bounds[:-1]], size)
    remain = np.repeat(plain[bounds[1:]], size) - plain[1:]
    return (since(depth) > 0) | ((since(plain) % 2 == 1) & (remain > 0))


def features(block: Block, matcher: Matcher | None) -> np.ndarray:
    """Per text: any open match, exact and misspelled matches, quoted ones, and the densest context."""
    found = np.zeros((len(block.bounds) - 1, FEATURES))
    words = split_words(block, PLAIN_WORDS)
    if matcher is None or not len(words.start):
        return found
    kind = matcher.match(PLAIN_WORDS[block.data], words.start, words.end)
    hit = np.flatnonzero(kind)
    if not len(hit):
        return found
    owner = np.searchsorted(words.per_text, hit, side="right") - 1
    quoted = _quoted(block)[words.start[hit]]
    for column, chosen in ((1, ~quoted & (kind[hit] == EXACT)), (2, ~quoted & (kind[hit] == MISSPELLED)), (3, quoted)):
        np.add.at(found[:, column], owner[chosen], 1)
    found[:, 0] = found[:, 1] > 0
    open_hit, open_owner = hit[~quoted], owner[~quoted]
    near = np.searchsorted(open_hit, open_hit + CONTEXT, side="right") - np.arange(len(open_hit))
    near = np.minimum(near, np.searchsorted(open_owner, open_owner, side="right") - np.arange(len(open_hit)))
    np.maximum.at(found[:, 4], open_owner, near)
    found[:, 1:] = np.log1p(found[:, 1:])
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of each fold each word (ending in a space) and each stem occurs."""
    folds = [(Counter(), Counter()) for _ in range(FOLDS)]
    for batch in batches:
        for toxic, text, fold in zip(*(batch.column(name).to_pylist() for name in ("toxic", "text", "fold"))):
            words = text.encode().translate(PLAIN_WORDS.tobytes()).replace(b"\0", b" ").decode().split()
            own = {word + " " for word in words}
            own.update([word[:n] for word in set(words) for n in STEM_LENGTHS if len(word) >= n])
            folds[fold][toxic == 1].update(own)
    for fold, counts in enumerate(folds):
        terms = list(counts[0] | counts[1])
        for i in range(0, len(terms), 50_000):
            part = terms[i : i + 50_000]
            columns = [pa.array(part, pa.string()), *(pa.array([c[t] for t in part], pa.int64()) for c in counts[::-1])]
            columns.append(pa.array([fold] * len(part), pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "other", "fold"])


def choose_terms(
    counts: list[tuple[str, int, int]], toxic_texts: int, other_texts: int, tried: int, factor: float = FACTORS[-1]
) -> list[Term]:
    """Choose the words and stems that separate the classes beyond chance.

    ``counts`` has a term and the toxic and other texts that hold it; ``tried`` is how many terms
    were counted; ``factor`` is how many times as frequent a term must be in toxic texts. Of a stem
    and a longer form that covers nearly the same texts, the longer one stays; of a stem and its
    other forms, the stem. All terms found are kept, so a rare language has its own however many
    others there are; the sample of labelled texts bounds their number.
    """
    base = toxic_texts / max(toxic_texts + other_texts, 1)
    strong = {}
    for term, toxic, other in counts:
        share = toxic / (toxic + other)
        gain = toxic * math.log(share / base) + (other * math.log((1 - share) / (1 - base)) if other else 0)
        frequent = toxic >= LEAST_TEXTS and toxic * other_texts > factor * other * toxic_texts
        if frequent and gain > math.log(max(tried, 2)) + 2:
            strong[term] = toxic, gain
    covered = set()
    for term, (toxic, _) in strong.items():
        for n in range(1, len(term)):
            if term[:n] in strong and toxic >= 0.9 * strong[term[:n]][0]:
                covered.add(term[:n])
    left = {term: gain for term, (_, gain) in strong.items() if term not in covered}
    left = {t: gain for t, gain in left.items() if not any(t[:n] in left for n in range(1, len(t)))}
    chosen = sorted(left, key=lambda t: (-left[t], t))
    return [
        Term(t.strip(), stem=not t.endswith(" "), edits=int(len(t.strip()) >= (5 if t.endswith(" ") else 7))) for t in chosen
    ]


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression with an intercept (first) by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    if not len(y):
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` labelled documents of each class, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); an id with several labels counts as toxic if one
    says so. The chosen labels are few by construction, so they are broadcast to the documents.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(float(1 << 63))
    quota = F.when(F.col("toxic") == 1, sample / max(sizes.get(1, 0), 1)).otherwise(sample / max(sizes.get(0, 0), 1))
    chosen = F.broadcast(labels.where(draw < quota))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
    texts = texts.dropDuplicates().withColumn("fold", (F.crc32(F.col("text").cast("binary")) % FOLDS).cast("int")).persist()
    held = {(row["fold"], row["toxic"]): row["count"] for row in texts.groupBy("fold", "toxic").count().collect()}
    counted = texts.mapInArrow(_count_terms, "term string, toxic long, other long, fold int")
    counted = counted.groupBy("term", "fold").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).persist()
    tried = counted.select("term").distinct().count()

    def matchers(factors: tuple[float, ...], left_out: int | None = None) -> list[Matcher | None]:
        """One matcher per factor, from the texts of all folds but one."""
        toxic_texts, other_texts = (sum(n for (k, t), n in held.items() if t == kind and k != left_out) for kind in (1, 0))
        own = counted if left_out is None else counted.where(F.col("fold") != left_out)
        own = own.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        often = (F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * other_texts > F.col("other") * min(factors) * toxic_texts)
        counts = [tuple(row) for row in own.where(often).collect()]
        chosen = [choose_terms(counts, toxic_texts, other_texts, tried, factor) for factor in factors]
        return [Matcher(terms) if terms else None for terms in chosen]

    def seen(matcher: Matcher | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, labels and folds of all texts."""
        shared = spark.sparkContext.broadcast(matcher)
        table = annotate(texts, _feature_column(shared), "x array<double>", keep_text=False).toArrow()
        x = np.array(table.column("x").to_pylist()).reshape(-1, FEATURES)
        return x, table.column("toxic").to_numpy().astype(float), table.column("fold").to_numpy()

    loss = dict.fromkeys(FACTORS, 0.0)
    for fold in range(FOLDS):
        for factor, matcher in zip(FACTORS, matchers(FACTORS, fold)):
            x, y, folds = seen(matcher)
            weights = fit_weights(x[folds != fold], y[folds != fold])
            z = weights[0] + x[folds == fold] @ weights[1:]
            loss[factor] += np.logaddexp(0, np.where(y[folds == fold] == 1, -z, z)).sum()
    (matcher,) = matchers((min(FACTORS, key=lambda factor: (loss[factor], -factor)),))
    x, y, _ = seen(matcher)
    weights = fit_weights(x, y)
    counted.unpersist()
    texts.unpersist()
    return Model(matcher, weights)


def _feature_column(matcher: Broadcast) -> Callable[[Block], list[pa.Array]]:
    return lambda block: [pa.array(list(features(block, matcher.value)), pa.list_(pa.float64()))]


def _score_column(model: Broadcast) -> Callable[[Block], list[pa.Array]]:
    def run(block: Block) -> list[pa.Array]:
        matcher, weights = model.value
        return [pa.array(1 / (1 + np.exp(-(weights[0] + features(block, matcher) @ weights[1:]))))]

    return run


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labelled documents that aren't held out.

    Null and empty texts get the score of a text without matches.
    """
    model = learn(docs, labels.where(~held_out()))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = annotate(docs.select("doc_id", "text"), _score_column(shared), "score double", keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
