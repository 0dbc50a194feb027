"""A quality classifier: a linear support vector machine on naive Bayes features.

Each text becomes the set of its n-grams of word forms. The log-count ratios of
the two classes scale these indicators, and dual coordinate descent fits a
linear hinge-loss model to the scaled ones. A word's form says which kinds of
characters it begins and ends with and whether it repeats what came before, so
it carries over to words and languages that the labelled texts don't have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.lines import repeated_words
from loginlens.llm.textarrays import find_words, mixed, span_hash, text_slices, window_hashes

FEATURES = 1 << 16

KINDS = np.arange(256, dtype=np.uint64)  # punctuation stands for itself
for _first, _last, _kind in ((0x30, 0x39, 0), (0x41, 0x5A, 1), (0x61, 0x7A, 2), (0x80, 0xFF, 3)):
    KINDS[_first : _last + 1] = _kind


def ngram_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a column of texts: the first row, all n-gram features of its
    texts in order, without repeats in a text, and how many each text has."""
    for texts in text_slices(column):
        words = find_words(texts)
        hashes = span_hash(texts.prefix_hash(), words.start, words.end)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
        size = np.minimum(words.end - words.start, 3).astype(np.uint64)
        form = KINDS[texts.data[words.start]] | KINDS[texts.data[words.end - 1]] << np.uint64(8)
        form |= KINDS[texts.data[np.maximum(words.end - 2, words.start)]] << np.uint64(16)
        form = mixed(form | size << np.uint64(24) | same.astype(np.uint64) << np.uint64(26) | repeated_words(hashes, words).astype(np.uint64) << np.uint64(27))
        keys = []
        for width in (1, 2, 3):
            grams, first = window_hashes(form, words.row, width)
            keys.append(words.row[first] * FEATURES + (mixed(grams + np.uint64(width)) % np.uint64(FEATURES)).astype(np.int64))
        keys = np.unique(np.concatenate(keys))
        yield texts.first, keys % FEATURES, np.diff(np.searchsorted(keys, np.arange(texts.rows + 1) * FEATURES))


@dataclass
class QualityModel:
    """``weights`` has the ratios in it; a score is the chance of label 1."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        ends = np.cumsum(counts)
        margin = (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def with_ngrams(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``ngrams``: the text's features
    in order, as little-endian 16-bit numbers."""
    others = [c for c in docs.columns if c != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, counts in ngram_sets(batch.column("text")):
                own = batch.slice(first, len(counts))
                ends = np.concatenate([[0], 2 * np.cumsum(counts)]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(features.astype("<u2"))])
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in others), packed], names=[*others, "ngrams"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(pack, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "ngrams binary"]))


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """How much oftener each feature is in texts of label 1, over all rows of
    ``ngrams, quality``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            quality = batch.column("quality").to_numpy()
            for first in range(0, batch.num_rows, 1000):
                sets = batch.column("ngrams").slice(first, 1000).to_pylist()
                label = np.repeat(quality[first : first + 1000], [len(x) // 2 for x in sets])
                features = np.frombuffer(b"".join(sets), "<u2")
                seen += np.bincount(label * FEATURES + features, minlength=2 * FEATURES).reshape(2, -1)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *seen[:, used]], names=["feature", "poor", "good"])

    rows = labelled.select("ngrams", "quality").mapInArrow(count, "feature long, poor long, good long")
    rows = rows.groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow()  # FEATURES rows at most
    seen = np.ones((2, FEATURES))
    for row, name in enumerate(("poor", "good")):
        seen[row, rows.column("feature").to_numpy()] += rows.column(name).to_numpy()
    return np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())


def coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss, by its dual."""
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [ratios[x] / np.sqrt(max(len(x), 1)) for x in rows]
    curve = np.array([v @ v + 1 for v in values]) + 0.5 / cost
    random = np.random.default_rng(5)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            x, v, y = rows[i], values[i], labels[i]
            slope = y * (weights[x] @ v + bias) - 1 + dual[i] * 0.5 / cost
            new = max(dual[i] - slope / curve[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * y
                weights[x] += step * v
                bias += step
                dual[i] = new
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins."""
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = x.T @ (weight * (good - chance)) - 1e-2 * at
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, pull), -2, 2)
    return float(at[0]), float(at[1])


def learn_quality(docs: DataFrame, labels: DataFrame, most_each: int = 2000) -> QualityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    Ratios come from all labelled texts; the model is fitted to at most
    ``most_each`` texts of each label, taken by hash, and calibrated on every
    fifth of them. With one label only, every text scores that label's share.
    """
    labels = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
    totals = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(totals) < 2:
        share = totals.get(1, 0) / max(sum(totals.values()), 1) if totals else 0.5
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -30, 30)))
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    # the labels grow with the texts, so they are never broadcast; n-grams are shuffled, not texts
    ratios = log_count_ratios(with_ngrams(texts).join(labels.hint("merge"), "doc_id"))
    picked = [labels.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_each) for q in (0, 1)]
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = with_ngrams(sample).toArrow().sort_by("doc_id")
    good, sets = rows.column("quality").to_numpy() == 1, [np.frombuffer(x, "<u2") for x in rows.column("ngrams").to_pylist()]
    back = np.arange(len(sets)) % 5 == 4
    fit = np.flatnonzero(~back)
    weights, bias = coordinate_descent([sets[i] for i in fit], ratios, np.where(good[fit], 1.0, -1.0))
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    margins = np.array([model.weights[x].sum() / np.sqrt(max(len(x), 1)) + bias for x in sets])[back]
    kinds = good[back]
    if kinds.any() and not kinds.all():
        # back from the sample's even shares to those of all labels
        each = {k: totals[k] / np.count_nonzero(kinds == k) for k in (0, 1)}
        weight = np.where(kinds, each[1], each[0])
        model.slope, model.offset = calibrate(margins, kinds, weight / weight.mean())
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``score`` (the chance of label 1)
    and ``predicted``. Null and empty texts have no n-grams and score by the bias."""
    others = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, counts in ngram_sets(batch.column("text")):
                chance = model.score(found, counts)
                own = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in others), pa.array(chance), pa.array((chance >= threshold).astype(np.int32))], names=[*others, "score", "predicted"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(score, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "score double", "predicted int"]))
