"""Toxicity by a chain of linear classifiers over words and beginnings of words.

The categories are learned in order, and each model also sees the probabilities of the categories
before it.  While it learns, those come from models that have not seen the document (out of fold),
so that it does not trust them more than it may later.
"""

from __future__ import annotations

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tagloom.llm.flat import BYTE_VALUES, map_texts, prefix_hashes, span_hashes, text_blocks, word_bounds

BITS = 20
_bytes = np.arange(256)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
LETTER, VALUE = (_bytes >= 128) | ((_lower >= 97) & (_lower <= 122)), BYTE_VALUES[_lower]


def word_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) once for every word, and its first four and five bytes, that occurs."""
    starts, stops = word_bounds(LETTER[data], offsets)
    prefix, docs = prefix_hashes(VALUE[data]), np.searchsorted(offsets, starts, "right") - 1
    found = []
    for length in (None, 4, 5):
        own = slice(None) if length is None else stops - starts > length
        ends = stops if length is None else starts[own] + length
        ids = (span_hashes(prefix, starts[own], ends) >> np.uint64(64 - BITS)).astype(np.int64)
        rows = docs[own]
        if wanted is not None:
            rows, ids = rows[wanted[ids]], ids[wanted[ids]]
        found.append(rows << BITS | ids)
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & (1 << BITS) - 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclasses.dataclass
class Linear:
    """Logistic regression over features that occur or do not, and a few numbers."""

    ids: np.ndarray
    weights: np.ndarray
    numbers: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.ids, ids), max(0, len(self.ids) - 1))
        own = self.ids[at] == ids if len(self.ids) else np.zeros(len(ids), bool)
        return sigmoid(np.bincount(rows[own], self.weights[at[own]], len(numbers)) + numbers @ self.numbers + self.bias)


def fit(rows: np.ndarray, ids: np.ndarray, numbers: np.ndarray, y: np.ndarray, *,
        features: int = 1500, steps: int = 80, penalty: float = 0.3) -> Linear:
    """Fit on the ``features`` whose share differs most between the classes.  With one class only,
    the model gives that class's smoothed share to everything, and without any row probability 0."""
    n, positive = len(y), y.sum()
    if not n:
        return Linear(np.zeros(0, np.int64), np.zeros(0), np.zeros(numbers.shape[1]), -np.inf)
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if not 0 < positive < n:
        return Linear(np.zeros(0, np.int64), np.zeros(0), np.zeros(numbers.shape[1]), bias)
    seen, with_y = np.bincount(ids, minlength=1 << BITS), np.bincount(ids, y[rows], 1 << BITS)
    share = seen / n
    z = np.abs(with_y / positive - (seen - with_y) / (n - positive)) / np.sqrt(share * (1 - share) + 1 / n)
    best = np.sort(np.argsort(-z * (seen > 2), kind="stable")[: min(features, np.count_nonzero(seen > 2))])
    place = np.full(1 << BITS, -1)
    place[best] = np.arange(len(best))
    at = place[ids]
    rows, at = rows[at >= 0], at[at >= 0]
    k = len(best)
    w, ahead = np.zeros(k + numbers.shape[1] + 1), 0
    w[-1] = bias
    scale = 1 / (0.25 * np.concatenate([np.bincount(at, minlength=k), (numbers**2).sum(0), [n]]) + penalty)
    scale /= 1 + np.bincount(rows, minlength=n).mean() ** 0.5
    previous = w
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        error = sigmoid(np.bincount(rows, ahead[at], n) + numbers @ ahead[k:-1] + ahead[-1]) - y
        slope = np.concatenate([np.bincount(at, error[rows], k), error @ numbers, [error.sum()]])
        slope[:-1] += penalty * ahead[:-1]
        previous, w = w, ahead - scale * slope
    return Linear(best, w[:k], w[k:-1], float(w[-1]))


def fit_chain(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, folds: int = 3) -> list[Linear]:
    """One model for each column of ``labels`` (0, 1 or NaN where unknown), in order."""
    n, chain = len(labels), []
    numbers = np.zeros((n, 0))
    for y in labels.T:
        known, fold = ~np.isnan(y), np.arange(n) % folds

        def on(chosen: np.ndarray) -> Linear:
            new = np.cumsum(chosen) - 1
            own = chosen[rows]
            return fit(new[rows[own]], ids[own], numbers[chosen], y[chosen])

        chain.append(on(known))
        unseen = np.zeros(n)
        for k in range(folds if len(chain) < labels.shape[1] else 0):
            unseen[fold == k] = on(known & (fold != k)).predict(rows, ids, numbers)[fold == k]
        numbers = np.column_stack([numbers, unseen])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], *, max_rows: int = 10_000) -> list[Linear]:
    """Chain of models for the 0/1 columns ``categories`` of ``labels`` (by doc_id), in order.

    For each category, up to ``max_rows`` of the documents whose label is known are chosen by a hash
    of their ids; a category without any gets probability 0.  Of repeated labels the largest counts.
    """
    docs, names = docs.select("doc_id", "text"), [f"_{k}" for k in range(len(categories))]
    known = labels.select(F.col("doc_id").alias("_id"), *[F.col(c).cast("double").alias(n) for c, n in zip(categories, names)])
    known = known.join(docs.select(F.col("doc_id").alias("_id")), "_id", "left_semi").groupBy("_id").agg(
        *[F.max(n).alias(n) for n in names])
    samples = [known.filter(F.col(n).isNotNull()).orderBy(F.xxhash64("_id"), "_id").limit(max_rows) for n in names]
    chosen = functools.reduce(DataFrame.union, samples).distinct()
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    def start():
        def apply(texts: pa.Array) -> pa.StructArray:
            out = []
            for _, _, data, offsets in text_blocks(texts):
                rows, ids = word_features(data, offsets)
                out += np.split(ids.astype(np.int32), np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
            return pa.StructArray.from_arrays([pa.array([x.tobytes() for x in out], pa.binary())], ["ids"])
        return apply

    seen = map_texts(texts, ["_id", *names], "words", T.StructType().add("ids", "binary"), start)
    found = seen.select("*", "words.ids").drop("words").toArrow().sort_by("_id")
    lists = [np.frombuffer(x, np.int32) for x in found["ids"].to_pylist()]
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
    ids = np.concatenate([*lists, np.zeros(0, np.int32)])
    several = np.bincount(ids, minlength=1 << BITS)[ids] > 2  # no model looks at rarer features
    given = np.column_stack([found[n].to_numpy().astype(float) for n in names])
    return fit_chain(rows[several], ids[several], given)


def score_toxicity(docs: DataFrame, chain: list[Linear], keep: list[str], into: str = "toxicity") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``probabilities``, one for
    each category in the order of the chain, from its whole ``text``.  Null and empty texts have no
    word and get what the models give to that."""
    wanted = np.zeros(1 << BITS, bool)
    for model in chain:
        wanted[model.ids] = True

    def start():
        def apply(texts: pa.Array) -> pa.StructArray:
            out = [np.zeros((0, len(chain)))]
            for _, _, data, offsets in text_blocks(texts):
                rows, ids = word_features(data, offsets, wanted)
                numbers = np.zeros((len(offsets) - 1, 0))
                for model in chain:
                    numbers = np.column_stack([numbers, model.predict(rows, ids, numbers)])
                out.append(numbers)
            out = np.concatenate(out)
            return pa.StructArray.from_arrays([pa.array(out.tolist(), pa.list_(pa.float64()))], ["probabilities"])
        return apply

    return map_texts(docs, keep, into, T.StructType().add("probabilities", T.ArrayType(T.DoubleType())), start)
