"""Grouping points into topics by direction, and placing points by the centres of known topics.

Spark ML's k-means finds the first centres.  From there, passes over all points move every centre to
the sum of its points until nearly all points lie nearest to their own centre.  A pass sends back one
row for each topic, whatever the number of points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A point is out of place if another centre's cosine is higher than that of its own by more than this.
SLACK = 1e-5


class Grouping(NamedTuple):
    """``nearest`` decides each point's topic; ``centres`` are the sums of the topics' points, scaled to length 1."""

    nearest: np.ndarray
    centres: np.ndarray


def unit_rows(vectors: pa.Array, dim: int) -> np.ndarray:
    """The vectors as rows of length 1.  Those without a direction (null, zero, of another size than
    ``dim``, or with null or non-finite components) are rows of zeros."""
    whole = pc.fill_null(pc.equal(pc.list_value_length(vectors), dim), False)
    rows = np.zeros((len(vectors), dim))
    rows[whole.to_numpy(zero_copy_only=False)] = vectors.filter(whole).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    with np.errstate(invalid="ignore", divide="ignore"):
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[~np.isfinite(rows).all(axis=1)] = 0
    return rows


def first_centres(points: DataFrame, dim: int, topics: int, starts: int) -> np.ndarray:
    """The centres of the best of ``starts`` runs of k-means; fewer than ``topics`` if points coincide."""
    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch["vector"], dim)
            rows = rows[rows.any(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64()))], ["vector"])

    features = points.select("vector").mapInArrow(directions, "vector array<double>").select(
        array_to_vector("vector").alias("features"))
    if features.isEmpty():
        return np.zeros((1, dim))
    features = features.persist()
    try:
        models = [KMeans(k=max(topics, 2), seed=seed, maxIter=10, distanceMeasure="cosine").fit(features) for seed in range(starts)]
        return np.array(min(models, key=lambda m: m.summary.trainingCost).clusterCenters())[:topics]
    finally:
        features.unpersist()


def _sum_topics(points: DataFrame, dim: int, before: np.ndarray, now: np.ndarray) -> list:
    """One row for each topic with points, grouped by ``now``: their ``sum``, the point ``far`` with the
    lowest ``cosine``, and how many (``astray``) of the ``rows`` would be out of place if grouped by ``before``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, far, lowest = np.zeros_like(now), np.zeros_like(now), np.full(len(now), 2.0)
        rows, astray = np.zeros(len(now), np.int64), np.zeros(len(now), np.int64)
        for batch in batches:
            unit = unit_rows(batch["vector"], dim)
            unit = unit[unit.any(axis=1)]
            cosines, old = unit @ now.T, (unit @ before.T).argmax(axis=1)
            topic, at = cosines.argmax(axis=1), np.arange(len(unit))
            best = cosines[at, topic]
            rows += np.bincount(topic, minlength=len(now))
            astray += np.bincount(topic, best > cosines[at, old] + SLACK, len(now)).astype(np.int64)
            for k in np.unique(topic):
                own = np.flatnonzero(topic == k)
                sums[k] += unit[own].sum(axis=0)
                least = own[best[own].argmin()]
                if best[least] < lowest[k]:
                    lowest[k], far[k] = best[least], unit[least]
        used = np.flatnonzero(rows)
        vectors = lambda x: pa.array(list(x[used]), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), vectors(sums), vectors(far), pa.array(lowest[used]), pa.array(rows[used]),
                                          pa.array(astray[used])], ["topic", "sum", "far", "cosine", "rows", "astray"])

    parts = points.select("vector").mapInArrow(
        add, "topic long, sum array<double>, far array<double>, cosine double, rows long, astray long")
    return parts.groupBy("topic").agg(
        Summarizer.sum(array_to_vector("sum")).alias("sum"), F.min_by("far", "cosine").alias("far"),
        F.min("cosine").alias("cosine"), F.sum("rows").alias("rows"), F.sum("astray").alias("astray")).collect()


def group_points(points: DataFrame, dim: int, topics: int = 20, *, starts: int = 3, max_astray: float = 0.005) -> Grouping:
    """Group ``points`` (vector) into ``topics`` topics, or one for each direction if there are fewer.

    Directions whose cosine is over 1 - 1e-9 count as one.  No topic is empty: one that loses its
    points starts again at a point that fits its own topic badly.  At most the share ``max_astray`` of
    the points are out of place in the end.  Every pass brings points nearer to their centres, so the
    passes come to an end.
    """
    now = first_centres(points, dim, topics, starts)
    if not now.any():
        return Grouping(now, now)
    now = np.concatenate([now, np.repeat(now[:1], topics - len(now), axis=0)])  # copies get no points, and start again
    before, settled = now, False
    while True:
        found = _sum_topics(points, dim, before, now)
        if settled and sum(r["astray"] for r in found) <= max_astray * sum(r["rows"] for r in found):
            return Grouping(before, now)
        before, now = now, np.zeros_like(now)
        for row in found:
            now[row["topic"]] = row["sum"].toArray()
        now /= np.maximum(np.linalg.norm(now, axis=1, keepdims=True), 1e-9)
        lost = sorted(set(range(len(now))) - {r["topic"] for r in found})
        far = sorted((r for r in found if r["cosine"] < 1 - 1e-9), key=lambda r: (r["cosine"], r["topic"]))
        settled = not lost or not far
        if settled:  # topics without points are left only if every direction has a topic
            before, now = np.delete(before, lost, axis=0), np.delete(now, lost, axis=0)
        else:
            now[lost] = now[found[0]["topic"]]
            for k, row in zip(lost, far):
                now[k] = row["far"]


def place_points(points: DataFrame, grouping: Grouping) -> DataFrame:
    """(work_id, topic, similarity) of ``points`` (work_id, vector): topics count from 1, and the
    similarity is the cosine with the topic's centre.  A point without a direction has similarity 0
    and is in topic 1."""
    nearest, centres = grouping

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(batch["vector"], centres.shape[1])
            topic = (unit @ nearest.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch["work_id"], pa.array(topic + 1, pa.int32()),
                                              pa.array((unit * centres[topic]).sum(axis=1))], ["work_id", "topic", "similarity"])

    return points.select("work_id", "vector").mapInArrow(place, "work_id long, topic int, similarity double")
