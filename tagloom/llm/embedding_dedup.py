"""Near-duplicate embeddings: vectors of the same label with a cosine of ``THRESHOLD`` or more are linked.

Equal vectors are one, whatever their number.  The others are ordered by label and by their leading
principal component, and cut into tiles.  Two tiles are compared only if they share a label and the
leading components of their rows are near enough.  Within a pair of tiles the leading components are
multiplied first.  What the rest can add to a cosine is at most the product of the norms of what is left
of the two vectors, so most pairs are given up after a fraction of the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from tagloom.operators.ordering import number_rows
from tagloom.llm.simhash import components

THRESHOLD, TILE, STRIP = 0.93, 2048, 256
SLACK = 1e-9  # more than rounding can change a cosine


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of unit ``vector``s as columns, the one of the largest variance first."""
    if vectors.limit(2).count() < 2:
        return np.eye(width)
    fitted = PCA(k=width, inputCol="v", outputCol="out").fit(vectors.select(array_to_vector("vector").alias("v")))
    return fitted.pc.toArray()


def close_pairs(left: np.ndarray, right: np.ndarray, allowed: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine can reach ``threshold``, save for rounding.

    The rows are unit vectors along the principal axes, ``allowed`` marks the pairs to compare.  After
    each quarter of the components a pair stays only if its sum so far and the norms of what is left
    of both rows can still reach the threshold.
    """
    width = left.shape[1]
    cuts = [width * k // 4 for k in range(5)]
    rest = lambda x, k: np.sqrt(np.square(x[:, cuts[k] :]).sum(1))
    least, quarter = threshold - SLACK, 1
    sums = left[:, : cuts[1]] @ right[:, : cuts[1]].T
    while (open_pairs := allowed & (sums + np.outer(rest(left, quarter), rest(right, quarter)) >= least)).mean() > 0.1 and quarter < 4:
        own = slice(cuts[quarter], cuts[quarter + 1])
        sums += left[:, own] @ right[:, own].T
        quarter += 1
    rows, columns = np.nonzero(open_pairs)
    sums = sums[rows, columns]
    for k in range(quarter, 4):
        own = slice(cuts[k], cuts[k + 1])
        sums = sums + np.einsum("ij,ij->i", left[rows, own], right[columns, own])
        stay = sums + rest(left, k + 1)[rows] * rest(right, k + 1)[columns] >= least
        rows, columns, sums = rows[stay], columns[stay], sums[stay]
    return rows, columns


def lowest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the lowest one that the links between ``left`` and ``right`` reach."""
    top, before = np.arange(n), None
    while before is None or (top != before).any():
        before = top.copy()
        least = np.minimum(top[left], top[right])
        np.minimum.at(top, before[left], least)
        np.minimum.at(top, before[right], least)
        top = top[top]
    return top


def link_vectors(vectors: DataFrame, axes: np.ndarray, threshold: float, tile: int) -> DataFrame:
    """(place, top, links) for vectors with a link, from each pair of tiles: one that it is connected
    with, and how many rows it is linked with.  ``vectors`` has place, label, lead, vector and copies."""
    tiled = vectors.withColumn("tile", F.floor(F.col("place") / tile))
    ends = tiled.groupBy("tile").agg(F.min(F.struct("label", "lead")).alias("first"), F.max(F.struct("label", "lead")).alias("last"))
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK  # how far apart two linked unit vectors can be
    a, b = (ends.select([F.col(c).alias(f"{side}_{c}") for c in ends.columns]) for side in "ab")
    pairs = a.join(b, (F.col("a_last.label") == F.col("b_first.label")) & (F.col("a_tile") < F.col("b_tile"))
                   & (F.col("b_first.lead") - F.col("a_last.lead") <= reach)).select("a_tile", "b_tile")
    own = ends.select(F.col("tile").alias("a_tile"), F.col("tile").alias("b_tile"))
    left = tiled.join(pairs.union(own), F.col("tile") == F.col("a_tile"))
    right = tiled.join(pairs, F.col("tile") == F.col("b_tile"))
    columns = ["a_tile", "b_tile", "place", "label", "copies", "vector"]

    def read(rows: pa.Table) -> tuple[np.ndarray, ...]:
        vector = rows["vector"].combine_chunks()
        raw = vector.flatten().to_numpy().reshape(len(rows), len(axes)) if len(rows) else np.zeros((0, len(axes)))
        return (*(rows[c].to_numpy() for c in ("place", "label", "copies")), raw)

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        place, label, copies, raw = read(left)
        start = 0
        if len(right):
            other, start = read(right), len(place)
            place, label, copies, raw = (np.concatenate(x) for x in zip((place, label, copies, raw), other))
        label = np.unique(label, return_inverse=True)[1]
        along, ends = raw @ axes, start or len(place)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(0, ends, STRIP):
            rows = np.arange(k, min(k + STRIP, ends))
            allowed = label[rows, None] == label[None, start:]
            if not start:
                allowed &= rows[:, None] < np.arange(len(place))
            i, j = close_pairs(along[rows], along[start:], allowed, threshold)
            i, j = i + k, j + start
            cosine = np.einsum("ij,ij->i", raw[i], raw[j])
            found.append((i[cosine >= threshold], j[cosine >= threshold]))
        i, j = (np.concatenate(x) for x in zip(*found))
        links = np.bincount(i, copies[j], len(place)) + np.bincount(j, copies[i], len(place))
        on = np.flatnonzero(links)
        top = lowest_reachable(len(place), i, j)
        return pa.table({"place": place[on], "top": place[top[on]], "links": links[on].astype(np.int64)})

    right = right.select([F.col(c).alias(c) for c in columns])  # columns of its own, since both sides have one source
    return (left.select(columns).groupBy("a_tile", "b_tile").cogroup(right.groupBy("a_tile", "b_tile"))
            .applyInArrow(compare, "place long, top long, links long"))


def near_duplicates(embeddings: DataFrame, folder: str, *, key: str = "vec_id", group: str = "label", column: str = "embedding",
                    threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """``key``, n_links, component_id and kept of every row: with how many other rows it is linked, the
    smallest key that links reach from it, its own included, and whether that is its own.

    Rows without a label and vectors without a direction (null, zero, with null or non-finite components)
    link with nothing.  Shorter vectors count as filled up with zeros.  Repeated rows are rows like
    others and link with each other; a null key takes part, but names only components without another.
    Intermediate tables go to ``folder``, a new one.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(f"`{key}`").alias("id"), F.col(f"`{group}`").alias("label"), F.col(f"`{column}`").cast("array<double>").alias("v"))
    rows = rows.withColumn("usable", F.col("label").isNotNull() & is_usable(F.col("v")))
    width = rows.filter("usable").agg(F.max(F.size("v"))).first()[0] or 1
    scale = lambda v, by: F.transform(v, lambda x: x / by)
    scaled = scale(F.col("v"), F.array_max(F.transform("v", F.abs)))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = (rows.filter("usable").withColumn("v", F.concat(scaled, F.array_repeat(F.lit(0.0), width - F.size("v"))))
              .select("id", "label", scale(F.col("v"), norm).alias("vector")))
    usable.write.parquet(f"{folder}/usable")
    usable = spark.read.parquet(f"{folder}/usable")
    axes = principal_axes(usable, width)
    lead = F.aggregate(F.zip_with("vector", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("lead", lead)
    nodes = number_rows(distinct, ["label", "lead"], f"{folder}/nodes")
    link_vectors(nodes, axes, threshold, tile).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links.select(F.col("place").alias("a"), F.col("top").alias("b"))).withColumnRenamed("node", "place")
    counts = links.groupBy("place").agg(F.sum("links").alias("links")).join(roots, "place", "left").withColumn("root", F.coalesce("root", "place"))
    lowest = counts.select("place", "root").join(nodes.select("place", "first"), "place").groupBy("root").agg(F.min("first").alias("lowest"))
    found = counts.join(lowest, "root")
    named = nodes.join(found, "place", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("lowest", "first").alias("component_id"))
    linked = usable.join(named, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", key)
