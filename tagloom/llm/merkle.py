"""A manifest of a dataset as a hash tree: which rows it holds, and a short proof for each of them.

Every row is a leaf.  The leaves of a group (a language, say) form a tree in which every ``FAN``
neighbours have a parent, and the groups' topmost nodes form another tree above them.  A row's proof
holds the digests beside its way up, so whoever has the root can tell whether a copy of the row is true
without reading any other row.

The work is done by blocks of ``FAN ** LEVELS`` neighbours.  Going up, each block is reduced to one
node, until one is left.  Coming down, the nodes of each block meet the digests outside the block that
their proofs need; one task then has all that it takes to finish the proofs of the block.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagloom.operators.ordering import number_rows

FAN, LEVELS = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_row(values: list[Column]) -> Column:
    """The digest of a row: each value is framed by its length in bytes, and a null is ``-``."""
    framed = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(v, F.lit("-")) for v in framed]), 256)


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def reduce_block(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of a block by level, the given ones first.  A tree's only block is reduced to one
    node (``levels`` is None), any other by as many levels as a full one."""
    rows = [nodes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        rows.append([digest(rows[-1][k : k + FAN]) for k in range(0, len(rows[-1]), FAN)])
    return rows


def siblings(rows: list[list[str]], above: list[str]) -> list[list[str]]:
    """For each of the lowest nodes, the digests on its left and on its right, level by level."""
    paths = [above]
    for nodes in reversed(rows[:-1]):
        paths = [["".join(nodes[k - k % FAN : k]), "".join(nodes[k + 1 : k - k % FAN + FAN]), *paths[k // FAN]]
                 for k in range(len(nodes))]
    return paths


def fold(node: str, path: list[str]) -> str:
    """The root that a node leads to."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest([left, node, right])
    return node


def build_manifest(docs: DataFrame, folder: str, *, key: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS,
                   received: dict[str, Column] | None = None, proofs: bool = False, levels: int = LEVELS) -> DataFrame:
    """``key``, leaf, subroot, root, proof_sha256, folded_root and verified of every row of ``docs``, and
    its ``proof`` if asked for: the digests on the left and on the right of its way up, level by level.

    Leaves ascend by ``key`` within a group, groups by their name; null comes first in both.  Rows with
    the same key stand in the order of their digests, so repeated rows are leaves side by side.
    ``received`` gives the values of columns as they arrived elsewhere; folding the digest of these
    with the proof of the original tells whether the row is still the same.  Without it all rows verify.
    An empty table has no root and gives no rows.  Intermediate tables go to ``folder``, a new one.
    """
    spark, span = docs.sparkSession, FAN**levels
    column = lambda c: F.col(f"`{c}`")
    docs.select(column(key).alias("key"), column(group).alias("group"), digest_row([column(c) for c in fields]).alias("leaf"),
                digest_row([(received or {}).get(c, column(c)) for c in fields]).alias("received")).write.parquet(f"{folder}/leaves")
    leaves = number_rows(spark.read.parquet(f"{folder}/leaves"), ["group", "key", "leaf"], f"{folder}/ordered")
    groups = number_rows(leaves.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("total")),
                         ["group"], f"{folder}/groups", "tree").withColumnRenamed("group", "name")
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).withColumn("place", F.col("place") - F.col("start"))
    block = lambda rows: rows.withColumn("block", F.floor(F.col("place") / span))

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        top = reduce_block(rows.sort_values("place")["node"].tolist(), levels if total > span else None)[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // span)], "node": top})

    def complete(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("place"), outer.iloc[0]
        nodes = rows["node"].tolist()
        paths = siblings(reduce_block(nodes, levels if rows["total"].iloc[0] > span else None), list(outer["path"]))
        found = rows.assign(root=outer["root"], subroot=outer["subroot"])
        if "received" not in found:
            return found.assign(path=paths)[["tree", "place", "node", "root", "subroot", "path"]]
        found = found.assign(proof_sha256=[digest(p) for p in paths], folded_root=[fold(n, p) for n, p in zip(rows["received"], paths)])
        return found.assign(path=paths if proofs else None)[["key", "node", "subroot", "root", "proof_sha256", "folded_root", "path"]]

    def climb(floors: list[DataFrame], largest: int) -> list[DataFrame]:
        """``floors`` and those above, until each tree has one node."""
        while largest > 1:
            above = block(floors[-1]).groupBy("tree", "block").applyInPandas(reduce, "tree long, place long, total long, node string")
            above.write.parquet(path := f"{folder}/floor-{len(floors)}-{largest}")
            floors, largest = [*floors, spark.read.parquet(path)], -(-largest // span)
        return floors

    def descend(outer: DataFrame, floor: DataFrame, kind: str) -> DataFrame:
        return block(floor).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(complete, kind)

    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("total"), F.lit(0))).first()
    own = climb([leaves.select("tree", "place", "total", F.col("leaf").alias("node"))], largest)
    joint = climb([own[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                  F.lit(n_groups).cast("long").alias("total"), "node")], n_groups)
    inner = "tree long, place long, node string, root string, subroot string, path array<string>"
    outer = joint[-1].select("tree", F.col("place").alias("block"), F.col("node").alias("root"),
                             F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("path"))
    for floor in reversed(joint[:-1]):
        outer = descend(outer, floor, inner).withColumnRenamed("place", "block")
    outer = outer.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "root", "path").join(
        own[-1].select("tree", F.col("node").alias("subroot")), "tree")
    for floor in reversed(own[1:-1]):
        outer = descend(outer, floor, inner).withColumnRenamed("place", "block")
    last = leaves.select("tree", "place", "total", F.col("leaf").alias("node"), "received", F.col("key").cast("string").alias("key"))
    found = descend(outer, last, "key string, node string, subroot string, root string, proof_sha256 string, folded_root string, path array<string>")
    return found.select(F.col("key").cast(docs.schema[key].dataType).alias(key), F.col("node").alias("leaf"), "subroot", "root", "proof_sha256",
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), *([F.col("path").alias("proof")] if proofs else []))
