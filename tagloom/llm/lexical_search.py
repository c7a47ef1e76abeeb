"""Ranked lexical search of a whole corpus for a set of items, with whole-number scores.

Documents become vectors of the terms that the items have.  Each task reads its documents in chunks and
keeps every item's best so far.  A chunk has a posting list for each term, and a long list is cut into
blocks of documents that resemble each other.  The summary of a block holds, for each term, the most that
any of its documents scores for it, so the sum over an item's terms bounds what the block can reach.  The
blocks with the highest bounds are read first, and those whose bound is below an item's last place are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tagloom.llm.flat import map_texts

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()  # separators become spaces
CHUNK, BLOCK, GROUP, PASS = 2048, 64, 200, 20_000
NO_ID = -(1 << 63)  # stands for a null doc_id, which comes first among equals


def item_terms(items: DataFrame, key: str = "item_id", column: str = "text") -> DataFrame:
    """(key, terms): the distinct terms of each item; those without a term are left out."""
    words = F.regexp_extract_all(F.translate(column, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return items.select(key, F.explode(words).alias("term")).groupBy(key).agg(F.collect_set("term").alias("terms"))


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """doc_id and a struct ``v`` of every document: its number of words, and which of ``terms`` it has, how often."""
    def start():
        def apply(texts: pa.Array) -> pa.StructArray:
            length, found = [], []
            for text in texts:
                words = (text.as_py() or "").encode().translate(TO_WORDS).split()
                length.append(len(words))
                found.append(Counter(filter(terms.__contains__, words)))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))
            return pa.StructArray.from_arrays(
                [pa.array(length, pa.int64()), lists([terms[t] for c in found for t in c]), lists([n for c in found for n in c.values()])],
                ["n_words", "terms", "counts"])
        return apply

    integers = T.ArrayType(T.IntegerType())
    kind = T.StructType().add("n_words", "long").add("terms", integers).add("counts", integers)
    return map_texts(docs, ["doc_id"], "v", kind, start)


def cut_list(members: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a posting list by blocks, and where the blocks start.  Every ``BLOCK``-th
    document is a centre, and each document joins the centre that it resembles most."""
    if len(members) <= BLOCK:
        return members, np.zeros(1, np.int64)
    nearest = alike[np.ix_(members, members[::BLOCK])].argmax(1)
    order = np.argsort(nearest, kind="stable")
    return members[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


class Group:
    """Some of the items, with the terms that they have as columns, and the best documents of each."""

    def __init__(self, items: list[np.ndarray], size: int, k: int):
        self.terms = np.unique(np.concatenate(items))
        self.column = np.full(size, -1)
        self.column[self.terms] = np.arange(len(self.terms))
        self.items, self.k = [self.column[t] for t in items], k
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in items]
        together = np.zeros((len(self.terms), len(self.terms)), bool)
        for own in self.items:
            together[np.ix_(own, own)] = True
        self.near = [np.flatnonzero(row) for row in together]  # only these can matter when a term's list is read
        self.at = [[np.searchsorted(self.near[t], own) for t in own] for own in self.items]

    def read(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, scores: np.ndarray) -> None:
        """Take a chunk of documents into account: in row ``rows[k]``, term ``terms[k]`` adds ``scores[k]``."""
        own = self.column[terms] >= 0
        vectors = np.zeros((len(ids), len(self.terms)))
        vectors[rows[own], self.column[terms[own]]] = scores[own]
        unit = vectors.astype(np.float32)
        unit /= np.maximum(np.sqrt(np.einsum("ij,ij->i", unit, unit)), 1)[:, None]
        alike = unit @ unit.T
        lists = []
        for term, near in enumerate(self.near):
            members, starts = cut_list(np.flatnonzero(vectors[:, term]), alike)
            summary = np.maximum.reduceat(vectors[np.ix_(members, near)], starts) if len(members) else np.zeros((0, len(near)))
            lists.append((np.split(members, starts[1:]), summary))
        for item, terms in enumerate(self.items):
            self.search(item, ids, vectors, [(lists[t][0], lists[t][1][:, at].sum(1)) for t, at in zip(terms, self.at[item])])

    def search(self, item: int, ids: np.ndarray, vectors: np.ndarray, lists: list[tuple[list[np.ndarray], np.ndarray]]) -> None:
        bounds = np.concatenate([b for _, b in lists])
        blocks = [x for own, b in lists for x in own[: len(b)]]
        order, at, step, seen = np.argsort(-bounds), 0, 4, np.zeros(len(ids), bool)
        while at < len(order):
            least = self.best[item][0][-1] if len(self.best[item][0]) == self.k else 1
            taken = [blocks[k] for k in order[at : at + step] if bounds[k] >= least]
            if not taken:
                return
            members = np.unique(np.concatenate(taken))
            members = members[~seen[members]]
            seen[members] = True
            found = vectors[np.ix_(members, self.items[item])].sum(1)
            good = found >= least
            scores, docs = np.append(self.best[item][0], found[good]), np.append(self.best[item][1], ids[members[good]])
            first = np.lexsort((docs, -scores))[: self.k]
            self.best[item] = scores[first], docs[first]
            at, step = at + step, 2 * step


def search_vectors(vectors: DataFrame, items: list[list[int]], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """(item, doc_id, score): for each item, by its position, the best ``k`` documents of each task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [Group([np.array(t) for t in items[g : g + GROUP]], len(weights), k) for g in range(0, len(items), GROUP)]
        for batch in (b.slice(r, CHUNK) for b in batches for r in range(0, b.num_rows, CHUNK)):
            ids, length, terms, counts = batch.columns
            rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            m = 10 + 90 * length.to_numpy() * n_docs // n_words
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[rows]))
            for group in groups:
                group.read(ids.to_numpy(), rows, terms, scores)
        best = [x for group in groups for x in group.best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best])), pa.array(np.concatenate([d for _, d in best])),
            pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))], ["item", "doc_id", "score"])

    known = vectors.filter("size(v.terms) > 0").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "v.*")
    return known.mapInArrow(search, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, folder: str, *, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0.

    A term scores by its rarity, and by how often a document has it, the less the longer the document
    is.  Equal scores rank by ascending doc_id, nulls first.  Rows of ``items`` with the same item_id are
    one item; items without a term and documents without text have no results.  Repeated documents rank
    side by side.  Texts are read once for every ``PASS`` items, whose terms are all that the driver
    holds.  Intermediate tables go to ``folder``, a new one.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    found = spark.createDataFrame([], T.StructType().add("item_id", kind).add("doc_id", "long").add("score", "long"))
    rows = item_terms(items).toLocalIterator()
    for number in range(0, items.count(), PASS):
        block = list(islice(rows, PASS))
        if not block:
            break
        terms = {t: i for i, t in enumerate(sorted({t for r in block for t in r["terms"]}))}
        term_vectors(docs, {t.encode(): i for t, i in terms.items()}).write.parquet(f"{folder}/vectors-{number}")
        vectors = spark.read.parquet(f"{folder}/vectors-{number}")
        n_docs, n_words = vectors.agg(F.count_if(F.col("v.n_words") > 0), F.sum("v.n_words")).first()
        holding = np.zeros(len(terms), np.int64)
        for term, n in vectors.select(F.explode("v.terms").alias("t")).groupBy("t").count().toLocalIterator():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
        best = search_vectors(vectors, [[terms[t] for t in r["terms"]] for r in block], weights, n_docs, n_words or 1, k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], T.StructType().add("item", "long").add("item_id", kind))
        found = found.union(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
