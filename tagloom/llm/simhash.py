"""Near-duplicates by SimHash: fingerprints that differ in a few bits link their documents.

Two fingerprints within ``radius`` bits agree on all bits of some of their parts, so only those
that do are compared, many at a time: bit by bit, with the bits of 64 fingerprints in one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from xxhash import xxh64_intdigest

from tagloom.llm.flat import map_texts

SEED, PARTS = 42, 5


def fingerprint(text: str | None, shingle: int) -> int:
    """Each bit is the majority among the XXH64 values of the text's shingles, repeats included.

    Words are parted by ASCII white space and only A-Z are lower-cased.  With fewer words than a
    shingle the whole text is one; without a word the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, keep: list[str], into: str = "simhash") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with its ``bits`` (a long)."""
    def start():
        def apply(texts: pa.Array) -> pa.StructArray:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            return pa.StructArray.from_arrays([pa.array(bits)], ["bits"])
        return apply

    return map_texts(docs, keep, into, T.StructType().add("bits", "long"), start)


def block_keys(bits: np.ndarray, radius: int) -> list[np.ndarray]:
    """Keys of which fingerprints within ``radius`` bits share one: all choices of PARTS - radius of
    the parts of a fingerprint, each with its number in the highest bits."""
    parts = max(PARTS, radius + 1)
    edges = [64 * k // parts for k in range(parts + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(parts), parts - radius)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        keys.append((bits & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number))
    return keys


def close_pairs(bits: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``radius`` bits among neighbours of the same group, by their distance in rows.

    Bit planes hold one bit of all fingerprints.  For each distance, the differences are counted
    for all rows at once in carry-save counters of one plane per binary digit; blocks of 64 rows in
    which no row can be close any more are left out from then on.
    """
    n = len(bits)
    pad = -n % 64
    values = np.concatenate([bits, np.zeros(pad, np.uint64)])
    planes = [np.packbits((values >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)
              for b in range(64)]
    ends = np.searchsorted(group, group, "right")
    for by in range(1, int((ends - np.arange(n)).max(initial=1))):
        open_rows = np.concatenate([np.arange(n) + by < ends, np.zeros(pad, bool)])
        alive = np.packbits(open_rows, bitorder="little").view(np.uint64)
        blocks = np.flatnonzero(alive)
        alive = alive[blocks]
        counters = [np.zeros(len(blocks), np.uint64) for _ in range(radius.bit_length())]
        low, rest = divmod(by, 64)
        for b, plane in enumerate(planes):
            ahead = np.take(plane, blocks + low, mode="clip") >> np.uint64(rest)
            if rest:
                ahead |= np.take(plane, blocks + low + 1, mode="clip") << np.uint64(64 - rest)
            carry = plane[blocks] ^ ahead
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over = carry
            if (radius + 1) & radius:  # the counters can hold more than the radius
                above, equal = np.zeros_like(carry), ~np.zeros_like(carry)
                for k in reversed(range(len(counters))):
                    digit = ~np.uint64(0) if radius >> k & 1 else np.uint64(0)
                    above |= equal & counters[k] & ~digit
                    equal &= ~(counters[k] ^ digit)
                over = carry | above
            alive &= ~over
            if b % 8 == 7:
                on = np.flatnonzero(alive)
                if not len(on):
                    break
                if len(on) < len(blocks):
                    blocks, alive, counters = blocks[on], alive[on], [c[on] for c in counters]
        if alive.any():
            rows = np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))
            rows = blocks[rows // 64] * 64 + rows % 64
            yield rows, rows + by


def spanning_links(bits: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of rows that connect what the close pairs connect, fewer than there are rows."""
    top, links = np.arange(len(bits)), []
    for left, right in close_pairs(bits, group, radius):
        apart = top[left] != top[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            x, y = sorted((int(top[a]), int(top[b])))
            if x != y:
                own = slice(*np.searchsorted(group, [group[a], group[a] + 1]))
                top[own][top[own] == y] = x
                links.append((a, b))
    return np.array(links, np.int64).reshape(-1, 2)


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every two distinct ``bits`` within ``radius`` bits of each other."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for key in block_keys(bits, radius):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(bits.view(np.int64))], ["key", "bits"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else keys
            size = np.bincount(group)[group] if len(keys) else keys
            several = size > 1
            own = bits[several]
            links = spanning_links(own, group[several], radius)
            return pa.RecordBatch.from_arrays([pa.array(own[links[:, k]].view(np.int64)) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys) and keys[0] != keys[-1]:
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                yield found(keys[:whole], bits[:whole])
                keys, bits = keys[whole:], bits[whole:]
        yield found(keys, bits)

    spreaded = prints.select("bits").mapInArrow(spread, "key long, bits long")
    return spreaded.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it can reach.

    Each round points the larger neighbours of every node, then the smaller ones, at the smallest;
    the number of rounds grows with the logarithm of the longest chain.  Each is checkpointed.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) of every document: its fingerprint and the smallest doc_id that
    links reach from it, its own included.

    Equal fingerprints are one node, whatever their number.  Documents without words share
    fingerprint 0 and are linked like others.  Repeated rows give repeated results; a null doc_id
    takes part but never names a component that has another id.
    """
    marked = fingerprints(docs, shingle, ["doc_id"]).select("doc_id", "simhash.bits").checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(link_fingerprints(nodes, radius))
    joined = nodes.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    named = joined.join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")
