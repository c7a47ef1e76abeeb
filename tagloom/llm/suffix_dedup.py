"""Removing long passages that repeat anywhere in a corpus, exactly and to the byte.

Every string of ``span`` bytes is assigned to its anchor, the run of GRAM bytes in it with the
smallest hash.  Equal strings have equal anchors at equal places, so only texts around a common
anchor are compared.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from tagloom.llm.flat import BYTE_VALUES, map_texts, prefix_hashes, span_hashes, text_blocks

GRAM = 20
OTHER_VALUES = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, 256, dtype=np.uint64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, span: int, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, ...]]:
    """(document, anchor, text, first, length, place) of each run of neighbouring strings of
    ``span`` bytes with the same anchor: hashes of the anchor and of all the run's bytes, where
    they start in the document, how many they are, and where the anchor is among them."""
    prefix = prefix_hashes(BYTE_VALUES[data])
    for first in range(0, len(data) - span + 1, at_once):
        stop = min(first + at_once, len(data) - span + 1)  # of the starts looked at
        at = np.arange(first, stop + span - GRAM)
        grams = span_hashes(prefix, at, at + GRAM)
        place = sliding_min(grams >> np.uint64(24) << np.uint64(24) | (at - first).astype(np.uint64), span - GRAM + 1)
        anchor = (place & np.uint64((1 << 24) - 1)).astype(np.int64)
        doc = np.searchsorted(offsets, at[: len(anchor)], "right") - 1
        whole = at[: len(anchor)] + span <= offsets[doc + 1]
        begin = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])]))
        end = np.append(begin[1:], len(anchor)) - 1
        begin, end = begin[whole[begin]], end[whole[begin]]
        yield (doc[begin], grams[anchor[begin]].view(np.int64),
               span_hashes(prefix, first + begin, first + end + span).view(np.int64),
               first + begin - offsets[doc[begin]], end + span - begin, anchor[begin] - begin)


def digests(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Strong digests of ranges, which confirm that ranges with the same hash have the same bytes."""
    view = memoryview(data)
    return np.frombuffer(b"".join([hashlib.blake2b(view[a:b], digest_size=8).digest()
                                   for a, b in zip(starts.tolist(), stops.tolist())]), np.int64)


RUN = T.StructType().add("anchor", "long").add("bytes", "long").add("first", "long").add("length", "integer").add(
    "place", "integer").add("digest", "long")


def _runs(span: int, digest: bool):
    """The runs of each text; without ``digest`` that column is 0."""
    def apply(texts: pa.Array) -> pa.StructArray:
        found, sizes = [[np.zeros(0, np.int64)] * 6], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_blocks(texts):
            parts = [*anchored_runs(data, offsets, span)]
            sizes.append(sum((np.bincount(p[0], minlength=len(offsets) - 1) for p in parts), np.zeros(len(offsets) - 1, np.int64)))
            for doc, *run in parts:
                start = offsets[doc] + run[2]
                found.append([*run, digests(data, start, start + run[3]) if digest else np.zeros(len(doc), np.int64)])
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        columns[3:5] = [c.cast(pa.int32()) for c in columns[3:5]]
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.StructArray.from_arrays(columns, RUN.names))
        return pa.StructArray.from_arrays([runs], ["runs"])
    return apply


def common(x: bytes, y: bytes, x_hashes: list[int], y_hashes: list[int]) -> int:
    """Length of the common beginning, by binary search over the hashes of all beginnings.  The
    bytes are compared afterwards, in case different ones have the same hash."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if x_hashes[middle] == y_hashes[middle]:
            low = middle
        else:
            high = middle - 1
    if x[:low] != y[:low]:
        low = next(k for k in range(low) if x[k] != y[k])
    return low


class Suffixes:
    """Strings with the hashes of their beginnings, in lexical order by merge sort."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.hashes = [prefix_hashes(BYTE_VALUES[np.frombuffer(s, np.uint8)]).tolist() for s in strings]
        self.order = sorted(range(len(strings)), key=functools.cmp_to_key(self._compare))

    def common(self, i: int, j: int) -> int:
        return common(self.strings[i], self.strings[j], self.hashes[i], self.hashes[j])

    def _compare(self, i: int, j: int) -> int:
        n, x, y = self.common(i, j), self.strings[i], self.strings[j]
        return x[n] - y[n] if n < min(len(x), len(y)) else len(x) - len(y)


def shared_ranges(texts: list[bytes], places: list[int], span: int) -> list[tuple[int, int] | None]:
    """For texts laid over each other at ``places``: the range of each that is covered by strings
    of ``span`` bytes, over its place, which another of the texts has there too.

    The suffixes from the place on are sorted, and so are the reversed texts before it.  Groups
    with ever shorter common text before the place are joined, the smaller one into the larger; a
    text's longest match in the other group is then its neighbour among the sorted suffixes.
    """
    after = Suffixes([t[p:] for t, p in zip(texts, places)])
    before = Suffixes([t[:p][::-1] for t, p in zip(texts, places)])
    rank = {i: r for r, i in enumerate(after.order)}
    left, right = [-1] * len(texts), [0] * len(texts)
    groups = [[rank[i]] for i in range(len(texts))]
    joints = sorted(((before.common(i, j), i, j) for i, j in zip(before.order, before.order[1:])), reverse=True)
    for back, i, j in joints:
        small, large = sorted((groups[i], groups[j]), key=len)
        for r in small:
            k = bisect.bisect(large, r)
            for other in large[max(0, k - 1) : k + 1]:
                x, y = after.order[r], after.order[other]
                ahead = after.common(x, y)
                if back + ahead >= span:
                    for t in (x, y):
                        left[t], right[t] = max(left[t], back), max(right[t], ahead)
            large.insert(k, r)
            groups[after.order[r]] = large
    return [(p - a, p + b) if a >= 0 else None for p, a, b in zip(places, left, right)]


def _compare_groups(span: int):
    """Ranges of the texts that rows in order of their anchor have in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[dict]) -> pa.RecordBatch:
            out = []
            for _, group in itertools.groupby(rows, key=lambda r: r["anchor"]):
                group = [*group]
                for row, near in zip(group, shared_ranges([r["part"] for r in group], [r["place"] for r in group], span)):
                    if near:
                        out.append((row["key"], row["first"] + near[0], row["first"] + near[1]))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)], ["key", "start", "stop"])

        waiting: list[dict] = []
        for batch in batches:
            for k in range(0, len(batch), 1000):
                waiting += batch.slice(k, 1000).to_pylist()
                last = next((i for i in range(len(waiting) - 1, -1, -1) if waiting[i]["anchor"] != waiting[-1]["anchor"]), -1) + 1
                if last:
                    yield found(waiting[:last])
                    waiting = waiting[last:]
        yield found(waiting)
    return run


def _pack(texts: pa.Array) -> pa.StructArray:
    """Texts compressed, since they are sent to the tasks that join them."""
    pack = zstandard.ZstdCompressor(3).compress
    return pa.StructArray.from_arrays([pa.array([pack((t.as_py() or "").encode()) for t in texts], pa.binary())], ["text"])


def _unpack(packed: pa.Array) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()) for t in packed)


def _parts(pairs: pa.StructArray) -> pa.StructArray:
    """The bytes of each wanted range of each text."""
    out = [[data[w["first"] : w["first"] + w["length"]] for w in wanted.as_py()]
           for data, wanted in zip(_unpack(pairs.field("text")), pairs.field("wanted"))]
    return pa.StructArray.from_arrays([pa.array(out, pa.list_(pa.binary()))], ["parts"])


def _windows(span: int):
    def apply(parts: pa.Array) -> pa.StructArray:
        out = [[], []]
        for part in parts:
            data = np.frombuffer(part.as_py(), np.uint8)
            at = np.arange(len(data) - span + 1)
            for hashes, values in zip(out, (BYTE_VALUES, OTHER_VALUES)):
                hashes.append(span_hashes(prefix_hashes(values[data]), at, at + span).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int64())) for x in out], ["hash", "check"])
    return apply


def find_repeats(docs: DataFrame, packed: DataFrame, span: int, folder: str, *, max_group: int = 10_000) -> DataFrame:
    """(key, start, stop): the bytes of ``docs`` (key, text) covered by a string of ``span`` bytes
    that also starts elsewhere, in the same text or another.  Ranges may overlap.

    A run whose bytes occur twice, by hash and by a strong digest, is covered as a whole.  Only different texts around a common
    anchor are fetched, from ``packed`` (key, packed.text and others), and compared, each once.
    Groups of over ``max_group`` such texts are never gathered: there, equal strings are counted by
    two independent hashes.  ``folder`` takes the anchors that repeat and their runs.
    """
    spark = docs.sparkSession
    runs = lambda digest: map_texts(docs, ["key"], "found", T.StructType().add("runs", T.ArrayType(RUN)),
                                    lambda: _runs(span, digest)).select("key", F.inline("found.runs"))
    table = lambda rows, name: (rows.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    # Written first, so that the joins can split the rows of an anchor that very many texts share.
    anchors = table(runs(False).groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    runs = table(runs(True).join(anchors, "anchor"), "runs")
    texts = table(runs.groupBy("anchor", "bytes", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "length", "place")).alias("one")), "texts")
    copied = runs.join(texts.filter("copies > 1").select("anchor", "bytes", "digest"), ["anchor", "bytes", "digest"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("length")).alias("stop"))
    sizes = texts.groupBy("anchor").agg(F.count("*").alias("texts")).filter("texts > 1")
    wanted = texts.join(sizes, "anchor").select("one.*", "anchor", "texts").groupBy("key").agg(
        F.collect_list(F.struct("first", "length", "place", "anchor", "texts")).alias("wanted"))
    # All columns go through, as in the join that cuts the texts, so that both read one shuffle.
    pairs = packed.join(wanted, "key").withColumn("pair", F.struct("packed.text", "wanted"))
    parts = map_texts(pairs, [*packed.drop("packed").columns, "wanted"], "cut",
                      T.StructType().add("parts", T.ArrayType(T.BinaryType())), lambda: _parts, "pair")
    parts = parts.select("key", F.inline(F.arrays_zip("wanted", F.col("cut.parts").alias("part")))).select("key", "wanted.*", "part")
    found = copied.union(parts.filter(F.col("texts") <= max_group).select("key", "anchor", "first", "place", "part").repartition(
        "anchor").sortWithinPartitions("anchor").mapInArrow(_compare_groups(span), "key long, start long, stop long"))
    if sizes.filter(F.col("texts") > max_group).isEmpty():
        return found
    windows = map_texts(parts.filter(F.col("texts") > max_group), ["key", "first", "anchor"], "own", T.StructType().add(
        "hash", T.ArrayType(T.LongType())).add("check", T.ArrayType(T.LongType())), lambda: _windows(span), "part")
    strings = windows.select("key", "first", "anchor", F.posexplode(F.arrays_zip("own.hash", "own.check")).alias("at", "s")).select(
        "key", "first", "at", "anchor", "s.*")
    same = ["anchor", "hash", "check"]
    return found.union(strings.join(strings.groupBy(same).count().filter("count > 1"), same).groupBy("key", "first").agg(
        (F.col("first") + F.min("at")).alias("start"), (F.col("first") + F.max("at") + span).alias("stop")).select("key", "start", "stop"))


def _whole_characters(data: bytes, start: int, stop: int) -> dict[str, int]:
    """The range with all bytes of the UTF-8 characters that its ends cut in two."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return {"start": start, "stop": stop}


def _cut(pairs: pa.StructArray, whole_characters: bool) -> pa.StructArray:
    """What is left of each text without its ranges, and the ranges joined where they touch."""
    kept, spans = [], []
    for data, ranges in zip(_unpack(pairs.field("text")), pairs.field("ranges")):
        at, left, joined, ranges = 0, [], [], ranges.as_py() or []
        if whole_characters:
            ranges = [_whole_characters(data, r["start"], r["stop"]) for r in ranges]
        for r in sorted(ranges, key=lambda r: r["start"]):
            if joined and r["start"] <= joined[-1]["stop"]:
                joined[-1]["stop"] = max(joined[-1]["stop"], r["stop"])
            else:
                joined.append(dict(r))
        for r in joined:
            left.append(data[at : r["start"]])
            at = r["stop"]
        kept.append(b"".join([*left, data[at:]]))
        spans.append(joined)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct(
        [("start", pa.int64()), ("stop", pa.int64())])))], ["kept", "spans"])


def remove_repeats(docs: DataFrame, keep: list[str], folder: str, into: str = "deduplicated", *, span: int = 200,
                   whole_characters: bool = False) -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``spans``, the ranges of
    bytes covered by strings of ``span`` bytes that start twice or more in the corpus, and
    ``kept``, the other bytes of its ``text``.

    All documents are judged on the text as given, so every copy of a passage goes.  Matches do
    not run across documents.  Null counts as empty; a text shorter than ``span`` stays whole.
    Repeated rows are copies of each other.  Documents are told apart by a 64-bit hash of id and
    text.  ``folder`` is a new folder that all executors share.  With ``whole_characters`` the
    ranges also take in the rest of each character that they cut in two.
    """
    names = [f"_{k}" for k in range(len(keep))]
    keyed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)], "text", F.xxhash64("doc_id", "text").alias("key"))
    packed = map_texts(keyed, [*names, "key"], "packed", T.StructType().add("text", "binary"), lambda: _pack)
    repeats = find_repeats(keyed.select("key", "text"), packed, span, folder).groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = packed.join(repeats, "key", "left").withColumn("pair", F.struct("packed.text", "ranges"))
    kind = T.StructType().add("kept", "binary").add("spans", T.ArrayType(T.StructType().add("start", "long").add("stop", "long")))
    return map_texts(joined, names, into, kind, lambda: functools.partial(_cut, whole_characters=whole_characters), "pair").toDF(*keep, into)
