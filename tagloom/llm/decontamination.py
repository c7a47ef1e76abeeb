"""Finding benchmark passages in a corpus by winnowed fingerprints.

Of the hashes of all 7-word runs, each window of 7 neighbours keeps the smallest, for documents
and benchmark items alike.  Any 13 words that both share therefore share a kept fingerprint, and
the windows around it are looked up among those of the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tagloom.llm.flat import BYTE_VALUES, map_texts, mix, prefix_hashes, span_hashes, text_blocks, word_bounds

SHARED, GRAM = 13, 7
_bytes = np.arange(256)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
WORD_BYTE = (_bytes >= 128) | ((_lower >= 97) & (_lower <= 122)) | ((_bytes >= 48) & (_bytes <= 57))
VALUE = BYTE_VALUES[_lower]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block, and where each document's words begin."""
    starts, stops = word_bounds(WORD_BYTE[data], offsets)
    return span_hashes(prefix_hashes(VALUE[data]), starts, stops), np.searchsorted(starts, offsets)


def whole_runs(ends: np.ndarray, n: int) -> np.ndarray:
    """Positions where ``n`` words follow in the same document; ``ends`` has each word's document end."""
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)


def run_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word runs at the positions ``at``."""
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(31) + words[at + k])
    return out


def winnow(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are the smallest of some window of neighbours."""
    at = whole_runs(ends, GRAM)
    runs = run_hashes(words, at, GRAM)
    span = SHARED - GRAM + 1
    full = np.full(len(words) + span, np.iinfo(np.uint64).max, np.uint64)
    full[at] = runs
    least = np.lib.stride_tricks.sliding_window_view(full, span).min(1)[: len(words)]
    whole = np.arange(len(words)) + SHARED <= ends
    best = np.zeros(len(words) + span, np.uint64)
    best[span - 1 : span - 1 + len(words)] = np.where(whole, least, 0)
    kept = np.lib.stride_tricks.sliding_window_view(best, span).max(1)[: len(words)][at] == runs
    return at[kept], runs[kept]


def find_sorted(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` occur in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = np.flatnonzero(known[place] == values)
    return hit, place[hit]


class Benchmark:
    """The distinct windows of a bounded block of items, each once with the items that have it.

    An item of fewer than 13 words is one window by itself.  Windows with the same items share one
    of ``lists``, so that a passage of many items costs a text that has it no more than another.
    """

    def __init__(self, ids: list[str], texts: list[str | None]):
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
            hashes, begins = word_hashes(data, offsets)
            words.append(hashes)
            sizes.append(np.diff(begins))
        self.words, sizes = np.concatenate(words), np.concatenate(sizes)
        item = np.repeat(np.arange(len(ids)), sizes)
        ends = np.cumsum(sizes)[item]
        self.prints = np.unique(winnow(self.words, ends)[1])
        self.lists, numbers = [(i,) for i in ids], {}
        self.windows = []
        for n in sorted({min(int(s), SHARED) for s in sizes if s}):
            at = whole_runs(ends, n)
            at = at[np.minimum(sizes[item[at]], SHARED) == n]
            while len(at):  # once, unless different windows have the same hash
                hashes = run_hashes(self.words, at, n)
                order = np.argsort(hashes, kind="stable")
                at, hashes = at[order], hashes[order]
                known, first, window = np.unique(hashes, return_index=True, return_inverse=True)
                same = self._equal(self.words, at, at[first][window], n)
                self.windows.append((n, known, at[first], self._list_numbers(ids, numbers, window[same], item[at[same]])))
                at = np.sort(at[~same])

    def _list_numbers(self, ids: list[str], numbers: dict[bytes, int], window: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The place in ``lists`` of each window's items; ``window`` and its items are in order."""
        new = np.concatenate([[True], (window[1:] != window[:-1]) | (item[1:] != item[:-1])])
        window, item = window[new], item[new]
        bounds = np.append(np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])), len(window))
        out = item[bounds[:-1]]
        for k in np.flatnonzero(np.diff(bounds) > 1):
            own = item[bounds[k] : bounds[k + 1]]
            out[k] = numbers.setdefault(own.tobytes(), len(self.lists))
            if out[k] == len(self.lists):
                self.lists.append(tuple(sorted({ids[i] for i in own})))
        return out

    def _equal(self, words: np.ndarray, at: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
        """Whether the ``n`` words at each of ``at`` are those of the items at ``own``."""
        equal = np.ones(len(at), bool)
        for k in range(n):
            equal &= words[at + k] == self.words[own + k]
        return equal

    def find(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word position, length, number of the list of items) of every window found in the
        documents, at most one of each length at a position."""
        ends = np.repeat(begins[1:], np.diff(begins))
        starts = np.repeat(begins[:-1], np.diff(begins))
        at, prints = winnow(words, ends)
        at = at[find_sorted(self.prints, prints)[0]]
        near = np.zeros(len(words), bool)  # where a window with a known fingerprint starts
        for back in range(SHARED - GRAM + 1):
            near[at[at - back >= starts[at]] - back] = True
        found = [(np.zeros(0, np.int64),) * 3]
        for n, known, first, lists in self.windows:
            at = whole_runs(ends, n)
            at = at[near[at]] if n == SHARED else at
            hit, window = find_sorted(known, run_hashes(words, at, n))
            equal = self._equal(words, at[hit], first[window], n)
            found.append((at[hit[equal]], np.full(equal.sum(), n), lists[window[equal]]))
        return tuple(np.concatenate(x) for x in zip(*found))


def item_blocks(items: DataFrame, max_bytes: int) -> Iterator[Benchmark]:
    """The items in blocks of about ``max_bytes`` of text, dealt by a hash."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // max_bytes))
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows])


KIND = T.StructType().add("n_words", "long").add(
    "hits", T.ArrayType(T.StructType().add("start", "long").add("stop", "long"))).add("items", T.ArrayType(T.StringType()))


def _finder(shared, max_items: int = 1 << 20):
    """Results in pieces of about ``max_items`` names, since each of many documents may have all."""
    def apply(texts: pa.Array) -> Iterator[pa.StructArray]:
        benchmark = shared.value
        for _, _, data, offsets in text_blocks(texts):
            words, begins = word_hashes(data, offsets)
            at, length, lists = benchmark.find(words, begins)
            order = np.argsort(at, kind="stable")
            doc, start = np.searchsorted(begins, at[order], "right") - 1, at[order]
            stop = np.maximum.accumulate(start + length[order])
            first = np.flatnonzero(np.concatenate([[True], (start[1:] > stop[:-1]) | (doc[1:] != doc[:-1])])[: len(start)])
            last = np.append(first[1:], len(start))[: len(first)] - 1
            base = begins[doc[first]]
            hits = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc[first], np.arange(len(begins))), pa.int32()),
                pa.StructArray.from_arrays([pa.array(start[first] - base), pa.array(stop[last] - base)], ["start", "stop"]))
            pairs = np.unique(doc * len(benchmark.lists) + lists[order])
            bounds = np.searchsorted(pairs, np.arange(len(begins)) * len(benchmark.lists))
            items, size, row = [], 0, 0
            for d in range(len(begins) - 1):
                own = [benchmark.lists[k % len(benchmark.lists)] for k in pairs[bounds[d] : bounds[d + 1]].tolist()]
                items.append(own[0] if len(own) == 1 else sorted(set().union(*own)))
                size += len(items[-1])
                if size > max_items or d == len(begins) - 2:
                    yield pa.StructArray.from_arrays([pa.array(np.diff(begins[row : d + 2])), hits[row : d + 1],
                                                      pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])
                    items, size, row = [], 0, d + 1
    return apply


def mark_overlaps(docs: DataFrame, items: DataFrame, keep: list[str], into: str = "overlap", *,
                  max_bytes: int = 32 << 20) -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``n_words``, ``n_hit``
    (words inside any occurrence of an item's window), ``hits`` (their ranges) and ``items`` (ids,
    as strings in order, of the items with an occurring window).

    Documents are read in place, without a shuffle, once for each ``max_bytes`` of benchmark text;
    usually that is once.  Null texts have no words, items without words match nothing, and an
    empty benchmark marks nothing.  Repeated documents or items change nothing for the others.
    """
    found = []
    for block in item_blocks(items, max_bytes):
        if found:
            docs = docs.checkpoint()  # a task holds one block of items at a time
        shared = docs.sparkSession.sparkContext.broadcast(block)
        carried = list(dict.fromkeys([*keep, "text", *found]))
        found.append(f"_found{len(found)}")
        docs = map_texts(docs, carried, found[-1], KIND, lambda shared=shared: _finder(shared))
    joined = lambda name: F.flatten(F.array(*[F.col(f"{c}.{name}") for c in found]))
    words = F.transform(joined("hits"), lambda r: F.sequence(r["start"], r["stop"] - 1))
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        F.size(F.array_distinct(F.flatten(words))).cast("long").alias("n_hit"),
        joined("hits").alias("hits"), F.array_sort(F.array_distinct(joined("items"))).alias("items")).alias(into))


def is_contaminated(overlap: Column) -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])
