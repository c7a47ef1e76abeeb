"""Exact cosine scoring of seeds against a collection.

Seeds and items are packed into blocks of bounded size, each written once, and every block of seeds
meets every block of items in a cross join that reads them from storage: nothing is shuffled or
copied for each pair of blocks.  A few seeds are sent to the items wherever they lie instead.  For top-n
queries a task holds some blocks of seeds, lets a large share of the items pass by, and keeps only the n
best that each seed has met; a final per-seed window merges what the tasks found.

Nothing is approximate.  Once a seed has its n items, a short single-precision product bounds its cosine
with each further item from above, and only those that may still be among the best are multiplied out.

Sparse vectors come as (id, idx, val, norm) with feature column numbers from the model's
vocabulary, dense vectors as (id, vector).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle

from tagloom.session import run_dir

# Functions of this module run inside Python workers; ship them with the tasks so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_SCHEMA = "seed_id long, work_id long, score double"

ITEM_ROWS = 4096        # rows of a block
SENT_SEEDS = 1024       # seeds that may be sent to the items; beyond that they are written in blocks
SEED_STEP = 256         # seeds multiplied at once
COMMON = 20             # a feature that one in so many items have is multiplied as a dense column
EXPANDED = 1 << 21      # products of rare features summed at once
KEPT_ROWS = 1 << 22     # best items that a task keeps for its seeds before it passes them on
OWN_COLUMNS = 96        # heaviest features of a block that have a column of their own in its outline
SHARED_COLUMNS = 96     # columns of the outline that the other features share
SLACK = 1e-4            # more than single precision can take from a bound
RANK_DECIMALS = 9

# Scores a batch of seeds.  What is to be kept until the seeds have met the task's other items goes to
# the dict, under "found"; what is returned is passed on at once.
Scorer = Callable[[pa.RecordBatch, dict], pa.RecordBatch | None]


def _ratio(dots: np.ndarray | float, lengths: np.ndarray) -> np.ndarray:
    """0 for zero length."""
    return np.divide(dots, lengths, out=np.zeros_like(lengths), where=lengths > 0)


def _inverse(norms: np.ndarray) -> np.ndarray:
    return _ratio(1.0, norms)


def _row_numbers(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


class DenseItems:
    """Items with dense vectors."""

    def __init__(self, rows: pa.RecordBatch):
        self.matrix = self._matrix(rows)
        self.norms = np.sqrt((self.matrix * self.matrix).sum(axis=1))
        self.outline = (self.matrix * _inverse(self.norms)[:, None]).astype(np.float32)

    @staticmethod
    def _matrix(rows: pa.RecordBatch) -> np.ndarray:
        return rows["vector"].flatten().to_numpy().astype(np.float64).reshape(rows.num_rows, -1)

    def products(self, seeds: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Dot products of every seed with every item, and the seeds' norms."""
        own = self._matrix(seeds)
        return own @ self.matrix.T, np.sqrt((own * own).sum(axis=1))

    def bounds(self, seeds: pa.RecordBatch) -> np.ndarray:
        """The cosine of every seed with every item, less than ``SLACK`` off."""
        own = self._matrix(seeds)
        return (own * _inverse(np.sqrt((own * own).sum(axis=1)))[:, None]).astype(np.float32) @ self.outline.T

    def cosines_of(self, seeds: pa.RecordBatch, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The cosines of the given pairs of a seed and an item."""
        own = self._matrix(seeds)
        lengths = np.sqrt((own * own).sum(axis=1))[row] * self.norms[column]
        return _ratio(np.einsum("ij,ij->i", own[row], self.matrix[column]), lengths)


class SparseItems:
    """Items with sparse vectors.  Features of more than one in ``COMMON`` items form a dense matrix;
    the others have posting lists, so rare features cost as much as they have items."""

    def __init__(self, rows: pa.RecordBatch):
        self.n, self.norms = rows.num_rows, rows["norm"].to_numpy()
        self.entry_row, self.entry_value = _row_numbers(rows["idx"]), rows["val"].flatten().to_numpy()
        self.columns, self.entry_column = np.unique(rows["idx"].flatten().to_numpy(), return_inverse=True)

    @cached_property
    def postings(self) -> tuple[np.ndarray, ...]:
        """Rows and values by column, where each column starts and how many it has, its place in the dense
        matrix or -1, and that matrix."""
        order = np.argsort(self.entry_column, kind="stable")
        row, value = self.entry_row[order], self.entry_value[order]
        size = np.bincount(self.entry_column, minlength=len(self.columns))
        common = size > self.n // COMMON
        place = np.where(common, np.cumsum(common) - 1, -1)
        matrix = np.zeros((int(common.sum()), self.n))
        held = np.repeat(place, size)
        matrix[held[held >= 0], row[held >= 0]] = value[held >= 0]
        return row, value, np.cumsum(size) - size, size, place, matrix

    @property
    def common(self) -> np.ndarray:
        return self.postings[-1]

    @cached_property
    def outline_of(self) -> np.ndarray:
        """The outline's column for each column of the block: one of its own for the heaviest."""
        weight = np.bincount(self.entry_column, np.square(self.entry_value * _inverse(self.norms)[self.entry_row]), len(self.columns))
        rank = np.empty(len(self.columns), np.int64)
        rank[np.argsort(-weight, kind="stable")] = np.arange(len(self.columns))
        return np.where(rank < OWN_COLUMNS, rank, OWN_COLUMNS + rank % SHARED_COLUMNS)

    def _outline(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Unit vectors shortened to the outline's columns: the length of what each column stands for."""
        width = OWN_COLUMNS + SHARED_COLUMNS
        squares = np.bincount(row * width + self.outline_of[column], np.square(value * _inverse(norms)[row]), len(norms) * width)
        return np.sqrt(squares).astype(np.float32).reshape(-1, width)

    @cached_property
    def outline(self) -> np.ndarray:
        return self._outline(self.entry_row, self.entry_column, self.entry_value, self.norms)

    def _known(self, seeds: pa.RecordBatch, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column of the block, value) of what the seeds have in columns of the block from ``first``
        to before ``last``."""
        columns, value, row = seeds["idx"].flatten().to_numpy(), seeds["val"].flatten().to_numpy(), _row_numbers(seeds["idx"])
        at = self._numbers[np.minimum(columns, len(self._numbers) - 1)]
        known = (at >= 0) & (columns >= first) & (columns < (last or np.inf))
        return row[known], at[known], value[known]

    @cached_property
    def _numbers(self) -> np.ndarray:
        """The block's number of each column, -1 for those that it lacks and for all after its last."""
        numbers = np.full(int(self.columns.max(initial=-1)) + 2, -1, np.int32)
        numbers[self.columns] = np.arange(len(self.columns))
        return numbers

    def bounds(self, seeds: pa.RecordBatch) -> np.ndarray:
        """No less than the cosine of every seed with every item, but for ``SLACK``: over the columns that
        share one in the outline, a product is at most that of the two lengths."""
        return self._outline(*self._known(seeds), seeds["norm"].to_numpy()) @ self.outline.T

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self._sizes) - self._sizes

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.bincount(self.entry_row, minlength=self.n)

    @cached_property
    def _spread(self) -> np.ndarray:
        return np.zeros(SEED_STEP * len(self.columns))

    def dots_of(self, seeds: pa.RecordBatch, row: np.ndarray, column: np.ndarray, edges: list[int] | None = None) -> np.ndarray:
        """Dot products of the given pairs of a seed and an item: one for each range of columns between ``edges``."""
        own_row, own_column, own_value = self._known(seeds)
        own = own_row * len(self.columns) + own_column
        self._spread[own] = own_value
        start, size = self._starts[column], self._sizes[column]
        entry = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        held = self.entry_column.take(entry)
        products = self._spread.take(held + np.repeat(row * len(self.columns), size)) * self.entry_value.take(entry)
        pair, parts = np.repeat(np.arange(len(row)), size), len(edges) - 1 if edges else 1
        if edges:
            pair = pair * parts + (np.searchsorted(edges, self.columns, "right") - 1)[held]
        self._spread[own] = 0
        return np.bincount(pair, products, len(row) * parts).reshape(-1, parts)

    def cosines_of(self, seeds: pa.RecordBatch, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The cosines of the given pairs of a seed and an item."""
        return _ratio(self.dots_of(seeds, row, column)[:, 0], seeds["norm"].to_numpy()[row] * self.norms[column])

    def products(self, seeds: pa.RecordBatch, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Dot products of every seed with every item over the columns from ``first`` to before
        ``last``, and the seeds' norms."""
        rows, values, starts, sizes, place, common = self.postings
        row, at, value = self._known(seeds, first, last)
        dense = place[at] >= 0
        # The matrix is in the order of the columns, so a range of them is a slice of it.
        lo, hi = (int((place[:np.searchsorted(self.columns, end)] >= 0).sum()) for end in (first, last or np.inf))
        own = np.zeros((seeds.num_rows, hi - lo))
        own[row[dense], place[at[dense]] - lo] = value[dense]
        out = (own @ common[lo:hi]).reshape(-1)
        at, value, row = at[~dense], value[~dense], row[~dense]
        ends = np.cumsum(sizes[at])
        lo = 0
        while lo < len(at):
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + EXPANDED, "right")))
            size = sizes[at[lo:hi]]
            entry = np.repeat(np.arange(lo, hi), size)
            posting = np.arange(len(entry)) - np.repeat(ends[lo:hi] - size - before, size) + starts[at[entry]]
            out += np.bincount(row[entry] * self.n + rows[posting], value[entry] * values[posting], len(out))
            lo = hi
        return out.reshape(seeds.num_rows, self.n), seeds["norm"].to_numpy()


def cosines(dots: np.ndarray, seed_norms: np.ndarray, item_norms: np.ndarray) -> np.ndarray:
    """0 where either side has zero length."""
    return _ratio(dots, np.outer(seed_norms, item_norms))


def best_items(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``wanted`` best scores above minus infinity: rounded score
    descending, then id ascending."""
    key = np.round(scores, RANK_DECIMALS)
    n = min(int(wanted.max(initial=0)), len(ids))
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.partition(key, len(ids) - n, axis=1)[:, len(ids) - n]
    row, column = np.nonzero((key >= least[:, None]) & (key > -np.inf))
    order = np.lexsort((ids[column], -key[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < wanted[row]
    return row[keep], column[keep]


def _scores(own: np.ndarray, works: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(own), pa.array(works), pa.array(scores)], ["seed_id", "work_id", "score"])


def _merged(kept: dict, own: np.ndarray, wanted: np.ndarray, row: np.ndarray, work: np.ndarray, score: np.ndarray) -> None:
    """Keep each seed's best items among those kept before and those found now."""
    if kept:
        row = np.concatenate([kept["row"], row])
        work, score = (np.concatenate([kept["found"][name].to_numpy(), new]) for name, new in (("work_id", work), ("score", score)))
    rounded = np.round(score, RANK_DECIMALS)
    order = np.lexsort((work, -rounded, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    order, row, place = (x[place < wanted[row]] for x in (order, row, place))
    # Once a seed has as many items as it wants, a later one counts only if it reaches the last of them.
    least, last = np.full(len(own), -2.0), place == wanted[row] - 1
    least[row[last]] = rounded[order[last]] - 10.0 ** -RANK_DECIMALS
    kept.update(row=row, least=least, found=_scores(own[row], work[order], score[order]))


def _cosine_scorer(kind: str, ranked: bool, exclude_self: bool) -> Callable[[pa.RecordBatch], Scorer]:
    def start(items: pa.RecordBatch) -> Scorer:
        block, ids = (SparseItems if kind == "sparse" else DenseItems)(items), items["id"].to_numpy()

        def score(seeds: pa.RecordBatch, kept: dict) -> pa.RecordBatch | None:
            own = seeds["id"].to_numpy()
            if kept:
                may = np.flatnonzero(block.bounds(seeds) >= (kept["least"] - SLACK).astype(np.float32)[:, None])
                if len(may) <= len(own) * len(ids) // 16:
                    row, column = np.divmod(may, len(ids))
                    other = own[row] != ids[column] if exclude_self else np.ones(len(row), bool)
                    row, column = row[other], column[other]
                    found = block.cosines_of(seeds, row, column)
                    near = found >= kept["least"][row]
                    return _merged(kept, own, seeds["n"].to_numpy(), row[near], ids[column[near]], found[near]) if near.any() else None
            dots, norms = block.products(seeds)
            scores = cosines(dots, norms, block.norms)
            if exclude_self:
                scores[own[:, None] == ids] = -np.inf
            if ranked:
                row, column = best_items(scores, ids, seeds["n"].to_numpy())
                return _merged(kept, own, seeds["n"].to_numpy(), row, ids[column], scores[row, column])
            row, column = np.nonzero(scores > -np.inf)
            return _scores(own[row], ids[column], scores[row, column])
        return score
    return start


def _steps(rows: pa.RecordBatch | pa.Table, step: int) -> Iterator[pa.RecordBatch]:
    for batch in rows.combine_chunks().to_batches() if isinstance(rows, pa.Table) else [rows]:
        yield from (batch.slice(k, step) for k in range(0, batch.num_rows, step))


def _meet(start: Callable[[pa.RecordBatch], Scorer],
          meetings: Iterable[tuple[int, pa.RecordBatch, int, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What the scorers find when blocks meet: (number of the items, items, number of the seeds, seeds)."""
    held, score, kept = None, None, {}
    for number, items, block, seeds in meetings:
        if number != held:
            held, score = number, start(items)
        for place, some in enumerate(_steps(seeds, SEED_STEP)):
            found = score(some, kept.setdefault((block, place), {}))
            if found is not None:
                yield found
        if sum(k["found"].num_rows for k in kept.values() if k) > KEPT_ROWS:
            yield from (k["found"] for k in kept.values() if k)
            kept.clear()
    yield from (k["found"] for k in kept.values() if k)


def packed(rows: DataFrame, name: str, block_rows: int, folder: str) -> DataFrame:
    """(<name>_block, <name>): ``rows`` in numbered blocks of at most ``block_rows`` rows, each an Arrow
    stream, written under ``folder`` and read back."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _steps(batch, block_rows)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as stream:
                stream.write_batch(block)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

    spark, n = rows.sparkSession, rows.count()
    # Hashing fills the parts unevenly, so they get a tenth less than a block holds.
    parts = max(1, math.ceil(1.1 * n / block_rows), min(spark.sparkContext.defaultParallelism, n))
    blocks = rows.repartition(parts, F.xxhash64("id")).mapInArrow(pack, f"{name} binary")
    blocks.withColumn(f"{name}_block", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _unpacked(block: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def item_shares(seed_parts: int, cores: int) -> int:
    """Into how many shares to cut the items: the fewest that keep the cores busy."""
    return min(range(1, max(3, math.ceil(cores / seed_parts)) + 1), key=lambda shares: math.ceil(seed_parts * shares / cores) / shares)


def scan_items(seeds: DataFrame, items: DataFrame, start: Callable[[pa.RecordBatch], Scorer], schema: str,
               item_rows: int = ITEM_ROWS, sent_seeds: int = SENT_SEEDS) -> DataFrame:
    """What the scorers that ``start(items)`` returns find for every block of items and every batch of seeds.

    Both tables may have columns that the other lacks.  Blocks are written under the shared folder, once if
    both are the same DataFrame.
    """
    if seeds.count() <= sent_seeds:
        sent = seeds.toArrow().combine_chunks()

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = enumerate(p for batch in batches for p in _steps(batch, item_rows))
            return _meet(start, ((number, part, k, some) for number, part in parts for k, some in enumerate(sent.to_batches())))

        return items.mapInArrow(read, schema)

    folder = run_dir(items.sparkSession, "blocks")
    passing = packed(items, "items", item_rows, f"{folder}/items")
    if seeds is items:
        held = items.sparkSession.read.parquet(f"{folder}/items").toDF("seeds", "seeds_block")
    else:
        held = packed(seeds, "seeds", ITEM_ROWS, f"{folder}/seeds")
    # A task holds one part of the seeds and passes on what it finds once for each share of the items.
    shares = item_shares(held.rdd.getNumPartitions(), items.sparkSession.sparkContext.defaultParallelism)
    pairs = passing.coalesce(shares).join(held.hint("shuffle_replicate_nl"), how="cross")

    def pass_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _meet(start, ((b["items_block"][k].as_py(), _unpacked(b["items"][k]), b["seeds_block"][k].as_py(), _unpacked(b["seeds"][k]))
                             for b in batches for k in range(b.num_rows)))

    return pairs.mapInArrow(pass_by, schema)


def score_pairs(seeds: DataFrame, items: DataFrame, kind: str, top_k: int | str | None = None,
                exclude_self: bool = True, tile_rows: int = ITEM_ROWS, sent_seeds: int = SENT_SEEDS) -> DataFrame:
    """(seed_id, work_id, score) for every seed against every item, or each seed's top_k of every
    part of the items.  ``top_k`` may name a column of ``seeds`` that holds each seed's own number.

    ``kind`` is 'sparse' (columns id, idx, val, norm) or 'dense' (columns id, vector).
    Score is the cosine similarity in double precision, 0 when either side has zero length.
    """
    cols = ["id", "idx", "val", "norm"] if kind == "sparse" else ["id", "vector"]
    wanted = F.col(top_k) if isinstance(top_k, str) else F.lit(top_k)
    own = seeds.select(*cols, wanted.cast("long").alias("n"))
    return scan_items(own, own if seeds is items else items.select(*cols),
                      _cosine_scorer(kind, top_k is not None, exclude_self), SCORE_SCHEMA, tile_rows, sent_seeds)


def rank_all(scores: DataFrame, group: str = "seed_id") -> DataFrame:
    """Number each group's rows: score rounded to 9 places descending, work_id ascending."""
    order = Window.partitionBy(group).orderBy(F.round("score", RANK_DECIMALS).desc(),
                                              F.col("work_id").asc())
    return scores.withColumn("rank", F.row_number().over(order).cast("int"))


def rank_top(scores: DataFrame, n: int, group: str = "seed_id") -> DataFrame:
    """Keep each group's n best rows."""
    return rank_all(scores, group).where(F.col("rank") <= n)


def top_neighbours(seeds: DataFrame, items: DataFrame, kind: str, n: int,
                   tile_rows: int = ITEM_ROWS, sent_seeds: int = SENT_SEEDS) -> DataFrame:
    """(seed_id, rank, work_id, score): each seed's n most similar other items."""
    if n < 1:
        return seeds.sparkSession.createDataFrame([], "seed_id long, rank int, work_id long, score double")
    cands = score_pairs(seeds, items, kind, top_k=n, tile_rows=tile_rows, sent_seeds=sent_seeds)
    return rank_top(cands, n).select("seed_id", "rank", "work_id", "score")


def sparse_vectors(features: DataFrame, column_index: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, idx, val, norm) per id of ``ids``; works without features get empty vectors.

    ``column_index`` maps (block, feature) to a column number; it is a capped vocabulary,
    so it is broadcast.
    """
    entries = features.join(F.broadcast(column_index.select("block", "feature", "col")),
                            ["block", "feature"])
    grouped = entries.groupBy("work_id").agg(
        F.array_sort(F.collect_list(F.struct("col", "value"))).alias("e"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    empty_i = F.array().cast("array<int>")
    empty_d = F.array().cast("array<double>")
    return (ids.select(F.col("work_id")).distinct().join(grouped, "work_id", "left")
            .select(F.col("work_id").alias("id"),
                    F.coalesce(F.col("e.col"), empty_i).alias("idx"),
                    F.coalesce(F.col("e.value"), empty_d).alias("val"),
                    F.coalesce("norm", F.lit(0.0)).alias("norm")))


def attach_display(ranked: DataFrame, display: DataFrame, seed_col: str = "seed_id") -> DataFrame:
    """Add display columns to ranked neighbours; similarity is the score rounded to 4 places."""
    return (ranked.join(display, "work_id", "left")
            .select(seed_col, "rank", "work_id", "title",
                    F.round("score", 4).alias("similarity"),
                    "kudos", "words", "complete", "rating", "authors"))


def score_within_groups(seeds: DataFrame, items: DataFrame, kind: str, top_k: int,
                        tile_rows: int = ITEM_ROWS) -> DataFrame:
    """(seed_id, work_id, score): each seed's top_k items among those sharing a group.

    Both sides carry a ``grp`` column; a seed may appear in several groups, an item in one.
    A large group is cut into tiles on both sides, so no task holds more than two tiles.
    """
    cols = ["id", "idx", "val", "norm"] if kind == "sparse" else ["id", "vector"]
    counts = (seeds.groupBy("grp").agg(F.count("*").alias("ns"))
              .join(items.groupBy("grp").agg(F.count("*").alias("ni")), "grp"))
    splits = counts.select("grp", F.greatest(F.ceil(F.col("ns") / tile_rows), F.lit(1)).cast("int").alias("sn"),
                           F.greatest(F.ceil(F.col("ni") / tile_rows), F.lit(1)).cast("int").alias("inn"))
    splits = F.broadcast(splits)
    tile = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    fan = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    # The seed side gets its own column names: seeds are often drawn from the items.
    s = (seeds.join(splits, "grp").withColumn("st", tile(F.col("sn"))).withColumn("it", fan(F.col("inn")))
         .select("grp", "st", "it", *[F.col(c).alias(f"q_{c}") for c in cols], F.lit(top_k).cast("long").alias("q_n")))
    i = (items.join(splits, "grp").withColumn("it", tile(F.col("inn"))).withColumn("st", fan(F.col("sn")))
         .select("grp", "st", "it", *cols))
    start = _cosine_scorer(kind, True, True)

    def compare(seeds: pa.Table, items: pa.Table) -> pa.Table:
        seeds = seeds.rename_columns([c.removeprefix("q_") for c in seeds.column_names])
        parts = enumerate(_steps(items, tile_rows * 8))
        found = list(_meet(start, ((k, part, j, some) for k, part in parts for j, some in enumerate(_steps(seeds, tile_rows * 8)))))
        return pa.Table.from_batches(found, pa.schema({"seed_id": pa.int64(), "work_id": pa.int64(), "score": pa.float64()}))

    return s.groupBy("grp", "st", "it").cogroup(i.groupBy("grp", "st", "it")).applyInArrow(compare, SCORE_SCHEMA)
