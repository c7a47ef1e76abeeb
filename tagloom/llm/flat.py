"""Text columns as flat byte arrays, so that a task works on whole blocks of documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; the table is kept and grows on demand."""
    table = _powers[base]
    if len(table) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """``p`` with ``p[e] - p[s] = sum(values[j] * base**j for s <= j < e)`` modulo 2**64."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each span, the same wherever the span lies; the bits are mixed."""
    h = (prefix[stops] - prefix[starts]) * powers(len(prefix), _BASE_INVERSE)[starts]
    return mix(h ^ (stops - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) of consecutive rows with at most ``max_bytes``
    of text together; a longer text is a block of its own.  Null counts as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of ``inside`` bytes; no run crosses a document's end."""
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def map_texts(docs: DataFrame, keep: list[str], into: str, kind: T.StructType,
              start: Callable[[], Callable[[pa.Array], pa.StructArray | Iterator[pa.StructArray]]], column: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` computed from its ``column``.

    ``start`` runs once in each task and returns the function that turns a batch of values into
    as many structs, at once or piece by piece.  Columns travel under positions, so any name may occur in ``keep``.
    """
    columns = keep if column in keep else [*keep, column]
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(columns)])
    names = [f"_{k}" for k in range(len(keep) + 1)]
    schema = T.StructType([*[T.StructField(n, f.dataType) for n, f in zip(names, source.schema[: len(keep)])],
                           T.StructField(names[-1], kind)])
    text = columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            found, row = apply(batch.column(text)), 0
            for part in [found] if isinstance(found, pa.Array) else found:
                yield pa.RecordBatch.from_arrays([*[c.slice(row, len(part)) for c in batch.columns[: len(keep)]], part], names)
                row += len(part)

    return source.mapInArrow(run, schema).toDF(*keep, into)
