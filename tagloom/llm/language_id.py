"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound by multiplying
their vectors, each shifted by its place; a text is the sum of its triples, and a language the sum
of its texts.  A text gets the language whose vector makes the smallest angle with its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tagloom.llm.flat import map_texts

DIMENSIONS = 512
KIND = T.StructType().add("lang", "string").add("score", "double")


@functools.cache
def letter_table() -> np.ndarray:
    """The symbol, 1 to 63, of each letter in either case; 0 for any other character.  Letters
    further apart than an alphabet may share a symbol."""
    table = np.zeros(0x110000, np.int32)
    for c in range(len(table)):
        if (letter := chr(c)).isalpha():
            table[c] = 1 + ord(letter.lower()[0]) * 37 % 63
    return table


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triples of a text's letters and how often each occurs; none without a letter.
    Whatever is around and between words counts as one 0."""
    symbols = letter_table()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[np.concatenate([[True], (symbols[1:] | symbols[:-1]) != 0])]
    keys = np.sort(symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:])
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
    return keys[first], np.diff(np.append(first, len(keys)))


class Space:
    """Vectors of triples, made when first met."""

    def __init__(self):
        self.symbols = np.random.Generator(np.random.PCG64(11)).integers(0, 2, (64, DIMENSIONS), np.int8) * 2 - 1
        self.row, self.vectors, self.used = np.full(1 << 18, -1, np.int32), np.zeros((1024, DIMENSIONS), np.int8), 0

    def bundle(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the vectors of ``keys``, each ``counts`` times."""
        for key in keys[self.row[keys] < 0].tolist():
            if self.used == len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            a, b, c = self.symbols[[key >> 12, key >> 6 & 63, key & 63]]
            self.vectors[self.used] = np.roll(a, 2) * np.roll(b, 1) * c
            self.row[key], self.used = self.used, self.used + 1
        return counts.astype(np.float32) @ self.vectors[self.row[keys]].astype(np.float32)


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The vector of each non-null ``lang``, over all ``docs``.

    Tasks add up their own documents, so a row for each language and task reaches the last sum
    and one vector of ``DIMENSIONS`` values for each language the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, space = {}, Space()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                keys, counts = triples(text.as_py())
                if len(keys):
                    sums.setdefault(lang, np.zeros(len(space.row)))[keys] += counts
        sums = {lang: space.bundle(keys := np.flatnonzero(total), total[keys]) for lang, total in sums.items()}
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(
            [v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    parts = docs.filter("lang is not null").select("lang", "text").mapInArrow(add, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles = {}
    for row in sums.collect():
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["pos"]] = row["value"]
    return dict(sorted(profiles.items()))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str], into: str = "language") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``lang`` and ``score``,
    the cosine with its profile (0 where it is negative).

    Only ``text`` is looked at, all of it.  Without a letter, or without profiles, the language is
    ``und`` and the score 0; of equal scores the first language in order wins.
    """
    names = [*profiles, "und"]
    units = np.stack([v / np.linalg.norm(v) for v in profiles.values()]) if profiles else np.zeros((0, DIMENSIONS))

    def start():
        space = Space()

        def score(text: str | None) -> tuple[int, float]:
            keys, counts = triples(text)
            if not len(keys) or not len(units):
                return len(units), 0.0
            vector = space.bundle(keys, counts)
            cosines = units @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(np.argmax(cosines))
            return best, min(1.0, max(0.0, float(cosines[best])))

        def apply(texts: pa.Array) -> pa.StructArray:
            found = [score(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays([pa.array([names[k] for k, _ in found], pa.string()),
                                               pa.array([s for _, s in found], pa.float64())], ["lang", "score"])
        return apply

    return map_texts(docs, keep, into, KIND, start)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id; a null id is held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))
