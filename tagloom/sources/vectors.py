"""The vector collection: one point (vector and display payload) per work id, kept as
published versions.  Upserts replace a point's vector and payload and never delete."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.schemas import VECTORS
from tagloom.sources.store import VersionedStore

COLLECTION = "points"


class UpsertResult(NamedTuple):
    collection: DataFrame
    written: int
    rejected: DataFrame


def upsert_points(collection: DataFrame, points: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """(collection after the upsert, rejected points).  A point whose vector does not hold
    exactly ``dim`` values is rejected and the old point kept."""
    width_ok = F.coalesce(F.size("vector") == dim, F.lit(False))
    valid = points.where(width_ok).select(*VECTORS.names)
    rejected = points.where(~width_ok).select(*VECTORS.names)
    kept = collection.select(*VECTORS.names).join(valid.select("work_id"), "work_id", "left_anti")
    return kept.unionByName(valid), rejected


class VectorCollection:
    """A vector collection under ``root``; ``base`` stands for its contents before the first
    version is published (for example an existing collection exported as a table)."""

    def __init__(self, spark: SparkSession, root: str, dim: int, base: DataFrame | None = None):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.dim = dim
        self.base = base

    def ensure(self) -> None:
        """Create the collection if absent: publish ``base`` (or an empty collection)."""
        if self.store.current() is None:
            initial = self.base if self.base is not None else self.spark.createDataFrame([], VECTORS)
            self.store.write({COLLECTION: initial.select(*VECTORS.names)})

    def read(self) -> DataFrame:
        self.ensure()
        return self.store.read(COLLECTION, VECTORS)

    def upsert(self, points: DataFrame, version: int | None = None) -> UpsertResult:
        """Publish the collection with ``points`` upserted as a new version."""
        from tagloom.session import Persisted

        before = self.read()
        with Persisted() as keep:
            points = keep(points)
            after, rejected = upsert_points(before, points, self.dim)
            accepted = points.where(F.coalesce(F.size("vector") == self.dim, F.lit(False)))
            written = accepted.count()
            self.store.write({COLLECTION: after}, version)
        return UpsertResult(self.store.read(COLLECTION, VECTORS), written, rejected)
