"""A folder of table versions with atomic publication.

Each version is written to a fresh folder; a version becomes visible only when its marker
file ``_published/<version>`` is created, which happens after every table of the version is
written.  Readers resolve the highest published version.  Nothing is ever deleted or
rewritten, so a job stopped half-way leaves the published state untouched and a rerun simply
writes a new attempt.

A version may hold only what changed since the one before.  Its marker then lists that version's
folders after its own, and reading a table puts the changes over the earlier rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.sources import fs
from tagloom.sources.tables import conform

#: Changed rows of these tables replace all earlier rows with the same key; those of others are added.
REPLACED_BY = {"works": "work_id", "work_tags": "work_id", "topic_members": "work_id", "latest_versions": "object_key", "applied_batches": "stream"}


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _marker_dir(self) -> str:
        return f"{self.root}/_published"

    def versions(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, self._marker_dir) if n.isdigit())

    def current(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def is_published(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self._marker_dir}/{version:012d}")

    def folders(self, version: int | None = None) -> list[str]:
        """The folders that make up a version (the current one by default), the newest first."""
        version = self.current() if version is None else version
        if version is None or not self.is_published(version):
            return []
        return fs.read_text(self.spark, f"{self._marker_dir}/{version:012d}").split("\n")

    def folder(self, version: int | None = None) -> str | None:
        return next(iter(self.folders(version)), None)

    def write(self, tables: dict[str, DataFrame], version: int | None = None, changes: bool = False) -> int:
        """Write all tables under a new attempt folder, then publish them as one version.

        With ``version`` given (for example a stream batch id) an already published version
        is left alone, which makes replays idempotent.  With ``changes``, the tables hold only what
        changed since the current version; if another writer publishes meanwhile, RuntimeError is
        raised and nothing is published.
        """
        earlier = self.folders() if changes else []
        named = version is not None
        if not named:
            current = self.current()
            version = 0 if current is None else current + 1
        if named and self.is_published(version):
            return version
        folder = f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        # A named version published meanwhile by another attempt wins; an automatic number
        # taken by a concurrent writer moves this version to the next free number.
        while not fs.create_exclusive(self.spark, f"{self._marker_dir}/{version:012d}", "\n".join([folder, *earlier])):
            if named:
                return version
            if changes:
                raise RuntimeError(f"version {version} of {self.root} was published meanwhile; run the job again")
            version += 1
        return version

    def _holding(self, name: str, version: int | None) -> list[str]:
        return [path for path in (f"{folder}/{name}" for folder in self.folders(version)) if fs.exists(self.spark, path)]

    def has(self, name: str, version: int | None = None) -> bool:
        return bool(self._holding(name, version))

    def read(self, name: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        paths = self._holding(name, version)
        if not paths:
            raise FileNotFoundError(f"no published version of {name} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        key = REPLACED_BY.get(name)
        if key is None or len(paths) == 1:
            df = reader.parquet(*paths)
        else:
            *changed, full = map(reader.parquet, paths)
            changed = reduce(DataFrame.unionByName, (part.withColumn("_age", F.lit(age)) for age, part in enumerate(changed)))
            newest = changed.groupBy(key).agg(F.min("_age").alias("_age"))
            df = (changed.join(newest, [key, "_age"], "left_semi").drop("_age")
                  .unionByName(full.join(newest, key, "left_anti")))
        return conform(df, schema) if schema is not None else df

    def names(self) -> list[str]:
        """The tables of the current version."""
        return sorted({name for folder in self.folders() for name in fs.list_names(self.spark, folder)})

    def compact(self, most: int = 16) -> None:
        """Publish the current version again as whole tables if it is made up of over ``most`` folders."""
        if len(self.folders()) > most:
            self.write({name: self.read(name) for name in self.names()})
