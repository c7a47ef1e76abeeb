"""Streaming load: apply landed records to the relational tables as they arrive.

The landing folder is read as a file stream; each micro-batch is applied in ``foreachBatch``:

* of each work in the batch, the latest version that can be loaded is compared with the time and digest of the version
  applied before, by a stream or a weekly load, so a late older row never overwrites newer data;
* works with a newer version are upserted, their tag names added and their links replaced, so the
  result does not depend on how the rows are split into batches;
* every row of the batch that cannot be loaded is added to the quarantine;
* only what changed is written, together with the number of the stream's last batch, and published
  atomically.  After some batches the tables are written out whole again.

Stream progress is checkpointed.  A batch replayed after a restart is known by its stream and
number and skipped, so no batch is lost or applied twice; a stream with a new checkpoint is
another stream, and all its batches are applied.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tagloom.plans.load import LATEST, publish_load
from tagloom.schemas import RELATIONAL, WORK_OBJECTS
from tagloom.session import Persisted
from tagloom.sources import fs, landing as L
from tagloom.sources.store import VersionedStore

APPLIED = "applied_batches"


def newer_versions(arrived: DataFrame, applied: DataFrame) -> DataFrame:
    """Those rows of ``arrived`` that are later than the version of their key in ``applied``; of two
    versions with one time, the greater body is the later."""
    known = applied.select("object_key", F.col("stored_at").alias("_at"), F.col("digest").alias("_digest"))
    met = arrived.join(known, "object_key", "left")
    later = met.where(F.col("_at").isNull() | (F.col("stored_at") > F.col("_at")))
    tied = met.where((F.col("stored_at") == F.col("_at")) & (F.sha2(F.col("body"), 256) != F.col("_digest")))
    if not tied.isEmpty():  # only now are the bodies applied before read
        bodies = applied.select("object_key", F.col("body").alias("_body"))
        later = later.unionByName(tied.join(bodies, "object_key").where(F.col("body") > F.col("_body")).drop("_body"))
    return later.select(*arrived.columns)


def apply_batch(spark: SparkSession, store: VersionedStore, base, batch: DataFrame, stream: str, batch_id: int) -> None:
    """Apply one micro-batch of landing rows and publish what it changes as a new version."""
    if store.has(APPLIED) and not store.read(APPLIED).where((F.col("stream") == stream) & (F.col("batch") >= batch_id)).isEmpty():
        return
    with Persisted() as keep:
        # every row is classified; the other fields are read only for the versions that are applied
        classified = keep(L.parse_objects(batch).select(*WORK_OBJECTS.names, "reason"))
        changed = L.latest_work_objects(classified.where(F.col("reason").isNull()))
        if store.has(LATEST):
            changed = newer_versions(keep(changed), store.read(LATEST))
        rejected = classified.where(F.col("reason").isNotNull())
        done = spark.range(1).select(F.lit(stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch"))
        publish_load(store, base, keep(L.parse_objects(changed)), "stored_at", rejected, {APPLIED: done})
    store.compact()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps with its checkpoint."""
    return json.loads(fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def start_stream_load(spark: SparkSession, landing_dir: str, base: tuple[DataFrame, DataFrame, DataFrame],
                      root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that consumes every file now in ``landing_dir`` (availableNow), applying
    each micro-batch to the tables published under ``root``."""
    store = VersionedStore(spark, root)
    reader = (spark.readStream.schema(WORK_OBJECTS).option("maxFileAge", "36500d")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: apply_batch(spark, store, base, df, stream_id(spark, checkpoint), batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def stream_load(spark: SparkSession, landing_dir: str, base: tuple[DataFrame, DataFrame, DataFrame],
                root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                timeout_s: int | None = None) -> DataFrame:
    """Run the stream until the landed files are consumed and return works as published.  If that
    takes longer than ``timeout_s``, the stream is stopped and TimeoutError is raised."""
    query = start_stream_load(spark, landing_dir, base, root, checkpoint, max_files_per_trigger)
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the landed files were not consumed within {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()
    store = VersionedStore(spark, root)
    if store.current() is None:
        return base[0]
    return store.read("works", RELATIONAL["works"])
