"""The weekly cycle in one call: tables, ingest, load and embedding, each stage after the one before.

Every stage publishes under the number of its run, which is its ``as_of`` in seconds.  A run that stopped
can be started again: stages that had published are left alone, and the others are done anew.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import corpus as C
from tagloom.operators.embedding import EMBEDDING_DIM, EncoderFactory, HashingEncoder
from tagloom.plans.embed import embed_corpus
from tagloom.plans.ingest import ingest_batch
from tagloom.plans.load import WEEKLY_AS_OF, current_tables, load_job
from tagloom.schemas import RELATIONAL
from tagloom.session import ensure_utc, run_dir
from tagloom.sources import landing as L
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import read_table, relational
from tagloom.sources.vectors import VectorCollection

log = logging.getLogger(__name__)


class CycleReport(NamedTuple):
    works_landed: int
    works_loaded: int
    points_written: int


def create_tables(spark: SparkSession, root: str, base: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> VersionedStore:
    """Publish the relational tables under ``root`` if there are none yet: ``base``, or empty ones."""
    store = VersionedStore(spark, root)
    if store.current() is None:
        given = base or [spark.createDataFrame([], RELATIONAL[name]) for name in ("works", "tags", "work_tags")]
        store.write(dict(zip(("works", "tags", "work_tags"), given)), version=0)
    return store


def weekly_cycle(spark: SparkSession, candidates: DataFrame, landing: L.LandingArea, tables_root: str,
                 collection: VectorCollection, encoder_factory: EncoderFactory, as_of: dt.datetime = WEEKLY_AS_OF,
                 base: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> CycleReport:
    """Land the next batch of works, load all fresh records into the tables under ``tables_root`` and
    embed the corpus into ``collection``."""
    run = int(as_of.timestamp())
    store = create_tables(spark, tables_root, base)
    landed = ingest_batch(spark, candidates, landing, as_of).count()
    objects = landing.read()
    load_job(spark, objects, current_tables(spark, store, base), tables_root, as_of, version=run)
    works, tags, work_tags = current_tables(spark, store, base)
    embed_corpus(C.corpus(works, tags, work_tags), collection, encoder_factory, version=run)
    loaded = L.parse_objects(L.latest_fresh_objects(objects, as_of)).where("reason is null").count()
    report = CycleReport(landed, loaded, works.count())
    log.info("%d works landed, %d works loaded, %d points written", *report)
    return report


def run_weekly_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector collection after the weekly cycle over the given tables."""
    ensure_utc(spark)
    root = run_dir(spark, "weekly")
    landing = L.LandingArea(spark, f"{root}/landing", [f"{tables_dir.rstrip('/')}/work_objects.parquet"])
    collection = VectorCollection(spark, f"{root}/vectors", EMBEDDING_DIM, base=read_table(spark, tables_dir, "vectors"))
    weekly_cycle(spark, read_table(spark, tables_dir, "candidates"), landing, f"{root}/tables", collection,
                 HashingEncoder(EMBEDDING_DIM), base=relational(spark, tables_dir))
    return collection.read()
