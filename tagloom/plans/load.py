"""Loading landed records into the relational tables.

The weekly incremental load takes the works landed within the refresh window, reads the
latest version of each, quarantines versions that cannot be loaded, upserts works and tags
and replaces links.  What changed in the three tables (and the quarantine) is written as one new
version of a store and published together; with nothing fresh, nothing is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import text as X
from tagloom.operators import maintenance as MT
from tagloom.schemas import RELATIONAL, WORK_VALUE_COLUMNS
from tagloom.session import Persisted, ensure_utc, run_dir
from tagloom.sources import landing as L
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import read_table, relational

# The scheduled instant of the weekly run the jobs default to (midnight UTC, 1 October 2026).
WEEKLY_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
LATEST = "latest_versions"


@dataclass
class LoadResult:
    works: DataFrame
    tags: DataFrame
    work_tags: DataFrame
    quarantine: DataFrame
    changed: bool = True

    def tables(self) -> dict[str, DataFrame]:
        return {"works": self.works, "tags": self.tags, "work_tags": self.work_tags,
                "quarantine": self.quarantine}


def apply_parsed(works: DataFrame, tags: DataFrame, work_tags: DataFrame, parsed: DataFrame,
                 insert_at: dt.datetime | str, changed_only: bool = False) -> LoadResult:
    """Apply landing rows that ``parse_objects`` has read, one for each work, to the three tables.

    With ``changed_only``, the result holds the works that have a record, the new tags and the links
    of the works whose tag lists are not empty, and no other rows.
    """
    incoming = parsed.where(F.col("reason").isNull()).select(*L.record_columns(), "stored_at")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("object_key", "stored_at", "body", "reason")
    written = MT.upsert_works(works, incoming, insert_at, changed_only)
    names = MT.tag_lists(incoming)
    added = MT.new_tags(tags, names, work_tags)
    all_tags = tags.select("id", "name").unionByName(added)
    links = MT.resolve_tag_ids(names, all_tags)
    if changed_only:
        return LoadResult(written, added, links, quarantine)
    return LoadResult(written, all_tags, MT.replace_work_tags(work_tags, links, names.select("work_id")), quarantine)


def apply_records(works: DataFrame, tags: DataFrame, work_tags: DataFrame, latest: DataFrame,
                  insert_at: dt.datetime | str, keep=lambda df: df) -> LoadResult:
    """Apply the latest landed version of each work in ``latest`` (object_key, stored_at,
    body) to the three tables.  ``insert_at`` is a time or 'stored_at', the landing time;
    ``keep`` may persist the parsed records, which every output table reads."""
    return apply_parsed(works, tags, work_tags, keep(L.parse_objects(latest)), insert_at)


def incremental_load(works: DataFrame, tags: DataFrame, work_tags: DataFrame,
                     objects: DataFrame, as_of: dt.datetime = WEEKLY_AS_OF,
                     window: dt.timedelta = L.REFRESH_WINDOW, keep=lambda df: df) -> LoadResult:
    """The tables after loading every work landed within ``window`` before ``as_of``."""
    latest = keep(L.latest_fresh_objects(objects, as_of, window))
    if latest.isEmpty():
        empty = objects.sparkSession.createDataFrame([], "object_key string, stored_at timestamp, body string, reason string")
        return LoadResult(works, tags, work_tags, empty, changed=False)
    return apply_records(works, tags, work_tags, latest, as_of, keep)


def current_tables(spark: SparkSession, store: VersionedStore,
                   base: tuple[DataFrame, DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store's published tables, or ``base`` before the first publication."""
    if store.current() is None:
        return base
    return tuple(store.read(name, RELATIONAL[name]) for name in ("works", "tags", "work_tags"))


def publish_load(store: VersionedStore, base: tuple[DataFrame, DataFrame, DataFrame], parsed: DataFrame,
                 insert_at: dt.datetime | str, rejected: DataFrame | None = None,
                 more: dict[str, DataFrame] | None = None, version: int | None = None) -> None:
    """Apply ``parsed`` to the published tables and publish what changed; the first time, whole tables.

    The versions applied are published with them, so that a load or stream that shares the store never
    goes back to an older one.  ``rejected`` are the rows to set aside, by default those of ``parsed``;
    ``more`` are further tables to publish.
    """
    changes = store.current() is not None
    result = apply_parsed(*current_tables(store.spark, store, base), parsed, insert_at, changed_only=changes)
    rejected = result.quarantine if rejected is None else rejected
    if store.has("quarantine"):  # do not set the same row aside again
        rejected = rejected.join(store.read("quarantine"), ["object_key", "stored_at", "body"], "left_anti")
    store.write({**result.tables(), "quarantine": rejected, LATEST: parsed.where("reason is null").select(*version_columns()), **(more or {})},
                version, changes)


def version_columns() -> list[Column]:
    """The columns by which a landed version is known; the digest spares reading bodies."""
    return [F.col("object_key"), F.col("stored_at"), F.sha2(F.col("body"), 256).alias("digest"), F.col("body")]


def load_job(spark: SparkSession, objects: DataFrame, base: tuple[DataFrame, DataFrame, DataFrame],
             root: str, as_of: dt.datetime = WEEKLY_AS_OF,
             window: dt.timedelta = L.REFRESH_WINDOW, version: int | None = None) -> VersionedStore:
    """Run the incremental load against the tables published under ``root`` and publish the
    result as a new version; nothing is published when no record is fresh.  With ``version``
    given, a load that has published it already is not repeated."""
    store = VersionedStore(spark, root)
    if version is not None and store.is_published(version):
        return store
    with Persisted() as keep:
        parsed = keep(L.parse_objects(L.latest_fresh_objects(objects, as_of, window)))
        if not parsed.isEmpty():
            publish_load(store, base, parsed, as_of, version=version)
    return store


def full_reload(objects: DataFrame, insert_at: dt.datetime = WEEKLY_AS_OF,
                keep=lambda df: df) -> LoadResult:
    """Tables rebuilt from every valid landed version, as if replayed in stored_at order into
    empty tables: each work holds its latest valid version, every name ever listed is a tag,
    and each work links to the names of its latest valid version with a non-empty list.

    Only the validity test and the tag string are evaluated for every version; the record
    fields are parsed for the one winning version of each work.
    """
    classified = keep(L.parse_objects(objects).select("object_key", "stored_at", "body",
                                                      "work_id", "reason", "tags"))
    valid = classified.where(F.col("reason").isNull())
    latest = (valid.groupBy("work_id").agg(F.max(F.struct("stored_at", "body", "object_key")).alias("m"))
              .select(F.col("m.object_key").alias("object_key"), F.col("m.stored_at").alias("stored_at"),
                      F.col("m.body").alias("body")))
    records = L.parse_objects(latest).select(*L.record_columns())
    ids = MT.assign_ids(valid.select("work_id").distinct(), "work_id", 0)
    works = records.join(ids, "work_id").select(
        "id", "work_id", *WORK_VALUE_COLUMNS,
        F.lit(insert_at.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("insert_at"))
    all_names = valid.select(F.explode(X.split_commas(F.col("tags"))).alias("name")).distinct()
    tags = MT.assign_ids(all_names, "name", 0).select("id", "name")
    listed = valid.where(F.size(X.split_commas(F.col("tags"))) > 0)
    last_listed = (listed.groupBy("work_id").agg(F.max(F.struct("stored_at", "body", "tags")).alias("m"))
                   .select("work_id", F.col("m.tags").alias("tags")))
    links = MT.resolve_tag_ids(MT.tag_lists(last_listed), tags)
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "object_key", "stored_at", "body", "reason")
    return LoadResult(works, tags, links, quarantine)


def stale_works(works: DataFrame, objects: DataFrame, as_of: dt.datetime = WEEKLY_AS_OF,
                window: dt.timedelta = L.REFRESH_WINDOW) -> DataFrame:
    """(work_id, kudos, last_stored_at, never_landed) of loaded works with nothing fresh."""
    fresh = L.fresh_records(objects, as_of, window).select("work_id")
    keyed = objects.select(L.key_work_id(F.col("object_key")).alias("work_id"),
                           "object_key", "stored_at")
    last = (keyed.where(F.col("object_key") == L.canonical_key(F.col("work_id")))
            .groupBy("work_id").agg(F.max("stored_at").alias("last_stored_at")))
    return (works.select("work_id", "kudos").join(fresh, "work_id", "left_anti")
            .join(last, "work_id", "left")
            .select("work_id", "kudos", "last_stored_at",
                    F.col("last_stored_at").isNull().alias("never_landed")))


# Jobs over the input tables.

def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "work_objects")


def load_weekly(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The given works, tags and work_tags tables after the weekly load, as published."""
    base = relational(spark, tables_dir)
    return current_tables(spark, load_job(spark, _objects(spark, tables_dir), base, run_dir(spark, "tables")), base)


def run_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_job(spark, _objects(spark, tables_dir), relational(spark, tables_dir),
                     run_dir(spark, "tables"))
    if store.current() is None:
        return read_table(spark, tables_dir, "works")
    return store.read("works", RELATIONAL["works"])


def run_replace_work_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = load_job(spark, _objects(spark, tables_dir), relational(spark, tables_dir),
                     run_dir(spark, "tables"))
    if store.current() is None:
        work_tags, tags = read_table(spark, tables_dir, "work_tags"), read_table(spark, tables_dir, "tags")
    else:
        work_tags, tags = store.read("work_tags", RELATIONAL["work_tags"]), store.read("tags", RELATIONAL["tags"])
    return MT.named_links(work_tags, tags)


def run_full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = VersionedStore(spark, run_dir(spark, "tables"))
    with Persisted() as keep:
        store.write(full_reload(_objects(spark, tables_dir), keep=keep).tables())
    return store.read("works", RELATIONAL["works"])


def run_stale_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_works(read_table(spark, tables_dir, "works"), _objects(spark, tables_dir))


def run_upsert_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir)
    incoming = L.raw_scan(objects).drop("stored_at")
    return MT.upsert_works(read_table(spark, tables_dir, "works"), incoming, WEEKLY_AS_OF)


def _current_lists(objects: DataFrame) -> DataFrame:
    return MT.tag_lists(L.raw_scan(objects))


def run_upsert_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _current_lists(_objects(spark, tables_dir))
    return MT.upsert_tags(read_table(spark, tables_dir, "tags"), names)


def run_resolve_tag_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = _current_lists(_objects(spark, tables_dir))
    return MT.resolve_tag_ids(names, read_table(spark, tables_dir, "tags"))


def run_split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_tags(_objects(spark, tables_dir))


def run_fresh_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fresh_records(_objects(spark, tables_dir), WEEKLY_AS_OF)


def run_raw_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.raw_inventory(_objects(spark, tables_dir))


def run_raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = read_table(spark, tables_dir, "works").select("work_id")
    return L.raw_scan(_objects(spark, tables_dir), ids)


def run_raw_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest object of every key to a new location and read it back."""
    store = VersionedStore(spark, run_dir(spark, "compacted"))
    store.write({"work_objects": L.latest_objects(_objects(spark, tables_dir))})
    return store.read("work_objects")


def run_skip_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rows that cannot be loaded; the valid rows go on with the declared
    19-field schema."""
    store = VersionedStore(spark, run_dir(spark, "validated"))
    with Persisted() as keep:
        parsed = keep(L.parse_objects(_objects(spark, tables_dir)))
        store.write({"valid": parsed.where(F.col("reason").isNull())
                     .select("object_key", "stored_at", *L.record_columns()),
                     "quarantine": parsed.where(F.col("reason").isNotNull())
                     .select("object_key", "stored_at", "body", "reason")})
    return store.read("quarantine")
