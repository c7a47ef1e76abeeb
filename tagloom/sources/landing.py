"""The raw landing area: append-only rows (object_key, stored_at, body) where body is the
JSON text of one work record and object_key is ``works/<work_id>.json``.

The latest version of a key is its row with the greatest stored_at, ties broken by the
greatest body.  It is found with a max over a struct, which combines map-side, so a key
holding a large share of all rows costs one partial row per partition.

Bodies are parsed with ``try_parse_json`` into VARIANT values, which keep JSON types: a field
is read only when its JSON type matches the declared one (an integer field given the text
"5000" reads as null), and a torn body parses to null instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions import text as X
from tagloom.schemas import RAW_FIELDS, WORK_OBJECTS
from tagloom.sources import fs

KEY_PATTERN = r"^works/([0-9]+)\.json\z"
REFRESH_WINDOW = dt.timedelta(days=7)

# JSON types, as schema_of_variant names them, that each declared field accepts.
_JSON_TYPE = {
    T.LongType(): "BIGINT", T.IntegerType(): "BIGINT", T.StringType(): "STRING",
    T.BooleanType(): "BOOLEAN", T.DateType(): "STRING",
}


def key_work_id(object_key: Column) -> Column:
    """The work id in a well-formed key as a number; null for any other key."""
    return F.when(object_key.rlike(KEY_PATTERN),
                  F.regexp_extract(object_key, KEY_PATTERN, 1).try_cast("long"))


def canonical_key(work_id: Column) -> Column:
    return F.concat(F.lit("works/"), work_id.cast("string"), F.lit(".json"))


def _field(v: Column, name: str, dtype: T.DataType) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
    if isinstance(dtype, T.DateType):
        text = F.try_variant_get(v, f"$.{name}", "string")
        parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        return F.when(kind == "STRING", parsed).cast(dtype)
    return F.when(kind == _JSON_TYPE[dtype],
                  F.try_variant_get(v, f"$.{name}", dtype.simpleString())).cast(dtype)


def parse_objects(objects: DataFrame) -> DataFrame:
    """Landing rows with the key's work id, the parsed record fields and a rejection reason.

    reason is null for a valid row, else 'key' (not works/<digits>.json), 'json' (the body is
    not one JSON object) or 'work_id' (the body's work_id is not a JSON integer equal to the
    key's number), the first failing test in that order.
    """
    # Read as the first element of a list.  A new marker comes second, and only if the body is one
    # value with nothing after it.
    marker = uuid.uuid4().hex
    listed = objects.select("object_key", "stored_at", "body", key_work_id(F.col("object_key")).alias("key_id"),
                            F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{marker}"]'))).alias("listed"))
    v = F.when(F.try_variant_get("listed", "$[1]", "string") == marker, F.variant_get("listed", "$[0]", "variant"))
    # The generator keeps the optimizer from moving filters on the reason or the fields below it, where
    # each of their terms would parse the body again.
    parsed = listed.select("object_key", "stored_at", "body", "key_id", F.explode(F.array(v)).alias("v"))
    is_object = F.col("v").isNotNull() & F.btrim(F.col("body"), F.lit(" \t\n\r")).startswith("{")
    wid_kind = F.schema_of_variant(F.variant_get("v", "$.work_id", "variant"))
    wid = F.try_variant_get("v", "$.work_id", "bigint")
    reason = (F.when(~F.coalesce(F.col("object_key").rlike(KEY_PATTERN), F.lit(False)), F.lit("key"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("json"))
              .when(~F.coalesce((wid_kind == "BIGINT") & (wid == F.col("key_id")), F.lit(False)),
                    F.lit("work_id")))
    fields = [_field(F.col("v"), n, t).alias(n) for n, t in RAW_FIELDS if n != "work_id"]
    return parsed.select("object_key", "stored_at", "body", "key_id", reason.alias("reason"),
                         F.col("key_id").alias("work_id"), *fields)


def record_columns() -> list[str]:
    return [n for n, _ in RAW_FIELDS]


def valid_records(objects: DataFrame) -> DataFrame:
    """Valid landing rows as the 19 declared raw fields plus object_key and stored_at."""
    return (parse_objects(objects).where(F.col("reason").isNull())
            .select("object_key", "stored_at", *record_columns()))


def rejected_records(objects: DataFrame) -> DataFrame:
    """(object_key, stored_at, body, reason) of every row that cannot be loaded."""
    return (parse_objects(objects).where(F.col("reason").isNotNull())
            .select("object_key", "stored_at", "body", "reason"))


def cutoff(as_of: dt.datetime, window: dt.timedelta = REFRESH_WINDOW) -> Column:
    return F.lit(as_of - window).cast("timestamp")


def fresh_records(objects: DataFrame, as_of: dt.datetime,
                  window: dt.timedelta = REFRESH_WINDOW) -> DataFrame:
    """(work_id, last_stored_at) of works with a row stored strictly after as_of - window.

    A fresh work's latest row is itself past the cutoff, so the latest time over the rows
    past the cutoff is its latest time overall: the time filter runs before the aggregation
    and reaches the scan, which then skips row groups older than the window.
    """
    recent = objects.where(F.col("stored_at") > cutoff(as_of, window))
    keyed = recent.select(key_work_id(F.col("object_key")).alias("work_id"), "stored_at") \
        .where(F.col("work_id").isNotNull())
    return keyed.groupBy("work_id").agg(F.max("stored_at").alias("last_stored_at"))


def raw_inventory(objects: DataFrame) -> DataFrame:
    """(work_id, objects, first_stored_at, last_stored_at) per landed work."""
    keyed = objects.select(key_work_id(F.col("object_key")).alias("work_id"), "stored_at") \
        .where(F.col("work_id").isNotNull())
    return keyed.groupBy("work_id").agg(F.count("*").alias("objects"),
                                        F.min("stored_at").alias("first_stored_at"),
                                        F.max("stored_at").alias("last_stored_at"))


def latest_objects(objects: DataFrame) -> DataFrame:
    """(object_key, stored_at, body): the latest version of every key."""
    latest = objects.groupBy("object_key").agg(F.max(F.struct("stored_at", "body")).alias("m"))
    return latest.select("object_key", F.col("m.stored_at").alias("stored_at"),
                         F.col("m.body").alias("body"))


def latest_work_objects(objects: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Latest version of the key works/<id>.json for each id (all ids when ``ids`` is None).

    Versions are reduced by work id before the join on it, so bodies are shuffled once and a
    work with very many versions sends one from each partition.
    """
    keyed = objects.select("object_key", "stored_at", "body",
                           key_work_id(F.col("object_key")).alias("work_id"))
    keyed = keyed.where(F.col("work_id").isNotNull()
                        & (F.col("object_key") == canonical_key(F.col("work_id"))))
    latest = keyed.groupBy("work_id").agg(F.max(F.struct("stored_at", "body")).alias("m"))
    if ids is not None:
        latest = latest.join(ids.select("work_id").distinct(), "work_id", "left_semi")
    return latest.select(canonical_key(F.col("work_id")).alias("object_key"), "m.stored_at", "m.body")


def latest_fresh_objects(objects: DataFrame, as_of: dt.datetime,
                         window: dt.timedelta = REFRESH_WINDOW) -> DataFrame:
    """Latest version of works/<id>.json for every fresh id, reading mostly recent rows.

    A fresh id's own key normally has a row past the cutoff, and then its latest version is
    among the recent rows.  Only ids made fresh by a differently written key (a leading zero)
    fall back to the full history, which is read only if there are any.
    """
    recent = objects.where(F.col("stored_at") > cutoff(as_of, window))
    fresh = fresh_records(objects, as_of, window).select("work_id")
    found = latest_work_objects(recent, fresh)
    keyed = recent.select("object_key", key_work_id(F.col("object_key")).alias("work_id"))
    own = keyed.where(F.col("object_key") == canonical_key(F.col("work_id"))).select("work_id")
    missing = fresh.join(own, "work_id", "left_anti")
    if missing.isEmpty():
        return found
    return found.unionByName(latest_work_objects(objects, missing))


def raw_scan(objects: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The current record of each id: its latest version, when that version is valid, as the
    19 raw fields plus stored_at."""
    parsed = parse_objects(latest_work_objects(objects, ids))
    return parsed.where(F.col("reason").isNull()).select(*record_columns(), "stored_at")


def split_tags(objects: DataFrame) -> DataFrame:
    """(object_key, stored_at, tags) per distinct valid row, tags split on commas.

    Repeated rows are recognised by key, time and a SHA-256 of the body, so the shuffle that
    removes them carries digests instead of whole bodies.
    """
    valid = parse_objects(objects).where(F.col("reason").isNull())
    keyed = valid.select("object_key", "stored_at", F.sha2(F.col("body"), 256).alias("digest"),
                         X.split_commas(F.col("tags")).alias("tags"))
    return keyed.dropDuplicates(["object_key", "stored_at", "digest"]).select("object_key", "stored_at", "tags")


class LandingArea:
    """Append-only landing table: base tables plus published append batches under ``root``.

    An append writes a new folder and then creates the marker ``_batches/<name>``; a batch
    whose marker exists is never written again, so a restarted append of the same batch
    lands nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str, base_paths: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths or [])

    def _marker(self, name: str) -> str:
        return f"{self.root}/_batches/{name}"

    def batches(self) -> list[str]:
        return fs.list_names(self.spark, f"{self.root}/_batches")

    def batch_path(self, name: str) -> str | None:
        if not fs.exists(self.spark, self._marker(name)):
            return None
        return fs.read_text(self.spark, self._marker(name)).strip()

    def read(self, without: str | None = None) -> DataFrame:
        """All landed rows, or those landed before and beside the batch ``without``."""
        paths = self.base_paths + [self.batch_path(b) for b in self.batches() if b != without]
        if not paths:
            return self.spark.createDataFrame([], WORK_OBJECTS)
        return self.spark.read.schema(WORK_OBJECTS).parquet(*paths).select(*WORK_OBJECTS.names)

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Append ``rows`` as batch ``name`` unless that batch is already published; returns
        the batch's rows as stored."""
        existing = self.batch_path(name)
        if existing is None:
            folder = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
            rows.select(*WORK_OBJECTS.names).write.mode("errorifexists").parquet(folder)
            if not fs.create_exclusive(self.spark, self._marker(name), folder):
                folder = self.batch_path(name)
            existing = folder
        return self.spark.read.schema(WORK_OBJECTS).parquet(existing)


def read_object_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows from a folder holding one JSON file per work (an overwriting object-store
    layout): object_key is 'works/<file name>', stored_at the file's modification time and
    body the whole file text."""
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .text(folder.rstrip("/"))
             .select(F.col("value").alias("body"), F.col("_metadata.file_name").alias("name"),
                     F.col("_metadata.file_modification_time").alias("stored_at")))
    return files.select(F.concat(F.lit("works/"), F.col("name")).alias("object_key"),
                        F.col("stored_at").cast("timestamp"), "body")
