"""Finding where the loaded tables and the vector collection no longer match what was landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import text as X
from tagloom.operators import corpus as C
from tagloom.schemas import WORK_VALUE_COLUMNS
from tagloom.session import ensure_utc
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table, relational

PAYLOAD_FIELDS = ["title", "kudos", "words", "complete", "rating", "authors"]


def _field(name: str, expected: Column, found: Column) -> Column:
    return F.struct(F.lit(name).alias("field"), expected.cast("string").alias("expected"), found.cast("string").alias("found"))


def _differing(fields: list[Column]) -> Column:
    return F.filter(F.array(*fields), lambda f: ~f["expected"].eqNullSafe(f["found"]))


def reconcile_layers(objects: DataFrame, works: DataFrame, tags: DataFrame, work_tags: DataFrame, vectors: DataFrame) -> DataFrame:
    """(work_id, layer, field, expected, found) for every field that differs from the layer before it.

    Tables are compared with the current valid record of each landed work, points with the works they
    were made from.  A work that was never loaded gives one row, for its ``work_id``.  Tags are compared
    only if the record lists some, since a load leaves the links alone otherwise.
    """
    landed = L.raw_scan(objects).withColumn("names", F.array_sort(F.array_distinct(X.split_commas(F.col("tags")))))
    named = C.corpus(works, tags, work_tags).select("work_id", F.col("tags").alias("found_tags"))
    loaded = works.join(named, "work_id").select("work_id", F.struct(*WORK_VALUE_COLUMNS, "found_tags").alias("w"))
    fields = [_field(c, F.col(c), F.col(f"w.{c}")) for c in WORK_VALUE_COLUMNS]
    listed = F.when(F.size("names") > 0, F.array_join("names", X.TAG_SEPARATOR)).otherwise(F.col("w.found_tags"))
    missing = F.array(_field("work_id", F.col("work_id"), F.lit(None)))
    in_tables = landed.join(loaded, "work_id", "left").select("work_id", F.lit("tables").alias("layer"), F.inline(
        F.when(F.col("w").isNull(), missing).otherwise(_differing([*fields, _field("tags", listed, F.col("w.found_tags"))]))))
    points = vectors.select("work_id", F.struct(*PAYLOAD_FIELDS).alias("p"))
    in_vectors = C.display_payload(works).join(points, "work_id").select("work_id", F.lit("vectors").alias("layer"), F.inline(
        _differing([_field(c, F.col(c), F.col(f"p.{c}")) for c in PAYLOAD_FIELDS])))
    return in_tables.unionByName(in_vectors)


def run_reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return reconcile_layers(read_table(spark, tables_dir, "work_objects"), *relational(spark, tables_dir), read_table(spark, tables_dir, "vectors"))
