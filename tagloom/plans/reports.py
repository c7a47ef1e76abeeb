"""Reports: which requested seeds can be answered, which works lack vectors, and the
figures of one weekly cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import selection as SE
from tagloom.plans import ingest as IN
from tagloom.plans.features import corpus_of
from tagloom.plans.load import WEEKLY_AS_OF
from tagloom.plans.model import trained_model
from tagloom.session import ensure_utc
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table


def seed_lookup(seed_requests: DataFrame, works: DataFrame, vectors: DataFrame) -> DataFrame:
    """(work_id, requests, in_corpus, has_vector) per distinct requested seed."""
    counts = (seed_requests.where(F.col("work_id").isNotNull())
              .groupBy("work_id").agg(F.count("*").alias("requests")))
    known = works.select("work_id").distinct().withColumn("in_corpus", F.lit(True))
    points = vectors.select("work_id").distinct().withColumn("has_vector", F.lit(True))
    return (counts.join(known, "work_id", "left").join(points, "work_id", "left")
            .select("work_id", "requests", F.coalesce("in_corpus", F.lit(False)).alias("in_corpus"),
                    F.coalesce("has_vector", F.lit(False)).alias("has_vector")))


def vector_coverage(works: DataFrame, vectors: DataFrame) -> DataFrame:
    """(work_id, side): corpus works without a point ('no_vector') and points without a
    corpus work ('no_work')."""
    ids = works.select("work_id").distinct()
    points = vectors.select("work_id").distinct()
    return (ids.join(points, "work_id", "left_anti").withColumn("side", F.lit("no_vector"))
            .unionByName(points.join(ids, "work_id", "left_anti").withColumn("side", F.lit("no_work"))))


def run_seed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seed_lookup(read_table(spark, tables_dir, "seed_requests"),
                       read_table(spark, tables_dir, "works"), read_table(spark, tables_dir, "vectors"))


def run_vector_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_coverage(read_table(spark, tables_dir, "works"), read_table(spark, tables_dir, "vectors"))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of weekly figures: search hits, pages read, works stored and loaded, corpus
    size, vectors and sparse model width."""
    ensure_utc(spark)
    cands = read_table(spark, tables_dir, "candidates")
    objects = read_table(spark, tables_dir, "work_objects")
    hits = SE.search_candidates(cands, IN.DEFAULT_LABEL).select("id").distinct().count()
    _, selected = IN.select_batch(cands, objects)
    selected = selected.cache()
    stored = selected.count()
    pages = SE.budget_pages(selected, hits, IN.PAGE_SIZE, IN.BUDGET)
    selected.unpersist()
    fresh = L.fresh_records(objects, WEEKLY_AS_OF).select("work_id")
    loaded = L.raw_scan(objects, fresh).count()
    corpus_works = corpus_of(spark, tables_dir).count()
    vocab = trained_model(spark, tables_dir).vocabulary.count()
    vectors = read_table(spark, tables_dir, "vectors").count()
    return spark.createDataFrame(
        [(hits, pages, stored, loaded, corpus_works, vectors, vocab + 6)],
        "search_hits long, pages_read long, works_stored long, works_loaded long, "
        "corpus_works long, vectors long, feature_columns long")
