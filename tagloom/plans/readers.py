"""Recommendations for readers from all the works they have asked about.

A reader's works are averaged as unit vectors, so one product with another work gives the mean of its
cosines with all of them, and each reader is scored once whatever the number of their works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import similarity as S
from tagloom.plans.model import trained_model
from tagloom.plans.recommend import DEFAULT_N, sparse_items
from tagloom.sources.tables import read_table

REQUESTS_PER_READER = 8


def reader_profiles(reads: DataFrame, items: DataFrame) -> DataFrame:
    """(id, idx, val, norm, own) per reader of ``reads`` (reader_id, work_id; distinct): the mean of the
    unit vectors of their works among ``items``, and how many those are.  Readers without any have no row.

    The norm is 1, since the works' own lengths are already divided out; works of length zero count
    in the mean and add nothing to it.
    """
    read = reads.withColumnRenamed("work_id", "id").join(items, "id")
    sizes = read.groupBy("reader_id").agg(F.count("*").alias("own"))
    entries = read.where("norm > 0").select("reader_id", "norm", F.explode(F.arrays_zip("idx", "val")).alias("e"))
    sums = entries.groupBy("reader_id", "e.idx").agg(F.sum(F.col("e.val") / F.col("norm")).alias("val"))
    vectors = sums.groupBy("reader_id").agg(F.array_sort(F.collect_list(F.struct("idx", "val"))).alias("v"))
    return sizes.join(vectors, "reader_id", "left").select(
        F.col("reader_id").alias("id"), F.coalesce("v.idx", F.array().cast("array<int>")).alias("idx"),
        F.coalesce(F.transform("v.val", lambda x: x / F.col("own")), F.array().cast("array<double>")).alias("val"),
        F.lit(1.0).alias("norm"), "own")


def recommend_readers(reads: DataFrame, items: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """(reader_id, rank, work_id, score): each reader's ``n`` best works that are not theirs, by the mean
    cosine with theirs.  ``reads`` may repeat rows and hold nulls and unknown works, which are ignored."""
    reads = reads.where("reader_id is not null and work_id is not null").select("reader_id", "work_id").distinct()
    # Their own works may be the best ones, so as many more are kept before those are taken out.
    profiles = reader_profiles(reads, items).withColumn("wanted", F.col("own") + n)
    scores = S.score_pairs(profiles, items, "sparse", top_k="wanted", exclude_self=False).withColumnRenamed("seed_id", "reader_id")
    return S.rank_top(scores.join(reads, ["reader_id", "work_id"], "left_anti"), n, "reader_id").select(
        "reader_id", "rank", "work_id", "score")


def run_recommend_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten works for each reader; eight consecutive request numbers belong to one reader."""
    model = trained_model(spark, tables_dir)
    reader = F.floor(F.col("request_id") / REQUESTS_PER_READER).alias("reader_id")
    reads = read_table(spark, tables_dir, "seed_requests").select(reader, "work_id")
    return S.attach_display(recommend_readers(reads, sparse_items(model)), model.index, "reader_id")
