"""Approximate neighbours: recall against the exact lists, result counts and exact scores."""

from pyspark.sql import functions as F

from tagloom.operators import similarity as S
from tagloom.operators.recall import recall_at_n
from tagloom.plans import recommend as R
from tagloom.plans.model import trained_model
from tagloom.sources.tables import read_table


def _check(approx, exact, seeds_n, items_n, min_recall):
    assert recall_at_n(approx, exact) >= min_recall
    per_seed = approx.groupBy("seed_id").agg(F.count("*").alias("c"), F.countDistinct("work_id").alias("d"))
    assert per_seed.count() == seeds_n
    assert per_seed.where((F.col("c") != min(10, items_n - 1)) | (F.col("d") != F.col("c"))).count() == 0
    assert approx.where(F.col("seed_id") == F.col("work_id")).count() == 0
    joined = approx.join(exact, ["seed_id", "work_id"])
    assert joined.where(F.abs(F.col("similarity") - F.round("score", 4)) > 1e-4).count() == 0


def test_dense_approx(spark, sf001):
    vectors = read_table(spark, sf001, "vectors")
    items = R.dense_items(vectors)
    seeds, _ = R._known(R.requested_seeds(read_table(spark, sf001, "seed_requests")), items)
    approx = R.run_recommend_dense_approx(spark, sf001).cache()
    _check(approx, S.score_pairs(seeds, items, "dense"), seeds.count(), items.count(), 0.95)


def test_sparse_approx(spark, sf001):
    items = R.sparse_items(trained_model(spark, sf001))
    approx = R.run_recommend_all_sparse_approx(spark, sf001).cache()
    n = items.count()
    _check(approx, S.score_pairs(items, items, "sparse"), n, n, 0.90)
