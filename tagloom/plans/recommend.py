"""Recommendation jobs: score requested seeds against the sparse model or the vector
collection, keep each seed's top n, answer requests with their own sizes, and precompute
neighbour tables for every work."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.corpus import display_index
from tagloom.operators import similarity as S
from tagloom.plans.model import SparseModel, trained_model
from tagloom.session import run_dir
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_N = 10
PAYLOAD = ["title", "kudos", "words", "complete", "rating", "authors"]


class Recommendations(NamedTuple):
    rows: DataFrame
    unknown_seeds: DataFrame


BUSIEST_WORK = 10000001


def requested_seeds(seed_requests: DataFrame) -> DataFrame:
    """(work_id) distinct non-null seeds named by the requests."""
    return seed_requests.where(F.col("work_id").isNotNull()).select("work_id").distinct()


def sparse_items(model: SparseModel) -> DataFrame:
    """Every corpus work as a sparse vector (id, idx, val, norm)."""
    return S.sparse_vectors(model.features, model.column_index(), model.index)


def dense_items(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("work_id").alias("id"), "vector")


def _known(seeds: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    ids = items.select(F.col("id").alias("work_id"))
    return (items.join(seeds.withColumnRenamed("work_id", "id"), "id", "left_semi"),
            seeds.join(ids, "work_id", "left_anti"))


def sparse_cosine(model: SparseModel, seeds: DataFrame) -> DataFrame:
    """(seed_id, work_id, score) for every known seed and every other corpus work."""
    items = sparse_items(model)
    seed_vecs, _ = _known(seeds, items)
    return S.score_pairs(seed_vecs, items, "sparse")


def recommend_sparse(model: SparseModel, seeds: DataFrame, n: int = DEFAULT_N) -> Recommendations:
    """Each known seed's n most similar other works with display columns; unknown seeds are
    returned separately."""
    items = sparse_items(model)
    seed_vecs, unknown = _known(seeds, items)
    ranked = S.top_neighbours(seed_vecs, items, "sparse", n)
    return Recommendations(S.attach_display(ranked, model.index), unknown)


def _for_one(recs: Recommendations, work_id: int) -> DataFrame:
    if not recs.unknown_seeds.isEmpty():
        raise LookupError(f"work {work_id} is unknown")
    return recs.rows.drop("seed_id")


def recommend_work(model: SparseModel, work_id: int, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` works most similar to one work; raises LookupError when it is unknown."""
    seed = model.index.sparkSession.createDataFrame([(work_id,)], "work_id long")
    return _for_one(recommend_sparse(model, seed, n), work_id)


def recommend_point(vectors: DataFrame, work_id: int, n: int = DEFAULT_N) -> DataFrame:
    """The same by the vector collection; raises LookupError when the work has no point."""
    seed = vectors.sparkSession.createDataFrame([(work_id,)], "work_id long")
    return _for_one(recommend_dense(vectors, seed, n), work_id)


def dense_cosine(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    items = dense_items(vectors)
    seed_vecs, _ = _known(seeds, items)
    return S.score_pairs(seed_vecs, items, "dense")


def recommend_dense(vectors: DataFrame, seeds: DataFrame, n: int = DEFAULT_N) -> Recommendations:
    items = dense_items(vectors)
    seed_vecs, unknown = _known(seeds, items)
    ranked = S.top_neighbours(seed_vecs, items, "dense", n)
    return Recommendations(S.attach_display(ranked, vectors.select("work_id", *PAYLOAD)), unknown)


def answer_requests(seed_requests: DataFrame, items: DataFrame, display: DataFrame, kind: str,
                    default_n: int = DEFAULT_N) -> DataFrame:
    """One ranked list per request, of the request's own size (null means ``default_n``).

    A seed is ranked once, to the largest size that its own requests ask for; each request then
    takes its prefix, so requests for the same seed share one ranking.
    """
    sized = (seed_requests.where(F.col("work_id").isNotNull())
             .select("request_id", "work_id", F.coalesce("n", F.lit(default_n)).alias("size"))
             .where(F.col("size") >= 1))
    largest = sized.groupBy(F.col("work_id").alias("id")).agg(F.max("size").alias("n"))
    ranked = S.rank_all(S.score_pairs(items.join(largest, "id"), items, kind, top_k="n"))
    answered = (sized.withColumnRenamed("work_id", "seed_id")
                .join(ranked, "seed_id").where(F.col("rank") <= F.col("size")))
    return S.attach_display(answered, display, seed_col="request_id")


def neighbour_table(spark: SparkSession, items: DataFrame, display: DataFrame, kind: str,
                    root: str, n: int = DEFAULT_N) -> DataFrame:
    """Every item's n nearest other items, published under ``root`` and read back."""
    ranked = S.top_neighbours(items, items, kind, n)
    store = VersionedStore(spark, root)
    store.write({"neighbours": S.attach_display(ranked, display)})
    return store.read("neighbours")


def _report_unknown(spark: SparkSession, unknown: DataFrame, name: str) -> None:
    """Publish the seeds that could not be answered beside the run's other output."""
    store = VersionedStore(spark, run_dir(spark, name))
    store.write({"unknown_seeds": unknown})
    log.info("unknown seeds written to %s", store.root)


# Jobs over the input tables.

def run_sparse_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    return sparse_cosine(model, requested_seeds(read_table(spark, tables_dir, "seed_requests")))


def run_recommend_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    recs = recommend_sparse(model, requested_seeds(read_table(spark, tables_dir, "seed_requests")))
    _report_unknown(spark, recs.unknown_seeds, "unknown-sparse-seeds")
    return recs.rows


def run_recommend_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten works most similar to the catalogue's busiest work."""
    return recommend_work(trained_model(spark, tables_dir), BUSIEST_WORK)


def run_attach_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense recommendations with the works' current display fields instead of the collection's
    copies; recommended ids that are no longer works are left out."""
    recs = recommend_dense(read_table(spark, tables_dir, "vectors"),
                           requested_seeds(read_table(spark, tables_dir, "seed_requests")))
    current = display_index(read_table(spark, tables_dir, "works"))
    return (recs.rows.select("seed_id", "rank", "work_id", "similarity").join(current, "work_id")
            .select("seed_id", "rank", "work_id", "title", "similarity", "kudos", "words", "complete", "rating", "authors"))


def run_answer_requests_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    return answer_requests(read_table(spark, tables_dir, "seed_requests"), sparse_items(model),
                           model.index, "sparse")


def run_recommend_all_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    return neighbour_table(spark, sparse_items(model), model.index, "sparse",
                           run_dir(spark, "neighbours-sparse"))


def run_dense_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_cosine(read_table(spark, tables_dir, "vectors"),
                        requested_seeds(read_table(spark, tables_dir, "seed_requests")))


def run_recommend_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = recommend_dense(read_table(spark, tables_dir, "vectors"),
                           requested_seeds(read_table(spark, tables_dir, "seed_requests")))
    _report_unknown(spark, recs.unknown_seeds, "unknown-dense-seeds")
    return recs.rows


def run_answer_requests_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "vectors")
    return answer_requests(read_table(spark, tables_dir, "seed_requests"), dense_items(vectors),
                           vectors.select("work_id", *PAYLOAD), "dense")


def run_recommend_all_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "vectors")
    return neighbour_table(spark, dense_items(vectors), vectors.select("work_id", *PAYLOAD),
                           "dense", run_dir(spark, "neighbours-dense"))


def sparse_width(model: SparseModel) -> int:
    """Number of feature columns of the model (tag cap + summary cap + metadata)."""
    return model.column_index().agg(F.max("col")).first()[0] + 1


def run_recommend_all_sparse_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest works of every work, searched through a k-means index."""
    from tagloom.operators.ann import approximate_neighbours

    model = trained_model(spark, tables_dir)
    items = sparse_items(model)
    ranked = approximate_neighbours(items, items, "sparse", DEFAULT_N, width=sparse_width(model))
    return S.attach_display(ranked, model.index)


def run_recommend_dense_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest points of each requested seed, through a k-means index."""
    from tagloom.operators.ann import approximate_neighbours

    vectors = read_table(spark, tables_dir, "vectors")
    items = dense_items(vectors)
    seed_vecs, _ = _known(requested_seeds(read_table(spark, tables_dir, "seed_requests")), items)
    ranked = approximate_neighbours(seed_vecs, items, "dense", DEFAULT_N)
    return S.attach_display(ranked, vectors.select("work_id", *PAYLOAD))
