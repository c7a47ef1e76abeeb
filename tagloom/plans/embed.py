"""Embedding jobs: encode every corpus work's cleaned tags and summary and upsert the
vectors with display payloads into the vector collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import corpus as C
from tagloom.operators.embedding import EMBEDDING_DIM, EncoderFactory, HashingEncoder, embed_texts
from tagloom.plans.features import corpus_of
from tagloom.session import run_dir
from tagloom.sources.tables import read_table
from tagloom.sources.vectors import UpsertResult, VectorCollection

log = logging.getLogger(__name__)


def corpus_points(corpus_df: DataFrame, encoder_factory: EncoderFactory,
                  dim: int = EMBEDDING_DIM) -> DataFrame:
    """One point per corpus work: its embedded text and its display payload."""
    vectors = embed_texts(C.embedding_text(corpus_df), encoder_factory, dim)
    return vectors.join(C.display_payload(corpus_df), "work_id")


def embed_corpus(corpus_df: DataFrame, collection: VectorCollection,
                 encoder_factory: EncoderFactory, version: int | None = None) -> UpsertResult | None:
    """Embed the corpus and upsert the points; logs how many points were written.  With ``version``
    given, nothing is done if that version of the collection is published already."""
    collection.ensure()
    if version is not None and collection.store.is_published(version):
        return None
    result = collection.upsert(corpus_points(corpus_df, encoder_factory, collection.dim), version)
    log.info("%d points written to %s", result.written, collection.store.root)
    return result


def run_embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus texts encoded with the built-in hashing encoder."""
    return embed_texts(C.embedding_text(corpus_of(spark, tables_dir)), HashingEncoder(EMBEDDING_DIM))


def run_vector_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the payload of every point of a corpus work, keeping its vector."""
    vectors = read_table(spark, tables_dir, "vectors")
    collection = VectorCollection(spark, run_dir(spark, "vectors"), EMBEDDING_DIM, base=vectors)
    payload = C.display_payload(corpus_of(spark, tables_dir))
    points = vectors.select("work_id", "vector").join(payload, "work_id")
    return collection.upsert(points).collection


def run_embed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "vectors")
    collection = VectorCollection(spark, run_dir(spark, "vectors"), EMBEDDING_DIM, base=vectors)
    return embed_corpus(corpus_of(spark, tables_dir), collection,
                        HashingEncoder(EMBEDDING_DIM)).collection
