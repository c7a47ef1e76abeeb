"""Jobs that build the corpus and each feature stage from the relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.metadata import length_bucket
from tagloom.operators import corpus as C
from tagloom.operators import features as FE
from tagloom.sources.tables import relational


def corpus_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.corpus(*relational(spark, tables_dir))


def run_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_of(spark, tables_dir)


def run_corpus_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.corpus_defaults(corpus_of(spark, tables_dir))


def run_join_work_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.join_work_tags(*relational(spark, tables_dir))


def run_inspect_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.inspect_tags(*relational(spark, tables_dir))


def run_clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_tags(corpus_of(spark, tables_dir))


def run_clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_summary(corpus_of(spark, tables_dir))


def run_embedding_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.embedding_text(corpus_of(spark, tables_dir))


def run_display_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.display_payload(corpus_of(spark, tables_dir))


def run_tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.tag_tokens(corpus_of(spark, tables_dir))


def run_summary_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.summary_ngrams(corpus_of(spark, tables_dir))


def run_length_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_of(spark, tables_dir).select("work_id", "words",
                                               length_bucket(F.col("words")).alias("bucket"))


def run_metadata_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.metadata_features(corpus_of(spark, tables_dir))


def run_tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.tag_vocabulary(corpus_of(spark, tables_dir))


def run_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.tag_counts(corpus_of(spark, tables_dir))


def run_summary_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.summary_vocabulary(corpus_of(spark, tables_dir))


def run_summary_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.summary_tfidf(corpus_of(spark, tables_dir))


def run_block_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.fit_features(corpus_of(spark, tables_dir)).normalized


def run_hybrid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.fit_features(corpus_of(spark, tables_dir)).hybrid
