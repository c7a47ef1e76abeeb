"""A training corpus from raw documents: toxic ones, near-duplicates, repeated passages and
benchmark passages go, and what is left is encoded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagloom.llm import byte_bpe, decontamination, simhash, suffix_dedup, toxicity
from tagloom.llm.queries import TOXIC_CHAIN, tokenizer_file, toxicity_labels
from tagloom.session import ensure_checkpoint_dir, run_dir
from tagloom.sources.tables import read_table


def fresh() -> str:
    """A column name that no table has."""
    return f"_{uuid.uuid4().hex}"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under one half."""
    chain = toxicity.learn_toxicity(docs, toxicity_labels(read_table(spark, sf_dir, "labels")), TOXIC_CHAIN)
    scored = toxicity.score_toxicity(docs, chain, docs.columns, name := fresh())
    return scored.filter(F.col(name)["probabilities"][1] < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: that with the smallest doc_id.  Of repeated rows one stays, and
    rows without doc_id stay.  Different texts with the same doc_id are different documents."""
    ensure_checkpoint_dir(spark)
    key, rows = fresh(), fresh()
    own = docs.filter("doc_id is not null").withColumn(
        key, F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")))
    found = simhash.near_duplicates(own.select(F.col(key).alias("doc_id"), "text"))
    chosen = found.filter("doc_id = component_id").groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias(rows))
    kept = own.join(chosen, key)
    repeated = kept.filter(F.col(rows) > 1).dropDuplicates([key])
    return kept.filter(F.col(rows) == 1).unionByName(repeated).select(docs.columns).union(docs.filter("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that occur elsewhere too.  A character
    that a passage's end cuts in two goes with it, and documents of which nothing is left go.  A
    null text becomes empty."""
    others = [c for c in docs.columns if c != "text"]
    cut = suffix_dedup.remove_repeats(docs, others, run_dir(spark, "anchored-runs"), name := fresh(), whole_characters=True)
    spans, kept = F.col(name)["spans"], F.col(name)["kept"]
    return cut.filter((F.size(spans) == 0) | (F.octet_length(kept) > 0)).withColumn("text", kept.cast("string")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    ensure_checkpoint_dir(spark)
    marked = decontamination.mark_overlaps(docs, read_table(spark, sf_dir, "benchmark"), docs.columns, name := fresh())
    return marked.filter(~decontamination.is_contaminated(F.col(name))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed in 32 bits each."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines()
    return byte_bpe.encode_texts(docs, ranks, ["doc_id"]).select("doc_id", "encoded.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has written."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
