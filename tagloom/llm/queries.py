"""The corpus operators over the tables of a folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagloom.llm import (byte_bpe, decontamination, embedding_dedup, language_id, lexical_search, quality_rules, simhash, suffix_dedup,
                         token_counts, toxicity)
from tagloom.session import ensure_checkpoint_dir, run_dir
from tagloom.sources.tables import read_table

TOXIC_CHAIN = ["low_quality", "toxic"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the learned quality rules, with their counts."""
    folder = run_dir(spark, "text-statistics")
    quality_rules.text_statistics(read_table(spark, tables_dir, "documents"), ["doc_id"]).write.parquet(folder)
    judged = quality_rules.judge_quality(spark.read.parquet(folder), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    ensure_checkpoint_dir(spark)
    marked = decontamination.mark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.col("overlap.items")
    return marked.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                         decontamination.is_contaminated(F.col("overlap")).alias("contaminated"))


def run_suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents").withColumn("_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    out = suffix_dedup.remove_repeats(docs, ["doc_id", "_bytes"], run_dir(spark, "anchored-runs"))
    return out.select("doc_id", F.col("_bytes").alias("n_bytes"),
                      (F.col("_bytes") - F.octet_length("deduplicated.kept")).alias("n_removed"),
                      F.size("deduplicated.spans").cast("long").alias("n_spans"),
                      F.sha2("deduplicated.kept", 256).alias("kept_sha256"))


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of whole documents, and which exceed a context of 2,048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), ["doc_id"])
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > 2048).alias("over_limit"))


def run_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines()
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks, ["doc_id"]).select("doc_id", "encoded.*")
    decoded = byte_bpe.decode_ids(encoded, ranks, ["doc_id", "n_tokens", "ids"])
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded.text").cast("binary"), 256).alias("decoded_sha256"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by profiles learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language_id.learn_profiles(docs.filter(~language_id.held_out()))
    found = language_id.identify_language(docs, profiles, ["doc_id"])
    return found.select("doc_id", language_id.held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for each document."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.learn_toxicity(docs, toxicity_labels(read_table(spark, tables_dir, "labels")), TOXIC_CHAIN)
    scored = toxicity.score_toxicity(docs, chain, ["doc_id"])
    p = F.col("toxicity.probabilities")
    return scored.select("doc_id", *[p[k].alias(f"p_{c}") for k, c in enumerate(TOXIC_CHAIN)], (p[1] >= 0.5).alias("toxic"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each document and the group of near-duplicates that it belongs to."""
    ensure_checkpoint_dir(spark)
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def run_embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors of its label each vector nearly equals, and the group that it belongs to."""
    ensure_checkpoint_dir(spark)
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), run_dir(spark, "vector-links"))


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where an item may come from."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), run_dir(spark, "search"))
