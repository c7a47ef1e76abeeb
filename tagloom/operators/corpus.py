"""The corpus: one row per work with display fields and its tag names, plus the per-work
views built from it (cleaned tags and summary, embedding text, display payload)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions import text as X

CORPUS_COLUMNS = ["work_id", "title", "summary", "rating", "words", "complete", "kudos", "authors"]


def join_work_tags(works: DataFrame, tags: DataFrame, work_tags: DataFrame) -> DataFrame:
    """works left-joined to their links and the linked tag names; untagged works keep one row."""
    links = works.select("work_id").join(work_tags.select("work_id", "tag_id"), "work_id", "left")
    names = tags.select(F.col("id").alias("tag_id"), "name")
    return links.join(names, "tag_id", "left").select("work_id", "tag_id", "name")


def work_tag_names(tags: DataFrame, work_tags: DataFrame) -> DataFrame:
    """(work_id, raw_tags): distinct linked tag names of every linked work, sorted by code point.

    Repeated names are dropped while they are gathered, so a group never holds more names than the
    tag table has, however many links repeat, and no task keeps a table of its pairs beside the groups.
    """
    named = work_tags.select("work_id", "tag_id").join(tags.select(F.col("id").alias("tag_id"), "name"), "tag_id")
    return named.groupBy("work_id").agg(F.array_sort(F.collect_set("name")).alias("raw_tags"))


def corpus(works: DataFrame, tags: DataFrame, work_tags: DataFrame) -> DataFrame:
    """One row per work: display fields as stored and tag names joined by ' | ' ('' if none)."""
    named = work_tag_names(tags, work_tags)
    return (works.select(*CORPUS_COLUMNS)
            .join(named, "work_id", "left")
            .select(*CORPUS_COLUMNS,
                    F.coalesce(F.array_join("raw_tags", X.TAG_SEPARATOR), F.lit("")).alias("tags")))


def clean_tags(corpus_df: DataFrame, **params) -> DataFrame:
    """(work_id, cleaned): each work's tag string split on ' | ' and cleaned."""
    return corpus_df.select("work_id", X.clean_tags(X.split_tag_string(F.col("tags")), **params)
                            .alias("cleaned"))


def clean_summary(corpus_df: DataFrame, **params) -> DataFrame:
    """(work_id, cleaned): placeholder and very short summaries blanked, the rest stripped."""
    return corpus_df.select("work_id", X.clean_summary(F.col("summary"), **params).alias("cleaned"))


def cleaned_corpus(corpus_df: DataFrame) -> DataFrame:
    """The corpus with cleaned tags and summary beside the stored fields."""
    return corpus_df.select(
        "*",
        X.clean_tags(X.split_tag_string(F.col("tags"))).alias("clean_tags"),
        X.clean_summary(F.col("summary")).alias("clean_summary"))


def inspect_tags(works: DataFrame, tags: DataFrame, work_tags: DataFrame) -> DataFrame:
    """Each work's sorted distinct raw tag names beside the cleaned tags, with both counts."""
    named = work_tag_names(tags, work_tags)
    raw = F.coalesce(F.col("raw_tags"), F.array().cast("array<string>"))
    return (works.select("work_id", "title").join(named, "work_id", "left")
            .select("work_id", "title", raw.alias("raw_tags"))
            .select("work_id", "title", "raw_tags", F.size("raw_tags").alias("raw_count"),
                    X.clean_tags(F.col("raw_tags")).alias("cleaned"))
            .withColumn("cleaned_count", F.size("cleaned")))


def embedding_text(corpus_df: DataFrame) -> DataFrame:
    """(work_id, text): cleaned tags, a space, the cleaned summary; stripped."""
    return cleaned_corpus(corpus_df).select(
        "work_id", X.embedding_text(F.col("clean_tags"), F.col("clean_summary")).alias("text"))


def display_payload(corpus_df: DataFrame) -> DataFrame:
    """Display fields stored with a work's vector, defaulting missing values to '', 0 or false."""
    return corpus_df.select(
        "work_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("kudos", F.lit(0)).cast("int").alias("kudos"),
        F.coalesce("words", F.lit(0)).cast("int").alias("words"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("rating", F.lit("")).alias("rating"),
        F.coalesce("authors", F.lit("")).alias("authors"))


def corpus_defaults(corpus_df: DataFrame) -> DataFrame:
    """The corpus with '' for missing summaries and tags, and 0 for missing word counts."""
    return corpus_df.withColumns({"summary": F.coalesce("summary", F.lit("")), "tags": F.coalesce("tags", F.lit("")),
                                  "words": F.coalesce("words", F.lit(0)).cast("int")})


def display_index(corpus_df: DataFrame) -> DataFrame:
    """Columns shown beside a recommendation: stored values, words with null as 0."""
    return corpus_df.select("work_id", "title", "kudos",
                            F.coalesce("words", F.lit(0)).cast("int").alias("words"),
                            "complete", "rating", "authors")
