"""Choosing which candidate listings to land: label search, language filter, popularity
ranking, result pages, the weekly budget and the refresh window."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.records import flatten_columns
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources import landing as L

ENGLISH = "English"


def search_candidates(candidates: DataFrame, label: str) -> DataFrame:
    """Listings whose relationships hold exactly ``label``; repeats stay repeated."""
    return candidates.where(F.array_contains("relationships", F.lit(label)))


def language_filter(candidates: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Listings whose language is exactly ``language`` (no trimming, case-sensitive)."""
    return candidates.where(F.col("language") == F.lit(language))


def popularity_key() -> list[Column]:
    """Ranking order: kudos descending with nulls first, then id ascending."""
    return [F.col("kudos").desc_nulls_first(), F.col("id").asc()]


def _sort_struct(df: DataFrame) -> Column:
    """A struct whose ascending order is the popularity order, with the remaining columns as
    tie-breakers; the smallest one is a listing's best row."""
    rest = [c for c in df.columns if c not in ("id", "kudos")]
    return F.struct(F.col("kudos").isNotNull().alias("_has_kudos"),
                    (-F.col("kudos").cast("long")).alias("_neg_kudos"),
                    *[F.col(c) for c in rest], F.col("kudos"))


def best_listings(candidates: DataFrame) -> DataFrame:
    """One row per id: exact repeats collapse and, of differing rows, the best-ranked stays.

    A min over a struct combines map-side, so an id listed very many times costs one partial
    row per partition.
    """
    cols = candidates.columns
    best = candidates.groupBy("id").agg(F.min(_sort_struct(candidates)).alias("m"))
    return best.select(*[F.col("id") if c == "id" else F.col(f"m.{c}").alias(c) for c in cols])


def top_ranked(listings: DataFrame, k: int) -> DataFrame:
    """The k best listings with their rank; a bounded top-k, then a window over k rows."""
    top = listings.orderBy(*popularity_key()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*popularity_key())).cast("int"))


def global_rank(listings: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Rank every listing without a single-partition sort.

    Rows are range-partitioned on the ranking order and numbered inside each partition; the
    numbered rows are checkpointed so that the partition sizes and the rows agree, and each
    partition is offset by the sizes of the partitions before it (one small row per partition).
    """
    ensure_checkpoint_dir(listings.sparkSession)
    ranged = (listings.repartitionByRange(F.col("kudos").desc_nulls_first(), F.col("id").asc())
              .withColumn("_p", F.spark_partition_id()))
    numbered = ranged.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_p").orderBy(*popularity_key()))).checkpoint()
    sizes = numbered.groupBy("_p").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_o", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_p", "_o")
    return (numbered.join(F.broadcast(offsets), "_p")
            .withColumn(rank_col, (F.col("_o") + F.col("_i")).cast("int"))
            .drop("_p", "_i", "_o"))


def popularity_page(candidates: DataFrame, label: str, page: int = 1, page_size: int = 20) -> DataFrame:
    """(rank, id, title, kudos, language) of one result page of the label's listings."""
    listings = best_listings(search_candidates(candidates, label))
    top = top_ranked(listings, page * page_size)
    return (top.where(F.col("rank") > (page - 1) * page_size)
            .select("rank", "id", "title", "kudos", "language"))


def ingest_budget(listings: DataFrame, fresh_ids: DataFrame, page_size: int = 20, cap: int = 5000,
                  language: str = ENGLISH) -> DataFrame:
    """(rank, id, page) of the listings the weekly ingest stores; ``listings`` has one row per id.

    Eligible listings are in ``language`` and not fresh.  Whole pages are read until ``cap``
    eligible listings are taken, so the last page may overshoot; fresh and other-language
    listings use page slots but not budget.  The last eligible listing is found by a top-k and
    only the pages up to it are ranked; all listings are ranked only if the budget covers them.
    """
    keys = listings.select("id", "kudos", "language")
    order = lambda known, less, id_: F.struct(known.alias("known"), less.cast("long").alias("less"), id_.cast("long").alias("id"))
    place = order(F.col("kudos").isNotNull(), -F.coalesce(F.col("kudos").cast("long"), F.lit(0)), F.col("id"))
    eligible = lambda rows: rows.where(F.col("language") == F.lit(language)).join(
        fresh_ids.select(F.col("work_id").alias("id")), "id", "left_anti")
    taken, last = eligible(keys).select(place.alias("p")).orderBy("p").limit(cap).agg(F.count("*"), F.max("p")).first()
    if taken < cap:
        ranked = global_rank(keys)
    else:
        rank = keys.where(place <= order(*map(F.lit, last))).count()
        ranked = top_ranked(keys, page_size * math.ceil(rank / page_size))
    return eligible(ranked).select("rank", "id", F.ceil(F.col("rank") / page_size).cast("int").alias("page"))


def budget_pages(selected: DataFrame, search_hits: int, page_size: int = 20,
                 cap: int = 5000) -> int:
    """Pages read by the ingest: up to the last selected listing when the cap was reached,
    else every page of the search."""
    n = selected.count()
    if n >= cap:
        last = selected.agg(F.max("rank")).first()[0]
        return math.ceil(last / page_size)
    return math.ceil(search_hits / page_size)


def preview_works(candidates: DataFrame, label: str, n: int = 20, page_size: int = 20,
                  language: str = ENGLISH) -> DataFrame:
    """The first ``n`` results of page one, flattened; the language test applies after the limit."""
    listings = best_listings(search_candidates(candidates, label))
    top = top_ranked(listings, min(n, page_size)).where(F.col("language") == F.lit(language))
    return top.select("rank", *flatten_columns(top))


def refresh_candidates(candidates: DataFrame, objects: DataFrame, label: str, as_of,
                       window=L.REFRESH_WINDOW) -> DataFrame:
    """(id, stale): distinct label ids not landed within the window; stale when landed before."""
    ids = search_candidates(candidates, label).select("id").distinct()
    fresh = L.fresh_records(objects, as_of, window).select(F.col("work_id").alias("id"))
    landed = (objects.select(L.key_work_id(F.col("object_key")).alias("id"), "object_key")
              .where(F.col("object_key") == L.canonical_key(F.col("id")))
              .select("id").distinct().withColumn("stale", F.lit(True)))
    return (ids.join(fresh, "id", "left_anti").join(landed, "id", "left")
            .select("id", F.coalesce("stale", F.lit(False)).alias("stale")))
