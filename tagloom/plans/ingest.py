"""The weekly ingest: choose the next batch of popular English works that were not landed
recently, flatten them and append them to the landing area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.records import flatten_columns, record_body
from tagloom.operators import selection as SE
from tagloom.plans.load import WEEKLY_AS_OF
from tagloom.session import ensure_utc, run_dir
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table

# The relationship label the weekly search asks for.
DEFAULT_LABEL = "Ysolde Vantrae/Kestrin Morvath"
PAGE_SIZE = 20
BUDGET = 5000


def select_batch(candidates: DataFrame, objects: DataFrame, as_of: dt.datetime = WEEKLY_AS_OF,
                 label: str = DEFAULT_LABEL, page_size: int = PAGE_SIZE, cap: int = BUDGET,
                 window: dt.timedelta = L.REFRESH_WINDOW) -> tuple[DataFrame, DataFrame]:
    """(the selected listings with their rank, selected (rank, id, page)) for one weekly run.

    Listings are chosen by a few columns; the others are read for the chosen ones only.
    """
    found = SE.search_candidates(candidates, label)
    keys = SE.best_listings(found.select("id", "title", "language", "kudos"))
    selected = SE.ingest_budget(keys, L.fresh_records(objects, as_of, window), page_size, cap)
    listings = SE.best_listings(found.join(selected.select("id"), "id", "left_semi"))
    return listings.join(selected.select("id", "rank"), "id"), selected


def landing_rows(rows: DataFrame, stored_at: dt.datetime) -> DataFrame:
    """(object_key, stored_at, body, work_id, rank) for the selected listings."""
    flat = rows.select("rank", *flatten_columns(rows))
    return flat.select(L.canonical_key(F.col("work_id")).alias("object_key"),
                       F.lit(stored_at).cast("timestamp").alias("stored_at"),
                       record_body().alias("body"), "work_id", "rank")


def ingest_batch(spark: SparkSession, candidates: DataFrame, landing: L.LandingArea,
                 as_of: dt.datetime = WEEKLY_AS_OF, label: str = DEFAULT_LABEL,
                 page_size: int = PAGE_SIZE, cap: int = BUDGET) -> DataFrame:
    """Land the week's batch and return (work_id, rank, object_key) per stored work.

    The batch is named after ``as_of``, so a restart of the same run lands nothing twice.
    """
    name = "ingest-" + as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    listings, selected = select_batch(candidates, landing.read(without=name), as_of, label, page_size, cap)
    rows = landing_rows(listings, as_of)
    stored = landing.append(rows.select("object_key", "stored_at", "body"), name)
    return (stored.select("object_key", L.key_work_id(F.col("object_key")).alias("work_id"))
            .join(selected.select(F.col("id").alias("work_id"), "rank"), "work_id")
            .select("work_id", "rank", "object_key"))


# Jobs over the input tables.

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "candidates"), read_table(spark, tables_dir, "work_objects")


def _landing(spark: SparkSession, tables_dir: str) -> L.LandingArea:
    return L.LandingArea(spark, run_dir(spark, "landing"),
                         [f"{tables_dir.rstrip('/')}/work_objects.parquet"])


def run_search_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return SE.search_candidates(cands, DEFAULT_LABEL).select("id", "title", "language", "kudos")


def run_language_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return SE.language_filter(cands).select("id", "language")


def run_flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return cands.select(*flatten_columns(cands))


def run_popularity_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return SE.popularity_page(cands, DEFAULT_LABEL, 1, PAGE_SIZE)


def run_ingest_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, objects = _inputs(spark, tables_dir)
    return select_batch(cands, objects)[1]


def run_preview_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return SE.preview_works(cands, DEFAULT_LABEL, 20, PAGE_SIZE)


def run_refresh_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, objects = _inputs(spark, tables_dir)
    return SE.refresh_candidates(cands, objects, DEFAULT_LABEL, WEEKLY_AS_OF)


def run_raw_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the week's selected records to a landing area and return the appended rows."""
    cands, _ = _inputs(spark, tables_dir)
    landing = _landing(spark, tables_dir)
    rows = landing_rows(select_batch(cands, landing.read())[0], WEEKLY_AS_OF)
    return landing.append(rows.select("object_key", "stored_at", "body"), "raw-write")


def run_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands, _ = _inputs(spark, tables_dir)
    return ingest_batch(spark, cands, _landing(spark, tables_dir))
