"""Erasing all works of authors who ask for removal, wherever the library keeps them.

What is to go is settled and published first.  A run that stops can be started again under its number
and goes on from that list, so it also finds works that only the stores cleaned before had named.

Each store gets a new version without the works; files of earlier versions stay, as everywhere in the
library, until whoever keeps the storage removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import text as X
from tagloom.operators import similarity as S
from tagloom.plans.model import MODEL_TABLES, save_model, trained_model
from tagloom.plans.recommend import BUSIEST_WORK, DEFAULT_N, dense_items
from tagloom.session import ensure_utc, run_dir
from tagloom.sources import landing as L
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import read_table, relational
from tagloom.sources.vectors import COLLECTION


def landed_work(object_key: Column) -> Column:
    """The work that a landed row belongs to by the start of its key; null for none."""
    return F.regexp_extract(object_key, r"^works/([0-9]+)\.json", 1).try_cast("long")


#: The columns by which rows belong to a work, and how each gives the work's id.
OWNERS = {"work_id": F.col, "seed_id": F.col, "object_key": lambda name: landed_work(F.col(name))}


def author_names(authored: DataFrame) -> DataFrame:
    """(work_id, author) per name in the comma-joined ``authors``; empty names are left out."""
    return authored.select("work_id", F.explode(X.split_commas(F.col("authors"))).alias("author")).where("author != ''")


def works_of(authors: DataFrame, objects: DataFrame, works: DataFrame, vectors: DataFrame) -> DataFrame:
    """(work_id) of every work for which a loaded row, a point or any valid landed version names one of
    ``authors`` (author), alone or with others."""
    landed = L.parse_objects(objects).where(F.col("reason").isNull())
    named = reduce(DataFrame.unionByName, (author_names(table.select("work_id", "authors")) for table in (works, vectors, landed)))
    return named.join(authors, "author", "left_semi").select("work_id").distinct()


def rows_held(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(work_id, table_name, rows) of the works in ``erased``, for each table that has rows of them."""
    def count(name: str, table: DataFrame) -> DataFrame:
        owner = next(column for column in OWNERS if column in table.columns)
        counted = table.select(OWNERS[owner](owner).alias("work_id")).groupBy("work_id").agg(F.count("*").alias("rows"))
        return counted.join(erased, "work_id", "left_semi").select("work_id", F.lit(name).alias("table_name"), "rows")
    return reduce(DataFrame.unionByName, (count(*item) for item in tables.items()))


def erase_works(store: VersionedStore, erased: DataFrame) -> bool:
    """Publish all tables of ``store`` together without the rows of ``erased`` works; False, and no new
    version, if there are none."""
    found, kept = False, {}
    for name in store.names():
        kept[name] = table = store.read(name)
        for column in (c for c in OWNERS if c in table.columns):
            ids = erased.select(F.col("work_id").alias("_erased"))
            match = OWNERS[column](column) == F.col("_erased")
            found = found or not table.join(ids, match, "left_semi").isEmpty()
            kept[name] = kept[name].join(ids, match, "left_anti")
    if found:
        store.write(kept)
    return found


def erase_authors(authors: DataFrame, landing: VersionedStore, tables: VersionedStore, collection: VersionedStore,
                  derived: list[VersionedStore], root: str, run: int) -> DataFrame:
    """Erase all works of ``authors`` (author) and return (work_id, table_name, rows): the number of rows
    that each table held of each.

    ``landing`` holds work_objects, ``tables`` the relational tables, ``collection`` the points, and
    ``derived`` saved models and neighbour tables.  ``root`` keeps the list of each ``run``.
    """
    plans = VersionedStore(authors.sparkSession, root)
    if not plans.is_published(run):
        objects, works, points = landing.read("work_objects"), tables.read("works"), collection.read(COLLECTION)
        held = {"work_objects": objects, "works": works, "work_tags": tables.read("work_tags"), "vectors": points}
        plans.write({"removed": rows_held(works_of(authors, objects, works, points), held)}, version=run)
    removed = plans.read("removed", version=run)
    erased = removed.select("work_id").distinct()
    for store in (landing, tables, collection, *derived):
        erase_works(store, erased)
    return removed


def run_erase_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the authors of the busiest work and those of works without a title."""
    ensure_utc(spark)
    root = run_dir(spark, "erasure")
    landing, tables, collection, model, neighbours = (
        VersionedStore(spark, f"{root}/{name}") for name in ("landing", "tables", "vectors", "model", "neighbours"))
    works, tags, work_tags = relational(spark, tables_dir)
    vectors, trained = read_table(spark, tables_dir, "vectors"), trained_model(spark, tables_dir)
    landing.write({"work_objects": read_table(spark, tables_dir, "work_objects")})
    tables.write({"works": works, "tags": tags, "work_tags": work_tags})
    collection.write({COLLECTION: vectors})
    save_model(spark, model.root, {name: getattr(trained, name) for name in MODEL_TABLES})
    points = dense_items(vectors)
    neighbours.write({"neighbours": S.top_neighbours(points, points, "dense", DEFAULT_N)})
    leaving = author_names(works.where((F.col("work_id") == BUSIEST_WORK) | F.col("title").isNull())).select("author").distinct()
    return erase_authors(leaving, landing, tables, collection, [model, neighbours], f"{root}/erased", run=1)
