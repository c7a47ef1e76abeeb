"""Creating, persisting, checking and pruning the relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.operators import maintenance as MT
from tagloom.schemas import RELATIONAL
from tagloom.session import run_dir
from tagloom.sources import fs
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import relational

SCHEMA_LISTING = "table_name string, position int, column_name string, data_type string, nullable boolean"


def schema_listing(spark: SparkSession) -> DataFrame:
    """The declared columns of the three tables, one row per column."""
    rows = [(table, i + 1, f.name, f.dataType.simpleString().upper(), f.nullable)
            for table, schema in RELATIONAL.items() for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_LISTING)


def init_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each missing table empty under ``root``; existing tables are not touched.
    Returns the names of the tables created."""
    created = []
    for name, schema in RELATIONAL.items():
        path = f"{root.rstrip('/')}/{name}"
        if not fs.exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            created.append(name)
    return created


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise when a table lacks a declared column or holds it with another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if have.get(f.name) != f.dataType:
            raise ValueError(f"column {f.name}: expected {f.dataType.simpleString()}, "
                             f"found {have.get(f.name)}")


def run_tables_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables in a new folder, check the given tables against the declared
    schema, and return the declared schema."""
    init_tables(spark, run_dir(spark, "tables"))
    for name, schema in RELATIONAL.items():
        check_schema(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), schema)
    return schema_listing(spark)


def check_same_rows(stored: DataFrame, given: DataFrame, name: str) -> None:
    """Raise when the tables differ in any row or in how often a row occurs."""
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    if digest(stored) != digest(given):
        raise ValueError(f"{name} was not read back as it was written")


def run_tables_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three tables and read them back with declared schemas."""
    store = VersionedStore(spark, run_dir(spark, "tables"))
    works, tags, work_tags = relational(spark, tables_dir)
    given = {"works": works, "tags": tags, "work_tags": work_tags}
    store.write(given)
    for name, df in given.items():
        check_same_rows(store.read(name, RELATIONAL[name]), df, name)
    return store.read("works", RELATIONAL["works"])


def run_cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete untitled works and over-long tags with their links; publish the pruned tables."""
    works, tags, work_tags = relational(spark, tables_dir)
    dead_works, dead_tags = MT.default_deletions(works, tags)
    kept_works, kept_tags, kept_links = MT.cascade_delete(works, tags, work_tags, dead_works, dead_tags)
    store = VersionedStore(spark, run_dir(spark, "tables"))
    store.write({"works": kept_works, "tags": kept_tags, "work_tags": kept_links})
    return store.read("work_tags", RELATIONAL["work_tags"])


def run_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.integrity_check(*relational(spark, tables_dir))


