"""The history of every work, from the versions of its record that were landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions import text as X
from tagloom.operators.ordering import number_rows, with_neighbours
from tagloom.session import ensure_utc, run_dir
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table

FIGURES = ["kudos", "hits", "words"]


def work_history(objects: DataFrame, folder: str, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per version of a work: when it held, its figures, and what they gained over the version before.

    Versions are the valid rows of a work; of those landed at the same time the one with the greatest
    body counts.  The last version has no end.  Versions of all works are ordered together by ranges and
    compared with the row before, so a work with very many versions is spread over many tasks.
    ``folder`` takes the ordered versions.  ``more`` names further fields of the record to return.
    """
    valid = L.parse_objects(objects).where(F.col("reason").isNull())
    versions = (valid.groupBy("work_id", "stored_at").agg(F.max(F.struct("body", *FIGURES, *more)).alias("v"))
                .select("work_id", F.col("stored_at").alias("valid_from"), *[f"v.{c}" for c in [*FIGURES, *more]]))
    ordered = number_rows(versions, ["work_id", "valid_from"], folder)
    first = ordered.groupBy("work_id").agg(F.min("place").alias("first"))
    beside = with_neighbours(ordered, ["work_id", "valid_from", *FIGURES]).join(first, "work_id")
    of_work = lambda side, column: F.when(F.col(f"{side}.work_id") == F.col("work_id"), F.col(f"{side}.{column}"))
    gains = [(F.col(c).cast("long") - of_work("before", c)).alias(f"{c}_gain") for c in FIGURES]
    return beside.select("work_id", (F.col("place") - F.col("first") + 1).cast("int").alias("version"), "valid_from",
                         of_work("after", "valid_from").alias("valid_to"), *FIGURES, *gains, *more)


def run_work_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return work_history(read_table(spark, tables_dir, "work_objects"), run_dir(spark, "history"))


def tag_trends(objects: DataFrame, folder: str) -> DataFrame:
    """(week, tag, works, kudos_gain, rank): what the versions landed in each week, from Monday on, gained
    in kudos for every tag that they list, the largest gain first.

    Gains are summed for each work before they are for each tag, so that a work with very many versions
    counts once.  A first version has no gain and does not count.
    """
    gained = work_history(objects, folder, ("tags",)).where(F.col("kudos_gain").isNotNull())
    listed = gained.select(F.to_date(F.date_trunc("week", "valid_from")).alias("week"), "work_id", "kudos_gain",
                           F.explode(F.array_distinct(X.split_commas(F.col("tags")))).alias("tag"))
    tags = (listed.groupBy("week", "tag", "work_id").agg(F.sum("kudos_gain").alias("gain"))
            .groupBy("week", "tag").agg(F.count("*").alias("works"), F.sum("gain").alias("kudos_gain")))
    order = Window.partitionBy("week").orderBy(F.desc("kudos_gain"), "tag")
    return tags.withColumn("rank", F.row_number().over(order).cast("int"))


def run_tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tag_trends(read_table(spark, tables_dir, "work_objects"), run_dir(spark, "history"))
