"""Checking approximate neighbour lists against exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recall_at_n(approx: DataFrame, exact_scores: DataFrame, n: int = 10) -> float:
    """Share of approximate rows that belong to the exact top n of their seed, where a work
    whose exact score equals the exact n-th score counts as belonging (scores compared after
    rounding to 9 places)."""
    rounded = exact_scores.select("seed_id", "work_id", F.round("score", 9).alias("s"))
    from pyspark.sql import Window

    order = Window.partitionBy("seed_id").orderBy(F.desc("s"), F.asc("work_id"))
    nth = (rounded.withColumn("r", F.row_number().over(order)).where(F.col("r") <= n)
           .groupBy("seed_id").agg(F.min("s").alias("cut")))
    judged = (approx.select("seed_id", "work_id").join(rounded, ["seed_id", "work_id"])
              .join(nth, "seed_id").select((F.col("s") >= F.col("cut")).cast("double").alias("hit")))
    return judged.agg(F.avg("hit")).first()[0]
