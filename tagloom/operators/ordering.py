"""Numbering rows, and reading their neighbours, in a given order without sorting them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_ROWS = 4096


def number_rows(rows: DataFrame, order: list[str], folder: str, into: str = "place") -> DataFrame:
    """``rows``, written under ``folder``, with their place from 0 in the ascending order of the columns
    ``order``, nulls first.  Rows that are equal in them get different places.

    Ranges of rows are sorted apart.  Only the sizes of the ranges, one row each, go to the driver.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn(into, F.monotonically_increasing_id()).write.parquet(folder)
    spark = rows.sparkSession
    rows = spark.read.parquet(folder)
    part = F.shiftright(into, 33).alias("_range")  # the id's upper bits; the lower ones count the range's rows
    sizes = sorted(map(tuple, rows.groupBy(part).count().collect()))
    before = zip([k for k, _ in sizes], accumulate([n for _, n in sizes], initial=0))
    offsets = spark.createDataFrame(list(before), "_range long, _before long")
    placed = rows.withColumn("_range", part).join(F.broadcast(offsets), "_range")
    return placed.withColumn(into, F.col(into).bitwiseAND((1 << 33) - 1) + F.col("_before")).drop("_range", "_before")


def with_neighbours(numbered: DataFrame, columns: list[str], place: str = "place", rows: int = WINDOW_ROWS) -> DataFrame:
    """``numbered`` with structs ``before`` and ``after`` that hold ``columns`` of the rows one place
    earlier and later, null at the ends.

    Windows cover ``rows`` places each, however often a key occurs; the rows on either side of a
    window's edge go to both windows.
    """
    own = F.floor(F.col(place) / rows)
    shared = numbered.withColumn("_own", own).withColumn(
        "_window", F.explode(F.array_distinct(F.array(*[F.floor((F.col(place) + d) / rows) for d in (-1, 0, 1)]))))
    order, beside = Window.partitionBy("_window").orderBy(place), F.struct(*columns)
    return (shared.withColumns({"before": F.lag(beside).over(order), "after": F.lead(beside).over(order)})
            .where(F.col("_window") == F.col("_own")).drop("_window", "_own"))
