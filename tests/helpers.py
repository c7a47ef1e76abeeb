"""Building small tables for tests."""

from pyspark.sql import functions as F

from tagloom.schemas import WORKS


def works_frame(spark, rows, columns):
    """A works table from partial rows; unspecified columns are null."""
    df = spark.createDataFrame(rows, columns)
    for f in WORKS.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WORKS.fields])
