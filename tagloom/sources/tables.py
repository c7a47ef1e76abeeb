"""Reading input tables by name with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and conform it to the declared schema.

    Only the declared columns are selected, so Catalyst prunes everything else at the scan.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def relational(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The works, tags and work_tags tables."""
    return (read_table(spark, tables_dir, "works"), read_table(spark, tables_dir, "tags"),
            read_table(spark, tables_dir, "work_tags"))
