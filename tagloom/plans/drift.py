"""What changed between two versions of the sparse model: features that came, went or moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.operators.features import tag_feature_weights
from tagloom.plans.load import load_weekly
from tagloom.plans.model import MODEL_TABLES, SparseModel, load_model, save_model, train_model, trained_model
from tagloom.session import run_dir


def ranked_features(model: SparseModel) -> DataFrame:
    """(block, feature, rank, weight): a feature's place in its vocabulary by total count, and what a
    tag weighs over all works.  Vocabularies are capped, so each window holds a bounded number of rows."""
    order = Window.partitionBy("block").orderBy(F.desc("total"), "feature")
    weights = tag_feature_weights(model.features).withColumn("block", F.lit("tag"))
    return (model.vocabulary.select("block", "feature", F.row_number().over(order).cast("int").alias("rank"))
            .join(weights, ["block", "feature"], "left"))


def model_drift(old: SparseModel, new: SparseModel) -> DataFrame:
    """One row per feature of either model: 'added', 'dropped', 'moved' in rank or the 'same', with its
    rank and weight in both."""
    side = lambda model, name: ranked_features(model).select(
        "block", "feature", F.col("rank").alias(f"{name}_rank"), F.col("weight").alias(f"{name}_weight"))
    status = (F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "dropped")
              .when(F.col("old_rank") != F.col("new_rank"), "moved").otherwise("same"))
    return side(old, "old").join(side(new, "new"), ["block", "feature"], "full").select(
        "block", "feature", status.alias("status"), "old_rank", "new_rank", "old_weight", "new_weight")


def run_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models from before and after the weekly load, published side by side and compared as read back."""
    before, root = trained_model(spark, tables_dir), run_dir(spark, "model-versions")
    old = save_model(spark, root, {name: getattr(before, name) for name in MODEL_TABLES})
    train_model(spark, *load_weekly(spark, tables_dir), root)
    return model_drift(load_model(spark, root, old), load_model(spark, root))
