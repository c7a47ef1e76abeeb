"""Training, saving and loading the sparse hybrid model.

The model is four tables joined by key: the vocabulary (with each feature's column number),
the weighted features, the display index and the parameters.  They are written as one
version of a store and published together, so a reader never sees a half-written model.
"""

from __future__ import annotations

import inspect
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions import metadata, text
from tagloom.functions.metadata import META_FEATURES
from tagloom.operators import corpus as C
from tagloom.operators import features as FE
from tagloom.session import Persisted, ensure_utc, run_dir, shared_dir
from tagloom.sources import fs
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import relational

MODEL_TABLES = ("vocabulary", "features", "index", "params")


def column_index(vocabulary: DataFrame, params: FE.FeatureParams) -> DataFrame:
    """(block, feature, col): tag columns first, then summary columns, then the six metadata
    columns.  The vocabulary is capped, so the window runs over a bounded table."""
    spark = vocabulary.sparkSession
    offset = F.when(F.col("block") == "tag", F.lit(0)).otherwise(F.lit(params.tag_max_features))
    order = Window.partitionBy("block").orderBy(F.desc("total"), F.asc("feature"))
    ranked = vocabulary.select("block", "feature",
                               (F.row_number().over(order) - 1 + offset).cast("int").alias("col"))
    base = params.tag_max_features + params.summary_max_features
    meta = spark.createDataFrame([("meta", name, base + i) for i, name in enumerate(META_FEATURES)],
                                 "block string, feature string, col int")
    return ranked.unionByName(meta)


def fit_model(corpus_df: DataFrame, params: FE.FeatureParams = FE.DEFAULT_PARAMS,
              keep=lambda df: df) -> dict[str, DataFrame]:
    fitted = FE.fit_features(corpus_df, params, keep)
    vocab = FE.model_vocabulary(fitted)
    cols = column_index(vocab, params)
    vocab_with_cols = vocab.join(cols, ["block", "feature"], "left")
    spark = corpus_df.sparkSession
    return {
        "vocabulary": vocab_with_cols.select("block", "feature", "df", "total", "idf", "col"),
        "features": fitted.hybrid,
        "index": C.display_index(corpus_df),
        "params": spark.createDataFrame(params.as_rows(), "name string, value string"),
    }


@dataclass
class SparseModel:
    vocabulary: DataFrame
    features: DataFrame
    index: DataFrame
    params: DataFrame

    def column_index(self) -> DataFrame:
        spark = self.vocabulary.sparkSession
        p = {r["name"]: r["value"] for r in self.params.collect()}
        base = int(p["tag_max_features"]) + int(p["summary_max_features"])
        meta = spark.createDataFrame([("meta", n, base + i) for i, n in enumerate(META_FEATURES)],
                                     "block string, feature string, col int")
        return self.vocabulary.select("block", "feature", "col").unionByName(meta)


def save_model(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    return VersionedStore(spark, root).write({name: tables[name] for name in MODEL_TABLES})


def load_model(spark: SparkSession, root: str, version: int | None = None) -> SparseModel:
    store = VersionedStore(spark, root)
    return SparseModel(*(store.read(name, version=version) for name in MODEL_TABLES))


def train_model(spark: SparkSession, works: DataFrame, tags: DataFrame, work_tags: DataFrame,
                root: str, params: FE.FeatureParams = FE.DEFAULT_PARAMS) -> SparseModel:
    """Fit from the relational tables, publish the model under ``root`` and return it as read
    back from storage."""
    corpus_df = C.corpus(works, tags, work_tags)
    with Persisted() as keep:
        save_model(spark, root, fit_model(corpus_df, params, keep))
    return load_model(spark, root)


def model_root(spark: SparkSession, tables_dir: str,
               params: FE.FeatureParams = FE.DEFAULT_PARAMS) -> str:
    """The model folder for these input tables, parameters and rules: a new table file, a rewrite,
    other parameters or any change to the code that cleans texts and builds features give
    another folder."""
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("works", "tags", "work_tags")]
    rules = "".join(inspect.getsource(module) for module in (text, metadata, C, FE))
    key = fs.fingerprint(spark, paths, repr(params) + rules)
    return f"{shared_dir(spark)}/tagloom/models/{key}"


def trained_model(spark: SparkSession, tables_dir: str,
                  params: FE.FeatureParams = FE.DEFAULT_PARAMS) -> SparseModel:
    """The published model of these input tables, trained first if there is none yet."""
    ensure_utc(spark)
    root = model_root(spark, tables_dir, params)
    if VersionedStore(spark, root).current() is None:
        works, tags, work_tags = relational(spark, tables_dir)
        return train_model(spark, works, tags, work_tags, root, params)
    return load_model(spark, root)


def run_train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and publish a new model version; returns its saved feature rows."""
    ensure_utc(spark)
    works, tags, work_tags = relational(spark, tables_dir)
    model = train_model(spark, works, tags, work_tags, model_root(spark, tables_dir))
    return model.features.select("work_id", "block", "feature", "value")


def run_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and reload; returns the vocabulary as read back."""
    ensure_utc(spark)
    works, tags, work_tags = relational(spark, tables_dir)
    root = run_dir(spark, "model")
    corpus_df = C.corpus(works, tags, work_tags)
    with Persisted() as keep:
        save_model(spark, root, fit_model(corpus_df, keep=keep))
    loaded = load_model(spark, root)
    return loaded.vocabulary.select("block", "feature", "df", "total", "idf")


def run_tag_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.tag_feature_weights(trained_model(spark, tables_dir).features)


def run_top_tag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.top_tag_features(FE.tag_feature_weights(trained_model(spark, tables_dir).features))
