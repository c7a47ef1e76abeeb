"""Topics for browsing the vector collection, kept with their centres so that new works can join them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.embedding import EMBEDDING_DIM
from tagloom.operators.topics import Grouping, group_points, place_points
from tagloom.session import Persisted, run_dir
from tagloom.sources.store import VersionedStore
from tagloom.sources.tables import read_table

CENTRES = "topic int, nearest array<double>, centre array<double>"


def regroup(store: VersionedStore, points: DataFrame, topics: int = 20, dim: int = EMBEDDING_DIM) -> None:
    """Group all ``points`` (work_id, vector) anew and publish the topics' centres with every point's topic."""
    with Persisted() as keep:
        points = keep(points.select("work_id", "vector"))
        grouping = group_points(points, dim, topics)
        rows = [(k, *map(np.ndarray.tolist, pair)) for k, pair in enumerate(zip(*grouping), 1)]
        store.write({"topics": store.spark.createDataFrame(rows, CENTRES), "topic_members": place_points(points, grouping)})


def saved_grouping(store: VersionedStore) -> Grouping:
    """The published centres, one for each topic."""
    rows = store.read("topics").orderBy("topic").collect()
    return Grouping(np.array([r["nearest"] for r in rows]), np.array([r["centre"] for r in rows]))


def join_topics(store: VersionedStore, points: DataFrame) -> None:
    """Place ``points`` in the published topics without regrouping.  Works that had a topic already, for
    example before they were embedded again, move to the one that is nearest now."""
    store.write({"topic_members": place_points(points, saved_grouping(store))}, changes=True)


def browse_topics(store: VersionedStore, points: DataFrame, topics: int = 20, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(work_id, topic, similarity) of all works that have a topic.  The first call groups ``points``;
    later ones only place works that are new since."""
    if not store.has("topics"):
        regroup(store, points, topics, dim)
    new = points.join(store.read("topic_members").select("work_id"), "work_id", "left_anti")
    if not new.isEmpty():
        join_topics(store, new)
    return store.read("topic_members")


def run_browse_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of the vector collection with one of 20 topics."""
    return browse_topics(VersionedStore(spark, run_dir(spark, "topics")), read_table(spark, tables_dir, "vectors"))
