"""Topics against the plain definition: centres are sums of unit vectors, and points lie nearest to their own."""

from collections import defaultdict

import numpy as np

from tagloom.operators.topics import group_points, place_points
from tagloom.plans import topics
from tagloom.sources.store import VersionedStore

POINTS = "work_id long, vector array<float>"


def check_grouping(vectors, rows, max_astray=0.01):
    """Each work has one topic, its similarity is right and few have a nearer centre; returns the members."""
    members = defaultdict(list)
    for row in rows:
        members[row.topic].append(row.work_id)
    assert sorted(w for own in members.values() for w in own) == sorted(vectors)
    assert sorted(members) == list(range(1, len(members) + 1))
    unit = {w: np.asarray(v, float) / np.linalg.norm(v) for w, v in vectors.items()}
    centres = {t: sum(unit[w] for w in own) for t, own in members.items()}
    centres = {t: c / np.linalg.norm(c) for t, c in centres.items()}
    assert all(abs(r.similarity - unit[r.work_id] @ centres[r.topic]) < 1e-9 for r in rows)
    astray = sum(max(unit[r.work_id] @ c for c in centres.values()) > r.similarity + 1e-5 for r in rows)
    assert astray <= max_astray * len(rows)
    return members


def best_of_many(unit, k, runs=20):
    """The highest mean similarity of plain runs from random starts."""
    best, rng = 0.0, np.random.default_rng(3)
    for _ in range(runs):
        centres = unit[rng.choice(len(unit), k, replace=False)]
        for _ in range(50):
            topic = (unit @ centres.T).argmax(1)
            sums = np.array([unit[topic == t].sum(0) if (topic == t).any() else centres[t] for t in range(k)])
            centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        best = max(best, (unit @ centres.T).max(1).mean())
    return best


def test_topics_of_the_collection(spark, sf001):
    rows = topics.run_browse_topics(spark, sf001).collect()
    vectors = {r.work_id: r.vector for r in spark.read.parquet(f"{sf001}/vectors.parquet").select("work_id", "vector").collect()}
    assert len(check_grouping(vectors, rows)) == 20
    unit = np.array([np.asarray(v) / np.linalg.norm(v) for v in vectors.values()])
    assert np.mean([r.similarity for r in rows]) >= 0.9 * best_of_many(unit, 20)


def test_known_groups_whatever_their_lengths(spark):
    rng = np.random.default_rng(1)
    axes = np.eye(6)[:4]
    vectors = {k: ((axes[k % 4] + rng.normal(0, 0.05, 6)) * 10.0 ** rng.integers(-3, 4)).astype("float32").tolist() for k in range(200)}
    points = spark.createDataFrame(list(vectors.items()), POINTS)
    members = check_grouping(vectors, place_points(points, group_points(points, 6, 4)).collect())
    assert sorted(sorted(own) for own in members.values()) == [list(range(k, 200, 4)) for k in range(4)]


def test_fewer_directions_than_topics(spark):
    vectors = {1: [1.0, 0.0], 2: [3.0, 0.0], 3: [0.0, 2.0], 4: [-1.0, 0.0], 5: [0.0, 2.0]}
    points = spark.createDataFrame(list(vectors.items()), POINTS)
    members = check_grouping(vectors, place_points(points, group_points(points, 2, 20)).collect())
    assert sorted(members.values()) == [[1, 2], [3, 5], [4]]
    assert {r.topic for r in place_points(points, group_points(points, 2, 1)).collect()} == {1}


def test_points_without_direction(spark):
    odd = [(1, None), (2, [0.0, 0.0]), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0])]
    some = spark.createDataFrame([*odd, (7, [1.0, 1.0]), (8, [1.0, -1.0])], POINTS)
    got = {r.work_id: (r.topic, round(r.similarity, 9)) for r in place_points(some, group_points(some, 2, 3)).collect()}
    assert all(got[k] == (1, 0.0) for k in range(1, 7)) and {got[7], got[8]} == {(1, 1.0), (2, 1.0)}
    none = spark.createDataFrame(odd, POINTS)
    assert {(r.topic, r.similarity) for r in place_points(none, group_points(none, 2, 3)).collect()} == {(1, 0.0)}
    assert place_points(none.limit(0), group_points(none.limit(0), 2, 3)).isEmpty()


def test_new_works_join_saved_topics(spark, scratch):
    first = spark.createDataFrame([(1, [1.0, 0.1]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.1, 1.0])], POINTS)
    more = spark.createDataFrame([(5, [5.0, 0.2]), (6, [0.0, 0.3])], POINTS)
    store = VersionedStore(spark, scratch)
    before = {r.work_id: r for r in topics.browse_topics(store, first, 2, 2).collect()}
    centres = topics.saved_grouping(store).centres
    after = {r.work_id: r for r in topics.browse_topics(store, first.union(more), 2, 2).collect()}
    assert {k: after[k] for k in before} == before and after.keys() == {1, 2, 3, 4, 5, 6}
    assert after[5].topic == before[1].topic and after[6].topic == before[3].topic
    assert np.array_equal(centres, topics.saved_grouping(store).centres)
    # a work that was embedded again changes its topic
    topics.join_topics(store, spark.createDataFrame([(1, [0.0, 1.0])], POINTS))
    moved = {r.work_id: r.topic for r in store.read("topic_members").collect()}
    assert moved[1] == before[3].topic and len(moved) == 6
