"""Work histories, model drift and the weekly cycle (all records are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom.operators import corpus
from tagloom.operators.embedding import HashingEncoder
from tagloom.operators.ordering import number_rows, with_neighbours
from tagloom.plans import drift, history, ingest, model, reconcile, weekly
from tagloom.plans.load import full_reload, load_weekly
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table, relational
from tagloom.sources.vectors import VectorCollection
from tests.test_load import AS_OF, objects, record


def test_neighbours_across_windows(spark, scratch):
    rows = [(i % 3 or None, 100 - i) for i in range(50)] + [(2, 98)] * 4
    got = with_neighbours(number_rows(spark.createDataFrame(rows, "a int, b int").repartition(5), ["a", "b"], f"{scratch}/rows"),
                          ["a", "b"], rows=4).orderBy("place").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.a, r.b) for r in got] == order and [r.place for r in got] == list(range(54))
    assert [tuple(r.before) if r.before else None for r in got] == [None, *order[:-1]]
    assert [tuple(r.after) if r.after else None for r in got] == [*order[1:], None]


def test_history_of_a_work(spark, scratch):
    at = lambda day: AS_OF + dt.timedelta(days=day)
    rows = [("works/1.json", at(3), record(kudos=7, hits=None, words=5)), ("works/1.json", at(1), record(kudos=9, hits=4, words=5)),
            ("works/01.json", at(2), record(kudos=1)), ("works/1.json", at(2), "{"), ("works/1.json", at(3), record(kudos=7, hits=None, words=5)),
            ("works/2.json", at(1), record(2, kudos=3)), ("stray", at(1), record(kudos=3))]
    got = history.work_history(objects(spark, rows), f"{scratch}/versions").drop("valid_from", "valid_to").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 1, 9, 4, 5, None, None, None), (1, 2, 1, None, None, -8, None, None), (1, 3, 7, None, 5, 6, None, None),
        (2, 1, 3, None, None, None, None, None)]))


def test_periods_have_no_gaps(spark, sf001):
    rows = history.run_work_history(spark, sf001).orderBy("work_id", "version").collect()
    for a, b in zip(rows, [*rows[1:], None]):
        follows = b is not None and b.work_id == a.work_id
        assert a.valid_to == (b.valid_from if follows else None) and (not follows or b.version == a.version + 1)


def test_drift_of_a_model(spark, sf001, scratch):
    old = model.trained_model(spark, sf001)
    new = model.train_model(spark, *load_weekly(spark, sf001), f"{scratch}/model")
    assert {r.status for r in drift.model_drift(old, old).select("status").distinct().collect()} == {"same"}
    there, back = drift.model_drift(old, new), drift.model_drift(new, old)
    swapped = back.select("block", "feature", F.when(F.col("status") == "added", "dropped").when(F.col("status") == "dropped", "added")
                          .otherwise(F.col("status")).alias("status"), F.col("new_rank").alias("old_rank"), F.col("old_rank").alias("new_rank"))
    assert sorted(map(str, there.drop("old_weight", "new_weight").collect())) == sorted(map(str, swapped.collect()))
    assert {"added", "moved"} <= {r.status for r in there.select("status").distinct().collect()}
    assert there.where("block = 'tag' and (old_rank is null) != (old_weight is null)").count() == 0


def test_cycle_goes_on_where_it_stopped(spark, sf001, scratch):
    candidates, base = read_table(spark, sf001, "candidates"), relational(spark, sf001)

    def cycle(root, encoder):
        landing = L.LandingArea(spark, f"{root}/landing", [f"{sf001}/work_objects.parquet"])
        points = VectorCollection(spark, f"{root}/vectors", 8, base=read_table(spark, sf001, "vectors").limit(0))
        return weekly.weekly_cycle(spark, candidates, landing, f"{root}/tables", points, encoder, base=base), landing, points

    def broken():
        raise OSError("made up: the encoder is not there")

    state = lambda landing, points, root: (landing.read().count(), weekly.create_tables(spark, f"{root}/tables").versions(), sorted(map(str, points.read().collect())))
    whole, *rest = cycle(f"{scratch}/whole", HashingEncoder(8))
    expected = state(*rest, f"{scratch}/whole")
    stopped = f"{scratch}/stopped"
    landing = L.LandingArea(spark, f"{stopped}/landing", [f"{sf001}/work_objects.parquet"])
    ingest.ingest_batch(spark, candidates, landing)  # stopped after the first stage
    with pytest.raises(Exception, match="made up"):
        cycle(stopped, broken)  # stopped after the second
    for _ in range(2):
        report, *rest = cycle(stopped, HashingEncoder(8))
        assert report == whole and state(*rest, stopped) == expected
    works = weekly.create_tables(spark, f"{stopped}/tables").read("works")
    assert report.works_landed > 0 and report.points_written == works.count() == rest[1].read().count()


def test_nothing_differs_after_a_full_load(spark, sf001):
    landed = read_table(spark, sf001, "work_objects")
    result = full_reload(landed)
    tables = [t.persist() for t in (result.works, result.tags, result.work_tags)]
    points = corpus.display_payload(tables[0])
    assert reconcile.reconcile_layers(landed, *tables, points).count() == 0
    stale = points.withColumn("kudos", F.col("kudos") + 1)
    assert {(r.layer, r.field) for r in reconcile.reconcile_layers(landed, *tables, stale).collect()} == {("vectors", "kudos")}
