"""Upserts and loads on hand-made landing rows (all records are made up for the tests)."""

import datetime as dt
import json

import pytest
from tagloom.plans import load as LD
from tagloom.schemas import RAW_FIELDS, TAGS, WORK_OBJECTS, WORK_TAGS
from tagloom.sources import landing as L
from tests.helpers import works_frame

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)


def record(work_id=1, **values):
    base = {n: None for n, _ in RAW_FIELDS}
    base.update(work_id=work_id, title="t", kudos=10, tags="A,B", update_date="2026-01-02")
    base.update(values)
    return json.dumps(base)


def objects(spark, rows):
    return spark.createDataFrame(
        [(k, ts, b) for k, ts, b in rows], WORK_OBJECTS)


@pytest.fixture()
def start(spark):
    works = works_frame(spark, [(7, 1, "t", 10, dt.datetime(2026, 1, 1))],
                        "id long, work_id long, title string, kudos int, insert_at timestamp_ntz")
    tags = spark.createDataFrame([(3, "A"), (4, "B")], TAGS)
    links = spark.createDataFrame([(1, 3), (1, 4)], WORK_TAGS)
    return works, tags, links


def load_one(spark, start, body, stored_at=AS_OF - dt.timedelta(days=1)):
    objs = objects(spark, [("works/1.json", stored_at, body)])
    return LD.incremental_load(*start, objs, AS_OF)


def test_null_overwrites_and_keeps_ids(spark, start):
    res = load_one(spark, start, record(kudos=None, update_date="2001-01-01"))
    w = res.works.first()
    assert w.kudos is None and w.id == 7 and w.insert_at == dt.datetime(2026, 1, 1)
    assert w.update_date == dt.date(2001, 1, 1)


def test_freshness_edge(spark, start):
    edge = AS_OF - dt.timedelta(days=7)
    stale = load_one(spark, start, record(kudos=99), stored_at=edge)
    assert stale.changed is False and stale.works.first().kudos == 10
    fresh = load_one(spark, start, record(kudos=99), stored_at=edge + dt.timedelta(seconds=1))
    assert fresh.works.first().kudos == 99


def test_new_work_gets_new_id_and_invalid_latest_is_quarantined(spark, start):
    day = AS_OF - dt.timedelta(days=1)
    objs = objects(spark, [
        ("works/2.json", day, record(2, title="new")),
        ("works/3.json", day, record(3)),
        ("works/3.json", day + dt.timedelta(hours=1), '{"work_id": 3, "title": "torn'),
        ("works/4.json", day, record("4")),
    ])
    res = LD.incremental_load(*start, objs, AS_OF)
    works = {r.work_id: r for r in res.works.collect()}
    assert set(works) == {1, 2}
    assert works[2].id > 7 and works[2].insert_at == AS_OF.replace(tzinfo=None)
    assert sorted(r.reason for r in res.quarantine.collect()) == ["json", "work_id"]


def test_rerun_gives_same_tables(spark, start, scratch):
    objs = objects(spark, [("works/2.json", AS_OF - dt.timedelta(days=2), record(2, tags="X,Y")),
                           ("works/1.json", AS_OF - dt.timedelta(days=2), record(tags="Z"))])
    a = LD.load_job(spark, objs, start, scratch + "/a", AS_OF)
    b = LD.load_job(spark, objs, start, scratch + "/b", AS_OF)
    for name in ("works", "tags", "work_tags"):
        assert sorted(a.read(name).collect()) == sorted(b.read(name).collect())


def test_no_fresh_record_publishes_nothing(spark, start, scratch):
    objs = objects(spark, [("works/1.json", AS_OF - dt.timedelta(days=30), record(kudos=5))])
    store = LD.load_job(spark, objs, start, scratch, AS_OF)
    assert store.current() is None


def test_record_validation_reasons(spark):
    t = AS_OF
    objs = objects(spark, [("works/1.json", t, record()), ("works/x.json", t, record()),
                           ("works/1.json", t, ""), ("works/1.json", t, "[1]"),
                           ("works/2.json", t, record(1)), ("works/1.json", t, record(1.0)),
                           ("works/1.json", t, json.dumps({"work_id": 1, "words": "12", "title": 5}))])
    got = [r.reason for r in L.parse_objects(objs).collect()]
    assert got == [None, "key", "json", "json", "work_id", "work_id", None]
    last = L.parse_objects(objs).collect()[-1]
    assert last.words is None and last.title is None


def test_latest_fresh_objects_equals_full_history(spark, data_root):
    import os

    from tagloom.sources.tables import read_table

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
        objs = read_table(spark, path, "work_objects")
        fresh = L.fresh_records(objs, AS_OF).select("work_id")
        assert sorted(L.latest_fresh_objects(objs, AS_OF).collect()) == \
            sorted(L.latest_work_objects(objs, fresh).collect())


def test_latest_fresh_objects_with_a_zero_padded_key(spark):
    old = AS_OF - dt.timedelta(days=30)
    objs = objects(spark, [("works/8.json", old, record(8, kudos=1)),
                           ("works/008.json", AS_OF - dt.timedelta(days=1), record(8, kudos=2))])
    got = L.latest_fresh_objects(objs, AS_OF).collect()
    assert [(r.object_key, r.stored_at.replace(tzinfo=None)) for r in got] == \
        [("works/8.json", old.replace(tzinfo=None))]


def test_text_after_the_object_is_rejected(spark):
    bodies = {'{"work_id":1}] junk': "json", '{"work_id":1}],[2': "json", '{"work_id":1},{"work_id":1}': "json", '{"work_id":1} ': None,
              '\n{"work_id":1}': None, "[1]": "json", '{"work_id":1': "json", '{"work_id":1},"x"] ': "json", "": "json"}
    got = L.parse_objects(objects(spark, [("works/1.json", AS_OF, b) for b in bodies])).collect()
    assert {r.body: r.reason for r in got} == bodies


def test_load_keeps_earlier_rejects(spark, start, scratch):
    at = AS_OF - dt.timedelta(days=1)
    rows = [("works/1.json", at, record(kudos=11)), ("works/2.json", at, "{")]
    LD.load_job(spark, objects(spark, rows), start, scratch, AS_OF)
    later = [("works/3.json", AS_OF, "no object"), *rows]
    store = LD.load_job(spark, objects(spark, later), start, scratch, AS_OF + dt.timedelta(days=1))
    assert sorted(r.object_key for r in store.read("quarantine").collect()) == ["works/2.json", "works/3.json"]
    store = LD.load_job(spark, objects(spark, [("works/1.json", AS_OF, record(kudos=12))]), start, scratch, AS_OF)
    assert store.read("quarantine").count() == 2 and store.read("works").first().kudos == 12


def test_filtered_records_are_parsed_once(spark):
    valid = L.parse_objects(objects(spark, [("works/1.json", AS_OF, record(authors="ann"))])).where("reason is null")
    authors = valid.select("work_id", "authors")
    assert [tuple(r) for r in authors.collect()] == [(1, "ann")]
    assert authors._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
