"""Erasure of authors' works (records made up for the test)."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tagloom.plans import erasure
from tagloom.schemas import RAW_FIELDS, TAGS, WORK_OBJECTS, WORK_TAGS
from tagloom.sources.store import VersionedStore
from tests.helpers import works_frame

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def landed(key, work_id, authors):
    return (key, T0, json.dumps({name: None for name, _ in RAW_FIELDS} | {"work_id": work_id, "authors": authors}))


@pytest.fixture()
def stores(spark, scratch):
    landing, tables, points, model = (VersionedStore(spark, f"{scratch}/{name}") for name in ("landing", "tables", "points", "model"))
    landing.write({"work_objects": spark.createDataFrame([
        landed("works/1.json", 1, "Ann"), landed("works/1.json", 1, "Ann"), ("works/1.json.bak", T0, "{torn"), ("works/01.json", T0, ""),
        landed("works/2.json", 2, "Bob, Ann "), landed("works/2.json", 2, "Bob"), landed("works/3.json", 3, "ann,Annie"),
        landed("works/4.json", 5, "Ann"), landed("works/11.json", 11, None), ("stray", T0, "")], WORK_OBJECTS)})
    works = works_frame(spark, [(1, 1, "Zoe"), (2, 2, "Bob"), (3, 3, ""), (6, 6, "Cy,Ann")], "id long, work_id long, authors string")
    tables.write({"works": works, "tags": spark.createDataFrame([(1, "A")], TAGS),
                  "work_tags": spark.createDataFrame([(1, 1), (1, 1), (3, 1), (7, 1)], WORK_TAGS)})
    points.write({"points": spark.createDataFrame([(3, "Annie"), (7, "Ann"), (8, "")], "work_id long, authors string")})
    model.write({"neighbours": spark.createDataFrame([(1, 3), (3, 1), (3, 8)], "seed_id long, work_id long"), "params": spark.range(2)})
    return landing, tables, points, [model]


EXPECTED = {(1, "work_objects", 4), (1, "works", 1), (1, "work_tags", 2), (2, "work_objects", 2), (2, "works", 1),
            (6, "works", 1), (7, "work_tags", 1), (7, "vectors", 1)}


@pytest.mark.parametrize("stopped_after", [None, 0, 1, 2])
def test_works_go_from_every_store(spark, scratch, stores, monkeypatch, stopped_after):
    ann = spark.createDataFrame([("Ann",)], "author string")
    if stopped_after is not None:
        real, calls = erasure.erase_works, []

        def stopping(*args):
            if len(calls) == stopped_after:
                raise KeyboardInterrupt
            calls.append(args)
            return real(*args)

        monkeypatch.setattr(erasure, "erase_works", stopping)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_authors(ann, *stores, f"{scratch}/erased", 1)
        monkeypatch.undo()
    assert set(map(tuple, erasure.erase_authors(ann, *stores, f"{scratch}/erased", 1).collect())) == EXPECTED
    landing, tables, points, (model,) = stores
    left = lambda store, name, column: sorted(r[0] for r in store.read(name).select(column).collect())
    assert left(landing, "work_objects", "object_key") == ["stray", "works/11.json", "works/3.json", "works/4.json"]
    assert left(tables, "works", "work_id") == [3] and left(tables, "work_tags", "work_id") == [3] and left(tables, "tags", "id") == [1]
    assert left(points, "points", "work_id") == [3, 8]
    assert [tuple(r) for r in model.read("neighbours").collect()] == [(3, 8)] and model.read("params").count() == 2
    versions = [store.current() for store in (landing, tables, points, model)]
    assert erasure.erase_authors(ann, *stores, f"{scratch}/erased", 2).isEmpty()
    assert [store.current() for store in (landing, tables, points, model)] == versions


def plainly_removed(folder: str) -> set:
    """What is to go, found by plain loops."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    names = lambda text: {n.strip() for n in text.split(",")} - {""} if isinstance(text, str) else set()
    works, vectors, objects = read("works"), read("vectors"), read("work_objects")
    leaving = set().union(*(names(w["authors"]) for w in works if w["work_id"] == 10000001 or w["title"] is None))
    authored = [(r["work_id"], r["authors"]) for r in works + vectors]
    for row in objects:
        key = re.fullmatch(r"works/([0-9]+)\.json", row["object_key"])
        try:
            record = json.loads(row["body"])
        except ValueError:
            continue
        if key and isinstance(record, dict) and type(record.get("work_id")) is int and record["work_id"] == int(key[1]):
            authored.append((int(key[1]), record.get("authors")))
    erased = {work for work, text in authored if names(text) & leaving}
    held = Counter((r["work_id"], name) for name, rows in (("works", works), ("vectors", vectors), ("work_tags", read("work_tags"))) for r in rows)
    held.update((int(m[1]), "work_objects") for r in objects if (m := re.match(r"works/([0-9]+)\.json", r["object_key"])))
    return {(work, name, n) for (work, name), n in held.items() if work in erased}


def test_a_catalogue_against_plain_loops(spark, sf001):
    expected = plainly_removed(sf001)
    assert {name for _, name, _ in expected} >= {"work_objects", "works", "work_tags"}
    assert sorted(map(tuple, erasure.run_erase_authors(spark, sf001).collect())) == sorted(expected)
