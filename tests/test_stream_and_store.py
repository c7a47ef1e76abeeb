"""Versioned publication, idempotent appends and the streaming load (records made up)."""

import datetime as dt
import json
import os

from tagloom.plans import load as LD
from tagloom.schemas import RAW_FIELDS, TAGS, WORK_OBJECTS, WORK_TAGS
from tagloom.plans.tables import init_tables
from tagloom.sources.landing import LandingArea, parse_objects
from tagloom.sources.store import VersionedStore
from tagloom.streaming.load_stream import stream_load
from tests.helpers import works_frame

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def body(work_id, kudos, tags="A"):
    rec = {n: None for n, _ in RAW_FIELDS}
    rec.update(work_id=work_id, kudos=kudos, tags=tags, title=f"w{work_id}")
    return json.dumps(rec)


def base(spark):
    works = works_frame(spark, [(1, 1, "w1", 0, dt.datetime(2026, 1, 1))],
                        "id long, work_id long, title string, kudos int, insert_at timestamp_ntz")
    return (works, spark.createDataFrame([(1, "A")], TAGS), spark.createDataFrame([(1, 1)], WORK_TAGS))


def test_store_publishes_versions(spark, scratch):
    store = VersionedStore(spark, scratch)
    assert store.current() is None
    store.write({"t": spark.range(3)})
    store.write({"t": spark.range(5)})
    assert store.current() == 1 and store.read("t").count() == 5
    assert store.write({"t": spark.range(9)}, version=1) == 1
    assert store.read("t").count() == 5


def test_landing_append_is_idempotent(spark, scratch):
    landing = LandingArea(spark, scratch)
    rows = spark.createDataFrame([("works/1.json", T0, body(1, 1))], WORK_OBJECTS)
    landing.append(rows, "batch-a")
    landing.append(rows, "batch-a")
    assert landing.read().count() == 1


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, WORK_OBJECTS).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_stream_late_row_does_not_overwrite(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _write_files(spark, os.path.join(landing, "a"), [[("works/1.json", T0 + dt.timedelta(days=2), body(1, 20, "B"))]])
    works = stream_load(spark, landing, base(spark), os.path.join(scratch, "tables"),
                        os.path.join(scratch, "cp"), max_files_per_trigger=1, timeout_s=300)
    assert works.where("work_id = 1").first().kudos == 20
    _write_files(spark, os.path.join(landing, "b"), [[("works/1.json", T0, body(1, 5)),
                                                      ("works/2.json", T0, body(2, 7))]])
    works = stream_load(spark, landing, base(spark), os.path.join(scratch, "tables"),
                        os.path.join(scratch, "cp"), max_files_per_trigger=1, timeout_s=300)
    got = {r.work_id: r.kudos for r in works.collect()}
    assert got == {1: 20, 2: 7}
    store = VersionedStore(spark, os.path.join(scratch, "tables"))
    assert store.current() == 1


def test_stream_equals_batch_but_for_torn_latest_versions(spark, scratch):
    rows = [("works/1.json", T0 + dt.timedelta(days=25), body(1, 3, "A,C")),
            ("works/3.json", T0 + dt.timedelta(days=26), body(3, 4, "D")),
            ("works/3.json", T0 + dt.timedelta(days=27), "{torn")]
    landing = os.path.join(scratch, "landing")
    _write_files(spark, landing, [rows])
    streamed = stream_load(spark, landing, base(spark), os.path.join(scratch, "tables"),
                           os.path.join(scratch, "cp"), timeout_s=300)
    batch = LD.incremental_load(*base(spark), spark.createDataFrame(rows, WORK_OBJECTS),
                                dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))
    cols = ["work_id", "title", "kudos"]
    # the weekly load skips work 3, whose latest body is torn; the stream keeps its last good version
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted([*map(tuple, batch.works.select(cols).collect()), (3, "w3", 4)])


def test_read_object_files(spark, scratch):
    from tagloom.sources.landing import raw_scan, read_object_files

    folder = os.path.join(scratch, "works")
    os.makedirs(folder)
    with open(os.path.join(folder, "5.json"), "w") as out:
        out.write(body(5, 42))
    with open(os.path.join(folder, "6.json"), "w") as out:
        out.write('{"work_id": 6, "title": ')  # a torn body, made up for the test
    objs = read_object_files(spark, folder)
    assert sorted(r.object_key for r in objs.collect()) == ["works/5.json", "works/6.json"]
    got = raw_scan(objs).collect()
    assert [(r.work_id, r.kudos) for r in got] == [(5, 42)]
    assert got[0].stored_at is not None


def test_store_moves_to_next_free_version(spark, scratch):
    from tagloom.sources import fs

    store = VersionedStore(spark, scratch)
    store.write({"t": spark.range(1)})
    # another writer claims version 1 between our listing and our publication
    fs.create_exclusive(spark, f"{scratch}/_published/{1:012d}", store.folder(0))
    original = store.current
    store.current = lambda: 0
    assert store.write({"t": spark.range(7)}) == 2
    store.current = original
    assert store.read("t").count() == 7


def test_stopped_publication_leaves_no_version(spark, scratch):
    store = VersionedStore(spark, scratch)
    store.write({"t": spark.range(2)})
    # what a job leaves that stops before its marker is complete
    open(os.path.join(scratch, "_published", "_draft"), "w").close()
    assert store.versions() == [0] and store.write({"t": spark.range(3)}) == 1 and store.read("t").count() == 3


def test_new_tags_never_take_the_id_of_a_missing_tag(spark):
    works, tags, _ = base(spark)
    links = spark.createDataFrame([(1, 1), (9, 70)], WORK_TAGS)  # tag 70 is gone
    rows = spark.createDataFrame([("works/1.json", T0, body(1, 3, "A,C"))], WORK_OBJECTS)
    result = LD.apply_records(works, tags, links, rows, T0)
    names = {r.name: r.id for r in result.tags.collect()}
    assert names["A"] == 1 and names["C"] > 70


def test_new_checkpoint_loses_no_batch_and_rejects_stay(spark, scratch):
    root = os.path.join(scratch, "tables")
    for k in range(2):
        landing = os.path.join(scratch, f"landing{k}")
        _write_files(spark, landing, [[(f"works/{k + 2}.json", T0, body(k + 2, k)), (f"stray{k}", T0, "{torn")]])
        works = stream_load(spark, landing, base(spark), root, os.path.join(scratch, f"checkpoint{k}"), timeout_s=300)
    assert sorted(r.work_id for r in works.collect()) == [1, 2, 3]
    assert sorted(r.object_key for r in VersionedStore(spark, root).read("quarantine").collect()) == ["stray0", "stray1"]


def test_text_after_the_object_is_rejected(spark):
    good = body(1, 3)
    bodies = [good, f" {good}\n", good + '{"x":2}', good + " junk }", good + ",null", f"[{good}]", "", None]
    rows = spark.createDataFrame([("works/1.json", T0, b) for b in bodies] + [("works/1.json\n", T0, good), (f"works/{10**30}.json", T0, good)], WORK_OBJECTS)
    assert [r.reason for r in parse_objects(rows).collect()] == [None, None] + ["json"] * 6 + ["key", "work_id"]


def test_init_leaves_existing_tables_alone(spark, scratch):
    spark.createDataFrame([(5, "kept")], TAGS).write.parquet(os.path.join(scratch, "tags"))
    assert sorted(init_tables(spark, scratch)) == ["work_tags", "works"]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "tags")).collect()] == [(5, "kept")]


def test_changes_lie_over_earlier_rows(spark, scratch):
    store = VersionedStore(spark, scratch)
    links = lambda *rows: spark.createDataFrame(rows, WORK_TAGS)
    store.write({"work_tags": links((1, 1), (1, 2), (2, 1), (2, 1)), "tags": spark.createDataFrame([(1, "A")], TAGS)})
    store.write({"work_tags": links((1, 3)), "tags": spark.createDataFrame([(3, "C")], TAGS)}, changes=True)
    store.write({"work_tags": links((1, 4), (1, 5), (3, 1))}, changes=True)
    read = lambda name: sorted(map(tuple, store.read(name).collect()))
    expected = [(1, 4), (1, 5), (2, 1), (2, 1), (3, 1)]
    assert read("work_tags") == expected and read("tags") == [(1, "A"), (3, "C")]
    assert store.read("work_tags", version=1).count() == 3
    store.compact(most=2)
    assert len(store.folders()) == 1 and read("work_tags") == expected and read("tags") == [(1, "A"), (3, "C")]


def test_late_row_does_not_undo_a_weekly_load(spark, scratch):
    root, as_of = os.path.join(scratch, "tables"), T0 + dt.timedelta(days=5)
    newer = spark.createDataFrame([("works/1.json", T0 + dt.timedelta(days=2), body(1, 20, "B"))], WORK_OBJECTS)
    LD.load_job(spark, newer, base(spark), root, as_of)
    landing = os.path.join(scratch, "landing")
    tied = max(body(1, 20, "B"), body(1, 21, "B"))
    _write_files(spark, landing, [[("works/1.json", T0, body(1, 5)), ("works/2.json", T0, body(2, 7))],
                                  [("works/1.json", T0 + dt.timedelta(days=2), body(1, 21, "B"))]])
    works = stream_load(spark, landing, base(spark), root, os.path.join(scratch, "cp"), 1, timeout_s=300)
    assert {r.work_id: r.kudos for r in works.collect()} == {1: json.loads(tied)["kudos"], 2: 7}
    store = VersionedStore(spark, root)
    changed = spark.read.parquet(f"{store.folder()}/works")
    assert changed.where("work_id not in (1, 2)").isEmpty() and len(store.folders()) == 3
