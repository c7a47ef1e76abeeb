"""Ranking, budget and preview on hand-made candidate listings (made up for the tests)."""

import datetime as dt

from tagloom.operators import selection as SE
from tagloom.schemas import CANDIDATES, WORK_OBJECTS

LABEL = "P/Q"
AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def listing(i, kudos, language="English"):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return (i, f"w{i}", language, [LABEL], ts, ts, 1, 100, 1, True, [], 0, 0, kudos, "Mature",
            False, "s", [], ["t"], [], [{"username": "u"}])


def ranked(spark, rows):
    return SE.global_rank(SE.best_listings(SE.search_candidates(spark.createDataFrame(rows, CANDIDATES), LABEL)))


def fresh(spark, ids):
    objs = spark.createDataFrame([(f"works/{i}.json", AS_OF - dt.timedelta(days=1), "{}") for i in ids],
                                 WORK_OBJECTS)
    from tagloom.sources.landing import fresh_records
    return fresh_records(objs, AS_OF)


def test_rank_order_nulls_first_and_repeats(spark):
    rows = [listing(1, 5), listing(2, None), listing(3, 9), listing(3, 9), listing(4, 9)]
    got = [(r.rank, r.id) for r in ranked(spark, rows).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 3), (3, 4), (4, 1)]


def test_budget_reads_whole_pages(spark):
    rows = [listing(i, 100 - i) for i in range(1, 7)]
    sel = SE.ingest_budget(ranked(spark, rows), fresh(spark, []), page_size=2, cap=3)
    assert sorted(r.id for r in sel.collect()) == [1, 2, 3, 4]


def test_budget_skips_fresh(spark):
    rows = [listing(i, 100 - i) for i in range(1, 7)]
    sel = SE.ingest_budget(ranked(spark, rows), fresh(spark, [1]), page_size=2, cap=3)
    assert sorted(r.id for r in sel.collect()) == [2, 3, 4]


def test_preview_limit_before_language(spark):
    rows = [listing(1, 50, "Deutsch"), listing(2, 40), listing(3, 30)]
    got = SE.preview_works(spark.createDataFrame(rows, CANDIDATES), LABEL, n=2)
    assert [r.work_id for r in got.collect()] == [2]


def test_global_rank_matches_single_sort(spark):
    rows = [listing(i, (i * 37) % 11 if i % 5 else None) for i in range(1, 200)]
    got = [(r.rank, r.id) for r in ranked(spark, rows).collect()]
    listings = SE.best_listings(SE.search_candidates(spark.createDataFrame(rows, CANDIDATES), LABEL))
    want = [(r.rank, r.id) for r in SE.top_ranked(listings, 1000).collect()]
    assert sorted(got) == sorted(want)


def test_budget_cut_equals_ranking_everything(spark):
    rows = [listing(i, (i * 37) % 11 if i % 5 else None, "English" if i % 3 else "Deutsch") for i in range(1, 200)]
    everything = {r.id: r.rank for r in ranked(spark, rows).collect() if r.language == "English" and r.id not in (2, 7, 100)}
    for cap in (1, 25, 40, 128, 500):
        got = SE.ingest_budget(ranked(spark, rows), fresh(spark, [2, 7, 100]), page_size=7, cap=cap).collect()
        last = sorted(everything.values())[min(cap, len(everything)) - 1]
        end = -(-last // 7) * 7 if cap <= len(everything) else 1000
        assert {(r.id, r.rank, r.page) for r in got} == {(i, r, -(-r // 7)) for i, r in everything.items() if r <= end}
