"""Recommendations for readers against means of single cosines."""

import math
from collections import defaultdict

from tagloom.plans import readers, recommend
from tagloom.plans.model import trained_model

ITEMS = "id long, idx array<int>, val array<double>, norm double"


def test_mean_of_cosines(spark):
    vectors = {1: {0: 1.0}, 2: {0: 3.0, 1: 4.0}, 3: {1: 2.0}, 4: {}, 5: {0: 1.0, 2: 1.0}, 6: {1: 1.0}}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    items = spark.createDataFrame([(i, list(v), list(v.values()), norm[i]) for i, v in vectors.items()], ITEMS)
    # reader 1 shares its number with a work; reader 9 knows an empty work only; reader 10 none at all
    reads = {1: {2, 3}, 7: {1, 2, 4}, 9: {4}, 10: {99}}
    rows = [(r, w) for r, own in reads.items() for w in own] * 2 + [(1, None), (None, 1)]

    def cosine(a, b):
        dot = sum(x * vectors[b].get(k, 0) for k, x in vectors[a].items())
        return dot / (norm[a] * norm[b]) if dot else 0.0

    for n in (2, 10):
        expected = []
        for reader, own in reads.items():
            known = own & vectors.keys()
            mean = {w: round(sum(cosine(o, w) for o in known) / len(known), 9) for w in vectors.keys() - own} if known else {}
            expected += [(reader, k, w, mean[w]) for k, w in enumerate(sorted(mean, key=lambda w: (-mean[w], w))[:n], 1)]
        got = readers.recommend_readers(spark.createDataFrame(rows, "reader_id long, work_id long"), items, n)
        assert sorted((r.reader_id, r.rank, r.work_id, round(r.score, 9)) for r in got.collect()) == sorted(expected)


def test_reader_of_one_work_gets_its_recommendations(spark, sf001):
    got = defaultdict(list)
    for row in readers.run_recommend_readers(spark, sf001).orderBy("reader_id", "rank").collect():
        got[row.reader_id].append(tuple(row)[1:])
    known = {r.work_id for r in trained_model(spark, sf001).index.collect()}
    own = defaultdict(set)
    for row in spark.read.parquet(f"{sf001}/seed_requests.parquet").collect():
        if row.work_id in known:
            own[row.request_id // 8].add(row.work_id)
    assert got.keys() == own.keys() and all(len(rows) == 10 for rows in got.values())
    assert all(not own[reader] & {row[1] for row in rows} for reader, rows in got.items())
    single = {reader: next(iter(works)) for reader, works in own.items() if len(works) == 1}
    by_seed = defaultdict(list)
    for row in recommend.run_recommend_sparse(spark, sf001).orderBy("seed_id", "rank").collect():
        by_seed[row.seed_id].append(tuple(row)[1:])
    assert all(got[reader] == by_seed[work] for reader, work in single.items())
