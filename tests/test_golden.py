"""The five-work example worked out by hand: vocabularies, weights and rankings."""

import pytest

from tagloom.operators import corpus as C
from tagloom.operators import features as FE
from tagloom.plans import model as MO
from tagloom.plans import recommend as R
from tests.helpers import works_frame

EXPECTED = {
    1: [(2, 0.7330), (5, 0.6298), (3, 0.0), (4, 0.0)],
    2: [(1, 0.7330), (3, 0.5776), (5, 0.5493), (4, 0.0)],
    3: [(2, 0.5776), (5, 0.0481), (1, 0.0), (4, 0.0)],
    4: [(1, 0.0), (2, 0.0), (3, 0.0), (5, 0.0)],
    5: [(1, 0.6298), (2, 0.5493), (3, 0.0481), (4, 0.0)],
}


@pytest.fixture(scope="module")
def tables(spark):
    works = works_frame(spark, [
        (1, 1, "w1", "dragons guard the ancient library tonight", 5000, True, "General Audiences"),
        (2, 2, "w2", "dragons guard a hidden valley of dragons", 5001, True, "Mature"),
        (3, 3, "w3", "See inside for the full story of it all", 100001, False, "Mature"),
        (4, 4, "w4", None, 0, None, "Not Rated"),
        (5, 5, "w5", "nobody can guard against winter storms", 30000, True, "Teen And Up Audiences"),
    ], "id long, work_id long, title string, summary string, words int, complete boolean, rating string")
    tags = spark.createDataFrame([(1, "Angst"), (2, "Slow Burn"), (3, "Fluff"), (4, "Rare Tag")],
                                 "id long, name string")
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3), (2, 2), (3, 3), (3, 4), (5, 1), (5, 1)],
                                  "work_id long, tag_id long")
    return works, tags, links


@pytest.fixture(scope="module")
def model(spark, tables, tmp_path_factory):
    return MO.train_model(spark, *tables, str(tmp_path_factory.mktemp("model")))


def test_vocabularies(spark, tables):
    corpus = C.corpus(*tables)
    assert sorted(r.feature for r in FE.tag_vocabulary(corpus).collect()) == ["angst", "fluff", "slow_burn"]
    idf = {r.feature: r.idf for r in FE.summary_vocabulary(corpus).collect()}
    assert idf == pytest.approx({"dragons": 1.693147, "dragons guard": 1.693147, "guard": 1.405465}, abs=1e-6)


def test_tfidf_values(spark, tables):
    rows = FE.summary_tfidf(C.corpus(*tables)).collect()
    got = {(r.work_id, r.feature): r.value for r in rows}
    assert got[(1, "dragons")] == pytest.approx(0.609818, abs=1e-6)
    assert got[(2, "dragons")] == pytest.approx(0.793254, abs=1e-6)
    assert got[(2, "guard")] == pytest.approx(0.388905, abs=1e-6)
    assert got[(5, "guard")] == pytest.approx(1.0)
    assert {w for w, _ in got} == {1, 2, 5}


def test_norms_and_tag_weights(spark, model):
    rows = model.features.collect()
    norms = {}
    for r in rows:
        norms[r.work_id] = norms.get(r.work_id, 0.0) + r.value * r.value
    assert norms == pytest.approx({1: 14, 2: 14, 3: 13, 5: 14})
    weights = {r.feature: r.weight for r in FE.tag_feature_weights(model.features).collect()}
    assert weights == pytest.approx({"angst": 6.853371, "fluff": 4.732051, "slow_burn": 3.853371}, abs=1e-6)


def test_recommendations(spark, model):
    seeds = spark.createDataFrame([(i,) for i in range(1, 6)] + [(99,)], "work_id long")
    recs = R.recommend_sparse(model, seeds)
    got = {}
    for r in recs.rows.orderBy("seed_id", "rank").collect():
        got.setdefault(r.seed_id, []).append((r.work_id, r.similarity))
    assert got == EXPECTED
    assert [r.work_id for r in recs.unknown_seeds.collect()] == [99]


def test_scores_are_symmetric(spark, model):
    seeds = spark.createDataFrame([(i,) for i in range(1, 6)], "work_id long")
    scores = {(r.seed_id, r.work_id): r.score for r in R.sparse_cosine(model, seeds).collect()}
    for (a, b), s in scores.items():
        assert scores[(b, a)] == pytest.approx(s)
    assert all(a != b for a, b in scores)
