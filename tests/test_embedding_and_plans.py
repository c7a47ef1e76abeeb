"""Embedding against a brute-force encoding, the vector upsert rules and plan checks."""

import numpy as np
import pytest

from tagloom.operators import embedding as EM
from tagloom.plans import features
from tagloom.schemas import VECTORS
from tagloom.sources.vectors import upsert_points


def test_embed_texts_matches_brute_force(spark):
    texts = ["Slow_Burn dragons guard", "", "café FOX fox", "a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "work_id long, text string").repartition(3)
    got = {r.work_id: np.array(r.vector) for r in EM.embed_texts(df, EM.HashingEncoder(16), 16, 2).collect()}
    raw = EM.HashingEncoder(16)()(texts)
    for i, row in enumerate(raw):
        n = np.linalg.norm(row)
        want = row / n if n > 0 else row
        assert got[i] == pytest.approx(want.astype(np.float32), abs=1e-6)
    assert np.linalg.norm(got[1]) == 0.0
    assert np.linalg.norm(got[0]) == pytest.approx(1.0, abs=1e-6)


def test_upsert_rejects_wrong_width(spark):
    old = spark.createDataFrame([(1, [1.0, 0.0], "a", 1, 1, True, "r", "x"),
                                 (2, [0.0, 1.0], "b", 2, 2, True, "r", "y")], VECTORS)
    new = spark.createDataFrame([(2, [0.5, 0.5], "B", 9, 9, False, "R", "Y"),
                                 (1, [1.0], "A", 0, 0, False, "", ""),
                                 (3, [0.0, 1.0], "c", 3, 3, True, "r", "z")], VECTORS)
    after, rejected = upsert_points(old, new, 2)
    got = {r.work_id: r.title for r in after.collect()}
    assert got == {1: "a", 2: "B", 3: "c"}
    assert [r.work_id for r in rejected.collect()] == [1]


@pytest.mark.parametrize("run", [features.run_corpus, features.run_hybrid_features, features.run_summary_tfidf])
def test_feature_plans_stay_in_the_jvm(spark, sf001, run):
    plan = run(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_texts_are_encoded_in_a_streaming_map(spark):
    texts = spark.range(0, 500, 1, 1).selectExpr("id as work_id", "if(id % 9 = 0, null, 'fox') as text")
    vectors = EM.embed_texts(texts, EM.HashingEncoder(8), 8, 50)
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    # A map passes vectors on batch by batch; a column function holds all those of its input batch.
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
    assert [r.work_id for r in vectors.orderBy("work_id").collect()] == list(range(500))
