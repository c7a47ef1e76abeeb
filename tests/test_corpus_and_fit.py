"""Gathering tag names for the corpus, and what a fit of the sparse model reads again."""

from tagloom.operators import corpus as C
from tagloom.operators import features as FE
from tests.helpers import works_frame


def tables(spark):
    works = works_frame(spark, [(1, 1), (2, 2), (3, 3)], "id long, work_id long")
    tags = spark.createDataFrame([(1, "slow burn"), (2, "angst"), (3, "angst")], "id long, name string")
    links = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 9), (7, 1)]
    return works, tags, spark.createDataFrame(links, "work_id long, tag_id long")


def test_names_are_gathered_in_one_aggregation(spark):
    corpus = C.corpus(*tables(spark)).select("work_id", "tags")
    assert sorted(map(tuple, corpus.collect())) == [(1, "angst | slow burn"), (2, "slow burn"), (3, "")]
    assert corpus._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_fit_keeps_its_vocabularies(spark):
    kept = []
    fitted = FE.fit_features(C.corpus(*tables(spark)), keep=lambda df: kept.append(df) or df)
    for vocabulary in (fitted.tag_vocabulary, fitted.summary_vocabulary):
        assert any(df is vocabulary for df in kept)
