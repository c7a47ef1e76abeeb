"""The weekly ingest over the sf0.01 tables: exact round trip of landed bodies and restarts."""

from pyspark.sql import functions as F

from tagloom.functions.records import flatten_columns
from tagloom.operators import selection as SE
from tagloom.plans import ingest as IN
from tagloom.sources import landing as L
from tagloom.sources.tables import read_table


def _landing(spark, sf001, scratch):
    return L.LandingArea(spark, scratch, [f"{sf001}/work_objects.parquet"])


def test_landed_bodies_read_back_unchanged(spark, sf001, scratch):
    cands = read_table(spark, sf001, "candidates")
    landing = _landing(spark, sf001, scratch)
    stored = IN.ingest_batch(spark, cands, landing)
    batch = landing.read().join(stored.select("object_key"), "object_key", "left_semi") \
        .where(F.col("stored_at") == F.lit(IN.WEEKLY_AS_OF).cast("timestamp"))
    parsed = L.parse_objects(batch)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    ranked = SE.best_listings(SE.search_candidates(cands, IN.DEFAULT_LABEL))
    flat = ranked.join(stored.select(F.col("work_id").alias("id")), "id", "left_semi")
    want = sorted(flat.select(*flatten_columns(flat)).collect())
    got = sorted(parsed.select(*L.record_columns()).collect())
    assert got == want and len(got) == stored.count() > 0


def test_restart_lands_nothing_twice(spark, sf001, scratch):
    cands = read_table(spark, sf001, "candidates")
    landing = _landing(spark, sf001, scratch)
    first = IN.ingest_batch(spark, cands, landing).count()
    before = landing.read().count()
    second = IN.ingest_batch(spark, cands, landing).count()
    assert second == first and landing.read().count() == before
    appended = landing.read().where(F.col("stored_at") == F.lit(IN.WEEKLY_AS_OF).cast("timestamp"))
    assert appended.groupBy("object_key").count().where("count > 1").count() == 0
