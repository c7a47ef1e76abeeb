"""Every query with expected-result SQL, run at sf0.01 and on the odd tables, against DuckDB."""

import os

import pytest

from tagloom.plans import embed, features, history, ingest, load, model, recommend, reconcile, reports, tables
from tagloom.sql import expected_sql
from tagloom.testing import compare, duckdb_views

RUNS = {
    "corpus": features.run_corpus, "join_work_tags": features.run_join_work_tags,
    "inspect_tags": features.run_inspect_tags, "clean_tags": features.run_clean_tags,
    "clean_summary": features.run_clean_summary, "embedding_text": features.run_embedding_text,
    "display_payload": features.run_display_payload, "tag_tokens": features.run_tag_tokens,
    "summary_ngrams": features.run_summary_ngrams, "length_bucket": features.run_length_bucket,
    "metadata_features": features.run_metadata_features, "tag_vocabulary": features.run_tag_vocabulary,
    "tag_counts": features.run_tag_counts, "summary_vocabulary": features.run_summary_vocabulary,
    "summary_tfidf": features.run_summary_tfidf, "block_normalize": features.run_block_normalize,
    "hybrid_features": features.run_hybrid_features, "train_model": model.run_train_model,
    "model_roundtrip": model.run_model_roundtrip, "tag_feature_weights": model.run_tag_feature_weights,
    "top_tag_features": model.run_top_tag_features, "sparse_cosine": recommend.run_sparse_cosine,
    "recommend_sparse": recommend.run_recommend_sparse,
    "answer_requests_sparse": recommend.run_answer_requests_sparse,
    "recommend_all_sparse": recommend.run_recommend_all_sparse,
    "dense_cosine": recommend.run_dense_cosine, "recommend_dense": recommend.run_recommend_dense,
    "answer_requests_dense": recommend.run_answer_requests_dense,
    "recommend_all_dense": recommend.run_recommend_all_dense,
    "skip_bad_records": load.run_skip_bad_records, "fresh_records": load.run_fresh_records,
    "raw_inventory": load.run_raw_inventory, "raw_scan": load.run_raw_scan,
    "raw_compact": load.run_raw_compact, "split_tags": load.run_split_tags,
    "resolve_tag_ids": load.run_resolve_tag_ids, "stale_works": load.run_stale_works,
    "search_candidates": ingest.run_search_candidates, "language_filter": ingest.run_language_filter,
    "flatten_record": ingest.run_flatten_record, "popularity_page": ingest.run_popularity_page,
    "ingest_budget": ingest.run_ingest_budget, "ingest_batch": ingest.run_ingest_batch,
    "preview_works": ingest.run_preview_works, "refresh_candidates": ingest.run_refresh_candidates,
    "seed_lookup": reports.run_seed_lookup, "vector_coverage": reports.run_vector_coverage,
    "cascade_delete": tables.run_cascade_delete, "integrity_check": tables.run_integrity_check,
    "tables_roundtrip": tables.run_tables_roundtrip, "vector_upsert": embed.run_vector_upsert,
    "work_history": history.run_work_history, "tag_trends": history.run_tag_trends,
    "reconcile_layers": reconcile.run_reconcile_layers, "run_counts": reports.run_counts,
}

QUICK_ON_ODD = ["corpus", "clean_tags", "clean_summary", "summary_tfidf", "hybrid_features",
                "recommend_sparse", "recommend_dense", "skip_bad_records", "raw_scan", "split_tags",
                "work_history", "tag_trends", "reconcile_layers", "popularity_page", "ingest_budget", "integrity_check", "cascade_delete", "flatten_record"]


def test_every_statement_has_a_query():
    assert set(expected_sql()) <= set(RUNS)


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_matches_sql_at_sf001(spark, sf001, name):
    problems = compare(RUNS[name](spark, sf001), duckdb_views(sf001), expected_sql()[name])
    assert not problems, problems


@pytest.mark.parametrize("name", QUICK_ON_ODD)
def test_matches_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    problems = compare(RUNS[name](spark, odd), duckdb_views(odd), expected_sql()[name])
    assert not problems, problems
