"""Index of the DuckDB SQL stating the expected result kept beside each operator, by query name.

Each statement runs over views named after the input tables and states what the query of
the same name returns; queries whose output holds values left open (new surrogate ids,
insert times, encoder output, JSON layout) have no entry and are checked by properties.
"""

from __future__ import annotations


def expected_sql() -> dict[str, str]:
    from tagloom.operators import corpus_sql as C
    from tagloom.operators import features_sql as F
    from tagloom.operators import maintenance_sql as M
    from tagloom.operators import selection_sql as S
    from tagloom.operators import similarity_sql as R
    from tagloom.plans import reconcile_sql as RC
    from tagloom.plans import reports_sql as P
    from tagloom.sources import landing_sql as L

    return {
        "corpus": C.CORPUS_SQL,
        "join_work_tags": C.JOIN_WORK_TAGS_SQL,
        "inspect_tags": C.INSPECT_TAGS_SQL,
        "clean_tags": C.CLEAN_TAGS_SQL,
        "clean_summary": C.CLEAN_SUMMARY_SQL,
        "embedding_text": C.EMBEDDING_TEXT_SQL,
        "display_payload": C.DISPLAY_PAYLOAD_SQL,
        "tag_tokens": F.TAG_TOKENS_SQL,
        "summary_ngrams": F.SUMMARY_NGRAMS_SQL,
        "length_bucket": F.LENGTH_BUCKET_SQL,
        "metadata_features": F.METADATA_FEATURES_SQL,
        "tag_vocabulary": F.TAG_VOCABULARY_SQL,
        "tag_counts": F.TAG_COUNTS_SQL,
        "summary_vocabulary": F.SUMMARY_VOCABULARY_SQL,
        "summary_tfidf": F.SUMMARY_TFIDF_SQL,
        "block_normalize": F.BLOCK_NORMALIZE_SQL,
        "hybrid_features": F.HYBRID_FEATURES_SQL,
        "train_model": F.HYBRID_FEATURES_SQL,
        "model_roundtrip": F.MODEL_VOCABULARY_SQL,
        "tag_feature_weights": F.TAG_FEATURE_WEIGHTS_SQL,
        "top_tag_features": F.TOP_TAG_FEATURES_SQL,
        "sparse_cosine": R.SPARSE_COSINE_SQL,
        "recommend_sparse": R.RECOMMEND_SPARSE_SQL,
        "answer_requests_sparse": R.ANSWER_REQUESTS_SPARSE_SQL,
        "recommend_all_sparse": R.RECOMMEND_ALL_SPARSE_SQL,
        "dense_cosine": R.DENSE_COSINE_SQL,
        "recommend_dense": R.RECOMMEND_DENSE_SQL,
        "answer_requests_dense": R.ANSWER_REQUESTS_DENSE_SQL,
        "recommend_all_dense": R.RECOMMEND_ALL_DENSE_SQL,
        "skip_bad_records": L.SKIP_BAD_RECORDS_SQL,
        "fresh_records": L.FRESH_RECORDS_SQL,
        "raw_inventory": L.RAW_INVENTORY_SQL,
        "raw_scan": L.RAW_SCAN_SQL,
        "raw_compact": L.RAW_COMPACT_SQL,
        "work_history": L.WORK_HISTORY_SQL,
        "tag_trends": L.TAG_TRENDS_SQL,
        "reconcile_layers": RC.RECONCILE_LAYERS_SQL,
        "split_tags": L.SPLIT_TAGS_SQL,
        "resolve_tag_ids": L.RESOLVE_TAG_IDS_SQL,
        "stale_works": L.STALE_WORKS_SQL,
        "search_candidates": S.SEARCH_CANDIDATES_SQL,
        "language_filter": S.LANGUAGE_FILTER_SQL,
        "flatten_record": S.FLATTEN_RECORD_SQL,
        "popularity_page": S.POPULARITY_PAGE_SQL,
        "ingest_budget": S.INGEST_BUDGET_SQL,
        "ingest_batch": S.INGEST_BATCH_SQL,
        "preview_works": S.PREVIEW_WORKS_SQL,
        "refresh_candidates": S.REFRESH_CANDIDATES_SQL,
        "seed_lookup": M.SEED_LOOKUP_SQL,
        "vector_coverage": M.VECTOR_COVERAGE_SQL,
        "cascade_delete": M.CASCADE_DELETE_SQL,
        "integrity_check": M.INTEGRITY_CHECK_SQL,
        "tables_roundtrip": M.TABLES_ROUNDTRIP_SQL,
        "vector_upsert": M.VECTOR_UPSERT_SQL,
        "run_counts": P.RUN_COUNTS_SQL,
    }
