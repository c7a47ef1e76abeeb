"""DuckDB SQL stating the expected result for the weekly figures, with the weekly run's defaults."""

from tagloom.operators.features_sql import MODEL_VOCABULARY_SQL
from tagloom.operators.selection_sql import BUDGET, INGEST_BUDGET_SQL, LABEL, PAGE_SIZE
from tagloom.sources.landing_sql import FRESH_RECORDS_SQL, raw_scan_sql

RUN_COUNTS_SQL = f"""
WITH hits AS (SELECT count(DISTINCT id) AS n FROM candidates WHERE list_contains(relationships, '{LABEL}')),
st AS (SELECT count(*) AS n, max(rank) AS r FROM ({INGEST_BUDGET_SQL})),
loaded AS (SELECT count(*) AS n FROM ({raw_scan_sql(f"SELECT work_id FROM ({FRESH_RECORDS_SQL})")})),
corpus AS (SELECT count(*) AS n FROM works),
vec AS (SELECT count(*) AS n FROM vectors),
vocab AS (SELECT count(*) AS n FROM ({MODEL_VOCABULARY_SQL}))
SELECT hits.n AS search_hits,
       CAST(CASE WHEN st.n >= {BUDGET} THEN ceil(st.r / {PAGE_SIZE}.0)
                 ELSE ceil(hits.n / {PAGE_SIZE}.0) END AS BIGINT) AS pages_read,
       st.n AS works_stored, loaded.n AS works_loaded, corpus.n AS corpus_works, vec.n AS vectors,
       vocab.n + 6 AS feature_columns
FROM hits, st, loaded, corpus, vec, vocab
"""
