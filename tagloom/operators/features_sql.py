"""DuckDB SQL stating the expected result for the sparse feature stages, with default parameters."""

from tagloom.functions import metadata as M
from tagloom.functions import text as X
from tagloom.operators.corpus_sql import CLEANED_CORPUS_SQL, CORPUS_SQL
from tagloom.operators.features import DEFAULT_PARAMS as P

TAG_TOKENS_SQL = f"""
WITH t AS (SELECT work_id, regexp_extract_all(lower(array_to_string(clean_tags, ' ')),
                                              '{X.TAG_TOKEN_PATTERN}') AS toks
           FROM ({CLEANED_CORPUS_SQL}))
SELECT work_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

SUMMARY_NGRAMS_SQL = f"""
WITH t AS (SELECT work_id, regexp_extract_all(lower(clean_summary), '{X.SUMMARY_TOKEN_PATTERN}') AS toks
           FROM ({CLEANED_CORPUS_SQL})),
terms AS (SELECT work_id, unnest(list_concat(toks, list_transform(range(1, len(toks)),
                 lambda i: toks[i] || ' ' || toks[i + 1]))) AS term FROM t)
SELECT work_id, term, CAST(count(*) AS INTEGER) AS tf FROM terms GROUP BY work_id, term
"""

LENGTH_BUCKET_EXPR = (f"CASE WHEN words IS NULL OR words <= {M.LENGTH_BOUNDS[0]} THEN 0.0::DOUBLE "
                      f"WHEN words <= {M.LENGTH_BOUNDS[1]} THEN 1.0::DOUBLE / 3 "
                      f"WHEN words <= {M.LENGTH_BOUNDS[2]} THEN 2.0::DOUBLE / 3 ELSE 1.0::DOUBLE END")

LENGTH_BUCKET_SQL = f"SELECT work_id, words, {LENGTH_BUCKET_EXPR} AS bucket FROM ({CORPUS_SQL})"

METADATA_FEATURES_SQL = f"""
SELECT work_id, {LENGTH_BUCKET_EXPR} AS words_bucket,
       CASE WHEN complete THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_complete,
       {", ".join(f"CASE WHEN rating = '{value}' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS {name}"
                  for name, value in M.RATING_FEATURES)}
FROM ({CORPUS_SQL})
"""

TAG_TERM_COUNTS_SQL = f"""
SELECT work_id, token AS feature, count(*) AS count FROM ({TAG_TOKENS_SQL}) GROUP BY work_id, token
"""

TAG_VOCABULARY_SQL = f"""
SELECT feature, count(*) AS df, CAST(sum(count) AS BIGINT) AS total
FROM ({TAG_TERM_COUNTS_SQL}) GROUP BY feature HAVING count(*) >= {P.min_df}
ORDER BY total DESC, feature LIMIT {P.tag_max_features}
"""

TAG_COUNTS_SQL = f"""
SELECT c.work_id, c.feature, c.count FROM ({TAG_TERM_COUNTS_SQL}) c
WHERE c.feature IN (SELECT feature FROM ({TAG_VOCABULARY_SQL}))
"""

SUMMARY_VOCABULARY_SQL = f"""
WITH v AS (SELECT term AS feature, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total
           FROM ({SUMMARY_NGRAMS_SQL}) GROUP BY term HAVING count(*) >= {P.min_df}
           ORDER BY total DESC, feature LIMIT {P.summary_max_features}),
n AS (SELECT count(*) AS n FROM works)
SELECT feature, df, total, ln((1 + n.n) / (1.0 + df)) + 1 AS idf FROM v, n
"""

SUMMARY_TFIDF_SQL = f"""
WITH raw AS (SELECT g.work_id, g.term AS feature, (1 + ln(g.tf)) * v.idf AS raw
             FROM ({SUMMARY_NGRAMS_SQL}) g JOIN ({SUMMARY_VOCABULARY_SQL}) v ON v.feature = g.term)
SELECT work_id, feature, raw / sqrt(sum(raw * raw) OVER (PARTITION BY work_id)) AS value FROM raw
"""

META_LONG_SQL = f"""
UNPIVOT ({METADATA_FEATURES_SQL}) ON {", ".join(M.META_FEATURES)} INTO NAME feature VALUE value
"""

BLOCK_NORMALIZE_SQL = f"""
WITH blocks AS (
    SELECT work_id, 'tag' AS block, feature, CAST(count AS DOUBLE) AS value FROM ({TAG_COUNTS_SQL})
    UNION ALL SELECT work_id, 'summary', feature, value FROM ({SUMMARY_TFIDF_SQL})
    UNION ALL SELECT work_id, 'meta', feature, value FROM ({META_LONG_SQL})),
nz AS (SELECT * FROM blocks WHERE value <> 0)
SELECT work_id, block, feature, value / sqrt(sum(value * value) OVER (PARTITION BY work_id, block)) AS value
FROM nz
"""

HYBRID_FEATURES_SQL = f"""
SELECT work_id, block, feature,
       value * CASE block WHEN 'tag' THEN {P.tag_weight} WHEN 'summary' THEN {P.summary_weight}
                          ELSE {P.meta_weight} END AS value
FROM ({BLOCK_NORMALIZE_SQL})
"""

MODEL_VOCABULARY_SQL = f"""
SELECT 'tag' AS block, feature, df, total, CAST(NULL AS DOUBLE) AS idf FROM ({TAG_VOCABULARY_SQL})
UNION ALL SELECT 'summary', feature, df, total, idf FROM ({SUMMARY_VOCABULARY_SQL})
"""

TAG_FEATURE_WEIGHTS_SQL = f"""
SELECT feature, sum(value) AS weight FROM ({HYBRID_FEATURES_SQL}) WHERE block = 'tag' GROUP BY feature
"""

TOP_TAG_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weight DESC, feature) AS INTEGER) AS rank, feature,
       round(weight, 1) AS weight
FROM ({TAG_FEATURE_WEIGHTS_SQL}) ORDER BY weight DESC, feature LIMIT 30
"""
