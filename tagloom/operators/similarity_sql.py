"""DuckDB SQL stating the expected result for scoring and ranking, sparse and dense: a brute-force
feature join over all pairs, with the same tie and rounding rules as the tiled scorer."""

from tagloom.operators.corpus_sql import CORPUS_SQL
from tagloom.operators.features_sql import HYBRID_FEATURES_SQL

DISPLAY_SQL = f"""
SELECT work_id, title, kudos, CAST(COALESCE(words, 0) AS INTEGER) AS words, complete, rating, authors
FROM ({CORPUS_SQL})
"""

SPARSE_SEEDS_SQL = """
SELECT DISTINCT work_id FROM seed_requests
WHERE work_id IS NOT NULL AND work_id IN (SELECT work_id FROM works)
"""


def sparse_scores_sql(seeds_sql: str) -> str:
    return f"""
WITH feat AS ({HYBRID_FEATURES_SQL}),
corpus_ids AS (SELECT work_id FROM works),
norms AS (SELECT c.work_id, COALESCE(sqrt(sum(f.value * f.value)), 0) AS norm
          FROM corpus_ids c LEFT JOIN feat f ON f.work_id = c.work_id GROUP BY c.work_id),
seeds AS ({seeds_sql}),
dots AS (SELECT s.work_id AS seed_id, f2.work_id, sum(f1.value * f2.value) AS dot
         FROM seeds s JOIN feat f1 ON f1.work_id = s.work_id
         JOIN feat f2 ON f2.block = f1.block AND f2.feature = f1.feature AND f2.work_id <> s.work_id
         GROUP BY s.work_id, f2.work_id)
SELECT s.work_id AS seed_id, c.work_id,
       CASE WHEN ns.norm = 0 OR nw.norm = 0 THEN 0.0 ELSE COALESCE(d.dot, 0) / (ns.norm * nw.norm) END AS score
FROM seeds s JOIN corpus_ids c ON c.work_id <> s.work_id
JOIN norms ns ON ns.work_id = s.work_id JOIN norms nw ON nw.work_id = c.work_id
LEFT JOIN dots d ON d.seed_id = s.work_id AND d.work_id = c.work_id
"""


def ranked_sql(scores_sql: str, display_sql: str, n: int = 10) -> str:
    return f"""
WITH r AS (SELECT seed_id, work_id, score,
                  row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, work_id) AS rank
           FROM ({scores_sql}))
SELECT r.seed_id, CAST(r.rank AS INTEGER) AS rank, r.work_id, d.title, round(r.score, 4) AS similarity,
       d.kudos, d.words, d.complete, d.rating, d.authors
FROM r JOIN ({display_sql}) d ON d.work_id = r.work_id WHERE r.rank <= {n}
"""


def answered_sql(scores_sql: str, display_sql: str, known_sql: str) -> str:
    return f"""
WITH r AS (SELECT seed_id, work_id, score,
                  row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, work_id) AS rank
           FROM ({scores_sql})),
q AS (SELECT request_id, work_id, COALESCE(n, 10) AS size FROM seed_requests
      WHERE work_id IS NOT NULL AND COALESCE(n, 10) >= 1 AND work_id IN ({known_sql}))
SELECT q.request_id, CAST(r.rank AS INTEGER) AS rank, r.work_id, d.title,
       round(r.score, 4) AS similarity, d.kudos, d.words, d.complete, d.rating, d.authors
FROM q JOIN r ON r.seed_id = q.work_id AND r.rank <= q.size
JOIN ({display_sql}) d ON d.work_id = r.work_id
"""


SPARSE_COSINE_SQL = sparse_scores_sql(SPARSE_SEEDS_SQL)
RECOMMEND_SPARSE_SQL = ranked_sql(SPARSE_COSINE_SQL, DISPLAY_SQL)
ANSWER_REQUESTS_SPARSE_SQL = answered_sql(SPARSE_COSINE_SQL, DISPLAY_SQL, "SELECT work_id FROM works")
RECOMMEND_ALL_SPARSE_SQL = ranked_sql(sparse_scores_sql("SELECT work_id FROM works"), DISPLAY_SQL)

DENSE_SEEDS_SQL = """
SELECT DISTINCT work_id FROM seed_requests
WHERE work_id IS NOT NULL AND work_id IN (SELECT work_id FROM vectors)
"""

PAYLOAD_SQL = "SELECT work_id, title, kudos, words, complete, rating, authors FROM vectors"


def dense_scores_sql(seeds_sql: str) -> str:
    return f"""
WITH v AS (SELECT work_id, CAST(vector AS DOUBLE[]) AS x FROM vectors),
s AS (SELECT v.* FROM v WHERE work_id IN ({seeds_sql}))
SELECT s.work_id AS seed_id, v.work_id,
       list_dot_product(s.x, v.x) / (sqrt(list_dot_product(s.x, s.x)) * sqrt(list_dot_product(v.x, v.x))) AS score
FROM s JOIN v ON v.work_id <> s.work_id
"""


DENSE_COSINE_SQL = dense_scores_sql(DENSE_SEEDS_SQL)
RECOMMEND_DENSE_SQL = ranked_sql(DENSE_COSINE_SQL, PAYLOAD_SQL)
ANSWER_REQUESTS_DENSE_SQL = answered_sql(DENSE_COSINE_SQL, PAYLOAD_SQL, "SELECT work_id FROM vectors")
RECOMMEND_ALL_DENSE_SQL = ranked_sql(dense_scores_sql("SELECT work_id FROM vectors"), PAYLOAD_SQL)
