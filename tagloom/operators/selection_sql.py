"""DuckDB SQL stating the expected result for candidate selection (view candidates; work_objects for the
refresh window), with the weekly run's defaults."""

from tagloom.sources.landing_sql import FRESH_RECORDS_SQL, KEY_ID

LABEL = "Ysolde Vantrae/Kestrin Morvath"
PAGE_SIZE = 20
BUDGET = 5000

SEARCH_CANDIDATES_SQL = f"SELECT id, title, language, kudos FROM candidates WHERE list_contains(relationships, '{LABEL}')"

LANGUAGE_FILTER_SQL = "SELECT id, language FROM candidates WHERE language = 'English'"


def flatten_sql(source: str, extra: str = "") -> str:
    return f"""
SELECT {extra} id AS work_id, title, CAST(timezone('UTC', date_published) AS DATE) AS publish_date,
       CAST(timezone('UTC', date_updated) AS DATE) AS update_date, bookmarks, words,
       nchapters AS num_chapters, complete, array_to_string(characters, ',') AS characters, comments,
       hits, kudos, rating, restricted, summary, CAST(len(collections) AS INTEGER) AS collections,
       array_to_string(tags, ',') AS tags,
       CASE WHEN series IS NULL THEN NULL WHEN len(series) = 0 THEN 'Standalone' ELSE series[1].name END AS series,
       array_to_string(list_transform(authors, lambda a: a.username), ',') AS authors
FROM {source}
"""


FLATTEN_RECORD_SQL = flatten_sql("candidates")

RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY kudos DESC NULLS FIRST, id) AS INTEGER) AS rank FROM (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY kudos DESC NULLS FIRST, title, language) AS k
        FROM (SELECT DISTINCT * FROM candidates WHERE list_contains(relationships, '{LABEL}')))
    WHERE k = 1)
"""

POPULARITY_PAGE_SQL = f"SELECT rank, id, title, kudos, language FROM ({RANKED_SQL}) WHERE rank <= {PAGE_SIZE}"

INGEST_BUDGET_SQL = f"""
WITH e AS (SELECT rank, id, row_number() OVER (ORDER BY rank) AS k FROM ({RANKED_SQL})
           WHERE language = 'English' AND id NOT IN (SELECT work_id FROM ({FRESH_RECORDS_SQL}))),
lim AS (SELECT CASE WHEN (SELECT count(*) FROM e) <= {BUDGET} THEN NULL
                    ELSE (SELECT rank FROM e WHERE k = {BUDGET}) END AS r)
SELECT rank, id, CAST(ceil(rank / {PAGE_SIZE}.0) AS INTEGER) AS page FROM e, lim
WHERE lim.r IS NULL OR e.rank <= {PAGE_SIZE} * ceil(lim.r / {PAGE_SIZE}.0)
"""

INGEST_BATCH_SQL = f"""
SELECT id AS work_id, rank, 'works/' || CAST(id AS VARCHAR) || '.json' AS object_key FROM ({INGEST_BUDGET_SQL})
"""

PREVIEW_WORKS_SQL = flatten_sql(f"({RANKED_SQL}) WHERE rank <= 20 AND language = 'English'", "rank,")

REFRESH_CANDIDATES_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM candidates WHERE list_contains(relationships, '{LABEL}')),
landed AS (SELECT DISTINCT key_id AS id FROM (SELECT {KEY_ID} AS key_id, object_key FROM work_objects)
           WHERE key_id IS NOT NULL AND object_key = 'works/' || CAST(key_id AS VARCHAR) || '.json')
SELECT ids.id, ids.id IN (SELECT id FROM landed) AS stale FROM ids
WHERE ids.id NOT IN (SELECT work_id FROM ({FRESH_RECORDS_SQL}))
"""
