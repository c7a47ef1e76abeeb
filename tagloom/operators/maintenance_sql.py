"""DuckDB SQL stating the expected result for table checks, deletions and reports."""

from tagloom.functions import text as X
from tagloom.operators.corpus_sql import DISPLAY_PAYLOAD_SQL, WS

SEED_LOOKUP_SQL = """
SELECT r.work_id, count(*) AS requests,
       r.work_id IN (SELECT work_id FROM works) AS in_corpus,
       r.work_id IN (SELECT work_id FROM vectors) AS has_vector
FROM seed_requests r WHERE r.work_id IS NOT NULL GROUP BY r.work_id
"""

VECTOR_COVERAGE_SQL = """
SELECT work_id, 'no_vector' AS side FROM works WHERE work_id NOT IN (SELECT work_id FROM vectors)
UNION ALL
SELECT work_id, 'no_work' FROM vectors WHERE work_id NOT IN (SELECT work_id FROM works)
"""

_NAME_WORDS = f"len(string_split_regex(regexp_replace(name, '\\A{WS}+|{WS}+\\z', '', 'g'), '{WS}+'))"

CASCADE_DELETE_SQL = f"""
SELECT wt.work_id, wt.tag_id FROM work_tags wt
WHERE wt.work_id NOT IN (SELECT work_id FROM works WHERE title IS NULL)
  AND wt.tag_id NOT IN (SELECT id FROM tags
                        WHERE regexp_replace(name, '\\A{WS}+|{WS}+\\z', '', 'g') <> ''
                          AND {_NAME_WORDS} > {X.MAX_TAG_WORDS})
"""

INTEGRITY_CHECK_SQL = """
SELECT 'works' AS table_name, 'null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS rows
FROM works WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'works', 'null', 'work_id', NULL, count(*) FROM works WHERE work_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'tags', 'null', 'id', NULL, count(*) FROM tags WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'tags', 'null', 'name', NULL, count(*) FROM tags WHERE name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'work_tags', 'null', 'work_id', NULL, count(*) FROM work_tags WHERE work_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'work_tags', 'null', 'tag_id', NULL, count(*) FROM work_tags WHERE tag_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'works', 'duplicate', 'id', CAST(id AS VARCHAR), count(*) FROM works WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'works', 'duplicate', 'work_id', CAST(work_id AS VARCHAR), count(*) FROM works WHERE work_id IS NOT NULL GROUP BY work_id HAVING count(*) > 1
UNION ALL SELECT 'tags', 'duplicate', 'id', CAST(id AS VARCHAR), count(*) FROM tags WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tags', 'duplicate', 'name', name, count(*) FROM tags WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'work_tags', 'duplicate', 'work_id,tag_id', CAST(work_id AS VARCHAR) || ':' || CAST(tag_id AS VARCHAR), count(*)
    FROM work_tags WHERE work_id IS NOT NULL AND tag_id IS NOT NULL GROUP BY work_id, tag_id HAVING count(*) > 1
UNION ALL SELECT 'work_tags', 'orphan', 'work_id', CAST(work_id AS VARCHAR), count(*) FROM work_tags
    WHERE work_id IS NOT NULL AND work_id NOT IN (SELECT work_id FROM works WHERE work_id IS NOT NULL) GROUP BY work_id
UNION ALL SELECT 'work_tags', 'orphan', 'tag_id', CAST(tag_id AS VARCHAR), count(*) FROM work_tags
    WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT id FROM tags WHERE id IS NOT NULL) GROUP BY tag_id
"""

TABLES_ROUNDTRIP_SQL = "SELECT * FROM works"

VECTOR_UPSERT_SQL = f"""
SELECT v.work_id, v.vector, p.title, p.kudos, p.words, p.complete, p.rating, p.authors
FROM vectors v JOIN ({DISPLAY_PAYLOAD_SQL}) p ON p.work_id = v.work_id WHERE len(v.vector) = 384
UNION ALL
SELECT v.* FROM vectors v WHERE v.work_id NOT IN (SELECT work_id FROM works) OR len(v.vector) <> 384
"""
