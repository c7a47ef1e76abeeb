"""DuckDB SQL stating the expected result for the landing area (view work_objects), with the weekly run's
as_of of 2026-10-01 00:00 UTC and a 7-day window."""

from tagloom.schemas import RAW_FIELDS
from tagloom.sources.landing import KEY_PATTERN

AS_OF = "TIMESTAMPTZ '2026-10-01 00:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2026-09-24 00:00:00+00'"

KEY_ID = (f"CASE WHEN regexp_matches(object_key, '{KEY_PATTERN}') "
          f"THEN TRY_CAST(regexp_extract(object_key, '{KEY_PATTERN}', 1) AS BIGINT) END")


def _field(name: str, dtype) -> str:
    jt = f"COALESCE(json_type(body, '$.{name}'), 'MISSING')"
    text = f"json_extract_string(body, '$.{name}')"
    kind = dtype.simpleString()
    if kind in ("int", "bigint"):
        sql_type = "INTEGER" if kind == "int" else "BIGINT"
        value = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.{name}') AS {sql_type}) END"
    elif kind == "string":
        value = f"CASE WHEN {jt} = 'VARCHAR' THEN {text} END"
    elif kind == "boolean":
        value = f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(json_extract(body, '$.{name}') AS BOOLEAN) END"
    else:
        value = (f"CASE WHEN {jt} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN TRY_CAST({text} AS DATE) END")
    return f"CASE WHEN reason IS NULL THEN {value} END AS {name}"


def parsed_sql(source: str = "work_objects") -> str:
    """Rows of ``source`` with key id, reason and the declared raw fields of valid rows."""
    fields = ",\n       ".join(_field(n, t) for n, t in RAW_FIELDS if n != "work_id")
    return f"""
WITH o AS (SELECT object_key, stored_at, body, {KEY_ID} AS key_id,
                  COALESCE(json_valid(body), false) AS ok_json FROM {source}),
t AS (SELECT *, CASE WHEN ok_json THEN json_type(body) END AS root_type,
             CASE WHEN ok_json AND json_type(body) = 'OBJECT'
                  THEN COALESCE(json_type(body, '$.work_id'), 'MISSING') END AS wid_type FROM o),
w AS (SELECT *, CASE WHEN wid_type IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract(body, '$.work_id') AS BIGINT) END AS wid FROM t),
r AS (SELECT object_key, stored_at, body, key_id,
             CASE WHEN key_id IS NULL THEN 'key'
                  WHEN root_type IS DISTINCT FROM 'OBJECT' THEN 'json'
                  WHEN wid IS NULL OR wid <> key_id THEN 'work_id' END AS reason FROM w)
SELECT object_key, stored_at, body, key_id, reason, key_id AS work_id,
       {fields}
FROM r
"""


PARSED_OBJECTS_SQL = parsed_sql()
RECORD_COLUMNS = ", ".join(n for n, _ in RAW_FIELDS)

SKIP_BAD_RECORDS_SQL = f"SELECT object_key, stored_at, body, reason FROM ({PARSED_OBJECTS_SQL}) WHERE reason IS NOT NULL"

FRESH_RECORDS_SQL = f"""
SELECT key_id AS work_id, max(stored_at) AS last_stored_at
FROM (SELECT {KEY_ID} AS key_id, stored_at FROM work_objects) WHERE key_id IS NOT NULL
GROUP BY key_id HAVING max(stored_at) > {CUTOFF}
"""

RAW_INVENTORY_SQL = f"""
SELECT key_id AS work_id, count(*) AS objects, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM (SELECT {KEY_ID} AS key_id, stored_at FROM work_objects) WHERE key_id IS NOT NULL GROUP BY key_id
"""

LATEST_OBJECTS_SQL = """
SELECT object_key, stored_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY stored_at DESC, body DESC) AS k
    FROM work_objects) WHERE k = 1
"""

RAW_COMPACT_SQL = LATEST_OBJECTS_SQL


def latest_work_objects_sql(ids_sql: str | None = None) -> str:
    keep = f"AND key_id IN ({ids_sql})" if ids_sql else ""
    return f"""
SELECT object_key, stored_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY stored_at DESC, body DESC) AS k
    FROM (SELECT *, {KEY_ID} AS key_id FROM work_objects)
    WHERE key_id IS NOT NULL AND object_key = 'works/' || CAST(key_id AS VARCHAR) || '.json' {keep})
WHERE k = 1
"""


def raw_scan_sql(ids_sql: str | None = None) -> str:
    latest = latest_work_objects_sql(ids_sql)
    return (f"WITH latest_objects AS ({latest}) SELECT {RECORD_COLUMNS}, stored_at "
            f"FROM ({parsed_sql('latest_objects')}) WHERE reason IS NULL")


RAW_SCAN_SQL = raw_scan_sql("SELECT work_id FROM works")


def split_commas_sql(expr: str) -> str:
    ws = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    strip = f"regexp_replace(x, '\\A{ws}+|{ws}+\\z', '', 'g')"
    return (f"list_filter(list_transform(string_split({expr}, ','), lambda x: {strip}), "
            f"lambda x: x <> '')")


WORK_HISTORY_SQL = f"""
WITH v AS (SELECT work_id, stored_at, kudos, hits, words FROM ({PARSED_OBJECTS_SQL}) WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY work_id, stored_at ORDER BY body DESC) = 1)
SELECT work_id, CAST(row_number() OVER w AS INTEGER) AS version, stored_at AS valid_from, lead(stored_at) OVER w AS valid_to,
       kudos, hits, words, CAST(kudos AS BIGINT) - lag(kudos) OVER w AS kudos_gain,
       CAST(hits AS BIGINT) - lag(hits) OVER w AS hits_gain, CAST(words AS BIGINT) - lag(words) OVER w AS words_gain
FROM v WINDOW w AS (PARTITION BY work_id ORDER BY stored_at)
"""

SPLIT_TAGS_SQL = f"""
WITH d AS (SELECT DISTINCT object_key, stored_at, body FROM work_objects)
SELECT object_key, stored_at, {split_commas_sql("tags")} AS tags
FROM ({parsed_sql('d')}) WHERE reason IS NULL
"""


def current_names_sql() -> str:
    """(work_id, name) per distinct name of each work's current non-empty tag list."""
    return f"""
SELECT DISTINCT work_id, unnest(names) AS name FROM (
    SELECT work_id, {split_commas_sql("tags")} AS names FROM ({raw_scan_sql()}))
WHERE len(names) > 0
"""


RESOLVE_TAG_IDS_SQL = f"""
SELECT DISTINCT n.work_id, t.id AS tag_id FROM ({current_names_sql()}) n JOIN tags t ON t.name = n.name
"""

STALE_WORKS_SQL = f"""
WITH last AS (SELECT key_id AS work_id, max(stored_at) AS last_stored_at
              FROM (SELECT {KEY_ID} AS key_id, object_key, stored_at FROM work_objects)
              WHERE key_id IS NOT NULL AND object_key = 'works/' || CAST(key_id AS VARCHAR) || '.json'
              GROUP BY key_id)
SELECT w.work_id, w.kudos, l.last_stored_at, l.last_stored_at IS NULL AS never_landed
FROM works w LEFT JOIN last l ON l.work_id = w.work_id
WHERE w.work_id NOT IN (SELECT work_id FROM ({FRESH_RECORDS_SQL}))
"""

TAG_TRENDS_SQL = f"""
WITH v AS (SELECT work_id, stored_at, kudos, {split_commas_sql("tags")} AS names FROM ({PARSED_OBJECTS_SQL}) WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY work_id, stored_at ORDER BY body DESC) = 1),
g AS (SELECT *, CAST(kudos AS BIGINT) - lag(kudos) OVER (PARTITION BY work_id ORDER BY stored_at) AS gain FROM v),
n AS (SELECT CAST(date_trunc('week', stored_at) AS DATE) AS week, work_id, gain, unnest(list_distinct(names)) AS tag FROM g WHERE gain IS NOT NULL)
SELECT week, tag, count(DISTINCT work_id) AS works, CAST(sum(gain) AS BIGINT) AS kudos_gain,
       CAST(row_number() OVER (PARTITION BY week ORDER BY sum(gain) DESC, tag) AS INTEGER) AS rank
FROM n GROUP BY week, tag
"""
