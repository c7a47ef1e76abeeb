"""DuckDB SQL stating the expected result for the corpus and its per-work views, over views named after the
tables (works, tags, work_tags).  Patterns are the ones the Spark operators use; DuckDB's
RE2 reads the same escapes.  RE2's \\b is ASCII-only, so the whole-word surname rule uses
explicit non-word neighbours and is applied twice to catch adjacent names."""

from tagloom.functions import text as X

WS = X.WHITESPACE
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A{WS}+|{WS}+\\z', '', 'g')"


STANDALONE_SQL_PATTERN = "(?i)(?:" + "|".join(
    f"{first}(?:{WS}+{last})?" for first, last in X.STANDALONE_NAMES) + ")"
SURNAME_SQL_PATTERN = f"(?i)(^|{NON_WORD})(?:{'|'.join(X.SURNAMES)})({NON_WORD}|$)"
PLACEHOLDER_SQL_PATTERN = (f"(?i)\\A{WS}*(?:i{WS}+)?(?:suck|am{WS}+bad){WS}+at{WS}+summar"
                           f"|see{WS}+(?:inside|tags|notes)|what{WS}+it{WS}+says"
                           f"|\\A[^\\n]{{0,{X.SHORT_SUMMARY_CHARS}}}\\n?\\z")


def _surnames_removed(expr: str) -> str:
    once = f"regexp_replace({expr}, '{SURNAME_SQL_PATTERN}', '\\1\\2', 'g')"
    return f"regexp_replace({once}, '{SURNAME_SQL_PATTERN}', '\\1\\2', 'g')"


def clean_tag_list_sql(list_expr: str) -> str:
    """SQL expression cleaning a list of raw tag names."""
    step = f"list_transform({list_expr}, lambda x: {_strip('x')})"
    step = (f"list_filter({step}, lambda x: x <> '' AND "
            f"len(string_split_regex(x, '{WS}+')) <= {X.MAX_TAG_WORDS})")
    step = f"list_filter({step}, lambda x: NOT regexp_full_match(x, '{STANDALONE_SQL_PATTERN}'))"
    collapsed = f"regexp_replace({_surnames_removed('x')}, '{WS}+', ' ', 'g')"
    step = f"list_transform({step}, lambda x: {_strip(collapsed)})"
    step = f"list_filter({step}, lambda x: length(x) >= {X.MIN_TAG_CHARS})"
    return f"list_transform({step}, lambda x: replace(replace(x, ' ', '_'), '/', '_'))"


def clean_summary_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} = '' OR regexp_matches({expr}, "
            f"'{PLACEHOLDER_SQL_PATTERN}') THEN '' ELSE {_strip(expr)} END")


CORPUS_SQL = """
WITH names AS (
    SELECT DISTINCT wt.work_id, t.name
    FROM work_tags wt JOIN tags t ON t.id = wt.tag_id
    WHERE wt.work_id IN (SELECT work_id FROM works)),
agg AS (SELECT work_id, string_agg(name, ' | ' ORDER BY name) AS tags FROM names GROUP BY work_id)
SELECT w.work_id, w.title, w.summary, w.rating, w.words, w.complete, w.kudos, w.authors,
       COALESCE(agg.tags, '') AS tags
FROM works w LEFT JOIN agg ON agg.work_id = w.work_id
"""

CLEANED_CORPUS_SQL = f"""
SELECT *,
       {clean_tag_list_sql("CASE WHEN tags = '' THEN []::VARCHAR[] ELSE string_split(tags, ' | ') END")} AS clean_tags,
       {clean_summary_sql("summary")} AS clean_summary
FROM ({CORPUS_SQL})
"""

CLEAN_TAGS_SQL = f"SELECT work_id, clean_tags AS cleaned FROM ({CLEANED_CORPUS_SQL})"

CLEAN_SUMMARY_SQL = f"SELECT work_id, clean_summary AS cleaned FROM ({CLEANED_CORPUS_SQL})"

EMBEDDING_TEXT_SQL = f"""
SELECT work_id, {_strip("array_to_string(clean_tags, ' ') || ' ' || clean_summary")} AS text
FROM ({CLEANED_CORPUS_SQL})
"""

DISPLAY_PAYLOAD_SQL = f"""
SELECT work_id, COALESCE(title, '') AS title, COALESCE(kudos, 0) AS kudos,
       COALESCE(words, 0) AS words, COALESCE(complete, false) AS complete,
       COALESCE(rating, '') AS rating, COALESCE(authors, '') AS authors
FROM ({CORPUS_SQL})
"""

JOIN_WORK_TAGS_SQL = """
SELECT w.work_id, wt.tag_id, t.name
FROM works w LEFT JOIN work_tags wt ON wt.work_id = w.work_id LEFT JOIN tags t ON t.id = wt.tag_id
"""

INSPECT_TAGS_SQL = f"""
WITH names AS (
    SELECT DISTINCT wt.work_id, t.name FROM work_tags wt JOIN tags t ON t.id = wt.tag_id),
agg AS (SELECT work_id, list(name ORDER BY name) AS raw_tags FROM names GROUP BY work_id),
raw AS (SELECT w.work_id, w.title, COALESCE(agg.raw_tags, []::VARCHAR[]) AS raw_tags
        FROM works w LEFT JOIN agg ON agg.work_id = w.work_id)
SELECT work_id, title, raw_tags, CAST(len(raw_tags) AS INTEGER) AS raw_count,
       {clean_tag_list_sql("raw_tags")} AS cleaned,
       CAST(len({clean_tag_list_sql("raw_tags")}) AS INTEGER) AS cleaned_count
FROM raw
"""
