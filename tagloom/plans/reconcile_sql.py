"""DuckDB SQL stating where loaded works and points differ from what was landed."""

from tagloom.operators.corpus_sql import CORPUS_SQL, DISPLAY_PAYLOAD_SQL
from tagloom.schemas import WORK_VALUE_COLUMNS
from tagloom.sources.landing_sql import raw_scan_sql, split_commas_sql

_row = "SELECT {0}.work_id, '{1}' AS layer, '{2}' AS field, CAST({0}.{2} AS VARCHAR) AS expected, CAST({3}.{2} AS VARCHAR) AS found FROM {4}".format
_tables = [_row("l", "tables", c, "w", "landed l JOIN works w USING (work_id)") for c in WORK_VALUE_COLUMNS]
_vectors = [_row("d", "vectors", c, "v", "payload d JOIN vectors v USING (work_id)")
            for c in ("title", "kudos", "words", "complete", "rating", "authors")]

RECONCILE_LAYERS_SQL = f"""
WITH landed AS ({raw_scan_sql()}), loaded AS ({CORPUS_SQL}), payload AS ({DISPLAY_PAYLOAD_SQL}),
named AS (SELECT work_id, {split_commas_sql("tags")} AS names FROM landed)
SELECT * FROM ({" UNION ALL ".join(_tables + _vectors)}
  UNION ALL SELECT n.work_id, 'tables', 'tags', array_to_string(list_sort(list_distinct(n.names)), ' | '), c.tags
            FROM named n JOIN loaded c USING (work_id) WHERE len(n.names) > 0
  UNION ALL SELECT work_id, 'tables', 'work_id', CAST(work_id AS VARCHAR), NULL FROM landed WHERE work_id NOT IN (SELECT work_id FROM works))
WHERE expected IS DISTINCT FROM found
"""
