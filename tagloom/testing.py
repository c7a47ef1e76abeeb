"""Comparing a Spark result with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("works", "tags", "work_tags", "candidates", "work_objects", "vectors", "seed_requests")


def duckdb_views(tables_dir: str):
    """A DuckDB connection with one view per input table, session zone UTC."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(r))


def compare(spark_df, con, sql: str, digits: int = 6) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns differ: {got_cols} vs {want_cols}")
        return problems
    got = normalized_rows(spark_df.collect(), digits)
    want = normalized_rows(rel.fetchall(), digits)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    for r in list(missing)[:3]:
        problems.append(f"missing {str(r)[:300]}")
    for r in list(extra)[:3]:
        problems.append(f"extra   {str(r)[:300]}")
    return problems
