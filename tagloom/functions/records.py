"""Flattening a nested candidate listing into the flat raw record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.schemas import RAW_FIELDS

STANDALONE_SERIES = "Standalone"


def _join_or_null(arr: Column, sep: str = ",") -> Column:
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(arr, sep))


def flatten_columns(c: DataFrame) -> list[Column]:
    """The 19 raw fields of a candidates row, in landing order.

    Dates are the UTC calendar dates of the timestamps (the session zone is UTC); lists are
    comma-joined untrimmed; collections are counted; series is the first series name or
    'Standalone' for none; authors are the usernames.
    """
    series = F.when(c["series"].isNull(), F.lit(None).cast("string")).when(
        F.size(c["series"]) == 0, F.lit(STANDALONE_SERIES)).otherwise(
        F.get(c["series"], 0).getField("name"))
    values = {
        "work_id": c["id"],
        "title": c["title"],
        "publish_date": F.to_date(c["date_published"]),
        "update_date": F.to_date(c["date_updated"]),
        "bookmarks": c["bookmarks"],
        "words": c["words"],
        "num_chapters": c["nchapters"],
        "complete": c["complete"],
        "characters": _join_or_null(c["characters"]),
        "comments": c["comments"],
        "hits": c["hits"],
        "kudos": c["kudos"],
        "rating": c["rating"],
        "restricted": c["restricted"],
        "summary": c["summary"],
        "collections": F.when(c["collections"].isNull(), F.lit(None).cast("int")).otherwise(
            F.size(c["collections"])),
        "tags": _join_or_null(c["tags"]),
        "series": series,
        "authors": _join_or_null(F.transform(c["authors"], lambda a: a.getField("username"))),
    }
    return [values[name].cast(dtype).alias(name) for name, dtype in RAW_FIELDS]


def record_body(record_cols: list[str] | None = None) -> Column:
    """JSON text of the 19 raw fields, nulls written as null and dates as YYYY-MM-DD."""
    names = record_cols or [n for n, _ in RAW_FIELDS]
    return F.to_json(F.struct(*[F.col(n) for n in names]),
                     {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
