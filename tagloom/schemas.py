"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a raw work record, in landing order.
RAW_FIELDS = [
    ("work_id", T.LongType()),
    ("title", T.StringType()),
    ("publish_date", T.DateType()),
    ("update_date", T.DateType()),
    ("bookmarks", T.IntegerType()),
    ("words", T.IntegerType()),
    ("num_chapters", T.IntegerType()),
    ("complete", T.BooleanType()),
    ("characters", T.StringType()),
    ("comments", T.IntegerType()),
    ("hits", T.IntegerType()),
    ("kudos", T.IntegerType()),
    ("rating", T.StringType()),
    ("restricted", T.BooleanType()),
    ("summary", T.StringType()),
    ("collections", T.IntegerType()),
    ("tags", T.StringType()),
    ("series", T.StringType()),
    ("authors", T.StringType()),
]
RAW_RECORD = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS])

# The 17 work columns an incoming record overwrites (every raw field but work_id and tags).
WORK_VALUE_COLUMNS = [n for n, _ in RAW_FIELDS if n not in ("work_id", "tags")]

WORKS = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("work_id", T.LongType(), False)]
    + [T.StructField(n, t) for n, t in RAW_FIELDS if n in WORK_VALUE_COLUMNS]
    + [T.StructField("insert_at", T.TimestampNTZType())]
)
TAGS = T.StructType([T.StructField("id", T.LongType(), False),
                     T.StructField("name", T.StringType(), False)])
WORK_TAGS = T.StructType([T.StructField("work_id", T.LongType(), False),
                          T.StructField("tag_id", T.LongType(), False)])

RELATIONAL = {"works": WORKS, "tags": TAGS, "work_tags": WORK_TAGS}

WORK_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CANDIDATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("relationships", T.ArrayType(T.StringType())),
    T.StructField("date_published", T.TimestampType()),
    T.StructField("date_updated", T.TimestampType()),
    T.StructField("bookmarks", T.IntegerType()),
    T.StructField("words", T.IntegerType()),
    T.StructField("nchapters", T.IntegerType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("characters", T.ArrayType(T.StringType())),
    T.StructField("comments", T.IntegerType()),
    T.StructField("hits", T.IntegerType()),
    T.StructField("kudos", T.IntegerType()),
    T.StructField("rating", T.StringType()),
    T.StructField("restricted", T.BooleanType()),
    T.StructField("summary", T.StringType()),
    T.StructField("collections", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("series", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("authors", T.ArrayType(T.StructType([T.StructField("username", T.StringType())]))),
])

PAYLOAD_FIELDS = [
    ("title", T.StringType()),
    ("kudos", T.IntegerType()),
    ("words", T.IntegerType()),
    ("complete", T.BooleanType()),
    ("rating", T.StringType()),
    ("authors", T.StringType()),
]
VECTORS = T.StructType(
    [T.StructField("work_id", T.LongType()), T.StructField("vector", T.ArrayType(T.FloatType()))]
    + [T.StructField(n, t) for n, t in PAYLOAD_FIELDS]
)

SEED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("work_id", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    **RELATIONAL,
    "work_objects": WORK_OBJECTS,
    "candidates": CANDIDATES,
    "vectors": VECTORS,
    "seed_requests": SEED_REQUESTS,
}

RECOMMENDATION_COLUMNS = ["rank", "work_id", "title", "similarity", "kudos", "words",
                          "complete", "rating", "authors"]
