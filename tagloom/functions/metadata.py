"""Metadata features: length bucket, completion flag and one-hot rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the first three length buckets, in words.
LENGTH_BOUNDS = (5000, 30000, 100000)
# Ratings with a feature of their own, with the feature names; any other rating is all zeros.
RATING_FEATURES = [("rating_gen", "General Audiences"), ("rating_teen", "Teen And Up Audiences"),
                   ("rating_mature", "Mature"), ("rating_explicit", "Explicit")]
META_FEATURES = ["words_bucket", "is_complete"] + [name for name, _ in RATING_FEATURES]


def length_bucket(words: Column, bounds=LENGTH_BOUNDS) -> Column:
    """0, 1/3, 2/3 or 1; buckets are closed on the right, null and non-positive counts are 0."""
    b1, b2, b3 = bounds
    n = len(bounds)
    return (F.when(words.isNull() | (words <= b1), F.lit(0.0))
            .when(words <= b2, F.lit(1.0 / n))
            .when(words <= b3, F.lit(2.0 / n))
            .otherwise(F.lit(1.0)))


def metadata_columns(words: Column, complete: Column, rating: Column) -> list[Column]:
    """The six metadata features, named as in META_FEATURES."""
    cols = [length_bucket(words).alias("words_bucket"),
            F.when(complete, F.lit(1.0)).otherwise(F.lit(0.0)).alias("is_complete")]
    for name, value in RATING_FEATURES:
        cols.append(F.when(rating.eqNullSafe(F.lit(value)), F.lit(1.0)).otherwise(F.lit(0.0))
                    .alias(name))
    return cols
