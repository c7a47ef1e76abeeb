"""Sparse features of the hybrid recommender, in long form (work_id, block, feature, value).

Three blocks: tag token counts, summary TF-IDF over unigrams and bigrams, and six metadata
features.  Each block is scaled to unit length per work, then weighted.  Vocabularies are
capped, so every table keyed by feature has a proven size bound and may be broadcast.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import metadata as M
from tagloom.functions import text as X
from tagloom.operators.corpus import cleaned_corpus


@dataclass(frozen=True)
class FeatureParams:
    """Caps, thresholds and weights of the sparse model."""
    tag_max_features: int = 10000
    summary_max_features: int = 15000
    min_df: int = 2
    tag_weight: float = 3.0
    summary_weight: float = 1.0
    meta_weight: float = 2.0

    def weights(self) -> dict[str, float]:
        return {"tag": self.tag_weight, "summary": self.summary_weight, "meta": self.meta_weight}

    def as_rows(self) -> list[tuple[str, str]]:
        rows = [(k, str(v)) for k, v in asdict(self).items()]
        rows += [("tag_token_pattern", X.TAG_TOKEN_PATTERN),
                 ("summary_token_pattern", X.SUMMARY_TOKEN_PATTERN),
                 ("standalone_name_pattern", X.standalone_name_pattern()),
                 ("surname_pattern", X.surname_pattern()),
                 ("placeholder_summary_pattern", X.placeholder_summary_pattern()),
                 ("max_tag_words", str(X.MAX_TAG_WORDS)), ("min_tag_chars", str(X.MIN_TAG_CHARS)),
                 ("length_bounds", ",".join(map(str, M.LENGTH_BOUNDS)))]
        return rows


DEFAULT_PARAMS = FeatureParams()


def tag_tokens(corpus_df: DataFrame) -> DataFrame:
    """(work_id, position, token): lower-case tokens of each work's cleaned tags, from 1."""
    cleaned = cleaned_corpus(corpus_df).select("work_id", X.tag_tokens(F.col("clean_tags")).alias("t"))
    # The outer generator keeps the optimizer from adding a non-empty filter below it, which
    # would evaluate the whole cleaning expression a second time; the null row of an empty
    # array is dropped after it.
    return (cleaned.select("work_id", F.posexplode_outer("t").alias("pos", "token"))
            .where(F.col("token").isNotNull())
            .select("work_id", (F.col("pos") + 1).cast("int").alias("position"), "token"))


def summary_ngrams(corpus_df: DataFrame) -> DataFrame:
    """(work_id, term, tf): unigram and bigram counts of each cleaned summary."""
    terms = cleaned_corpus(corpus_df).select(
        "work_id", F.explode_outer(X.with_bigrams(X.summary_tokens(F.col("clean_summary")))).alias("term"))
    return (terms.where(F.col("term").isNotNull())
            .groupBy("work_id", "term").agg(F.count("*").cast("int").alias("tf")))


def _vocabulary(term_counts: DataFrame, term_col: str, count_col: str, min_df: int,
                max_features: int) -> DataFrame:
    """Terms in at least ``min_df`` works, the ``max_features`` largest by total count.

    Both aggregations combine map-side, so a term present in nearly every work costs one
    partial row per partition; the cap is applied by a bounded top-k.
    """
    stats = (term_counts.groupBy(term_col)
             .agg(F.count("*").alias("df"), F.sum(count_col).cast("long").alias("total"))
             .where(F.col("df") >= min_df))
    return (stats.orderBy(F.desc("total"), F.asc(term_col)).limit(max_features)
            .select(F.col(term_col).alias("feature"), "df", "total"))


def tag_term_counts(corpus_df: DataFrame) -> DataFrame:
    """(work_id, feature, count) over all tag tokens, before the vocabulary cap."""
    return (tag_tokens(corpus_df).groupBy("work_id", "token")
            .agg(F.count("*").alias("count")).withColumnRenamed("token", "feature"))


def tag_vocabulary(corpus_df: DataFrame, params: FeatureParams = DEFAULT_PARAMS,
                   term_counts: DataFrame | None = None) -> DataFrame:
    """(feature, df, total): the tag tokens that become features."""
    counts = term_counts if term_counts is not None else tag_term_counts(corpus_df)
    return _vocabulary(counts, "feature", "count", params.min_df, params.tag_max_features)


def tag_counts(corpus_df: DataFrame, params: FeatureParams = DEFAULT_PARAMS,
               vocabulary: DataFrame | None = None,
               term_counts: DataFrame | None = None) -> DataFrame:
    """(work_id, feature, count) for the vocabulary tokens of each work."""
    counts = term_counts if term_counts is not None else tag_term_counts(corpus_df)
    vocab = vocabulary if vocabulary is not None else tag_vocabulary(corpus_df, params, counts)
    return (counts.join(F.broadcast(vocab.select("feature")), "feature", "left_semi")
            .select("work_id", "feature", F.col("count").cast("long").alias("count")))


def summary_vocabulary(corpus_df: DataFrame, params: FeatureParams = DEFAULT_PARAMS,
                       ngrams: DataFrame | None = None, corpus_size: int | None = None) -> DataFrame:
    """(feature, df, total, idf) of the summary terms that become features.

    idf = ln((1 + N) / (1 + df)) + 1 with N the number of corpus works.
    """
    grams = ngrams if ngrams is not None else summary_ngrams(corpus_df)
    n = corpus_df.count() if corpus_size is None else corpus_size
    vocab = _vocabulary(grams, "term", "tf", params.min_df, params.summary_max_features)
    return vocab.withColumn("idf", F.log((F.lit(1.0 + n)) / (F.col("df") + 1.0)) + 1.0)


def summary_tfidf(corpus_df: DataFrame, params: FeatureParams = DEFAULT_PARAMS,
                  vocabulary: DataFrame | None = None, ngrams: DataFrame | None = None) -> DataFrame:
    """(work_id, feature, value): (1 + ln tf) * idf, scaled to unit length per work."""
    grams = ngrams if ngrams is not None else summary_ngrams(corpus_df)
    vocab = vocabulary if vocabulary is not None else summary_vocabulary(corpus_df, params, grams)
    raw = (grams.join(F.broadcast(vocab.select(F.col("feature").alias("term"), "idf")), "term")
           .select("work_id", F.col("term").alias("feature"),
                   ((F.log(F.col("tf").cast("double")) + 1.0) * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("work_id")))
    return raw.select("work_id", "feature", (F.col("raw") / norm).alias("value"))


def metadata_features(corpus_df: DataFrame) -> DataFrame:
    """One row per work with the six metadata features."""
    return corpus_df.select("work_id", *M.metadata_columns(F.col("words"), F.col("complete"),
                                                           F.col("rating")))


def metadata_long(corpus_df: DataFrame) -> DataFrame:
    """(work_id, feature, value) of the non-zero metadata features."""
    wide = metadata_features(corpus_df)
    return (wide.unpivot("work_id", M.META_FEATURES, "feature", "value")
            .where(F.col("value") != 0.0))


def stack_blocks(counts: DataFrame, tfidf: DataFrame, meta: DataFrame) -> DataFrame:
    """(work_id, block, feature, value) of the three blocks."""
    return (counts.select("work_id", F.lit("tag").alias("block"), "feature",
                          F.col("count").cast("double").alias("value"))
            .unionByName(tfidf.select("work_id", F.lit("summary").alias("block"), "feature", "value"))
            .unionByName(meta.select("work_id", F.lit("meta").alias("block"), "feature", "value")))


def normalize_blocks(blocks: DataFrame) -> DataFrame:
    """Scale each (work_id, block) to unit length; zero entries are dropped first."""
    nz = blocks.where(F.col("value") != 0.0)
    norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("work_id", "block")))
    return nz.select("work_id", "block", "feature", (F.col("value") / norm).alias("value"))


def weight_blocks(normalized: DataFrame, params: FeatureParams = DEFAULT_PARAMS) -> DataFrame:
    """Multiply each block by its weight; rows that become zero are dropped."""
    w = params.weights()
    weight = (F.when(F.col("block") == "tag", F.lit(w["tag"]))
              .when(F.col("block") == "summary", F.lit(w["summary"]))
              .otherwise(F.lit(w["meta"])))
    return (normalized.select("work_id", "block", "feature", (F.col("value") * weight).alias("value"))
            .where(F.col("value") != 0.0))


@dataclass
class FittedFeatures:
    """Every stage of a fit, sharing one corpus scan."""
    corpus: DataFrame
    corpus_size: int
    tag_vocabulary: DataFrame
    tag_counts: DataFrame
    summary_ngrams: DataFrame
    summary_vocabulary: DataFrame
    summary_tfidf: DataFrame
    metadata: DataFrame
    blocks: DataFrame
    normalized: DataFrame
    hybrid: DataFrame


def fit_features(corpus_df: DataFrame, params: FeatureParams = DEFAULT_PARAMS,
                 keep=lambda df: df) -> FittedFeatures:
    """Build all feature stages from a corpus.

    ``keep`` is applied to the stages read more than once (the corpus, the per-work term counts
    and the vocabularies), for example to persist them while the model is written.
    """
    corpus_df = keep(corpus_df)
    n = corpus_df.count()
    term_counts = keep(tag_term_counts(corpus_df))
    tvocab = keep(tag_vocabulary(corpus_df, params, term_counts))
    tcounts = tag_counts(corpus_df, params, tvocab, term_counts)
    grams = keep(summary_ngrams(corpus_df))
    svocab = keep(summary_vocabulary(corpus_df, params, grams, n))
    tfidf = summary_tfidf(corpus_df, params, svocab, grams)
    blocks = stack_blocks(tcounts, tfidf, metadata_long(corpus_df))
    normalized = normalize_blocks(blocks)
    hybrid = weight_blocks(normalized, params)
    return FittedFeatures(corpus_df, n, tvocab, tcounts, grams, svocab, tfidf,
                          metadata_features(corpus_df), blocks, normalized, hybrid)


def apply_vocabulary(corpus_df: DataFrame, vocabulary: DataFrame,
                     params: FeatureParams = DEFAULT_PARAMS) -> DataFrame:
    """Hybrid features of a corpus by an earlier fit's ``vocabulary`` (block, feature, idf); terms
    outside it are ignored."""
    of = lambda block: vocabulary.where(F.col("block") == block)
    blocks = stack_blocks(tag_counts(corpus_df, params, of("tag")), summary_tfidf(corpus_df, params, of("summary")),
                          metadata_long(corpus_df))
    return weight_blocks(normalize_blocks(blocks), params)


def model_vocabulary(fitted: FittedFeatures) -> DataFrame:
    """(block, feature, df, total, idf): tag rows with null idf, then summary rows."""
    return (fitted.tag_vocabulary.select(F.lit("tag").alias("block"), "feature", "df", "total",
                                         F.lit(None).cast("double").alias("idf"))
            .unionByName(fitted.summary_vocabulary.select(F.lit("summary").alias("block"),
                                                          "feature", "df", "total", "idf")))


def tag_feature_weights(hybrid: DataFrame) -> DataFrame:
    """(feature, weight): each tag feature's weighted value summed over all works."""
    return (hybrid.where(F.col("block") == "tag").groupBy("feature")
            .agg(F.sum("value").alias("weight")))


def top_tag_features(weights: DataFrame, n: int = 30) -> DataFrame:
    """(rank, feature, weight): the n heaviest tag features, weight shown to one decimal."""
    top = weights.orderBy(F.desc("weight"), F.asc("feature")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature",
                      F.round("weight", 1).alias("weight"))
