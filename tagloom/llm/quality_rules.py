"""Text quality rules: fixed limits and a decision list learned from labelled documents.

The statistics, the learning and the verdict are DataFrame expressions throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[ \t-\r]+"
WINDOW = 8
FEATURES = {
    "symbol_share": "n_symbols / nullif(n_words, 0)",
    "repeat_share": "n_repeat_words / nullif(n_words, 0)",
    "dup_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "upper_share": "n_upper / nullif(word_chars, 0)",
    "shout_share": "n_shouts / nullif(n_words, 0)",
    "word_length": "word_chars / nullif(n_words, 0)",
}


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document: the columns ``keep`` and counts over the whole ``text``.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice or more in the
    text.  Windows are compared by 64-bit hashes.  A null, empty or blank text has zero counts.
    """
    text = F.coalesce("text", F.lit(""))
    stats = docs.select(*keep, text.alias("_text")).select(
        *keep, "_text", F.array_remove(F.split("_text", SPACE), "").alias("_words"))
    stats = stats.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).alias("n_upper"),
        F.regexp_count("_text", F.lit("[!?]{2}")).alias("n_shouts"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    stats = stats.withColumn("_windows", F.when(
        F.size("_hashes") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))))
    # Most texts repeat no window; only the others are sorted to find which words are covered.
    stats = stats.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda s, k: F.get("_sorted", k)["h"] == s["h"]
    stats = stats.withColumn("_repeated", F.sort_array(F.filter(F.transform(
        "_sorted", lambda s, k: F.when(F.coalesce(same(s, k - 1), F.lit(False))
                                       | F.coalesce(same(s, k + 1), F.lit(False)), s["i"])),
        lambda i: i.isNotNull())))
    covered = F.aggregate(
        F.transform("_repeated", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_repeated", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return stats.select(
        *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"), "n_upper", "n_shouts")


def base_failed() -> Column:
    """Fixed limits: under 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


Literal = tuple[str, str, float]


def condition(rule: list[Literal]) -> Column:
    """The conjunction of (feature, ">=" or "<", cut)."""
    out = F.lit(True)
    for name, sign, cut in rule:
        out &= F.expr(FEATURES[name]) >= cut if sign == ">=" else F.expr(FEATURES[name]) < cut
    return F.coalesce(out, F.lit(False))


def decision(rules: list[list[Literal]]) -> Column:
    """The number, from 1, of the first rule that holds; null when none does."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        out = out.when(condition(rule), F.lit(number))
    return out


def learn_rules(labelled: DataFrame, *, cuts: int = 24, max_rules: int = 8, max_literals: int = 3,
                min_precision: float = 0.95) -> list[list[Literal]]:
    """Decision list that finds rows with ``bad`` = 1 by sequential covering.

    ``labelled``: statistics with ``bad`` (0 or 1) and ``fold`` (0: prune, others: grow).  A rule
    grows by the literal with the highest information gain, is cut back to the prefix that does
    best on the fold kept for pruning, and what it covers is set aside.  Learning ends when a
    rule's precision there falls below ``min_precision``.  All labelled rows count; Spark reduces
    them to a histogram per feature, which is all that reaches the driver.  An empty table gives
    no rules.
    """
    names = list(FEATURES)
    values = labelled.filter("n_words > 0").select("bad", "fold", *[F.expr(FEATURES[n]).alias(n) for n in names])
    points = values.agg(*[F.percentile_approx(n, [k / cuts for k in range(1, cuts)], 1000).alias(n)
                          for n in names]).first()
    edges = {n: sorted({p for p in points[n] or [] if p is not None}) for n in names}
    edges = {n: edges[n] + [edges[n][-1] * 2 + 1e-9] if edges[n] else [] for n in names}
    bins = values.select("bad", "fold", *[
        sum((F.coalesce(F.col(n) >= e, F.lit(False)).cast("int") for e in edges[n]), F.lit(0)).alias(n)
        for n in names]).groupBy("bad", "fold", *names).count().persist()

    def holds(rule: list[tuple[str, str, int]]) -> Column:
        out = F.lit(True)
        for name, sign, at in rule:
            out &= (F.col(name) >= at) if sign == ">=" else (F.col(name) < at)
        return out

    def best_literal(rows: DataFrame) -> tuple[float, tuple[str, str, int] | None]:
        seen = rows.unpivot(["bad", "count"], names, "name", "bin").groupBy("name", "bin", "bad").agg(
            F.sum("count").alias("n")).collect()
        best = (0.0, None)
        for name in names:
            cells = [(r["bin"], r["bad"], r["n"]) for r in seen if r["name"] == name]
            bad, good = (sum(n for _, b, n in cells if b == x) for x in (1, 0))
            for at in range(1, len(edges[name]) + 1):
                for sign in (">=", "<"):
                    p, q = (sum(n for k, b, n in cells if b == x and (k >= at) == (sign == ">=")) for x in (1, 0))
                    if p and p + q < bad + good:
                        gain = p * (math.log2(p / (p + q)) - math.log2(bad / (bad + good)))
                        best = max(best, (gain, (name, sign, at)), key=lambda g: g[0])
        return best

    rules, left = [], bins
    try:
        while len(rules) < max_rules:
            grown: list[tuple[str, str, int]] = []
            while len(grown) < max_literals:
                _, literal = best_literal(left.filter("fold != 0").filter(holds(grown)))
                if literal is None:
                    break
                grown.append(literal)
            if not grown:
                break
            kept = left.filter("fold = 0").agg(*[
                F.coalesce(F.sum(F.when(holds(grown[:k]) & (F.col("bad") == x), F.col("count"))), F.lit(0))
                for k in range(1, len(grown) + 1) for x in (1, 0)]).first()
            score = lambda k: (kept[2 * k] - kept[2 * k + 1]) / max(1, kept[2 * k] + kept[2 * k + 1])
            best = max(range(len(grown)), key=lambda k: (score(k), kept[2 * k], -k))
            found, wrong = kept[2 * best], kept[2 * best + 1]
            if not found or found < min_precision * (found + wrong):
                break
            rule = grown[: best + 1]
            rules.append([(name, sign, edges[name][at - 1]) for name, sign, at in rule])
            left = left.filter(~holds(rule))
    finally:
        bins.unpersist()
    return rules


def judge_quality(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics with ``base_failed``, ``rule`` (the learned rule that rejects the document, or
    null) and ``kept``.  ``labels`` (doc_id, quality) may lack rows, and rows with a null are left
    out of the learning."""
    labelled = stats.filter(~base_failed()).join(
        labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    rules = learn_rules(labelled.withColumn("bad", (F.col("quality") == 0).cast("int")).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(3))))
    failed = F.coalesce(base_failed(), F.lit(True))
    return (stats.withColumn("base_failed", failed).withColumn("rule", F.when(~failed, decision(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
