"""Embedding near-duplicates, lexical search and the manifest against plain versions, over rows made up for these tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tagloom.llm import embedding_dedup, lexical_search, merkle
from tagloom.session import ensure_checkpoint_dir, run_dir


def made_vectors() -> list[tuple]:
    noise = np.random.default_rng(3)
    rows, centres = [], noise.normal(size=(12, 8))
    for i in range(240):
        rows.append((i, i % 3, (centres[i % 12] + 0.2 * noise.normal(size=8)).tolist()))
    rows += [(300 + i, 1, [2.0 * x for x in rows[1][2]]) for i in range(30)]  # copies, twice as long
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [0.0] * 8), (403, 1, [None] + [1.0] * 7), (404, 1, [float("nan")] * 8),
             (405, 1, []), (406, 1, [1.0]), (407, 1, [1.0] + [0.0] * 7), (408, 1, [float("inf")] * 8), (409, 2, [1.0] * 8), (409, 2, [1.0] * 8)]
    return rows


def plain_links(rows: list[tuple]) -> list[tuple]:
    unit = []
    for _, label, v in rows:
        good = label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v + [0.0] * (8 - len(v))) / np.linalg.norm(v) if good else None)
    linked = [[j for j in range(len(rows)) if i != j and rows[i][1] == rows[j][1] and unit[i] is not None and unit[j] is not None
               and unit[i] @ unit[j] >= 0.93] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        reached, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - reached
            reached |= new
            todo += new
        least = min(rows[j][0] for j in reached)
        out.append((rows[i][0], len(linked[i]), least, least == rows[i][0]))
    return sorted(out)


def test_embedding_links(spark):
    ensure_checkpoint_dir(spark)
    rows = made_vectors()
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, place string").repartition(3)
    assert plain_links(rows) == sorted(map(tuple, embedding_dedup.near_duplicates(df, run_dir(spark, "links"), tile=16).collect()))
    assert embedding_dedup.near_duplicates(df.limit(0), run_dir(spark, "links")).count() == 0


def test_pairs_are_given_up_only_below_the_threshold():
    noise = np.random.default_rng(1)
    x = noise.normal(size=(300, 1)) * 2 + noise.normal(size=(300, 21))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosine = x @ x.T
    rows, columns = embedding_dedup.close_pairs(x, x, np.ones((300, 300), bool), 0.9)
    assert set(zip(*np.nonzero(cosine >= 0.9))) <= set(zip(rows, columns))
    assert (cosine[rows, columns] >= 0.9 - 1e-8).all()


def made_documents() -> list[tuple]:
    pick = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["The", "the", "ÉTÉ", "été", "a_b", "x-y", "日本"]
    docs = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 40, 400])))) for i in range(500)]
    docs += [(i, docs[7][1]) for i in range(600, 680)]
    return docs + [(700, None), (701, ""), (702, " .,\n"), (703, "w1 " * 5000), (704, docs[7][1]), (704, docs[7][1]), (None, docs[7][1])]


def plain_search(docs: list[tuple], items: dict) -> set[tuple]:
    words = lambda t: re.findall(lexical_search.WORD, re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    parsed = [(i, words(t)) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in parsed), sum(len(w) for _, w in parsed)
    holding = collections.Counter(t for _, w in parsed for t in set(w))
    out = set()
    for item, text in items.items():
        scores = []
        for i, own in parsed:
            counts, m = collections.Counter(own), 10 + 90 * len(own) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(words(text)) if counts[t])
            scores += [(-score, i is not None, i)] if score else []
        out |= {(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:10])}
    return out


def test_search_ranks_like_a_full_scan(spark):
    docs = made_documents()
    items = {1: "W1 w2, w3 the", 2: docs[7][1], 3: "été 日本", 4: "unheard", 5: None, None: "a b x", 6: "w1 w1 w1", 7: ""}
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, v string").repartition(3)
    rows = spark.createDataFrame([*items.items(), (1, "w3")], "item_id int, text string")
    got = lexical_search.search(df, rows, run_dir(spark, "search"))
    assert sorted(map(str, plain_search(docs, items))) == sorted(str(tuple(r)) for r in got.collect())
    assert got.schema["item_id"].dataType.simpleString() == "int"
    assert lexical_search.search(df.limit(0), rows, run_dir(spark, "search")).count() == 0
    assert lexical_search.search(df, rows.limit(0), run_dir(spark, "search")).count() == 0


def plain_tree(nodes: list[str]) -> list[list[str]]:
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([merkle.digest(rows[-1][k : k + 8]) for k in range(0, len(rows[-1]), 8)])
    return rows


def test_manifest_proves_each_row(spark):
    rows = [(i, ["en", "de", None, "", "é"][min(i % 97 % 6, 4)], f"Text {i}" if i % 5 else None) for i in range(700)]
    rows += [(1000, "lone", "É"), (3, "de", "other text"), (4, "é", rows[4][2]), (None, "en", "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, place int").repartition(3)
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: hashlib.sha256("".join(map(frame, r)).encode()).hexdigest()
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(r)
    trees = {g: plain_tree([leaf(r) for r in own]) for g, own in groups.items()}
    top = plain_tree([t[-1][0] for t in trees.values()])
    expected = []
    for n, (g, own) in enumerate(groups.items()):
        for k, r in enumerate(own):
            beside = []
            for levels, at in ((trees[g], k), (top, n)):
                for nodes in levels[:-1]:
                    start = at - at % 8
                    beside += ["".join(nodes[start:at]), "".join(nodes[at + 1 : start + 8])]
                    at //= 8
            changed = r[0] is not None and r[0] % 3 == 0 and r[2] not in (None, (r[2] or "").lower())
            expected.append((r[0], leaf(r), trees[g][-1][0], top[-1][0], merkle.digest(beside), beside, not changed))
    for levels in (1, 4):
        got = merkle.build_manifest(docs, run_dir(spark, "manifest"), fields=("doc_id", "lang", "text"), received={"text": lower},
                                    proofs=True, levels=levels).collect()
        assert sorted(map(str, expected)) == sorted(
            str((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.proof, r.verified)) for r in got)
        assert all((r.folded_root == r.root) == r.verified for r in got)
    assert merkle.build_manifest(docs.limit(0), run_dir(spark, "manifest"), fields=("text",)).count() == 0
    assert [r.verified for r in merkle.build_manifest(docs.limit(1), run_dir(spark, "manifest"), fields=("text",)).collect()] == [True]
