"""The tiled scorer against a brute-force numpy computation on generated vectors."""

import numpy as np
import pytest

from tagloom.operators import similarity as S


def _brute(ids, mat, seeds):
    norms = np.sqrt((mat * mat).sum(axis=1))
    out = {}
    for s in seeds:
        i = ids.index(s)
        for j, w in enumerate(ids):
            if w == s:
                continue
            d = norms[i] * norms[j]
            out[(s, w)] = float(mat[i] @ mat[j] / d) if d > 0 else 0.0
    return out


def _top(scores, n):
    best = {}
    for (s, w), v in scores.items():
        best.setdefault(s, []).append((-round(v, 9), w, v))
    return {s: [(w, v) for _, w, v in sorted(rows)[:n]] for s, rows in best.items()}


@pytest.fixture(scope="module")
def dense(spark):
    rng = np.random.default_rng(7)
    mat = rng.normal(size=(60, 8))
    mat[5] = 0.0                      # a zero vector scores 0 against everything
    mat[7] = mat[3]                   # an exact duplicate gives tied scores
    ids = [1000 + 3 * i for i in range(60)]
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in zip(ids, mat)],
                               "id long, vector array<double>")
    return ids, mat, df


@pytest.fixture(scope="module")
def sparse(spark):
    rng = np.random.default_rng(11)
    ids = [50 + i for i in range(45)]
    mat = np.zeros((45, 30))
    rows = []
    for k, i in enumerate(ids):
        cols = sorted(rng.choice(30, size=rng.integers(0, 6), replace=False).tolist())
        vals = rng.integers(1, 4, size=len(cols)).astype(float)
        mat[k, cols] = vals
        rows.append((i, [int(c) for c in cols], [float(v) for v in vals], float(np.sqrt((vals ** 2).sum()))))
    return ids, mat, spark.createDataFrame(rows, "id long, idx array<int>, val array<double>, norm double")


@pytest.mark.parametrize("tile_rows,sent_seeds", [(7, 0), (1000, 0), (7, 1000)])
def test_dense_all_pairs(spark, dense, tile_rows, sent_seeds):
    ids, mat, df = dense
    seeds = ids[::4]
    seed_df = df.where(df.id.isin(seeds))
    got = {(r.seed_id, r.work_id): r.score
           for r in S.score_pairs(seed_df, df, "dense", tile_rows=tile_rows, sent_seeds=sent_seeds).collect()}
    want = _brute(ids, mat, seeds)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


@pytest.mark.parametrize("tile_rows,n,sent_seeds", [(5, 4, 0), (8, 10, 0), (1000, 70, 0), (8, 10, 1000)])
def test_sparse_top_n(spark, sparse, tile_rows, n, sent_seeds):
    ids, mat, df = sparse
    got = {}
    for r in S.top_neighbours(df, df, "sparse", n, tile_rows=tile_rows, sent_seeds=sent_seeds).orderBy("seed_id", "rank").collect():
        got.setdefault(r.seed_id, []).append((r.work_id, r.score))
    want = _top(_brute(ids, mat, ids), n)
    assert got.keys() == want.keys()
    for s in want:
        assert [w for w, _ in got[s]] == [w for w, _ in want[s]]
        assert [v for _, v in got[s]] == pytest.approx([v for _, v in want[s]], abs=1e-12)


def test_each_seed_keeps_its_own_number(spark, dense):
    ids, mat, df = dense
    sizes = {i: k % 7 + 1 for k, i in enumerate(ids)}
    seeds = df.join(spark.createDataFrame(list(sizes.items()), "id long, wanted int"), "id")
    one_tile = S.score_pairs(seeds, df.where("id < 1003"), "dense", top_k="wanted").count()
    assert one_tile == len(ids) - 1
    got = {}
    for r in S.rank_all(S.score_pairs(seeds, df, "dense", top_k="wanted", tile_rows=20, sent_seeds=0)).orderBy("seed_id", "rank").collect():
        got.setdefault(r.seed_id, []).append(r.work_id)
    tiles = max(3, spark.sparkContext.defaultParallelism)
    everything = _brute(ids, mat, ids)
    for s, n in sizes.items():
        assert got[s][:n] == [w for w, _ in _top({k: v for k, v in everything.items() if k[0] == s}, n)[s]]
        assert len(got[s]) <= n * tiles


def test_repartitioning_changes_nothing(spark, sparse):
    _, _, df = sparse
    a = sorted(S.top_neighbours(df, df, "sparse", 5, tile_rows=6).collect())
    b = sorted(S.top_neighbours(df.repartition(13), df.repartition(3), "sparse", 5, tile_rows=9, sent_seeds=0).collect())
    assert a == b


def test_rare_features_are_summed_in_pieces(monkeypatch, sparse):
    import pyarrow as pa

    ids, mat, _ = sparse
    monkeypatch.setattr(S, "EXPANDED", 5)
    columns = [np.flatnonzero(row) for row in mat]
    rows = pa.RecordBatch.from_pydict({"id": ids, "idx": [c.astype(np.int32) for c in columns], "norm": np.linalg.norm(mat, axis=1),
                                       "val": [row[c] for row, c in zip(mat, columns)]})
    block = S.SparseItems(rows)
    assert 0 < len(block.common) < 30
    assert block.products(rows)[0] == pytest.approx(mat @ mat.T)
    assert block.products(rows, 4, 9)[0] == pytest.approx(mat[:, 4:9] @ mat[:, 4:9].T)


def test_single_seed_call(spark, sf001):
    from tagloom.plans import recommend as R
    from tagloom.sources.tables import read_table

    vectors = read_table(spark, sf001, "vectors")
    seed = vectors.selectExpr("min(work_id)").first()[0]
    one = R.recommend_point(vectors, seed, 4)
    many = R.recommend_dense(vectors, spark.createDataFrame([(seed,)], "work_id long"), 4).rows.drop("seed_id")
    assert sorted(one.collect()) == sorted(many.collect()) and one.count() == 4
    with pytest.raises(LookupError, match="-5"):
        R.recommend_point(vectors, -5)


def test_blocks_meet_without_shuffling_copies_of_the_seeds(spark, sparse):
    ids, _, df = sparse
    found = S.score_pairs(df, df, "sparse", top_k=3, tile_rows=2, sent_seeds=0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan
    # Every task passes on three items for each of its seeds, not three for every block of items.
    assert found.count() <= 3 * len(ids) * found.rdd.getNumPartitions()


def test_best_items_of_many_blocks_with_equal_scores(spark):
    rows = [(i, [0, 1 + i % 3], [2.0, 1.0], 5 ** 0.5) for i in range(60)] + [(i, [], [], 0.0) for i in range(60, 70)]
    df = spark.createDataFrame(rows, "id long, idx array<int>, val array<double>, norm double")
    got = {}
    for r in S.top_neighbours(df, df, "sparse", 4, tile_rows=6, sent_seeds=0).orderBy("seed_id", "rank").collect():
        got.setdefault(r.seed_id, []).append(r.work_id)
    for i in range(60):
        assert got[i] == [j for j in range(i % 3, 60, 3) if j != i][:4]
    assert all(got[i] == [0, 1, 2, 3] for i in range(60, 70))


def _long_vectors(n, columns=3000):
    """Made-up works: a few frequent features and many rare ones, as tags and summary terms are."""
    import pyarrow as pa

    rng = np.random.default_rng(3)
    idx = [np.unique(np.append(columns * rng.random(12) ** 6, rng.integers(0, columns, 20)).astype(np.int32)) for _ in range(n)]
    val = [np.where(c < 50, 4.0, 0.5) * (rng.random(len(c)) + 0.1) for c in idx]
    return pa.RecordBatch.from_pydict({"id": np.arange(n), "idx": idx, "val": val, "norm": [np.linalg.norm(v) for v in val], "n": np.full(n, 5)})


@pytest.mark.parametrize("kind", ["sparse", "dense"])
def test_bounds_spare_most_products_and_lose_no_best_item(monkeypatch, kind):
    import pyarrow as pa

    rows = _long_vectors(3000)
    mat = np.zeros((3000, 3000))
    for k, (c, v) in enumerate(zip(rows["idx"].to_pylist(), rows["val"].to_pylist())):
        mat[k, c] = v
    if kind == "dense":
        mat = np.random.default_rng(4).normal(size=(3000, 12))
        rows = pa.RecordBatch.from_pydict({"id": np.arange(3000), "vector": list(mat), "n": np.full(3000, 5)})
    items, multiplied = (S.SparseItems if kind == "sparse" else S.DenseItems), []
    whole = items.products
    monkeypatch.setattr(items, "products", lambda self, seeds, *span: multiplied.append(seeds.num_rows) or whole(self, seeds, *span))
    seeds, start = rows.slice(0, 100), S._cosine_scorer(kind, True, True)
    found = pa.Table.from_batches(S._meet(start, ((k, rows.slice(k, 500), 0, seeds) for k in range(0, 3000, 500)))).to_pylist()
    unit = mat / np.linalg.norm(mat, axis=1)[:, None]
    want = _top({(s, w): v for s, scores in enumerate(unit[:100] @ unit.T) for w, v in enumerate(scores) if w != s}, 5)
    assert {s: [r["work_id"] for r in found if r["seed_id"] == s] for s in range(100)} == {s: [w for w, _ in best] for s, best in want.items()}
    assert sum(multiplied) < 6 * 100


def test_each_seed_is_passed_on_for_few_shares_of_the_items(spark, dense):
    ids, _, df = dense
    assert [S.item_shares(parts, 12) for parts in (1, 5, 12, 13, 600)] == [12, 2, 1, 3, 1]
    found = S.score_pairs(df.repartition(40), df.repartition(40), "dense", top_k=2, tile_rows=1, sent_seeds=0)
    assert found.count() <= 2 * len(ids) * 3


def test_a_table_that_meets_itself_is_written_once(monkeypatch, sparse):
    _, _, df = sparse
    written, packed = [], S.packed
    monkeypatch.setattr(S, "packed", lambda rows, name, *rest: written.append(name) or packed(rows, name, *rest))
    own = sorted(S.top_neighbours(df, df, "sparse", 3, tile_rows=8, sent_seeds=0).collect())
    assert written == ["items"]
    assert own == sorted(S.top_neighbours(df.select("*"), df, "sparse", 3, tile_rows=8, sent_seeds=0).collect())
