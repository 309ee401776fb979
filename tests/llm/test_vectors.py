import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import top_products, whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int, score double"


def _table(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, None, i, 0.5) for i, v in enumerate(vectors, first)], SCHEMA)


def _vectors(seed, rows, width, copies=0):
    made = np.random.default_rng(seed).normal(size=(rows, width)).astype(np.float32)
    return [v.tolist() for v in np.concatenate([made, made[:1].repeat(copies, axis=0)])]


def _brute_force(vectors, queries, highest):
    x = np.floor(np.array(vectors, float) * top_products.SCALE).astype(np.int64)
    rows = []
    for q in queries:
        products = [(-int(x[q] @ x[i]), i) for i in range(len(x)) if i != q]
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(products)[:highest], 1)]
    return rows


@pytest.mark.parametrize("rows, width, copies, highest", [(700, 5, 0, 10), (300, 3, 400, 7), (4, 2, 0, 10)])
def test_highest_products_equal_brute_force(spark, rows, width, copies, highest, monkeypatch):
    monkeypatch.setattr(top_products, "LEAST_ROWS", 100)
    monkeypatch.setattr(top_products, "MOST_QUERIES", 20)
    vectors = _vectors(rows, rows, width, copies)
    df = _table(spark, vectors)
    got = top_products.highest_products(df, F.col("vec_id") % 9 == 0, highest=highest)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == _brute_force(vectors, range(0, len(vectors), 9), highest)


def test_walk_through_the_lists_ends_early():
    vectors = np.random.default_rng(1).normal(size=(4000, 2))
    vectors[7] = [50, 50]
    lists = top_products._Lists(np.arange(4000), vectors)
    best = top_products._Best(-1, np.array([1.0, 1.0]), 1)
    met = 0
    for rows, bound in lists.steps(best.query):
        met += len(rows)
        if bound < 100:
            break
    best.search(lists)
    assert met < 100 and best.ids.tolist() == [7]


def test_odd_vectors_in_top_products(spark):
    vectors = [[1.0, 2.0], None, [float("nan"), 1.0], [1.0, None], [float("inf"), 0.0], [3.0], [], [1.0, 2.0], [0.0, 0.0]]
    df = _table(spark, vectors)
    df = df.unionByName(df.where("vec_id = 7")).unionByName(df.where("vec_id = 0").withColumn("vec_id", F.lit(None).cast("long")))
    got = top_products.highest_products(df, F.col("vec_id").isin(0, 6, 8))
    unit = top_products.SCALE**2
    expected = {
        0: [(7, 5 * unit), (7, 5 * unit), (5, 3 * unit), (6, 0), (8, 0)],
        6: [(0, 0), (5, 0), (7, 0), (7, 0), (8, 0)],
        8: [(0, 0), (5, 0), (6, 0), (7, 0), (7, 0)],
    }
    assert sorted(map(tuple, got.collect())) == [(q, rank, *row) for q, rows in expected.items() for rank, row in enumerate(rows, 1)]
    assert top_products.highest_products(df.where("false"), F.lit(True)).collect() == []


def test_cross_products_are_exact():
    x = np.random.default_rng(2).integers(-(10**9), 10**9, (1000, 4))
    exact = x.astype(object)
    assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_whitening_equals_numpy(spark):
    vectors = _vectors(3, 400, 6, copies=200)
    got = whitening.whitened_vectors(_table(spark, vectors), most_components=4).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T - 1_000_000, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert set(got["n"]) == {n} and len(got) == 600 * 4
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-6)
    assert np.allclose(got["explained"][:4], variances[::-1][:4] / variances.sum())
    assert [int(d) for d in got["deviation"][::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-9


def test_odd_vectors_in_whitening(spark):
    vectors = [[1.0, 2.0], None, [float("nan"), 1.0], [1.0, None], [3.0], [1.0, 2.0], [0.0, 2.0]]
    df = _table(spark, vectors)
    rows = whitening.whitened_vectors(df.unionByName(df.where("vec_id = 6")))
    assert sorted((r["vec_id"], r["component"]) for r in rows.collect()) == sorted((i, c) for i in (0, 4, 5, 6, 6) for c in (1, 2))
    assert {r["n"] for r in rows.collect()} == {3}
    for few in (df.where("false"), df.where("vec_id IN (0, 5)"), df.where("vec_id = 1")):
        assert whitening.whitened_vectors(few).collect() == []
    # All variance lies in one direction.
    assert {r["component"] for r in whitening.whitened_vectors(df.where("vec_id IN (0, 6)")).collect()} == {1}
