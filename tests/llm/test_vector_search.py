"""Vector searches against all inner products."""

import numpy as np
import pytest

from tallyrank.llm.exact_search import largest_products
from tallyrank.llm.graph_index import build_index, nearest_neighbours
from tallyrank.llm.vectors import usable


def directly(vectors, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_searches(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + 0.4 * rng.normal(size=8)) for i in range(700)}
    vectors |= {i: vectors[0] for i in range(700, 760)}  # one vector many times
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8), (5, vectors[5].tolist())]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)

    whole = {i: np.floor(1024 * v) for i, v in vectors.items()}
    numbers = usable(table, "vec_id", "embedding", min_norm=False).selectExpr("id", "transform(vector, x -> floor(1024 * x)) as vector")
    queries = [i for i in vectors if i % 20 == 0]
    assert found(largest_products(numbers.where("id % 20 = 0"), numbers, 10)) == directly(whole, queries, 10)

    rows = usable(table.unionByName(spark.createDataFrame([(904, [0.0] * 8)], table.schema)), "vec_id", "embedding", min_norm=True)
    got, want = found(nearest_neighbours(rows.where("id % 20 = 0"), build_index(rows, 10), 10)), directly(vectors, queries, 10)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in queries]
    assert got.keys() == want.keys() and sum(hits) >= 9 * len(queries)
    assert all(abs(score - np.dot(vectors[q], vectors[i])) < 1e-9 for q in queries for i, score in got[q])


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [2.0])], "id bigint, vector array<double>")
    assert found(nearest_neighbours(three, build_index(three))) == {0: [(1, 0.0)], 1: [(0, 0.0)]}
    assert nearest_neighbours(three, build_index(three.limit(0))).count() == 0
    assert largest_products(three.limit(0), three).count() == 0


def test_products_of_large_numbers_are_exact(spark):
    rng = np.random.default_rng(2)
    # Vectors that differ by little, so that doubles cannot tell their products apart.
    vectors = {i: (2**29 + rng.integers(0, 3, 4)).tolist() for i in range(300)}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<bigint>").selectExpr("id", "cast(vector as array<double>) as vector")
    want = {}
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want[q] = [(i, -s) for s, i in scores[:10]]
    assert found(largest_products(table.where("id % 50 = 0"), table, 10)) == want
    huge = spark.createDataFrame([(0, [2.0**40]), (1, [2.0**40])], "id bigint, vector array<double>")
    with pytest.raises(Exception, match="exceed 64 bits"):
        largest_products(huge, huge).collect()
