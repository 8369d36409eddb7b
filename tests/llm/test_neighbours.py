"""Nearest neighbours against a comparison of all vectors."""

import numpy as np
import pytest

from curatio.llm import neighbours
from curatio.llm.neighbours import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, score string, block string"


def searched(spark, vectors, asked, count):
    table = spark.createDataFrame([(i, v, "x", None) for i, v in vectors], VECTORS)
    queries = table.where(table.vec_id.isin(asked)).withColumnRenamed("vec_id", "query_id")
    rows = nearest_neighbours(table, queries, count).orderBy("query_id", "rank").collect()
    return {q: [(r.rank, r.vec_id, r.score) for r in rows if r.query_id == q] for q in asked}


@pytest.mark.parametrize("lengths", ["equal", "very different"])
def test_most_nearest_neighbours_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "BLOCK", 2000)
    monkeypatch.setattr(neighbours, "QUERIES", 50)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "very different":
        vectors *= random.lognormal(size=(6000, 1))
    vectors = vectors.astype("f4").astype("f8")
    asked = list(range(0, 6000, 50))
    found = searched(spark, list(enumerate(vectors.tolist())), asked, 10)
    hits = 0
    for query in asked:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {i for _, i, _ in found[query]})
        assert [rank for rank, _, _ in found[query]] == list(range(1, 11))
        assert np.allclose([score for *_, score in found[query]], [scores[i] for _, i, _ in found[query]], rtol=1e-12)
    assert hits >= 0.95 * 10 * len(asked)


def test_odd_vectors_take_no_part_and_ties_go_by_id(spark):
    nan, far = float("nan"), float("inf")
    odd = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [nan, 1.0]), (15, [far, 1.0]), (None, [1.0, 0.0])]
    vectors = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0]), (1, [3.0, 0.0]), (2, [-1.0, 0.0]), (6, [1.0, 0.0, 0.0]), *odd]
    found = searched(spark, vectors, [5, 6, 12, 13], 4)
    assert found == {5: [(1, 1, 3.0), (2, 3, 1.0), (3, 4, 1.0), (4, 2, -1.0)], 6: [], 12: [], 13: []}
    assert searched(spark, [(1, None)], [1], 4) == {1: []}
