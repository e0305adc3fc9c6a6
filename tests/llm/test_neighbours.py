"""Nearest neighbours against all inner products."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.llm import neighbours


def exact(ids, vectors, query, k):
    scores = vectors @ query
    return sorted(zip(-scores, ids))[:k]


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_recall_and_scores(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 2500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 32)).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "mixed":
        vectors *= rng.uniform(0.5, 2, (6000, 1)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(5)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    wide = vectors.astype(float)
    hits = 0
    for q, found in got.items():
        others = np.delete(np.arange(6000), q)
        want = {i for _, i in exact(others, wide[others], wide[q], 10)}
        assert sorted(found) == list(range(1, 11))
        for i, score in found.values():
            assert score == pytest.approx(float(wide[i] @ wide[q]), abs=1e-12)
        hits += len(want & {i for i, _ in found.values()})
    assert len(got) == 60 and hits >= 0.9 * 600


@pytest.mark.parametrize("lengths", ["few long", "log-normal"])
def test_recall_in_whole_blocks(spark, lengths):
    rng = np.random.default_rng(3)
    n = neighbours.BLOCK_VECTORS
    vectors = rng.standard_normal((n, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "few long":
        vectors[[5, 77, 901]] *= [[3], [5], [20]]
    else:
        vectors *= rng.lognormal(0, 0.5, (n, 1))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(n), "embedding": vectors.tolist()}), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 270 == 0).collect()}
    want = {(q, i) for q in range(0, n, 270) for _, i in exact(np.delete(np.arange(n), q), np.delete(vectors, q, 0), vectors[q], 20)}
    assert len(found & want) >= 0.9 * len(want), len(found & want) / len(want)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [0.5, 0.5]), (8, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (9, [float("inf"), 1.0]), (10, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = [tuple(r) for r in neighbours.nearest(table, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 7, 0.5)]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_equal_vectors_go_by_id(spark):
    vector = np.random.default_rng(5).standard_normal(64).tolist()
    table = spark.createDataFrame([(i, vector) for i in range(1, 61)], "vec_id long, embedding array<double>").repartition(7)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 30 == 0, k=20).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert [[found[i] for i in range(1, 21)] for _, found in sorted(got.items())] == [list(range(1, 21))] * 2
