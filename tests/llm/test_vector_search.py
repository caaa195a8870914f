"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wikitide.llm.vector_search import nearest_vectors


def test_nearest_vectors(spark):
    made = np.random.default_rng(3).standard_normal((900, 16)).astype("f4")
    made[400:700] = made[0]  # made-up copies
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (1400, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in found} == set(range(0, 900, 100))
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((made.astype("f8") - made[q].astype("f8")) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort([np.arange(900), distance])[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert np.allclose([r[2] for r in own], distance[[r[1] for r in own]], rtol=1e-14)
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 81
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_vectors_of_the_usual_length_are_searched(spark):
    rows = [(i, [float(i + 1)] * (8 if i < 30 else 5)) for i in range(40)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (10, 9), (20, 19)}
