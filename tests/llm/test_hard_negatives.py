"""Hard negatives against multiplied-out scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wikitide.llm import hard_negatives as H


def test_lookup_scores_are_inner_products():
    r = np.random.default_rng(2)
    for top in (1, 2, 300, 2**23):
        rows = r.integers(-top, top, (50, 24))
        anchor = r.integers(-top, top, 24)
        assert (H.lookup_scores(anchor, *H.bit_planes(rows)) == rows @ anchor).all()


def test_triples_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS", 5)
    monkeypatch.setattr(H, "CANDIDATES", 64)
    r = np.random.default_rng(4)
    made = r.normal(0, 0.2, (400, 12)).astype("f4")
    made[100:180] = made[0]  # made-up copies: ties
    label = np.where(r.random(400) < 0.4, 0, r.integers(1, 5, 400))
    odd = [(900, None, 1), (950, [None] * 12, 1), (1000, [float("nan")] * 12, 1), (1050, [0.1] * 12, None), (1100, [float("inf")] * 12, 1), (1150, [0.5], 2), (1200, [], 2)]
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(made, label))] + odd
    vectors = spark.createDataFrame([(*row, "x", 0) for row in rows], "vec_id long, embedding array<float>, label int, id string, block int")
    found = sorted(tuple(f) for f in H.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect())

    used = rows[:400] + odd[-2:]
    ids, labels = np.array([u[0] for u in used]), np.array([u[2] for u in used])
    whole = np.floor(256 * np.array([np.pad(np.float32(u[1]), (0, 12 - len(u[1]))) for u in used], "f8")).astype("i8")
    expected = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[a]
        order = np.lexsort([ids, -scores])
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            expected += ((int(ids[a]), int(ids[p]), k, int(ids[n]), int(scores[p]), int(scores[n])) for k, n in enumerate(fit[:3], 1))
    assert found == sorted(expected) and found
    assert H.hard_negatives(vectors.where("false"), F.col("vec_id") % 50 == 0).count() == 0
