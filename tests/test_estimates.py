"""Sketch-based estimates against exact answers, and the bot model on held-out users."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wikitide.operators import analytics as A
from wikitide.operators import approx as X
from wikitide.operators import model as ML
from wikitide.sources import tables as T


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_users(spark, folder):
    ev = T.raw_events(spark, data_dir(folder))
    exact = {r.minutes: r.user_count for r in A.distinct_users_per_minute(ev).collect()}
    approx = {r.minutes: r.user_count_approx for r in X.approx_distinct_users_per_minute(ev).collect()}
    assert set(exact) == set(approx)
    errs = []
    for m, n in exact.items():
        if n == 0:
            assert approx[m] == 0
            continue
        err = abs(approx[m] - n) / n
        assert err <= 0.10
        errs.append(err)
    assert sum(errs) / len(errs) <= 0.02


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = q * n
    return below - 0.01 * n <= target <= upto + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles(spark, folder):
    ev = T.raw_events(spark, data_dir(folder))
    got = {r.segment: r for r in X.approx_length_quantiles(ev).collect()}
    pdf = ev.filter(F.col("length").isNotNull()).select("length", "bot").toPandas()
    segments = {"all": pdf, "bot": pdf[pdf.bot.eq(True)], "human": pdf[pdf.bot.eq(False)]}
    for name, part in segments.items():
        values = sorted(int(x) for x in part.length)
        if not values:
            assert name not in got
            continue
        r = got[name]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values) and _rank_ok(values, v, q, len(values))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_users(spark, folder):
    ev = T.raw_events(spark, data_dir(folder))
    users = ev.filter(F.col("user").isNotNull() & (F.col("user") != ""))
    n = users.count()
    exact = {r.user: r["count"] for r in users.groupBy("user").count().collect()}
    got = {r.user: r.events_approx for r in X.approx_top_users(ev).collect()}
    for u, c in exact.items():
        if c > 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    for u, c in got.items():
        assert exact[u] <= c <= exact[u] + 0.005 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_bot_model_held_out_auc(spark, folder):
    features = ML.user_features(T.raw_events(spark, data_dir(folder))).cache()
    labelled = features.filter(F.col("label").isNotNull())
    held_out = F.xxhash64("user") % 5 == 0
    model = ML.fit_bot_model(labelled.filter(~held_out))
    scored = model.transform(labelled.filter(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.9


def test_bot_model_scores_every_user(spark):
    ev = T.raw_events(spark, data_dir("odd"))
    out = ML.bot_flag_model(ev)
    users = ev.filter(F.col("user").isNotNull() & (F.col("user") != "")).select("user").distinct().count()
    assert out.count() == users
    assert out.filter((F.col("bot_probability") < 0) | (F.col("bot_probability") > 1)).count() == 0
