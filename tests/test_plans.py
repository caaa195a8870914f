"""Physical-plan checks: pushdown, pruning, group limits and no Python evaluation."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from wikitide.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_today_filter_reaches_the_scan(spark, folder):
    text = formatted(jobs.top_users_today(spark, folder))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in text
    assert "LessThan(dt," in text
    assert "ReadSchema: struct<dt:timestamp,user:string>" in text


def test_window_filter_reaches_the_scan(spark, folder):
    text = formatted(jobs.gap_filled_series(spark, folder))
    assert "GreaterThanOrEqual(dt," in text and "ReadSchema: struct<dt:timestamp>" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_daily_top_users_limits_before_shuffle(spark, folder):
    assert "WindowGroupLimit" in formatted(jobs.daily_top_users(spark, folder))


def test_top_k_is_taken_ordered(spark, folder):
    assert "TakeOrderedAndProject" in formatted(jobs.all_time_top_users(spark, folder))


def test_first_delivery_uses_partial_aggregation(spark, folder):
    assert "partial_min" in formatted(jobs.dedup_by_id(spark, folder))


@pytest.mark.parametrize("name,start", [
    ("rolling_counters", "2026-03-02 23:55:00"), ("rolling_top_users", "2026-03-02 23:55:00"),
    ("spike_score", "2026-03-02 23:00:00"), ("wiki_spike_scores", "2026-03-02 23:00:00"),
])
def test_rolling_window_filters_before_the_dedup_shuffle(spark, folder, name, start):
    lines = plan(getattr(jobs, name)(spark, folder)).splitlines()
    dedup = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "seq#" in line)
    below = "\n".join(lines[dedup + 1:])
    assert "Filter" in below and start in below


@pytest.mark.parametrize("name", ["flatten_events", "dedup_by_id", "enforce_row_constraints", "length_delta",
                                  "minute_metric_counts", "rolling_top_users", "late_arrival_summary"])
def test_delivery_dedup_is_hash_aggregated(spark, folder, name):
    assert "SortAggregate" not in plan(getattr(jobs, name)(spark, folder))


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LAZY = [name for name in dir(jobs) if not name.startswith("_")]
SKIP = {"feed_ingest_batch", "payload_ingest_batch", "feed_ingest_stream", "watermarked_minute_counts",
        "stream_dedup_within_watermark", "bot_flag_model", "ingest_audit", "rejected_feed_lines",
        "run_sql_over_events", "ingest_payloads"}


@pytest.mark.parametrize("name", [n for n in LAZY if callable(getattr(jobs, n)) and n not in SKIP
                                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__])
def test_no_python_evaluation(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    text = plan(df)
    assert not any(node in text for node in PY_NODES)
