"""Counters, windows, leaderboards and payload ingest against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, rows
from tests.conftest import data_dir
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.plans import jobs

CASES = [
    ("metric_pairs", jobs.metric_pairs, M.METRIC_PAIRS_SQL),
    ("counter_events_total", jobs.counter_events_total, M.COUNTER_EVENTS_TOTAL_SQL),
    ("counter_type", jobs.counter_type, M.COUNTER_TYPE_SQL),
    ("counter_namespace", jobs.counter_namespace, M.COUNTER_NAMESPACE_SQL),
    ("counter_log_type", jobs.counter_log_type, M.COUNTER_LOG_TYPE_SQL),
    ("counter_edit_actor", jobs.counter_edit_actor, M.COUNTER_EDIT_ACTOR_SQL),
    ("counter_edit_size", jobs.counter_edit_size, M.COUNTER_EDIT_SIZE_SQL),
    ("counter_patrolled_bot", jobs.counter_patrolled_bot, M.COUNTER_PATROLLED_BOT_SQL),
    ("minute_metric_counts", jobs.minute_metric_counts, M.MINUTE_METRIC_COUNTS_SQL),
    ("day_metric_counts", jobs.day_metric_counts, M.DAY_METRIC_COUNTS_SQL),
    ("all_time_metric_counts", jobs.all_time_metric_counts, M.ALL_TIME_METRIC_COUNTS_SQL),
    ("counters_by_arrival_minute", jobs.counters_by_arrival_minute, M.COUNTERS_BY_ARRIVAL_MINUTE_SQL),
    ("minute_bucket_expiry", jobs.minute_bucket_expiry, M.MINUTE_BUCKET_EXPIRY_SQL),
    ("user_activity_scores", jobs.user_activity_scores, M.USER_ACTIVITY_SCORES_SQL),
    ("rolling_counters", jobs.rolling_counters, M.ROLLING_COUNTERS_SQL),
    ("multi_window_counters", jobs.multi_window_counters, M.MULTI_WINDOW_COUNTERS_SQL),
    ("rolling_top_users", jobs.rolling_top_users, M.ROLLING_TOP_USERS_SQL),
    ("all_time_top_users", jobs.all_time_top_users, M.ALL_TIME_TOP_USERS_SQL),
    ("spike_score", jobs.spike_score, M.SPIKE_SCORE_SQL),
    ("wiki_spike_scores", jobs.wiki_spike_scores, M.WIKI_SPIKE_SCORES_SQL),
    ("metrics_report", jobs.metrics_report, M.METRICS_REPORT_5M_SQL),
    ("late_arrival_summary", jobs.late_arrival_summary, M.LATE_ARRIVAL_SUMMARY_SQL),
    ("day_and_all_time_rollup", jobs.day_and_all_time_rollup, M.DAY_AND_ALL_TIME_ROLLUP_SQL),
    ("rolling_counters_from_buckets", jobs.rolling_counters_from_buckets, M.ROLLING_COUNTERS_FROM_BUCKETS_SQL),
    ("rolling_top_users_from_buckets", jobs.rolling_top_users_from_buckets,
     M.ROLLING_TOP_USERS_FROM_BUCKETS_SQL),
    ("spike_score_from_buckets", jobs.spike_score_from_buckets, M.SPIKE_SCORE_FROM_BUCKETS_SQL),
    ("realtime_snapshot", jobs.realtime_snapshot, M.REALTIME_SNAPSHOT_SQL),
    ("realtime_dashboard_windows", jobs.realtime_dashboard_windows, M.REALTIME_DASHBOARD_WINDOWS_SQL),
    ("spike_score_series", jobs.spike_score_series, M.SPIKE_SCORE_SERIES_SQL),
    ("sse_data_lines", jobs.sse_data_lines, I.SSE_DATA_LINES_SQL),
    ("length_delta", jobs.length_delta, I.LENGTH_DELTA_SQL),
    ("flatten_events", jobs.flatten_events, I.FLATTEN_EVENTS_SQL),
    ("enforce_row_constraints", jobs.enforce_row_constraints, I.ENFORCE_ROW_CONSTRAINTS_SQL),
    ("dedup_by_id", jobs.dedup_by_id, I.DEDUP_BY_ID_SQL),
    ("payload_ingest_batch", jobs.payload_ingest_batch, I.PAYLOAD_INGEST_BATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(rows(job(spark, d)), duck(sql, d))
