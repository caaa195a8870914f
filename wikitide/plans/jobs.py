"""Jobs: one function per report, reading the tables of a dataset folder.

Each job takes ``(spark, folder)`` plus keyword parameters with the
dashboard defaults, reads the tables it needs from ``folder`` (one Parquet
table per name) and returns a lazy DataFrame.  Jobs that write tables put
them in a fresh folder under the session's checkpoint folder and return the
written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitide.operators import activity as AC
from wikitide.operators import analytics as A
from wikitide.operators import approx as X
from wikitide.operators import dashboard as D
from wikitide.operators import feed_health as H
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.operators import model as ML
from wikitide.sources import store as S
from wikitide.sources import tables as T
from wikitide.streaming import counters as SC
from wikitide.streaming import ingest as SI

AS_OF = A.DEFAULT_AS_OF


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return T.raw_events(spark, folder)


def _ce(spark: SparkSession, folder: str) -> DataFrame:
    return T.change_events(spark, folder)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return T.change_feed(spark, folder)


# -- historical dashboard ---------------------------------------------------


def user_activity_per_minute(spark, folder, as_of=AS_OF):
    return A.user_activity_per_minute(_ev(spark, folder), as_of)


def top_users_today(spark, folder, as_of=AS_OF, limit=10, user_type="all"):
    return A.top_users_today(_ev(spark, folder), as_of, limit, user_type)


def top_wikis_today(spark, folder, as_of=AS_OF, limit=10):
    return A.top_wikis_today(_ev(spark, folder), as_of, limit)


def gap_filled_series(spark, folder, as_of=AS_OF, window_hours=1):
    return A.gap_filled_series(_ev(spark, folder), as_of, window_hours)


def gap_filled_series_2h(spark, folder, as_of=AS_OF):
    return A.gap_filled_series(_ev(spark, folder), as_of, 2)


def event_size_by_segment(spark, folder):
    return A.event_size_by_segment(_ev(spark, folder))


def type_share_today(spark, folder, as_of=AS_OF):
    return A.type_share_today(_ev(spark, folder), as_of)


def wiki_type_mix_today(spark, folder, as_of=AS_OF):
    return A.wiki_type_mix_today(_ev(spark, folder), as_of)


def namespace_type_mix_today(spark, folder, as_of=AS_OF):
    return A.namespace_type_mix_today(_ev(spark, folder), as_of)


def patrol_by_actor_today(spark, folder, as_of=AS_OF):
    return A.patrol_by_actor_today(_ev(spark, folder), as_of)


def size_segments_long(spark, folder):
    return D.size_segments_long(_ev(spark, folder))


def patrol_status_long(spark, folder, as_of=AS_OF):
    return D.patrol_status_long(_ev(spark, folder), as_of)


def historical_snapshot(spark, folder, as_of=AS_OF, window_hours=1, top_limit=10, user_type="all"):
    return D.historical_snapshot(_ev(spark, folder), as_of, window_hours, top_limit, user_type)


# -- saved queries --------------------------------------------------------


def sample_events(spark, folder, n=100):
    return A.sample_events(_ev(spark, folder), n)


def categorize_per_minute(spark, folder):
    return A.categorize_per_minute(_ev(spark, folder))


def type_mix_gap_filled(spark, folder, as_of=AS_OF):
    return A.type_mix_gap_filled(_ev(spark, folder), as_of)


def type_mix_per_minute(spark, folder):
    return A.type_mix_per_minute(_ev(spark, folder))


def distinct_users_per_minute(spark, folder):
    return A.distinct_users_per_minute(_ev(spark, folder))


def bot_human_per_minute(spark, folder):
    return A.bot_human_per_minute(_ev(spark, folder))


def wiki_type_mix(spark, folder):
    return A.wiki_type_mix(_ev(spark, folder))


def user_type_mix(spark, folder):
    return A.user_type_mix(_ev(spark, folder))


def type_share(spark, folder):
    return A.type_share(_ev(spark, folder))


def minor_major_share(spark, folder):
    return A.minor_major_share(_ev(spark, folder))


def avg_size_per_minute(spark, folder):
    return A.avg_size_per_minute(_ev(spark, folder))


def user_avg_size(spark, folder, min_events=10):
    return A.user_avg_size(_ev(spark, folder), min_events)


def namespace_counts(spark, folder):
    return A.namespace_counts(_ev(spark, folder))


def patrol_by_type(spark, folder):
    return A.patrol_by_type(_ev(spark, folder))


def patrol_by_actor(spark, folder):
    return A.patrol_by_actor(_ev(spark, folder))


def log_type_counts(spark, folder):
    return A.log_type_counts(_ev(spark, folder))


def log_type_inspection(spark, folder, log_type="abusefilter"):
    return A.log_type_inspection(_ev(spark, folder), log_type)


def daily_wiki_type_mix(spark, folder):
    return A.daily_wiki_type_mix(_ev(spark, folder))


def daily_top_users(spark, folder, limit=10):
    return A.daily_top_users(_ev(spark, folder), limit)


def raw_event_count(spark, folder):
    return _ev(spark, folder).agg(F.count(F.lit(1)).alias("event_count"))


# Events and distinct users per wiki, for wikis with at least :min_events rows.
WIKI_ACTIVITY_SQL = """
SELECT wiki, count(*) AS events, count(DISTINCT user) AS users
FROM raw_events
GROUP BY wiki
HAVING count(*) >= :min_events
ORDER BY events DESC, wiki
"""


def run_sql_over_events(ev: DataFrame, query: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the event table, visible as view ``raw_events``.

    Parameters are bound by name (``:name``) by Spark, never spliced into the
    text, so caller values cannot change the statement.
    """
    ev.createOrReplaceTempView("raw_events")
    return ev.sparkSession.sql(query, args=args or {})


def run_sql(spark, folder, query=WIKI_ACTIVITY_SQL, args=None):
    return run_sql_over_events(_ev(spark, folder), query, args if args is not None else {"min_events": 1})


# -- activity over time -----------------------------------------------


def user_sessions(spark, folder, gap_minutes=30):
    return AC.user_sessions(_ev(spark, folder), gap_minutes)


def contested_pages(spark, folder):
    return AC.contested_pages(_ev(spark, folder))


def new_page_followup(spark, folder):
    return AC.new_page_followup(_ev(spark, folder))


def trending_pages(spark, folder, limit=10):
    return AC.trending_pages(_ev(spark, folder), limit)


def cross_wiki_bursts(spark, folder, min_wikis=3, window_minutes=30):
    return AC.cross_wiki_bursts(_ev(spark, folder), min_wikis, window_minutes)


def editor_retention(spark, folder):
    return AC.editor_retention(_ev(spark, folder))


# -- feed health --------------------------------------------------------


def feed_backfill_plan(spark, folder):
    return H.feed_backfill_plan(T.feed_messages(spark, folder))


def source_lateness_limits(spark, folder):
    I.enable_duplicate_json_keys(spark)
    return H.source_lateness_limits(T.feed_messages(spark, folder))


def health_incidents(spark, folder, silence_minutes=3, spike_threshold=3):
    return H.health_incidents(T.minute_counters(spark, folder), silence_minutes, spike_threshold)


# -- sketches and model -------------------------------------------------


def approx_distinct_users_per_minute(spark, folder):
    return X.approx_distinct_users_per_minute(_ev(spark, folder))


def approx_length_quantiles(spark, folder):
    return X.approx_length_quantiles(_ev(spark, folder))


def approx_top_users(spark, folder, share=0.01):
    return X.approx_top_users(_ev(spark, folder), share)


def bot_flag_model(spark, folder):
    return ML.bot_flag_model(_ev(spark, folder))


# -- real-time counters over parsed payloads -------------------------------


def metric_pairs(spark, folder):
    return M.metric_pairs(_ce(spark, folder))


def counter_events_total(spark, folder):
    return M.counter_events_total(_ce(spark, folder))


def counter_type(spark, folder):
    return M.counter_type(_ce(spark, folder))


def counter_namespace(spark, folder):
    return M.counter_namespace(_ce(spark, folder))


def counter_log_type(spark, folder):
    return M.counter_log_type(_ce(spark, folder))


def counter_edit_actor(spark, folder):
    return M.counter_edit_actor(_ce(spark, folder))


def counter_edit_size(spark, folder):
    return M.counter_edit_size(_ce(spark, folder))


def counter_patrolled_bot(spark, folder):
    return M.counter_patrolled_bot(_ce(spark, folder))


def user_activity_scores(spark, folder):
    return M.user_activity_scores(_ce(spark, folder))


def counters_by_arrival_minute(spark, folder):
    return M.counters_by_arrival_minute(_ce(spark, folder))


def _streamed_counts(spark, folder, table, root):
    """Stream the folder's payload table into one counter table and sum up what its batches have added."""
    store = S.EventStore(spark, root or S.work_root(spark, table))
    payloads = SC.read_payload_stream(spark, T.stream_path(folder, "change_events"))
    SI.run_ingest(payloads, store, SI.count_payload_batch, counters=(table,))
    return store.totals(table)


def minute_metric_counts(spark, folder, root=None):
    return _streamed_counts(spark, folder, S.MINUTE_COUNTERS, root)


def day_metric_counts(spark, folder, root=None):
    return _streamed_counts(spark, folder, S.DAY_COUNTERS, root)


def all_time_metric_counts(spark, folder, root=None):
    return _streamed_counts(spark, folder, S.ALL_TIME_COUNTERS, root)


def minute_bucket_expiry(spark, folder, as_of=AS_OF):
    return M.minute_bucket_expiry(_ce(spark, folder), as_of)


def rolling_counters(spark, folder, as_of=AS_OF, window_minutes=5):
    return M.rolling_counters(_ce(spark, folder), as_of, window_minutes)


def multi_window_counters(spark, folder, as_of=AS_OF, windows=(5, 60)):
    return M.multi_window_counters(_ce(spark, folder), as_of, windows)


def rolling_top_users(spark, folder, as_of=AS_OF, window_minutes=5):
    return M.rolling_top_users(_ce(spark, folder), as_of, window_minutes)


def all_time_top_users(spark, folder):
    return M.all_time_top_users(_ce(spark, folder))


def spike_score(spark, folder, as_of=AS_OF):
    return M.spike_score(_ce(spark, folder), as_of)


def wiki_spike_scores(spark, folder, as_of=AS_OF):
    return M.wiki_spike_scores(_ce(spark, folder), as_of)


def metrics_report(spark, folder, scope="5m", as_of=AS_OF):
    return M.metrics_report(_ce(spark, folder), scope, as_of)


def late_arrival_summary(spark, folder):
    return M.late_arrival_summary(_ce(spark, folder))


def end_of_run_report(spark, folder, as_of=AS_OF):
    return D.end_of_run_report(_ev(spark, folder), _ce(spark, folder), as_of)


# -- stored counter increments ------------------------------------------


def day_and_all_time_rollup(spark, folder):
    return M.day_and_all_time_rollup(T.minute_counters(spark, folder))


def rolling_counters_from_buckets(spark, folder, as_of=AS_OF, window_minutes=5):
    return M.rolling_counters_from_buckets(T.minute_counters(spark, folder), as_of, window_minutes)


def rolling_top_users_from_buckets(spark, folder, as_of=AS_OF, window_minutes=5):
    return M.rolling_top_users_from_buckets(T.minute_user_scores(spark, folder), as_of, window_minutes)


def spike_score_from_buckets(spark, folder, as_of=AS_OF):
    return M.spike_score_from_buckets(T.minute_counters(spark, folder), as_of)


def realtime_snapshot(spark, folder, as_of=AS_OF):
    return M.realtime_snapshot(T.minute_counters(spark, folder), as_of)


def realtime_dashboard_windows(spark, folder, as_of=AS_OF):
    return M.realtime_dashboard_windows(T.minute_counters(spark, folder), T.minute_user_scores(spark, folder),
                                        as_of)


def spike_score_series(spark, folder, day="2026-03-02"):
    return M.spike_score_series(T.minute_counters(spark, folder), day)


# -- ingest steps -------------------------------------------------------


def sse_data_lines(spark, folder):
    return I.sse_data_lines(_feed(spark, folder)).select("seq", "payload")


def parse_event_json(spark, folder):
    I.enable_duplicate_json_keys(spark)
    return I.parse_event_json(_feed(spark, folder))


def validate_envelope(spark, folder):
    I.enable_duplicate_json_keys(spark)
    return I.validate_envelope(_feed(spark, folder))


def ingest_audit(spark, folder):
    I.enable_duplicate_json_keys(spark)
    decoded = I.decode_feed(_feed(spark, folder)).checkpoint(eager=True)
    return I.ingest_audit(decoded)


def rejected_feed_lines(spark, folder):
    I.enable_duplicate_json_keys(spark)
    # The decoded lines feed two branches (rule rejects and duplicates); a
    # reliable checkpoint decodes once and keeps the filters off the parser.
    decoded = I.decode_feed(_feed(spark, folder)).checkpoint(eager=True)
    return I.rejected_feed_lines(decoded)


def reject_reasons_per_hour(spark, folder):
    I.enable_duplicate_json_keys(spark)
    # Rule rejects and duplicates are two branches over the decoded lines.
    decoded = I.decode_feed(_feed(spark, folder)).checkpoint(eager=True)
    return I.reject_reasons_per_hour(decoded)


def length_delta(spark, folder):
    return I.length_delta(_ce(spark, folder))


def flatten_events(spark, folder):
    return I.flatten_events(_ce(spark, folder))


def enforce_row_constraints(spark, folder):
    return I.enforce_row_constraints(_ce(spark, folder))


def dedup_by_id(spark, folder):
    return I.dedup_by_id(_ce(spark, folder))


# -- ingest into stored tables ------------------------------------------


def feed_ingest_batch(spark, folder, root=None):
    """Ingest all feed lines once: events, rejects and audit into a new store."""
    store = S.EventStore(spark, root or S.work_root(spark, "feed-ingest"))
    SI.process_feed_batch(store, _feed(spark, folder), batch_id=0, with_counters=False)
    return store.events()


def payload_ingest_batch(spark, folder, root=None):
    """Store parsed payloads once: events, rejects and outcomes into a new store."""
    store = S.EventStore(spark, root or S.work_root(spark, "payload-ingest"))
    SI.process_payload_batch(store, _ce(spark, folder), batch_id=0, counters=())
    return store.events()


def payload_ingest_stream(spark, folder, root=None):
    """Stream the folder's payload table into counters and events; return how the two agree per day."""
    store = S.EventStore(spark, root or S.work_root(spark, "payload-stream"))
    SI.run_ingest(SC.read_payload_stream(spark, T.stream_path(folder, "change_events")), store, SI.process_payload_batch)
    return SI.reconciled_days(store)


def feed_ingest_stream(spark, folder, root=None, retention_hours=6, start_time=None):
    """Stream the folder's feed table into a new store until all input is processed."""
    store = S.EventStore(spark, root or S.work_root(spark, "feed-stream"))
    lines = SI.read_feed_stream(spark, T.stream_path(folder, "change_feed"))
    SI.run_feed_ingest(spark, lines, store, retention_hours=retention_hours, start_time=start_time)
    return store.events()


# -- bounded-state streams ----------------------------------------------


def watermarked_minute_counts(spark, folder, lateness="2 hours", root=None):
    """Stream the folder's payload table through watermarked minute counters."""
    root = root or S.work_root(spark, "watermarked-counts")
    stream = SC.watermarked_minute_counts(
        SC.read_payload_stream(spark, T.stream_path(folder, "change_events")), lateness
    )
    return SC.run_to_parquet(stream, f"{root}/minute_counts", f"{root}/_checkpoint")


def stream_dedup_within_watermark(spark, folder, lateness="1 hour", root=None):
    """Stream the folder's payload table through watermark-bounded id dedup."""
    root = root or S.work_root(spark, "stream-dedup")
    stream = SC.dedup_within_watermark(
        SC.read_payload_stream(spark, T.stream_path(folder, "change_events")), lateness
    )
    return SC.run_to_parquet(stream, f"{root}/deliveries", f"{root}/_checkpoint")
