"""Historical analytics against their reference SQL, on sample and odd data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, rows
from tests.conftest import data_dir
from wikitide.operators import analytics as A
from wikitide.operators import dashboard as D
from wikitide.plans import jobs

CASES = [
    ("gap_filled_series", jobs.gap_filled_series, A.GAP_FILLED_SERIES_SQL),
    ("gap_filled_series_2h", jobs.gap_filled_series_2h, A.GAP_FILLED_SERIES_2H_SQL),
    ("user_activity_per_minute", jobs.user_activity_per_minute, A.USER_ACTIVITY_PER_MINUTE_SQL),
    ("top_users_today", jobs.top_users_today, A.TOP_USERS_TODAY_SQL),
    ("top_wikis_today", jobs.top_wikis_today, A.TOP_WIKIS_TODAY_SQL),
    ("event_size_by_segment", jobs.event_size_by_segment, A.EVENT_SIZE_BY_SEGMENT_SQL),
    ("type_share_today", jobs.type_share_today, A.TYPE_SHARE_TODAY_SQL),
    ("wiki_type_mix_today", jobs.wiki_type_mix_today, A.WIKI_TYPE_MIX_TODAY_SQL),
    ("namespace_type_mix_today", jobs.namespace_type_mix_today, A.NAMESPACE_TYPE_MIX_TODAY_SQL),
    ("patrol_by_actor_today", jobs.patrol_by_actor_today, A.PATROL_BY_ACTOR_TODAY_SQL),
    ("sample_events", jobs.sample_events, A.SAMPLE_EVENTS_SQL),
    ("categorize_per_minute", jobs.categorize_per_minute, A.CATEGORIZE_PER_MINUTE_SQL),
    ("type_mix_gap_filled", jobs.type_mix_gap_filled, A.TYPE_MIX_GAP_FILLED_SQL),
    ("type_mix_per_minute", jobs.type_mix_per_minute, A.TYPE_MIX_PER_MINUTE_SQL),
    ("distinct_users_per_minute", jobs.distinct_users_per_minute, A.DISTINCT_USERS_PER_MINUTE_SQL),
    ("bot_human_per_minute", jobs.bot_human_per_minute, A.BOT_HUMAN_PER_MINUTE_SQL),
    ("wiki_type_mix", jobs.wiki_type_mix, A.WIKI_TYPE_MIX_SQL),
    ("user_type_mix", jobs.user_type_mix, A.USER_TYPE_MIX_SQL),
    ("type_share", jobs.type_share, A.TYPE_SHARE_SQL),
    ("minor_major_share", jobs.minor_major_share, A.MINOR_MAJOR_SHARE_SQL),
    ("avg_size_per_minute", jobs.avg_size_per_minute, A.AVG_SIZE_PER_MINUTE_SQL),
    ("user_avg_size", jobs.user_avg_size, A.USER_AVG_SIZE_SQL),
    ("namespace_counts", jobs.namespace_counts, A.NAMESPACE_COUNTS_SQL),
    ("patrol_by_type", jobs.patrol_by_type, A.PATROL_BY_TYPE_SQL),
    ("patrol_by_actor", jobs.patrol_by_actor, A.PATROL_BY_ACTOR_SQL),
    ("log_type_counts", jobs.log_type_counts, A.LOG_TYPE_COUNTS_SQL),
    ("log_type_inspection", jobs.log_type_inspection, A.LOG_TYPE_INSPECTION_SQL),
    ("daily_wiki_type_mix", jobs.daily_wiki_type_mix, A.DAILY_WIKI_TYPE_MIX_SQL),
    ("daily_top_users", jobs.daily_top_users, A.DAILY_TOP_USERS_SQL),
    ("raw_event_count", jobs.raw_event_count, A.RAW_EVENT_COUNT_SQL),
    ("size_segments_long", jobs.size_segments_long, D.SIZE_SEGMENTS_LONG_SQL),
    ("patrol_status_long", jobs.patrol_status_long, D.PATROL_STATUS_LONG_SQL),
    ("historical_snapshot", jobs.historical_snapshot, D.HISTORICAL_SNAPSHOT_SQL),
    ("end_of_run_report", jobs.end_of_run_report, D.END_OF_RUN_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(rows(job(spark, d)), duck(sql, d))
