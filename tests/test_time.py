"""Time helpers give the same UTC results in any session zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.functions import utc_date, utc_text
from wikitide.plans import jobs

# Instants around the 2026 daylight-saving changes in New York and Sydney, the epoch, and a
# pre-epoch instant.
INSTANTS = [
    datetime(2026, 3, 8, 6, 59, 59, tzinfo=timezone.utc), datetime(2026, 3, 8, 7, 0, 0, tzinfo=timezone.utc),
    datetime(2026, 11, 1, 5, 30, 0, tzinfo=timezone.utc), datetime(2026, 11, 1, 6, 30, 0, tzinfo=timezone.utc),
    datetime(2026, 4, 4, 15, 59, 59, tzinfo=timezone.utc), datetime(1970, 1, 1, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Sydney"])
def test_utc_text_and_date_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1)) for t in INSTANTS]
        df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"))
        got = [(r[0], r[1]) for r in df.select(utc_text("ts"), utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(t.strftime("%Y-%m-%d %H:%M:%S"), t.date()) for t in INSTANTS]


ZONE_QUERIES = ["top_users_today", "gap_filled_series", "type_share_today", "daily_top_users",
                "day_metric_counts", "user_activity_scores", "historical_snapshot", "metrics_report",
                "late_arrival_summary", "reject_reasons_per_hour", "namespace_type_mix_today"]


@pytest.mark.parametrize("name", ZONE_QUERIES)
def test_query_results_ignore_the_session_zone(spark, name):
    d = data_dir("sf0.001")
    base = rows(getattr(jobs, name)(spark, d))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same(rows(getattr(jobs, name)(spark, d)), base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
