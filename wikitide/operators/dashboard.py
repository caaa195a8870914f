"""Dashboard datasets: chart-ready long forms and one-refresh bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitide.functions import as_of_instant, utc_text
from wikitide.operators import analytics as A
from wikitide.operators import metrics as M

DEFAULT_AS_OF = A.DEFAULT_AS_OF


def size_segments_long(ev: DataFrame) -> DataFrame:
    """The three mean edit sizes as rows (all, bot, human); a missing mean is 0.0."""
    wide = A.event_size_by_segment(ev)
    long = wide.unpivot(
        [], ["all_avg_length", "bot_avg_length", "human_avg_length"], "segment", "avg_length"
    )
    order = F.when(F.col("segment") == "all_avg_length", 0).when(
        F.col("segment") == "bot_avg_length", 1).otherwise(2)
    return long.select(
        F.regexp_replace("segment", "_avg_length$", "").alias("segment"),
        F.coalesce(F.col("avg_length"), F.lit(0.0)).alias("avg_length"),
        order.alias("o"),
    ).orderBy("o").drop("o")


def patrol_status_long(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's patrol counts per actor as (user_type, patrol_status, status_count)."""
    wide = A.patrol_by_actor_today(ev, as_of).select(
        "user_type", F.col("patrolled_count").alias("patrolled"),
        F.col("unpatrolled_count").alias("unpatrolled"),
    )
    return wide.unpivot(["user_type"], ["patrolled", "unpatrolled"], "patrol_status", "status_count")


SIZE_SEGMENTS_LONG_SQL = f"""
WITH w AS ({A.EVENT_SIZE_BY_SEGMENT_SQL})
SELECT 'all' AS segment, coalesce(all_avg_length, 0.0) AS avg_length FROM w
UNION ALL SELECT 'bot', coalesce(bot_avg_length, 0.0) FROM w
UNION ALL SELECT 'human', coalesce(human_avg_length, 0.0) FROM w
"""

PATROL_STATUS_LONG_SQL = f"""
WITH w AS ({A.PATROL_BY_ACTOR_TODAY_SQL})
SELECT user_type, 'patrolled' AS patrol_status, patrolled_count AS status_count FROM w
UNION ALL SELECT user_type, 'unpatrolled', unpatrolled_count FROM w
"""


def _long(df: DataFrame, dataset: str, item, measures: list[str]) -> DataFrame:
    return df.select(
        F.lit(dataset).alias("dataset"), item.cast("string").alias("item"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])).alias("m"),
    ).select("dataset", "item", "m.measure", "m.value")


def historical_snapshot(ev: DataFrame, as_of=DEFAULT_AS_OF, window_hours: int = 1,
                        top_limit: int = 10, user_type: str | None = "all") -> DataFrame:
    """All historical dashboard datasets of one refresh, in long form.

    Six results under one ``as_of``: the gap-filled series, top users, top
    wikis, today's type share, the size segments and today's patrol split.
    Each is a small aggregate over its own scan, pruned to the columns it
    needs and, for the ``today`` and window parts, to the row groups of the
    time range; the union adds no shuffle of its own.
    """
    instant = as_of_instant(as_of)
    parts = [
        _long(A.gap_filled_series(ev, instant, window_hours), "series",
              utc_text("minutes_ts"), ["events"]),
        _long(A.top_users_today(ev, instant, top_limit, user_type), "top_users", F.col("user"),
              ["event_count"]),
        _long(A.top_wikis_today(ev, instant, top_limit), "top_wikis", F.col("wiki"), ["event_count"]),
        _long(A.type_share_today(ev, instant), "type_share", F.col("type"), ["event_count", "pct"]),
        _long(size_segments_long(ev), "size", F.col("segment"), ["avg_length"]),
        _long(A.patrol_by_actor_today(ev, instant), "patrol", F.col("user_type"),
              ["event_count", "patrolled_count", "unpatrolled_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def end_of_run_report(ev: DataFrame, ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What an ingest run ends with: stored rows, then today's, 1h and 5m reports."""
    instant = as_of_instant(as_of)
    stored = ev.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("run").alias("scope"), F.lit("events").alias("section"), F.lit("stored").alias("name"), "value"
    )
    out = stored
    for scope in ("today", "1h", "5m"):
        out = out.unionByName(M.metrics_report(ce, scope, instant))
    return out


HISTORICAL_SNAPSHOT_SQL = f"""
SELECT 'series' AS dataset, strftime(minutes_ts, '%Y-%m-%d %H:%M:%S') AS item, 'events' AS measure,
       CAST(events AS DOUBLE) AS value
FROM ({A.GAP_FILLED_SERIES_SQL})
UNION ALL SELECT 'top_users', "user", 'event_count', CAST(event_count AS DOUBLE) FROM ({A.TOP_USERS_TODAY_SQL})
UNION ALL SELECT 'top_wikis', wiki, 'event_count', CAST(event_count AS DOUBLE) FROM ({A.TOP_WIKIS_TODAY_SQL})
UNION ALL SELECT 'type_share', type, 'event_count', CAST(event_count AS DOUBLE) FROM ({A.TYPE_SHARE_TODAY_SQL})
UNION ALL SELECT 'type_share', type, 'pct', CAST(pct AS DOUBLE) FROM ({A.TYPE_SHARE_TODAY_SQL})
UNION ALL SELECT 'size', segment, 'avg_length', avg_length FROM ({SIZE_SEGMENTS_LONG_SQL})
UNION ALL SELECT 'patrol', user_type, 'event_count', CAST(event_count AS DOUBLE) FROM ({A.PATROL_BY_ACTOR_TODAY_SQL})
UNION ALL SELECT 'patrol', user_type, 'patrolled_count', CAST(patrolled_count AS DOUBLE)
  FROM ({A.PATROL_BY_ACTOR_TODAY_SQL})
UNION ALL SELECT 'patrol', user_type, 'unpatrolled_count', CAST(unpatrolled_count AS DOUBLE)
  FROM ({A.PATROL_BY_ACTOR_TODAY_SQL})
"""


END_OF_RUN_REPORT_SQL = f"""
SELECT 'run' AS scope, 'events' AS section, 'stored' AS name, CAST(count(*) AS DOUBLE) AS value FROM raw_events
UNION ALL SELECT * FROM ({M.metrics_report_sql("today")})
UNION ALL SELECT * FROM ({M.metrics_report_sql("1h")})
UNION ALL SELECT * FROM ({M.metrics_report_sql("5m")})
"""
