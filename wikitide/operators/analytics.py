"""Historical analytics over the stored event table.

Every function takes the event DataFrame (the fourteen stored columns) and
returns a lazy DataFrame.  "Today" is the UTC date of ``as_of``; it is applied
as a range on ``dt`` so Parquet row groups outside the day are skipped.
Aggregates run before any join, and the only joins are against a minute spine
whose size is fixed by the window length.

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the test-suite compares both.  They use the default
parameters (as_of 2026-03-02 23:59:30 UTC).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikitide.functions import (
    KNOWN_TYPES,
    as_of_instant,
    avg2,
    day_start,
    minute_floor,
    minute_spine,
    pct2,
    ts_lit,
    type_count_columns,
    utc_date,
)
from wikitide.functions.time import floor_minute
from wikitide.sources.schema import EVENT_COLUMNS

DEFAULT_AS_OF = "2026-03-02 23:59:30"


def _today(as_of: str | datetime | None) -> Column:
    start = day_start(as_of_instant(as_of))
    return (F.col("dt") >= ts_lit(start)) & (F.col("dt") < ts_lit(start + timedelta(days=1)))


def _top(df: DataFrame, key: str, count_col: str, limit: int) -> DataFrame:
    return df.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(limit)


# --------------------------------------------------------------------------
# Dashboard methods
# --------------------------------------------------------------------------


def user_activity_per_minute(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's event count per minute and non-null user, newest minute first."""
    return (
        ev.filter(_today(as_of) & F.col("user").isNotNull())
        .groupBy(minute_floor("dt").alias("minute_ts"), "user")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("minute_ts"), F.desc("event_count"), F.asc("user"))
    )


USER_ACTIVITY_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS minute_ts, "user", count(*) AS event_count
FROM raw_events
WHERE dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00'
  AND "user" IS NOT NULL
GROUP BY 1, 2
ORDER BY minute_ts DESC, event_count DESC, "user"
"""


def segment_filter(user_type: str | None) -> Column | None:
    """Row filter of a user segment: 'bot', 'human' (case-insensitive) or all."""
    seg = (user_type or "").lower()
    if seg == "bot":
        return F.col("bot").eqNullSafe(True)
    if seg == "human":
        return F.col("bot").eqNullSafe(False)
    return None


def top_users_today(ev: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 10,
                    user_type: str | None = "all") -> DataFrame:
    """Top ``limit`` non-null users by today's events, for all, bots or humans."""
    cond = _today(as_of) & F.col("user").isNotNull()
    seg = segment_filter(user_type)
    if seg is not None:
        cond = cond & seg
    counts = ev.filter(cond).groupBy("user").agg(F.count(F.lit(1)).alias("event_count"))
    return _top(counts, "user", "event_count", limit)


TOP_USERS_TODAY_SQL = """
SELECT "user", count(*) AS event_count
FROM raw_events
WHERE dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00'
  AND "user" IS NOT NULL
GROUP BY 1
ORDER BY event_count DESC, "user"
LIMIT 10
"""


def top_wikis_today(ev: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 10) -> DataFrame:
    """Top ``limit`` non-null wikis by today's events."""
    counts = (
        ev.filter(_today(as_of) & F.col("wiki").isNotNull())
        .groupBy("wiki")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return _top(counts, "wiki", "event_count", limit)


TOP_WIKIS_TODAY_SQL = """
SELECT wiki, count(*) AS event_count
FROM raw_events
WHERE dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00'
  AND wiki IS NOT NULL
GROUP BY 1
ORDER BY event_count DESC, wiki
LIMIT 10
"""


def gap_filled_series(ev: DataFrame, as_of=DEFAULT_AS_OF, window_hours: int = 1) -> DataFrame:
    """Events per minute for the last ``window_hours``, zero for empty minutes.

    One row per minute from ``floor(as_of - h)`` to ``floor(as_of)``, both
    inclusive (60h + 1 rows).  The count is taken before the join and is
    bounded by the number of minutes in the window, so it is broadcast.
    """
    instant = as_of_instant(as_of)
    start = floor_minute(instant - timedelta(hours=window_hours))
    end = floor_minute(instant)
    counts = (
        ev.filter((F.col("dt") >= ts_lit(start)) & (F.col("dt") < ts_lit(end + timedelta(minutes=1))))
        .groupBy(minute_floor("dt").alias("minutes_ts"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    spine = minute_spine(ev.sparkSession, start, end)
    return (
        spine.join(F.broadcast(counts), "minutes_ts", "left")
        .select("minutes_ts", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))
        .orderBy("minutes_ts")
    )


def _spine_sql(hours: int) -> str:
    return f"""
WITH spine AS (
  SELECT unnest(generate_series(
      date_trunc('minute', TIMESTAMPTZ '2026-03-02 23:59:30+00' - INTERVAL {hours} HOUR),
      date_trunc('minute', TIMESTAMPTZ '2026-03-02 23:59:30+00'),
      INTERVAL 1 MINUTE)) AS minutes_ts
), counts AS (
  SELECT date_trunc('minute', dt) AS minutes_ts, count(*) AS events FROM raw_events GROUP BY 1
)
SELECT s.minutes_ts, CAST(coalesce(c.events, 0) AS BIGINT) AS events
FROM spine s LEFT JOIN counts c USING (minutes_ts)
ORDER BY s.minutes_ts
"""


GAP_FILLED_SERIES_SQL = _spine_sql(1)
GAP_FILLED_SERIES_2H_SQL = _spine_sql(2)


def event_size_by_segment(ev: DataFrame) -> DataFrame:
    """One row: exact 2-decimal mean ``length`` overall, for bots, for humans."""
    return ev.agg(
        avg2("length").alias("all_avg_length"),
        avg2(F.when(F.col("bot"), F.col("length"))).alias("bot_avg_length"),
        avg2(F.when(~F.col("bot"), F.col("length"))).alias("human_avg_length"),
    )


def _avg2_sql(expr: str) -> str:
    s, n = f"sum({expr})", f"count({expr})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * ((200 * abs(CAST({s} AS HUGEINT)) + {n}) "
            f"// (2 * {n})) / 100.0 END")


def _pct2_sql(part: str, whole: str) -> str:
    return f"((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * {whole})) / 100.0"


EVENT_SIZE_BY_SEGMENT_SQL = f"""
SELECT {_avg2_sql('length')} AS all_avg_length,
       {_avg2_sql('CASE WHEN bot THEN length END')} AS bot_avg_length,
       {_avg2_sql('CASE WHEN NOT bot THEN length END')} AS human_avg_length
FROM raw_events
"""


def type_share_today(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's count and share of each known type; other types are excluded."""
    counts = (
        ev.filter(_today(as_of) & F.col("type").isin(*KNOWN_TYPES))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    # At most four rows, so the global window total is cheap.
    total = F.sum("event_count").over(Window.partitionBy())
    return (
        counts.select("type", "event_count", pct2(F.col("event_count"), total).alias("pct"))
        .orderBy(F.desc("event_count"), "type")
    )


TYPE_SHARE_TODAY_SQL = f"""
WITH c AS (
  SELECT type, count(*) AS event_count FROM raw_events
  WHERE dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00'
    AND type IN ('edit', 'new', 'log', 'categorize')
  GROUP BY 1
)
SELECT type, event_count, {_pct2_sql('event_count', '(SELECT sum(event_count) FROM c)')} AS pct
FROM c ORDER BY event_count DESC, type
"""


def _type_mix(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_count"), *type_count_columns())


def wiki_type_mix_today(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's total and per-type counts per non-null wiki, total descending."""
    return _type_mix(ev.filter(_today(as_of) & F.col("wiki").isNotNull()), ["wiki"]).orderBy(
        F.desc("total_count"), "wiki"
    )


def _type_mix_sql(key: str, where: str = "TRUE") -> str:
    return f"""
SELECT {key}, count(*) AS total_count,
       count(*) FILTER (WHERE type = 'edit') AS edit_count,
       count(*) FILTER (WHERE type = 'new') AS new_count,
       count(*) FILTER (WHERE type = 'log') AS log_count,
       count(*) FILTER (WHERE type = 'categorize') AS categorize_count
FROM raw_events WHERE {where}
GROUP BY {key} ORDER BY total_count DESC, {key}
"""


WIKI_TYPE_MIX_TODAY_SQL = _type_mix_sql(
    "wiki",
    "dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00' "
    "AND wiki IS NOT NULL",
)


def namespace_type_mix_today(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's total and per-type counts per non-null namespace, total descending.

    The namespace view of ``wiki_type_mix_today``: which kinds of pages
    (articles, talk, user, file, category ...) today's activity touches and
    how it splits into edits, page creations, log actions and categorisations.
    """
    return _type_mix(ev.filter(_today(as_of) & F.col("namespace").isNotNull()), ["namespace"]).orderBy(
        F.desc("total_count"), "namespace"
    )


NAMESPACE_TYPE_MIX_TODAY_SQL = _type_mix_sql(
    "namespace",
    "dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00' "
    "AND namespace IS NOT NULL",
)


def patrol_by_actor(ev: DataFrame, as_of=None) -> DataFrame:
    """Patrolled and unpatrolled counts for bots and humans.

    With ``as_of`` only today's rows count; without it the whole table.
    """
    cond = F.col("bot").isNotNull() & F.col("patrolled").isNotNull()
    if as_of is not None:
        cond = cond & _today(as_of)
    return (
        ev.filter(cond)
        .groupBy(F.when(F.col("bot"), "bot").otherwise("human").alias("user_type"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("patrolled")).alias("patrolled_count"),
            F.count_if(~F.col("patrolled")).alias("unpatrolled_count"),
        )
        .orderBy(F.desc("event_count"), "user_type")
    )


def patrol_by_actor_today(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return patrol_by_actor(ev, as_of=as_of)


def _patrol_actor_sql(where: str) -> str:
    return f"""
SELECT CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type, count(*) AS event_count,
       count(*) FILTER (WHERE patrolled) AS patrolled_count,
       count(*) FILTER (WHERE NOT patrolled) AS unpatrolled_count
FROM raw_events WHERE bot IS NOT NULL AND patrolled IS NOT NULL AND {where}
GROUP BY 1 ORDER BY event_count DESC, user_type
"""


PATROL_BY_ACTOR_SQL = _patrol_actor_sql("TRUE")
PATROL_BY_ACTOR_TODAY_SQL = _patrol_actor_sql(
    "dt >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND dt < TIMESTAMPTZ '2026-03-03 00:00:00+00'"
)


# --------------------------------------------------------------------------
# Saved queries over the whole table
# --------------------------------------------------------------------------


def sample_events(ev: DataFrame, n: int = 100) -> DataFrame:
    """``n`` stored rows, the lowest ids, so the same table gives the same rows."""
    return ev.select(*EVENT_COLUMNS).orderBy("id").limit(n)


def categorize_per_minute(ev: DataFrame) -> DataFrame:
    """Count of ``categorize`` events per minute; minutes without any are absent."""
    return (
        ev.filter(F.col("type") == "categorize")
        .groupBy(minute_floor("dt").alias("dt_minute"))
        .agg(F.count(F.lit(1)).alias("category_count"))
    )


CATEGORIZE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS dt_minute, count(*) AS category_count
FROM raw_events WHERE type = 'categorize' GROUP BY 1
"""


def type_mix_gap_filled(ev: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Four type counts per minute over the last hour, zero-filled.

    Rows count from the exact instant ``as_of - 1 hour`` (so the first bucket
    is partial) up to the end of ``as_of``'s minute.
    """
    instant = as_of_instant(as_of)
    lower = instant - timedelta(hours=1)
    end = floor_minute(instant)
    counts = (
        ev.filter((F.col("dt") >= ts_lit(lower)) & (F.col("dt") < ts_lit(end + timedelta(minutes=1))))
        .groupBy(minute_floor("dt").alias("minutes_ts"))
        .agg(*type_count_columns(("categorize", "edit", "log", "new"),
                                 {"categorize": "category_count"}))
    )
    spine = minute_spine(ev.sparkSession, lower, end)
    cols = ["category_count", "edit_count", "log_count", "new_count"]
    return (
        spine.join(F.broadcast(counts), "minutes_ts", "left")
        .select("minutes_ts", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
        .orderBy("minutes_ts")
    )


TYPE_MIX_GAP_FILLED_SQL = """
WITH spine AS (
  SELECT unnest(generate_series(
      date_trunc('minute', TIMESTAMPTZ '2026-03-02 23:59:30+00' - INTERVAL 1 HOUR),
      date_trunc('minute', TIMESTAMPTZ '2026-03-02 23:59:30+00'),
      INTERVAL 1 MINUTE)) AS minutes_ts
), counts AS (
  SELECT date_trunc('minute', dt) AS minutes_ts,
         count(*) FILTER (WHERE type = 'categorize') AS category_count,
         count(*) FILTER (WHERE type = 'edit') AS edit_count,
         count(*) FILTER (WHERE type = 'log') AS log_count,
         count(*) FILTER (WHERE type = 'new') AS new_count
  FROM raw_events WHERE dt >= TIMESTAMPTZ '2026-03-02 22:59:30+00'
  GROUP BY 1
)
SELECT s.minutes_ts,
       CAST(coalesce(category_count, 0) AS BIGINT) AS category_count,
       CAST(coalesce(edit_count, 0) AS BIGINT) AS edit_count,
       CAST(coalesce(log_count, 0) AS BIGINT) AS log_count,
       CAST(coalesce(new_count, 0) AS BIGINT) AS new_count
FROM spine s LEFT JOIN counts c USING (minutes_ts) ORDER BY s.minutes_ts
"""


def type_mix_per_minute(ev: DataFrame) -> DataFrame:
    """Four type counts for every minute holding any row, ascending."""
    return (
        ev.groupBy(minute_floor("dt").alias("minutes_ts"))
        .agg(*type_count_columns())
        .orderBy("minutes_ts")
    )


TYPE_MIX_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS minutes_ts,
       count(*) FILTER (WHERE type = 'edit') AS edit_count,
       count(*) FILTER (WHERE type = 'new') AS new_count,
       count(*) FILTER (WHERE type = 'log') AS log_count,
       count(*) FILTER (WHERE type = 'categorize') AS categorize_count
FROM raw_events GROUP BY 1 ORDER BY 1
"""


def distinct_users_per_minute(ev: DataFrame) -> DataFrame:
    """Exact distinct non-null users per minute, newest first."""
    return (
        ev.groupBy(minute_floor("dt").alias("minutes"))
        .agg(F.countDistinct("user").alias("user_count"))
        .orderBy(F.desc("minutes"))
    )


DISTINCT_USERS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS minutes, count(DISTINCT "user") AS user_count
FROM raw_events GROUP BY 1 ORDER BY 1 DESC
"""


def bot_human_per_minute(ev: DataFrame) -> DataFrame:
    """Bot and human counts per minute over all types, newest first."""
    return (
        ev.groupBy(minute_floor("dt").alias("minutes"))
        .agg(F.count_if(F.col("bot")).alias("bots"), F.count_if(~F.col("bot")).alias("humans"))
        .orderBy(F.desc("minutes"))
    )


BOT_HUMAN_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dt) AS minutes,
       count(*) FILTER (WHERE bot) AS bots, count(*) FILTER (WHERE NOT bot) AS humans
FROM raw_events GROUP BY 1 ORDER BY 1 DESC
"""


def wiki_type_mix(ev: DataFrame) -> DataFrame:
    """Total and per-type counts per wiki, the NULL wiki included."""
    return _type_mix(ev, ["wiki"]).orderBy(F.desc("total_count"), F.asc_nulls_last("wiki"))


WIKI_TYPE_MIX_SQL = _type_mix_sql("wiki")


def user_type_mix(ev: DataFrame) -> DataFrame:
    """Total and per-type counts per user, the NULL user included."""
    return _type_mix(ev, ["user"]).orderBy(F.desc("total_count"), F.asc_nulls_last("user"))


USER_TYPE_MIX_SQL = _type_mix_sql('"user"')


def type_share(ev: DataFrame) -> DataFrame:
    """Share of each known type over the whole table, descending."""
    counts = ev.filter(F.col("type").isin(*KNOWN_TYPES)).groupBy("type").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("type", pct2(F.col("n"), total).alias("pct")).orderBy(F.desc("pct"), "type")


TYPE_SHARE_SQL = f"""
WITH c AS (
  SELECT type, count(*) AS n FROM raw_events
  WHERE type IN ('edit', 'new', 'log', 'categorize') GROUP BY 1
)
SELECT type, {_pct2_sql('n', '(SELECT sum(n) FROM c)')} AS pct FROM c ORDER BY pct DESC, type
"""


def minor_major_share(ev: DataFrame) -> DataFrame:
    """Share of minor and major changes among rows with a non-null flag."""
    counts = (
        ev.filter(F.col("minor").isNotNull())
        .groupBy(F.when(F.col("minor"), "minor").otherwise("major").alias("change_size"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("change_size", pct2(F.col("n"), total).alias("pct")).orderBy(
        F.desc("pct"), "change_size"
    )


MINOR_MAJOR_SHARE_SQL = f"""
WITH c AS (
  SELECT CASE WHEN minor THEN 'minor' ELSE 'major' END AS change_size, count(*) AS n
  FROM raw_events WHERE minor IS NOT NULL GROUP BY 1
)
SELECT change_size, {_pct2_sql('n', '(SELECT sum(n) FROM c)')} AS pct FROM c
ORDER BY pct DESC, change_size
"""


def avg_size_per_minute(ev: DataFrame) -> DataFrame:
    """Exact 2-decimal mean non-null ``length`` per minute, ascending."""
    return (
        ev.filter(F.col("length").isNotNull())
        .groupBy(minute_floor("dt").alias("minutes"))
        .agg(avg2("length").alias("avg_length"))
        .orderBy("minutes")
    )


AVG_SIZE_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', dt) AS minutes, {_avg2_sql('length')} AS avg_length
FROM raw_events WHERE length IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def user_avg_size(ev: DataFrame, min_events: int = 10) -> DataFrame:
    """Users (NULL included) with more than ``min_events`` sized rows."""
    return (
        ev.filter(F.col("length").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("user_events"), avg2("length").alias("avg_length"))
        .filter(F.col("user_events") > min_events)
        .orderBy(F.desc("user_events"), F.desc("avg_length"), F.asc_nulls_last("user"))
    )


USER_AVG_SIZE_SQL = f"""
SELECT "user", count(*) AS user_events, {_avg2_sql('length')} AS avg_length
FROM raw_events WHERE length IS NOT NULL GROUP BY 1 HAVING count(*) > 10
ORDER BY user_events DESC, avg_length DESC
"""


def namespace_counts(ev: DataFrame) -> DataFrame:
    """Row count per non-null namespace, descending."""
    return (
        ev.filter(F.col("namespace").isNotNull())
        .groupBy("namespace")
        .agg(F.count(F.lit(1)).alias("namespace_count"))
        .orderBy(F.desc("namespace_count"), "namespace")
    )


NAMESPACE_COUNTS_SQL = """
SELECT namespace, count(*) AS namespace_count FROM raw_events
WHERE namespace IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


def patrol_by_type(ev: DataFrame) -> DataFrame:
    """Patrol counts per type where both ``patrolled`` and ``bot`` are set."""
    return (
        ev.filter(F.col("patrolled").isNotNull() & F.col("bot").isNotNull())
        .groupBy(F.col("type").alias("event_type"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("patrolled")).alias("patrolled_count"),
            F.count_if(~F.col("patrolled")).alias("unpatrolled_count"),
        )
        .orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    )


PATROL_BY_TYPE_SQL = """
SELECT type AS event_type, count(*) AS event_count,
       count(*) FILTER (WHERE patrolled) AS patrolled_count,
       count(*) FILTER (WHERE NOT patrolled) AS unpatrolled_count
FROM raw_events WHERE patrolled IS NOT NULL AND bot IS NOT NULL
GROUP BY 1 ORDER BY event_count DESC
"""


def log_type_counts(ev: DataFrame) -> DataFrame:
    """Row count per non-null ``log_type`` of any event type, descending."""
    return (
        ev.filter(F.col("log_type").isNotNull())
        .groupBy("log_type")
        .agg(F.count(F.lit(1)).alias("log_type_count"))
        .orderBy(F.desc("log_type_count"), "log_type")
    )


LOG_TYPE_COUNTS_SQL = """
SELECT log_type, count(*) AS log_type_count FROM raw_events
WHERE log_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


def log_type_inspection(ev: DataFrame, log_type: str = "abusefilter") -> DataFrame:
    """Every stored row of one log action, newest first."""
    return ev.filter(F.col("log_type") == F.lit(log_type)).select(*EVENT_COLUMNS).orderBy(
        F.desc("dt"), "id"
    )


LOG_TYPE_INSPECTION_SQL = """
SELECT * FROM raw_events WHERE log_type = 'abusefilter' ORDER BY dt DESC, id
"""


# --------------------------------------------------------------------------
# History backfills of the daily views
# --------------------------------------------------------------------------


def daily_wiki_type_mix(ev: DataFrame) -> DataFrame:
    """The per-wiki type mix for every UTC date of the table."""
    return _type_mix(
        ev.filter(F.col("wiki").isNotNull()).withColumn("event_date", utc_date("dt")),
        ["event_date", "wiki"],
    ).orderBy("event_date", F.desc("total_count"), "wiki")


DAILY_WIKI_TYPE_MIX_SQL = """
SELECT CAST(timezone('UTC', dt) AS DATE) AS event_date, wiki, count(*) AS total_count,
       count(*) FILTER (WHERE type = 'edit') AS edit_count,
       count(*) FILTER (WHERE type = 'new') AS new_count,
       count(*) FILTER (WHERE type = 'log') AS log_count,
       count(*) FILTER (WHERE type = 'categorize') AS categorize_count
FROM raw_events WHERE wiki IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""


def daily_top_users(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` users of every UTC date for segments all, bot and human.

    Counts per (date, user) are taken once with the bot and human splits as
    conditional counts, then unpivoted into segments.  ``row_number() <= k``
    lets Spark insert a partial group limit before the ranking shuffle, so
    each map task ships at most ``k`` rows per (date, segment).
    """
    per_user = (
        ev.filter(F.col("user").isNotNull())
        .groupBy(utc_date("dt").alias("event_date"), "user")
        .agg(
            F.count(F.lit(1)).alias("all"),
            F.count_if(F.col("bot")).alias("bot"),
            F.count_if(~F.col("bot")).alias("human"),
        )
    )
    long = per_user.unpivot(["event_date", "user"], ["all", "bot", "human"], "segment", "event_count")
    rank = F.row_number().over(
        Window.partitionBy("event_date", "segment").orderBy(F.desc("event_count"), F.asc("user"))
    )
    return (
        long.filter(F.col("event_count") > 0)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .select("event_date", "segment", "user", "event_count", F.col("rank").cast("int"))
    )


DAILY_TOP_USERS_SQL = """
WITH per_user AS (
  SELECT CAST(timezone('UTC', dt) AS DATE) AS event_date, "user",
         count(*) AS all_n, count(*) FILTER (WHERE bot) AS bot_n,
         count(*) FILTER (WHERE NOT bot) AS human_n
  FROM raw_events WHERE "user" IS NOT NULL GROUP BY 1, 2
), long AS (
  SELECT event_date, 'all' AS segment, "user", all_n AS event_count FROM per_user
  UNION ALL SELECT event_date, 'bot', "user", bot_n FROM per_user
  UNION ALL SELECT event_date, 'human', "user", human_n FROM per_user
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date, segment
                               ORDER BY event_count DESC, "user") AS rank
  FROM long WHERE event_count > 0
)
SELECT event_date, segment, "user", event_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""


RAW_EVENT_COUNT_SQL = "SELECT count(*) AS event_count FROM raw_events"

SAMPLE_EVENTS_SQL = "SELECT * FROM raw_events ORDER BY id LIMIT 100"
