"""Real-time counters, leaderboards and the spike score.

A *counted event* is a delivery with a non-null ``type``; redeliveries of an
id and rows the event table would reject still count.  Each counted event
emits two to six ``(metric_group, metric_name)`` pairs, bucketed by ``t``: the
event time, or the arrival time when the event time is missing or unparseable.

All counters are one explode followed by one aggregation, so the hot
``events:total`` key is absorbed by Spark's map-side partial aggregation.
Windows and leaderboards are filters on the minute bucket followed by a sum
and, for leaderboards, a top-k (``TakeOrderedAndProject``).

Functions named ``*_from_buckets`` read the stored per-batch increments
(``minute_counters`` / ``minute_user_scores``) instead of the events.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikitide.functions import as_of_instant, day_start, minute_floor, ratio_or_zero, ts_lit, utc_date
from wikitide.functions.time import epoch_floor, floor_minute, parse_iso_instant

DEFAULT_AS_OF = "2026-03-02 23:59:30"

# Minute counters and minute leaderboards are forgotten this long after their
# last write.
MINUTE_BUCKET_TTL_SECONDS = 7200


# --------------------------------------------------------------------------
# Counted events and their pairs
# --------------------------------------------------------------------------


PAIR_COLUMNS = ("type", "namespace", "log_type", "bot", "minor", "patrolled")
COUNTED_COLUMNS = PAIR_COLUMNS + ("user",)


def counted_events(ce: DataFrame, columns: tuple[str, ...] = COUNTED_COLUMNS) -> DataFrame:
    """Distinct deliveries (by ``seq``) with a non-null type: ``seq``,
    ``received_at``, the bucketing time ``t`` and the payload ``columns``.

    Rows equal in ``seq`` are copies, so the distinct rows of the selected
    columns are exactly one per ``seq``.  Deduplicating on all of them (rather
    than ``dropDuplicates(["seq"])``) keeps it a hash aggregation with a
    map-side partial step, with no ``first()`` buffers forcing a sort, and
    makes every column a grouping key: a later filter on ``t`` or
    ``received_at`` is pushed below the dedup shuffle, so a five-minute
    window shuffles five minutes of rows rather than the whole table.
    Callers name only the columns they use, so the scan stays pruned.
    """
    return (
        ce.filter(F.col("type").isNotNull())
        .select(
            "seq", "received_at", *columns,
            F.coalesce(parse_iso_instant(F.col("meta.dt")), F.col("received_at")).alias("t"),
        )
        .distinct()
    )


def _pair_names() -> dict[str, list[Column]]:
    """Per metric group, the name expressions an event emits (NULL = none)."""
    typ, bot, minor, patrolled = F.col("type"), F.col("bot"), F.col("minor"), F.col("patrolled")
    is_edit = typ == F.lit("edit")
    return {
        "events": [F.lit("total")],
        "type": [typ],
        "namespace": [F.col("namespace").cast("string")],
        "log_type": [F.when((typ == "log") & (F.col("log_type") != ""), F.col("log_type"))],
        "edits": [
            F.when(is_edit, F.when(bot, "bot").when(~bot, "human")),
            F.when(is_edit, F.when(minor, "minor").when(~minor, "major")),
        ],
        "patrolled": [F.when(bot, F.when(patrolled, "patrolled_bot").when(~patrolled, "unpatrolled_bot"))],
    }


def explode_pairs(counted: DataFrame, groups=None, keep=("seq", "t", "received_at")) -> DataFrame:
    """One row per emitted pair of each counted event (NULL names dropped)."""
    names = _pair_names()
    groups = groups or list(names)
    structs = [
        F.struct(F.lit(g).alias("metric_group"), e.alias("metric_name"))
        for g in groups
        for e in names[g]
    ]
    return (
        counted.select(*keep, F.inline(F.array(*structs)))
        .filter(F.col("metric_name").isNotNull())
    )


def metric_pairs(ce: DataFrame) -> DataFrame:
    """The pairs each counted event contributes, with its bucketing time ``t``."""
    return explode_pairs(counted_events(ce, PAIR_COLUMNS)).select("seq", "t", "metric_group", "metric_name")


def minute_metric_counts(ce: DataFrame) -> DataFrame:
    """Tumbling one-minute count of every pair, bucketed by ``t``."""
    return count_pairs(explode_pairs(counted_events(ce, PAIR_COLUMNS)), minute_floor("t").alias("minute_ts"))


def count_pairs(pairs: DataFrame, *keys: Column) -> DataFrame:
    return pairs.groupBy(*keys, "metric_group", "metric_name").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def day_metric_counts(ce: DataFrame) -> DataFrame:
    """Count of every pair per UTC date of ``t``."""
    return count_pairs(explode_pairs(counted_events(ce, PAIR_COLUMNS)), utc_date("t").alias("day"))


def all_time_metric_counts(ce: DataFrame) -> DataFrame:
    """Count of every pair ever."""
    return count_pairs(explode_pairs(counted_events(ce, PAIR_COLUMNS)))


def counters_by_arrival_minute(ce: DataFrame) -> DataFrame:
    """Minute counters bucketed by arrival minute (``received_at``) instead of ``t``."""
    return count_pairs(
        explode_pairs(counted_events(ce, PAIR_COLUMNS)), minute_floor("received_at").alias("minute_ts")
    )


def counter_family(ce: DataFrame, group: str) -> DataFrame:
    """All-time counts of one metric group as ``metric_name, event_count``."""
    return (
        explode_pairs(counted_events(ce, PAIR_COLUMNS), groups=[group], keep=())
        .filter(F.col("metric_group") == group)
        .groupBy("metric_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), "metric_name")
    )


def counter_events_total(ce: DataFrame) -> DataFrame:
    """One row: the number of counted events (0 for no input)."""
    return counted_events(ce, columns=()).agg(F.count(F.lit(1)).alias("event_count"))


def counter_type(ce: DataFrame) -> DataFrame:
    return counter_family(ce, "type")


def counter_namespace(ce: DataFrame) -> DataFrame:
    return counter_family(ce, "namespace")


def counter_log_type(ce: DataFrame) -> DataFrame:
    return counter_family(ce, "log_type")


def _edits(ce: DataFrame, names: tuple) -> DataFrame:
    return counter_family(ce, "edits").filter(F.col("metric_name").isin(*names))


def counter_edit_actor(ce: DataFrame) -> DataFrame:
    return _edits(ce, ("bot", "human"))


def counter_edit_size(ce: DataFrame) -> DataFrame:
    return _edits(ce, ("minor", "major"))


def counter_patrolled_bot(ce: DataFrame) -> DataFrame:
    return counter_family(ce, "patrolled")


# --------------------------------------------------------------------------
# Leaderboards
# --------------------------------------------------------------------------


def scored_users(counted: DataFrame) -> DataFrame:
    """Counted events of a real user (neither NULL nor the empty string)."""
    return counted.filter(F.col("user").isNotNull() & (F.col("user") != ""))


def user_activity_scores(ce: DataFrame) -> DataFrame:
    """Per-user scores in minute, day and all-time scope (the leaderboard state)."""
    users = scored_users(counted_events(ce, columns=("user",)))
    # UTC midnight, independent of the session zone.
    day = epoch_floor("t", 86_400)
    scopes = F.array(
        F.struct(F.lit("minute").alias("scope"), minute_floor("t").alias("bucket_start")),
        F.struct(F.lit("day").alias("scope"), day.alias("bucket_start")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("timestamp").alias("bucket_start")),
    )
    return (
        users.select("user", F.inline(scopes))
        .groupBy("scope", "bucket_start", "user")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _window_bounds(as_of, window_minutes: int) -> tuple[datetime, datetime]:
    """[first bucket, end exclusive) of the last ``w`` minute buckets at ``as_of``."""
    end = floor_minute(as_of_instant(as_of))
    return end - timedelta(minutes=window_minutes - 1), end + timedelta(minutes=1)


def _in_window(col: str, as_of, w: int) -> Column:
    lo, hi = _window_bounds(as_of, w)
    return (F.col(col) >= ts_lit(lo)) & (F.col(col) < ts_lit(hi))


def top_n(df: DataFrame, key: str, score: str, n: int = 10) -> DataFrame:
    """Top ``n`` by score descending, ties by key ascending (code-point order)."""
    return df.orderBy(F.desc(score), F.asc(key)).limit(n)


def rolling_top_users(ce: DataFrame, as_of=DEFAULT_AS_OF, window_minutes: int = 5) -> DataFrame:
    """Top ten users by events in the last ``w`` minute buckets."""
    users = scored_users(counted_events(ce, columns=("user",))).filter(_in_window("t", as_of, window_minutes))
    return top_n(users.groupBy("user").agg(F.count(F.lit(1)).alias("events")), "user", "events")


def all_time_top_users(ce: DataFrame) -> DataFrame:
    """Top ten users by events ever."""
    users = scored_users(counted_events(ce, columns=("user",)))
    return top_n(users.groupBy("user").agg(F.count(F.lit(1)).alias("events")), "user", "events")


# --------------------------------------------------------------------------
# Windows over the events
# --------------------------------------------------------------------------


def rolling_counters(ce: DataFrame, as_of=DEFAULT_AS_OF, window_minutes: int = 5) -> DataFrame:
    """Sum of every pair over the last ``w`` minute buckets ending at ``as_of``."""
    counted = counted_events(ce, PAIR_COLUMNS).filter(_in_window("t", as_of, window_minutes))
    return count_pairs(explode_pairs(counted))


def multi_window_counters(ce: DataFrame, as_of=DEFAULT_AS_OF, windows=(5, 60)) -> DataFrame:
    """``rolling_counters`` for several window sizes in one pass over the events.

    The events are filtered to the widest window once; each pair is then
    tagged with every window that contains its bucket.
    """
    sizes = sorted({int(w) for w in windows})
    end = floor_minute(as_of_instant(as_of))
    counted = counted_events(ce, PAIR_COLUMNS).filter(_in_window("t", as_of, max(sizes)))
    pairs = explode_pairs(counted).withColumn("minute_ts", minute_floor("t"))
    tagged = pairs.withColumn(
        "window_minutes", F.explode(F.array(*[F.lit(w) for w in sizes]))
    ).filter(
        F.col("minute_ts") >= F.lit(end) - F.make_dt_interval(mins=F.col("window_minutes") - 1)
    )
    return (
        tagged.groupBy(F.col("window_minutes").cast("int").alias("window_minutes"), "metric_group", "metric_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def spike_score(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last five minutes' events against the hour's five-minute average.

    ``total_5m / (total_60m / 12)``; 0.0 when the hour is empty.  Both totals
    are conditional counts in a single pass.
    """
    counted = counted_events(ce, columns=()).filter(_in_window("t", as_of, 60))
    totals = counted.agg(
        F.count_if(_in_window("t", as_of, 5)).alias("total_5m"),
        F.count(F.lit(1)).alias("total_60m"),
    )
    return totals.select(_spike(F.col("total_5m"), F.col("total_60m")).alias("spike_score"))


def wiki_spike_scores(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per wiki, its last five minutes against its own hour: which wikis drive a spike.

    The counterpart of ``spike_score`` for each non-null wiki with a counted
    event in the last hour: ``total_5m``, ``total_60m`` and the same score
    ``total_5m / (total_60m / 12)``.  One grouping by wiki with partial
    aggregation, so a wiki holding most of the traffic is pre-counted per
    task.  Ordered by ``total_5m`` descending, then wiki.
    """
    counted = counted_events(ce, columns=("wiki",)).filter(
        _in_window("t", as_of, 60) & F.col("wiki").isNotNull()
    )
    per_wiki = counted.groupBy("wiki").agg(
        F.count_if(_in_window("t", as_of, 5)).alias("total_5m"),
        F.count(F.lit(1)).alias("total_60m"),
    )
    return per_wiki.select(
        "wiki", "total_5m", "total_60m", _spike(F.col("total_5m"), F.col("total_60m")).alias("spike_score")
    ).orderBy(F.desc("total_5m"), "wiki")


def _spike(total_5m: Column, total_60m: Column) -> Column:
    return ratio_or_zero(total_5m, total_60m.cast("double") / F.lit(12.0))


def minute_bucket_expiry(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Minute counters still alive at ``as_of``.

    Only pairs that arrived by ``as_of`` count.  A bucket is last written at the
    latest arrival among its pairs and lives ``MINUTE_BUCKET_TTL_SECONDS`` after.
    """
    instant = as_of_instant(as_of)
    counted = counted_events(ce, PAIR_COLUMNS).filter(F.col("received_at") <= ts_lit(instant))
    buckets = (
        explode_pairs(counted)
        .groupBy(minute_floor("t").alias("minute_ts"), "metric_group", "metric_name")
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("received_at").alias("last_write"))
    )
    alive = ts_lit(instant - timedelta(seconds=MINUTE_BUCKET_TTL_SECONDS))
    return buckets.filter(F.col("last_write") > alive).drop("last_write")


# --------------------------------------------------------------------------
# Stored counter increments
# --------------------------------------------------------------------------


def counter_partials_compaction(mc: DataFrame) -> DataFrame:
    """One total per (minute bucket, pair) from per-batch increments."""
    return mc.groupBy("minute_ts", "metric_group", "metric_name").agg(
        F.sum("event_count").cast("bigint").alias("event_count")
    )


def user_score_compaction(mus: DataFrame) -> DataFrame:
    """One score per (minute bucket, user) from per-batch increments."""
    return mus.groupBy("minute_ts", "user").agg(F.sum("events").cast("bigint").alias("events"))


def day_and_all_time_rollup(mc: DataFrame) -> DataFrame:
    """Day and all-time counters from minute increments, in one aggregation.

    The two scopes are grouping sets of one pass: (day, group, name) and
    (group, name).
    """
    rolled = (
        mc.withColumn("day", utc_date("minute_ts"))
        .groupingSets([["day", "metric_group", "metric_name"], ["metric_group", "metric_name"]],
                      "day", "metric_group", "metric_name")
        .agg(F.sum("event_count").cast("bigint").alias("event_count"), F.grouping("day").alias("g"))
    )
    return rolled.select(
        F.when(F.col("g") == 1, "all").otherwise("day").alias("scope"),
        "day", "metric_group", "metric_name", "event_count",
    )


def rolling_counters_from_buckets(mc: DataFrame, as_of=DEFAULT_AS_OF, window_minutes: int = 5) -> DataFrame:
    """Sum of every pair's increments over the last ``w`` minute buckets."""
    return (
        mc.filter(_in_window("minute_ts", as_of, window_minutes))
        .groupBy("metric_group", "metric_name")
        .agg(F.sum("event_count").cast("bigint").alias("event_count"))
    )


def rolling_top_users_from_buckets(mus: DataFrame, as_of=DEFAULT_AS_OF, window_minutes: int = 5) -> DataFrame:
    """Top ten users by summed score over the last ``w`` minute buckets."""
    scores = (
        mus.filter(_in_window("minute_ts", as_of, window_minutes))
        .groupBy("user")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )
    return top_n(scores, "user", "events")


def _bucket_totals(mc: DataFrame, as_of) -> DataFrame:
    totals = mc.filter(
        (F.col("metric_group") == "events") & (F.col("metric_name") == "total")
        & _in_window("minute_ts", as_of, 60)
    )
    return totals.agg(
        F.coalesce(F.sum(F.when(_in_window("minute_ts", as_of, 5), F.col("event_count"))), F.lit(0))
        .cast("bigint").alias("events_5m"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events_1h"),
    )


def spike_score_from_buckets(mc: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The spike score from stored ``events:total`` increments."""
    return realtime_snapshot(mc, as_of).select("spike_score")


def realtime_snapshot(mc: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: events in the last 5 and 60 minute buckets and the spike score."""
    totals = _bucket_totals(mc, as_of)
    return totals.select(
        "events_5m", "events_1h", _spike(F.col("events_5m"), F.col("events_1h")).alias("spike_score")
    )


def realtime_dashboard_windows(mc: DataFrame, mus: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Windowed counters for 5 and 60 minutes and the five-minute top users, long."""
    parts = []
    for w in (5, 60):
        parts.append(
            rolling_counters_from_buckets(mc, as_of, w).select(
                F.lit("counters").alias("section"), F.lit(w).cast("int").alias("window_minutes"),
                F.concat_ws(":", "metric_group", "metric_name").alias("name"),
                F.col("event_count").alias("value"),
            )
        )
    parts.append(
        rolling_top_users_from_buckets(mus, as_of, 5).select(
            F.lit("top_users").alias("section"), F.lit(5).cast("int").alias("window_minutes"),
            F.col("user").alias("name"), F.col("events").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spike_score_series(mc: DataFrame, day: str | date = "2026-03-02") -> DataFrame:
    """The spike score at every minute of one UTC date (1,440 rows).

    Per-minute ``events:total`` sums over the day and the hour before it are
    bounded by 1,499 rows; they are joined to a minute spine and summed over
    sliding row frames (the spine has no gaps, so rows are minutes).
    """
    if isinstance(day, str):
        day = date.fromisoformat(day)
    start = day_start(day)
    lo, hi = start - timedelta(minutes=59), start + timedelta(days=1)
    per_minute = (
        mc.filter((F.col("metric_group") == "events") & (F.col("metric_name") == "total")
                  & (F.col("minute_ts") >= ts_lit(lo)) & (F.col("minute_ts") < ts_lit(hi)))
        .groupBy("minute_ts")
        .agg(F.sum("event_count").alias("n"))
    )
    spark = mc.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(ts_lit(lo), ts_lit(hi - timedelta(minutes=1)), F.expr("INTERVAL 1 MINUTE")))
        .alias("minute_ts")
    )
    filled = spine.join(F.broadcast(per_minute), "minute_ts", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )
    # One ordered frame over at most 1,499 rows.
    w = Window.orderBy("minute_ts")
    series = filled.select(
        "minute_ts",
        F.sum("n").over(w.rowsBetween(-4, 0)).cast("bigint").alias("events_5m"),
        F.sum("n").over(w.rowsBetween(-59, 0)).cast("bigint").alias("events_1h"),
    )
    return (
        series.filter(F.col("minute_ts") >= ts_lit(start))
        .select("minute_ts", "events_5m", "events_1h",
                _spike(F.col("events_5m"), F.col("events_1h")).alias("spike_score"))
        .orderBy("minute_ts")
    )


# --------------------------------------------------------------------------
# Counter report
# --------------------------------------------------------------------------

REPORT_SCOPES = ("today", "1h", "5m", "all")


def metrics_report(ce: DataFrame, scope: str = "5m", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The counter report of one scope as ``scope, section, name, value`` rows.

    ``today``: that day's counters.  ``1h`` / ``5m``: rolling counters and top
    users; ``5m`` adds the spike score when the hour is not empty.  ``all``:
    all-time counters and top users.
    """
    if scope not in REPORT_SCOPES:
        raise ValueError(f"unknown report scope {scope!r}; expected one of {REPORT_SCOPES}")
    instant = as_of_instant(as_of)
    if scope == "today":
        counters = day_metric_counts(ce).filter(F.col("day") == F.lit(instant.date())).drop("day")
        users = None
    elif scope == "all":
        counters, users = all_time_metric_counts(ce), all_time_top_users(ce)
    else:
        w = 60 if scope == "1h" else 5
        counters, users = rolling_counters(ce, instant, w), rolling_top_users(ce, instant, w)

    def rows(df: DataFrame, section: str, name: Column, value: Column) -> DataFrame:
        return df.select(F.lit(scope).alias("scope"), F.lit(section).alias("section"),
                         name.alias("name"), value.cast("double").alias("value"))

    out = rows(counters, "counters", F.concat_ws(":", "metric_group", "metric_name"), F.col("event_count"))
    if users is not None:
        out = out.unionByName(rows(users, "top_users", F.col("user"), F.col("events")))
    if scope == "5m":
        counted = counted_events(ce, columns=()).filter(_in_window("t", instant, 60))
        spike = counted.agg(
            F.count_if(_in_window("t", instant, 5)).alias("t5"), F.count(F.lit(1)).alias("t60")
        ).filter(F.col("t60") > 0)
        out = out.unionByName(
            rows(spike, "spike", F.lit("spike_score_5m_vs_1h_baseline"), _spike(F.col("t5"), F.col("t60")))
        )
    return out


# --------------------------------------------------------------------------
# Lateness
# --------------------------------------------------------------------------


def late_arrival_summary(ce: DataFrame) -> DataFrame:
    """How late deliveries arrive, per UTC arrival hour.

    ``late``: event time more than 2 hours before arrival; ``very_late``: more
    than 24 hours; ``future``: after arrival; ``max_delay_seconds``: largest
    arrival minus event time, floored to whole seconds.
    """
    # Copies share seq and every column, so distinct rows are one per delivery.
    d = ce.select("seq", "received_at", F.col("meta.dt").alias("meta_dt")).distinct()
    dt = parse_iso_instant("meta_dt")
    delay_us = F.unix_micros("received_at") - F.unix_micros(dt)
    return (
        d.withColumn("delay_us", delay_us)
        .groupBy(epoch_floor("received_at", 3600).alias("arrival_hour"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("delay_us").isNull()).alias("no_dt"),
            F.count_if(F.col("delay_us") > F.lit(2 * 3600 * 1_000_000)).alias("late"),
            F.count_if(F.col("delay_us") > F.lit(24 * 3600 * 1_000_000)).alias("very_late"),
            F.count_if(F.col("delay_us") < 0).alias("future"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
        .orderBy("arrival_hour")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the tables, as_of 2026-03-02 23:59:30)
# --------------------------------------------------------------------------

_ISO_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$'"

COUNTED_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_events),
counted AS (
  SELECT seq, received_at, type, namespace, log_type, "user", bot, minor, patrolled,
         coalesce(CASE WHEN regexp_matches(meta.dt, {_ISO_SQL}) THEN TRY_CAST(meta.dt AS TIMESTAMPTZ) END,
                  received_at) AS t
  FROM d WHERE type IS NOT NULL
),
pairs AS (
  SELECT seq, t, received_at, 'events' AS metric_group, 'total' AS metric_name FROM counted
  UNION ALL SELECT seq, t, received_at, 'type', type FROM counted
  UNION ALL SELECT seq, t, received_at, 'namespace', CAST(namespace AS VARCHAR) FROM counted
    WHERE namespace IS NOT NULL
  UNION ALL SELECT seq, t, received_at, 'log_type', log_type FROM counted
    WHERE type = 'log' AND log_type <> ''
  UNION ALL SELECT seq, t, received_at, 'edits', CASE WHEN bot THEN 'bot' ELSE 'human' END FROM counted
    WHERE type = 'edit' AND bot IS NOT NULL
  UNION ALL SELECT seq, t, received_at, 'edits', CASE WHEN minor THEN 'minor' ELSE 'major' END FROM counted
    WHERE type = 'edit' AND minor IS NOT NULL
  UNION ALL SELECT seq, t, received_at, 'patrolled',
      CASE WHEN patrolled THEN 'patrolled_bot' ELSE 'unpatrolled_bot' END FROM counted
    WHERE bot AND patrolled IS NOT NULL
)
"""

METRIC_PAIRS_SQL = COUNTED_EVENTS_SQL + "SELECT seq, t, metric_group, metric_name FROM pairs"
COUNTER_EVENTS_TOTAL_SQL = COUNTED_EVENTS_SQL + "SELECT count(*) AS event_count FROM counted"


def _family_sql(group: str, names: str = "TRUE") -> str:
    return COUNTED_EVENTS_SQL + (
        f"SELECT metric_name, count(*) AS event_count FROM pairs "
        f"WHERE metric_group = '{group}' AND {names} GROUP BY 1"
    )


COUNTER_TYPE_SQL = _family_sql("type")
COUNTER_NAMESPACE_SQL = _family_sql("namespace")
COUNTER_LOG_TYPE_SQL = _family_sql("log_type")
COUNTER_EDIT_ACTOR_SQL = _family_sql("edits", "metric_name IN ('bot', 'human')")
COUNTER_EDIT_SIZE_SQL = _family_sql("edits", "metric_name IN ('minor', 'major')")
COUNTER_PATROLLED_BOT_SQL = _family_sql("patrolled")

MINUTE_METRIC_COUNTS_SQL = COUNTED_EVENTS_SQL + """
SELECT date_trunc('minute', t) AS minute_ts, metric_group, metric_name, count(*) AS event_count
FROM pairs GROUP BY 1, 2, 3
"""
DAY_METRIC_COUNTS_SQL = COUNTED_EVENTS_SQL + """
SELECT CAST(timezone('UTC', t) AS DATE) AS day, metric_group, metric_name, count(*) AS event_count
FROM pairs GROUP BY 1, 2, 3
"""
ALL_TIME_METRIC_COUNTS_SQL = COUNTED_EVENTS_SQL + """
SELECT metric_group, metric_name, count(*) AS event_count FROM pairs GROUP BY 1, 2
"""
COUNTERS_BY_ARRIVAL_MINUTE_SQL = COUNTED_EVENTS_SQL + """
SELECT date_trunc('minute', received_at) AS minute_ts, metric_group, metric_name, count(*) AS event_count
FROM pairs GROUP BY 1, 2, 3
"""
MINUTE_BUCKET_EXPIRY_SQL = COUNTED_EVENTS_SQL + """
SELECT date_trunc('minute', t) AS minute_ts, metric_group, metric_name, count(*) AS event_count
FROM pairs WHERE received_at <= TIMESTAMPTZ '2026-03-02 23:59:30+00'
GROUP BY 1, 2, 3
HAVING max(received_at) > TIMESTAMPTZ '2026-03-02 21:59:30+00'
"""
USER_ACTIVITY_SCORES_SQL = COUNTED_EVENTS_SQL + """
, u AS (SELECT * FROM counted WHERE "user" IS NOT NULL AND "user" <> '')
SELECT 'minute' AS scope, date_trunc('minute', t) AS bucket_start, "user", count(*) AS events FROM u GROUP BY 2, 3
UNION ALL
SELECT 'day', CAST(CAST(timezone('UTC', t) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC', "user", count(*) FROM u GROUP BY 2, 3
UNION ALL
SELECT 'all', NULL, "user", count(*) FROM u GROUP BY 3
"""

_W5 = "t >= TIMESTAMPTZ '2026-03-02 23:55:00+00' AND t < TIMESTAMPTZ '2026-03-03 00:00:00+00'"
_W60 = "t >= TIMESTAMPTZ '2026-03-02 23:00:00+00' AND t < TIMESTAMPTZ '2026-03-03 00:00:00+00'"

ROLLING_COUNTERS_SQL = COUNTED_EVENTS_SQL + f"""
SELECT metric_group, metric_name, count(*) AS event_count FROM pairs WHERE {_W5} GROUP BY 1, 2
"""
MULTI_WINDOW_COUNTERS_SQL = COUNTED_EVENTS_SQL + f"""
SELECT 5 AS window_minutes, metric_group, metric_name, count(*) AS event_count FROM pairs WHERE {_W5} GROUP BY 2, 3
UNION ALL
SELECT 60, metric_group, metric_name, count(*) FROM pairs WHERE {_W60} GROUP BY 2, 3
"""
ROLLING_TOP_USERS_SQL = COUNTED_EVENTS_SQL + f"""
SELECT "user", count(*) AS events FROM counted
WHERE "user" IS NOT NULL AND "user" <> '' AND {_W5}
GROUP BY 1 ORDER BY events DESC, "user" LIMIT 10
"""
ALL_TIME_TOP_USERS_SQL = COUNTED_EVENTS_SQL + """
SELECT "user", count(*) AS events FROM counted
WHERE "user" IS NOT NULL AND "user" <> ''
GROUP BY 1 ORDER BY events DESC, "user" LIMIT 10
"""
SPIKE_SCORE_SQL = COUNTED_EVENTS_SQL + f"""
, c AS (SELECT count(*) FILTER (WHERE {_W5}) AS t5, count(*) FILTER (WHERE {_W60}) AS t60 FROM counted)
SELECT CASE WHEN t60 = 0 THEN 0.0 ELSE t5 / (t60 / 12.0) END AS spike_score FROM c
"""
def metrics_report_sql(scope: str) -> str:
    """DuckDB statement of ``metrics_report`` for one scope at the default ``as_of``."""
    window = {"1h": _W60, "5m": _W5}.get(scope)
    where = {"today": "CAST(timezone('UTC', t) AS DATE) = DATE '2026-03-02'", "all": "TRUE"}.get(scope, window)
    parts = [f"""
SELECT '{scope}' AS scope, 'counters' AS section, metric_group || ':' || metric_name AS name,
       CAST(event_count AS DOUBLE) AS value
FROM ({COUNTED_EVENTS_SQL}
  SELECT metric_group, metric_name, count(*) AS event_count FROM pairs WHERE {where} GROUP BY 1, 2)"""]
    if scope != "today":
        parts.append(f"""
SELECT '{scope}', 'top_users', "user", CAST(events AS DOUBLE)
FROM ({COUNTED_EVENTS_SQL}
  SELECT "user", count(*) AS events FROM counted WHERE "user" IS NOT NULL AND "user" <> '' AND {where}
  GROUP BY 1 ORDER BY events DESC, "user" LIMIT 10)""")
    if scope == "5m":
        parts.append(f"""
SELECT '5m', 'spike', 'spike_score_5m_vs_1h_baseline', t5 / (t60 / 12.0)
FROM ({COUNTED_EVENTS_SQL}
  SELECT count(*) FILTER (WHERE {_W5}) AS t5, count(*) FILTER (WHERE {_W60}) AS t60 FROM counted)
WHERE t60 > 0""")
    return "\nUNION ALL".join(parts) + "\n"


METRICS_REPORT_5M_SQL = metrics_report_sql("5m")
WIKI_SPIKE_SCORES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_events),
w AS (
  SELECT wiki,
         coalesce(CASE WHEN regexp_matches(meta.dt, {_ISO_SQL}) THEN TRY_CAST(meta.dt AS TIMESTAMPTZ) END,
                  received_at) AS t
  FROM d WHERE type IS NOT NULL AND wiki IS NOT NULL
),
c AS (SELECT wiki, count(*) FILTER (WHERE {_W5}) AS total_5m, count(*) AS total_60m FROM w WHERE {_W60} GROUP BY 1)
SELECT wiki, total_5m, total_60m, total_5m / (total_60m / 12.0) AS spike_score FROM c
ORDER BY total_5m DESC, wiki
"""
LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, received_at, meta.dt AS meta_dt FROM change_events),
p AS (
  SELECT received_at,
         epoch_us(received_at) - epoch_us(CASE WHEN regexp_matches(meta_dt, {_ISO_SQL})
                                             THEN TRY_CAST(meta_dt AS TIMESTAMPTZ) END) AS delay_us
  FROM d
)
SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS deliveries,
       count(*) FILTER (WHERE delay_us IS NULL) AS no_dt,
       count(*) FILTER (WHERE delay_us > 7200000000) AS late,
       count(*) FILTER (WHERE delay_us > 86400000000) AS very_late,
       count(*) FILTER (WHERE delay_us < 0) AS future,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM p GROUP BY 1
"""

# Stored increments.
_B5 = "minute_ts >= TIMESTAMPTZ '2026-03-02 23:55:00+00' AND minute_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00'"
_B60 = "minute_ts >= TIMESTAMPTZ '2026-03-02 23:00:00+00' AND minute_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00'"

COUNTER_PARTIALS_COMPACTION_SQL = """
SELECT minute_ts, metric_group, metric_name, CAST(sum(event_count) AS BIGINT) AS event_count
FROM minute_counters GROUP BY 1, 2, 3
"""
USER_SCORE_COMPACTION_SQL = """
SELECT minute_ts, "user", CAST(sum(events) AS BIGINT) AS events FROM minute_user_scores GROUP BY 1, 2
"""
DAY_AND_ALL_TIME_ROLLUP_SQL = """
SELECT 'day' AS scope, CAST(timezone('UTC', minute_ts) AS DATE) AS day, metric_group, metric_name,
       CAST(sum(event_count) AS BIGINT) AS event_count
FROM minute_counters GROUP BY 2, 3, 4
UNION ALL
SELECT 'all', NULL, metric_group, metric_name, CAST(sum(event_count) AS BIGINT)
FROM minute_counters GROUP BY 3, 4
"""
ROLLING_COUNTERS_FROM_BUCKETS_SQL = f"""
SELECT metric_group, metric_name, CAST(sum(event_count) AS BIGINT) AS event_count
FROM minute_counters WHERE {_B5} GROUP BY 1, 2
"""
ROLLING_TOP_USERS_FROM_BUCKETS_SQL = f"""
SELECT "user", CAST(sum(events) AS BIGINT) AS events FROM minute_user_scores WHERE {_B5}
GROUP BY 1 ORDER BY events DESC, "user" LIMIT 10
"""
REALTIME_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT CAST(coalesce(sum(event_count) FILTER (WHERE {_B5}), 0) AS BIGINT) AS events_5m,
         CAST(coalesce(sum(event_count) FILTER (WHERE {_B60}), 0) AS BIGINT) AS events_1h
  FROM minute_counters WHERE metric_group = 'events' AND metric_name = 'total'
)
SELECT events_5m, events_1h,
       CASE WHEN events_1h = 0 THEN 0.0 ELSE events_5m / (events_1h / 12.0) END AS spike_score
FROM c
"""
SPIKE_SCORE_FROM_BUCKETS_SQL = f"SELECT spike_score FROM ({REALTIME_SNAPSHOT_SQL})"
REALTIME_DASHBOARD_WINDOWS_SQL = f"""
SELECT 'counters' AS section, 5 AS window_minutes, metric_group || ':' || metric_name AS name,
       CAST(sum(event_count) AS BIGINT) AS value
FROM minute_counters WHERE {_B5} GROUP BY 3
UNION ALL
SELECT 'counters', 60, metric_group || ':' || metric_name, CAST(sum(event_count) AS BIGINT)
FROM minute_counters WHERE {_B60} GROUP BY 3
UNION ALL
SELECT 'top_users', 5, "user", events FROM ({ROLLING_TOP_USERS_FROM_BUCKETS_SQL})
"""
SPIKE_SCORE_SERIES_SQL = """
WITH spine AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-02 23:59:00+00',
                                INTERVAL 1 MINUTE)) AS minute_ts
), totals AS (
  SELECT minute_ts, sum(event_count) AS n FROM minute_counters
  WHERE metric_group = 'events' AND metric_name = 'total' GROUP BY 1
), w AS (
  SELECT s.minute_ts,
         CAST(coalesce((SELECT sum(n) FROM totals t WHERE t.minute_ts BETWEEN s.minute_ts - INTERVAL 4 MINUTE
                                                     AND s.minute_ts), 0) AS BIGINT) AS events_5m,
         CAST(coalesce((SELECT sum(n) FROM totals t WHERE t.minute_ts BETWEEN s.minute_ts - INTERVAL 59 MINUTE
                                                     AND s.minute_ts), 0) AS BIGINT) AS events_1h
  FROM spine s
)
SELECT minute_ts, events_5m, events_1h,
       CASE WHEN events_1h = 0 THEN 0.0 ELSE events_5m / (events_1h / 12.0) END AS spike_score
FROM w ORDER BY minute_ts
"""
