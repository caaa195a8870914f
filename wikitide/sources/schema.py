"""Schemas of the event data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen stored event columns, in storage order.
EVENT_COLUMNS = (
    "id", "domain", "dt", "type", "namespace", "title", "comment",
    "user", "bot", "wiki", "minor", "patrolled", "log_type", "length",
)

RAW_EVENTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("domain", T.StringType()),
    T.StructField("dt", T.TimestampType(), False),
    T.StructField("type", T.StringType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("patrolled", T.BooleanType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("length", T.IntegerType()),
])

RAW_EVENTS_DDL = (
    "id STRING NOT NULL, domain STRING, dt TIMESTAMP NOT NULL, type STRING, namespace INT, "
    "title STRING, comment STRING, user STRING, bot BOOLEAN, wiki STRING, minor BOOLEAN, "
    "patrolled BOOLEAN, log_type STRING, length INT"
)

CHANGE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("meta", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("dt", T.StringType()),
    ])),
    T.StructField("type", T.StringType()),
    T.StructField("namespace", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("patrolled", T.BooleanType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("length", T.StructType([
        T.StructField("old", T.LongType()),
        T.StructField("new", T.LongType()),
    ])),
])

FEED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("message_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

MINUTE_COUNTERS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

MINUTE_USER_SCORES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("events", T.LongType()),
])

SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "change_events": CHANGE_EVENTS,
    "change_feed": FEED_LINES,
    "feed_messages": FEED_MESSAGES,
    "minute_counters": MINUTE_COUNTERS,
    "minute_user_scores": MINUTE_USER_SCORES,
}
