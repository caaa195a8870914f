"""Reports on the feed itself: lost messages, lateness, silences and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wikitide.functions import ratio_or_zero
from wikitide.functions.time import parse_iso_instant
from wikitide.operators import ingest as I

#: Offsets put in order at once.
BLOCK = 65_536
PARTITION = ["source", "partition_id"]


def feed_backfill_plan(messages: DataFrame) -> DataFrame:
    """What to request again: each lost range of offsets, and where each partition goes on.

    Received offsets become runs within blocks of ``BLOCK`` offsets first.  Only
    these runs are compared across a whole partition of the feed.
    """
    offset = F.col("message_offset")
    received = messages.select(*PARTITION, "message_offset", F.floor(offset / F.lit(BLOCK)).alias("block")).distinct()
    place = F.row_number().over(W.partitionBy(*PARTITION, "block").orderBy("message_offset"))
    runs = received.withColumn("run", offset - place).groupBy(*PARTITION, "block", "run").agg(F.min("message_offset").alias("first"), F.max("message_offset").alias("last"))
    following = F.lead("first").over(W.partitionBy(*PARTITION).orderBy("first"))
    runs = runs.withColumn("next", following).filter(F.col("next").isNull() | (F.col("next") > F.col("last") + 1))
    return runs.select(
        *PARTITION, (F.col("last") + 1).alias("from_offset"), (F.col("next") - 1).alias("to_offset"), (F.col("next") - F.col("last") - 1).alias("message_count")
    )


def source_lateness_limits(messages: DataFrame) -> DataFrame:
    """For each source the seconds of delay that 90, 99 and 99.9 percent of its messages keep to.

    Of repeated messages the first to arrive counts.  Delays are counted per
    whole second, so that exact limits come from running sums over seconds.
    """
    parsed = I.decode_payloads(messages.select("seq", *PARTITION, "message_offset", "received_at", F.col("value").alias("payload")))
    sent = parse_iso_instant(F.when(F.col("json_kind") == "object", F.try_variant_get("v", "$.meta.dt", "string")))
    delay = F.greatest(F.lit(0), F.ceil((F.unix_micros("received_at") - F.unix_micros(sent)) / F.lit(1_000_000)))
    delay = F.when(sent.isNotNull(), delay)
    first = parsed.select("seq", *PARTITION, "message_offset", delay.alias("delay")).groupBy(*PARTITION, "message_offset").agg(F.min_by("delay", "seq").alias("delay"))
    seconds = first.groupBy("source", "delay").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("delay").isNotNull(), F.col("n"))
    whole = W.partitionBy("source")
    seconds = seconds.withColumns({"until": F.sum(timed).over(whole.orderBy(F.asc_nulls_first("delay"))), "timed": F.sum(timed).over(whole)})
    return seconds.groupBy("source").agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("no_dt"),
        *[F.min(F.when(F.col("until") * 1000 >= F.col("timed") * share, F.col("delay"))).alias(f"limit_{name}_seconds") for name, share in (("90", 900), ("99", 990), ("999", 999))],
    )


def health_incidents(minute_counters: DataFrame, silence_minutes: int = 3, spike_threshold: float = 3) -> DataFrame:
    """Silences and bursts of the feed, each as one run of minutes.

    Works on one sum per minute of history, about half a million a year, which
    one task puts in order.
    """
    sums = (
        minute_counters.filter((F.col("metric_group") == "events") & (F.col("metric_name") == "total"))
        .groupBy((F.unix_seconds("minute_ts") / 60).cast("long").alias("minute")).agg(F.sum("event_count").alias("n"))
    )
    order = W.orderBy("minute")
    silences = sums.withColumn("next", F.lead("minute").over(order)).filter(F.col("next") - F.col("minute") > silence_minutes)
    silences = silences.select(F.lit("silence").alias("kind"), (F.col("minute") + 1).alias("start"), (F.col("next") - 1).alias("end"), F.lit(None).cast("double").alias("peak_score"))

    every = sums.agg(F.min("minute").alias("first"), F.max("minute").alias("last")).filter("first is not null")
    every = every.select("first", F.explode(F.sequence("first", "last")).alias("minute")).join(sums, "minute", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    last = lambda minutes: F.sum("n").over(order.rowsBetween(1 - minutes, 0))
    scores = every.withColumns({"short": last(5), "long": last(60)}).filter(
        (F.col("minute") >= F.col("first") + 59) & (F.col("long") > 0) & (F.col("short") * 12 >= F.col("long") * F.lit(spike_threshold))
    )
    score = ratio_or_zero(F.col("short"), F.col("long").cast("double") / F.lit(12.0))
    spikes = scores.withColumn("run", F.col("minute") - F.row_number().over(order)).groupBy("run").agg(
        F.lit("spike").alias("kind"), F.min("minute").alias("start"), F.max("minute").alias("end"), F.max(score).alias("peak_score")
    )
    found = silences.unionByName(spikes.drop("run"))
    instant = lambda c: F.timestamp_seconds(F.col(c) * 60)
    return found.select("kind", instant("start").alias("start_minute"), instant("end").alias("end_minute"), (F.col("end") - F.col("start") + 1).alias("minutes"), "peak_score")
