"""Continuous feed ingest with Structured Streaming.

Feed files landed in a folder are read as a stream of lines.  Each micro-batch
(``foreachBatch``) classifies its lines once and then writes, under the
batch's own ``batch_id``:

* counter increments for minute, day and all-time scopes and user scores,
  from every line with a valid envelope (redeliveries and rows the table
  rejects included);
* the stored events: accepted lines, first delivery per id, ids already in the
  table skipped;
* rejected lines with their reason, and line counts per outcome.

Exactly once across stops: the stream's checkpoint records each batch's input
before it runs, and a batch that is re-run after a failure rewrites exactly its
own ``batch_id`` partitions (dynamic partition overwrite), so nothing is lost
or counted twice.  Event-table retention is applied once at every start,
before the stream resumes.  Counters have no watermark: a late event still
counts in its own minute and day.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wikitide.functions import minute_floor, utc_date
from wikitide.functions.time import epoch_floor, parse_iso_instant
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.sources import store as S
from wikitide.sources.schema import FEED_LINES

OUTCOMES = ("stored", "duplicate", "rejected")
COUNTERS = (S.MINUTE_COUNTERS, S.DAY_COUNTERS, S.ALL_TIME_COUNTERS, S.USER_SCORES)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (``seq, received_at, value``) landed as Parquet files in ``folder``."""
    reader = spark.readStream.schema(FEED_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines landed as UTF-8 text files, each with its file and place.

    Only a line feed ends a line.  Files must land in the order of their names.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def number_lines(lines: DataFrame, before: int) -> DataFrame:
    """``seq, received_at, value`` of a batch of text lines, numbered by file name and place after ``before`` others.

    Only the blocks, not the lines, are put in order in one task.
    """
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    earlier = W.orderBy("file", "block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.lit(before)).drop("n")
    return lines.join(blocks, ["file", "block"]).select((F.col("earlier") + F.col("at") - F.col("start")).alias("seq"), "received_at", "value")


def write_counters(store: S.EventStore, counted: DataFrame, batch_id: int, tables: tuple[str, ...] = COUNTERS) -> None:
    """Add a batch's counted events to the counters and user scores of all scopes.

    Day and all-time counts are sums of the minute counts, which are far fewer than the events.
    """
    minutes = M.count_pairs(M.explode_pairs(counted), minute_floor("t").alias("minute_ts"))
    if S.MINUTE_COUNTERS in tables:
        store.append(S.MINUTE_COUNTERS, minutes, batch_id)
        minutes = store.batch(S.MINUTE_COUNTERS, batch_id)
    pair, total = ("metric_group", "metric_name"), F.sum("event_count").alias("event_count")
    if S.DAY_COUNTERS in tables:
        store.append(S.DAY_COUNTERS, minutes.groupBy(utc_date("minute_ts").alias("day"), *pair).agg(total), batch_id)
    if S.ALL_TIME_COUNTERS in tables:
        store.append(S.ALL_TIME_COUNTERS, minutes.groupBy(*pair).agg(total), batch_id)
    if S.USER_SCORES in tables:
        scopes = F.array(
            F.struct(F.lit("minute").alias("scope"), minute_floor("t").alias("bucket_start")),
            F.struct(F.lit("day").alias("scope"), epoch_floor("t", 86_400).alias("bucket_start")),
            F.struct(F.lit("all").alias("scope"), F.lit(None).cast("timestamp").alias("bucket_start")),
        )
        scores = M.scored_users(counted).select("user", F.inline(scopes)).groupBy("scope", "bucket_start", "user")
        store.append(S.USER_SCORES, scores.agg(F.count(F.lit(1)).alias("events")), batch_id)


def process_feed_batch(store: S.EventStore, lines: DataFrame, batch_id: int,
                       with_counters: bool = True) -> None:
    """Ingest one batch of feed lines into ``store`` (idempotent per batch_id).

    Also usable on a static DataFrame of lines for a one-off batch ingest.
    """
    spark = lines.sparkSession
    I.enable_duplicate_json_keys(spark)
    decoded = I.decode_feed(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if with_counters:
            write_counters(store, I.feed_counted_events(decoded), batch_id)

        accepted = decoded.filter(F.col("is_data") & F.col("reason").isNull())
        # One row per id this batch stores, looked up in the event table once.
        winners = store.first_writes(accepted.groupBy("id").agg(F.min("seq").alias("seq")), batch_id).checkpoint()
        rows = accepted.join(winners.select("seq"), "seq", "left_semi")
        store.append(S.EVENTS, I.event_rows(rows).withColumn("event_date", utc_date("dt")), batch_id)

        rejected = decoded.filter(F.col("is_data") & F.col("reason").isNotNull()).select(
            "seq", "reason", "payload"
        )
        dups = accepted.join(winners.select("seq"), "seq", "left_anti").select(
            "seq", F.lit("duplicate").alias("reason"), "payload"
        )
        store.append(S.REJECTS, rejected.unionByName(dups), batch_id)

        audit = I.ingest_audit(decoded, stored=winners.count())
        store.append(S.AUDIT, audit, batch_id)
    finally:
        decoded.unpersist()


def process_text_batch(store: S.EventStore, lines: DataFrame, batch_id: int) -> None:
    """Number the lines of a batch of text files and ingest them as feed lines."""
    # A task reads the lines of a block in order, so within a block these ids rise.
    lines = lines.withColumn("at", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = store.read(S.AUDIT).filter(F.col("batch_id") < F.lit(batch_id)).agg(F.sum("line_count")).first()[0]
        process_feed_batch(store, number_lines(lines, before or 0), batch_id)
    finally:
        lines.unpersist()


def new_deliveries(store: S.EventStore, payloads: DataFrame, batch_id: int) -> DataFrame:
    """The batch's deliveries, one row per ``seq``, without those that earlier batches have seen.

    Copies follow each other closely: of the deliveries seen, only those
    between the batch's lowest and highest ``seq`` are read.
    """
    low, high = payloads.agg(F.min("seq"), F.max("seq")).first()
    seen = store.read(S.DELIVERIES).filter((F.col("batch_id") != F.lit(batch_id)) & F.col("seq").between(F.lit(low), F.lit(high)))
    return I.distinct_deliveries(payloads).join(seen.select("seq"), "seq", "left_anti")


def process_payload_batch(store: S.EventStore, payloads: DataFrame, batch_id: int, counters: tuple[str, ...] = COUNTERS) -> None:
    """Ingest one batch of parsed payloads into ``store`` (idempotent per batch_id).

    Every new delivery with a type is counted once; then it is stored, or
    refused with its reason.  ``deliveries`` keeps each one's outcome.
    """
    judged = new_deliveries(store, payloads, batch_id).withColumn("reason", I.payload_reject_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_counters(store, M.counted_events(judged), batch_id, counters)
        accepted = judged.filter(F.col("reason").isNull())
        winners = store.first_writes(accepted.groupBy(F.col("meta.id").alias("id")).agg(F.min("seq").alias("seq")), batch_id).select("seq").checkpoint()
        rows = I.event_rows(I.flatten_payloads(accepted.join(winners, "seq", "left_semi")))
        store.append(S.EVENTS, rows.withColumn("event_date", utc_date("dt")), batch_id)

        refused = judged.join(winners, "seq", "left_anti").withColumn("reason", F.coalesce("reason", F.lit("duplicate")))
        store.append(S.REJECTS, refused.select("seq", "reason", F.to_json(F.struct(*payloads.columns)).alias("payload")), batch_id)
        outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("won"), "stored").otherwise("duplicate")
        day = utc_date(F.coalesce(parse_iso_instant(F.col("meta.dt")), F.col("received_at")))
        placed = judged.join(winners.withColumn("won", F.lit(True)), "seq", "left")
        store.append(S.DELIVERIES, placed.select("seq", day.alias("day"), F.col("type").isNotNull().alias("counted"), outcome.alias("outcome")).sortWithinPartitions("seq"), batch_id)
        counts = store.batch(S.DELIVERIES, batch_id).agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
        store.append(S.AUDIT, counts.unpivot([], list(OUTCOMES), "outcome", "line_count"), batch_id)
    finally:
        judged.unpersist()


def count_payload_batch(store: S.EventStore, payloads: DataFrame, batch_id: int, counters: tuple[str, ...]) -> None:
    """Add one batch of parsed payloads to the counters only."""
    new = new_deliveries(store, payloads.select("seq", "received_at", "meta", *M.COUNTED_COLUMNS), batch_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_counters(store, M.counted_events(new), batch_id, counters)
        empty = {"day": F.lit(None).cast("date"), "counted": F.lit(True), "outcome": F.lit(None).cast("string")}
        store.append(S.DELIVERIES, new.select("seq").withColumns(empty).sortWithinPartitions("seq"), batch_id)
    finally:
        new.unpersist()


def reconciled_days(store: S.EventStore) -> DataFrame:
    """Per UTC date the deliveries counted, and how many of them were stored, repeated an id or were refused."""
    outcomes = {"stored": "stored", "duplicates": "duplicate", "rejected": "rejected"}
    return store.read(S.DELIVERIES).filter("counted").groupBy("day").agg(
        F.count(F.lit(1)).alias("counted"), *[F.count_if(F.col("outcome") == value).alias(name) for name, value in outcomes.items()]
    )


def run_ingest(lines: DataFrame, store: S.EventStore, process: Callable[..., None], run_seconds: float | None = None, **options) -> None:
    """Run a stream through ``process(store, batch, batch_id, **options)``.

    With ``run_seconds`` it runs that long on a one-second trigger; otherwise it
    processes all available input and stops.  A later call with the same store
    resumes from the checkpoint.
    """
    for table in S.TABLE_SCHEMAS:
        store.create(table)
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: process(store, df, batch_id, **options)).option("checkpointLocation", store.stream_checkpoint())
    if run_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="1 second").start()
        query.awaitTermination(run_seconds)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_feed_ingest(spark: SparkSession, lines: DataFrame, store: S.EventStore,
                    retention_hours: float | None = 6, start_time: datetime | None = None,
                    run_seconds: float | None = None) -> None:
    """Run the feed ingest stream over ``lines`` (a streaming DataFrame).

    At start the event table is pruned of rows older than ``start_time -
    retention_hours`` (``None`` disables pruning).
    """
    if retention_hours is not None:
        store.prune_events(start_time, retention_hours)
    run_ingest(lines, store, process_feed_batch, run_seconds)
