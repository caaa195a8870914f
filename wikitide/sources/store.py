"""The stored tables of one ingest deployment.

All tables live under one root folder on shared storage:

``raw_events``          the event table, partitioned by ``event_date`` (UTC date
                        of ``dt``) and ``batch_id``
``rejects``             deliveries or feed lines not stored, with the reason
``minute_counters``     per-batch counter increments per minute bucket
``day_counters``        per-batch counter increments per UTC date
``all_time_counters``   per-batch all-time counter increments
``user_scores``         per-batch leaderboard increments (minute, day, all)
``audit``               per-batch line counts per ingest outcome
``archive``             hourly sums of deleted events, which a reset keeps
``deliveries``          every payload delivery seen, with its day and outcome

They are Spark tables in a database of their own, which the session's catalog
keeps; with a lasting catalog (Hive) a later session finds them again.  A batch
writes its rows under its own ``batch_id`` partition with dynamic partition
overwrite, so a retried batch replaces exactly what its failed attempt wrote.
Expired events go by dropping partitions; only the date that the cutoff runs
through is written again.

Compaction merges the batches before the newest one into a partition whose id
says up to which batch it counts.  Readers skip what is merged, so a batch that
is written meanwhile, or again afterwards, is neither lost nor counted twice.

Timestamps are written as ``TIMESTAMP_MICROS`` so Parquet min/max statistics
on ``dt`` let time-range filters skip row groups.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikitide.functions import as_of_instant, ts_lit, utc_date
from wikitide.functions.time import epoch_floor
from wikitide.sources.schema import EVENT_COLUMNS, RAW_EVENTS

EVENTS = "raw_events"
REJECTS = "rejects"
MINUTE_COUNTERS = "minute_counters"
DAY_COUNTERS = "day_counters"
ALL_TIME_COUNTERS = "all_time_counters"
USER_SCORES = "user_scores"
AUDIT = "audit"
DELIVERIES = "deliveries"
ARCHIVE = "archive"

_EVENT_STORE_SCHEMA = T.StructType(
    list(RAW_EVENTS.fields)
    + [T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())]
)

TABLE_SCHEMAS = {
    EVENTS: _EVENT_STORE_SCHEMA,
    REJECTS: T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()), T.StructField("batch_id", T.LongType()),
    ]),
    MINUTE_COUNTERS: T.StructType([
        T.StructField("minute_ts", T.TimestampType()), T.StructField("metric_group", T.StringType()),
        T.StructField("metric_name", T.StringType()), T.StructField("event_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    DAY_COUNTERS: T.StructType([
        T.StructField("day", T.DateType()), T.StructField("metric_group", T.StringType()),
        T.StructField("metric_name", T.StringType()), T.StructField("event_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    ALL_TIME_COUNTERS: T.StructType([
        T.StructField("metric_group", T.StringType()), T.StructField("metric_name", T.StringType()),
        T.StructField("event_count", T.LongType()), T.StructField("batch_id", T.LongType()),
    ]),
    USER_SCORES: T.StructType([
        T.StructField("scope", T.StringType()), T.StructField("bucket_start", T.TimestampType()),
        T.StructField("user", T.StringType()), T.StructField("events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    AUDIT: T.StructType([
        T.StructField("outcome", T.StringType()), T.StructField("line_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    DELIVERIES: T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("day", T.DateType()),
        T.StructField("counted", T.BooleanType()), T.StructField("outcome", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]),
}

_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("hour_ts", T.TimestampType()), T.StructField("wiki", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("bot", T.BooleanType()),
    T.StructField("event_count", T.LongType()), T.StructField("bytes_added", T.LongType()),
    T.StructField("bytes_removed", T.LongType()), T.StructField("cutoff", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
_SCHEMAS = {**TABLE_SCHEMAS, ARCHIVE: _ARCHIVE_SCHEMA}

_PARTITIONS = {EVENTS: ["event_date", "batch_id"], ARCHIVE: ["cutoff", "batch_id"]}

#: Merged batches are filed under the last one's id less this number.
MERGED = 2**62
#: The summed column of each table of increments.
_INCREMENTS = {
    MINUTE_COUNTERS: "event_count", DAY_COUNTERS: "event_count", ALL_TIME_COUNTERS: "event_count", USER_SCORES: "events",
    AUDIT: "line_count",
}


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate data (``spark.checkpoint.dir``).

    A local session that names none gets a temporary one.  On a cluster that
    would be another folder on each machine, so there the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        base = tempfile.mkdtemp(prefix="wikitide-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one job run in the session's checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class EventStore:
    """The event, reject, counter, score, audit and delivery tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"ingest_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _create(self, table: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _SCHEMAS[table])
        parts = ", ".join(_PARTITIONS.get(table, ["batch_id"]))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns}) USING parquet PARTITIONED BY ({parts})")

    def create(self, table: str) -> DataFrame:
        """Create ``table`` empty if it does not exist; never touch an existing one."""
        self._create(table)
        return self.read(table)

    # -- partitions --------------------------------------------------------

    def _partitions(self, table: str) -> list[dict[str, str]]:
        """The values of each partition, from the catalog."""
        found = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        return [dict(part.split("=", 1) for part in r[0].split("/")) for r in found]

    def _drop(self, table: str, partitions: list[dict[str, str]]) -> None:
        if partitions:
            specs = ", ".join("PARTITION (" + ", ".join(f"{k}='{v}'" for k, v in p.items()) + ")" for p in partitions)
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {specs}")

    def _merged(self, table: str) -> int | None:
        """The last batch that compaction has merged."""
        ids = [int(p["batch_id"]) for p in self._partitions(table)]
        return max((i + MERGED for i in ids if i < -MERGED // 2), default=None)

    def read(self, table: str) -> DataFrame:
        """The rows of a table (created empty if missing), each batch once."""
        self._create(table)
        rows, last = self.spark.table(self._name(table)), self._merged(table)
        if last is None:
            return rows
        # Later totals include the earlier ones; merged rows add up.
        merged = F.col("batch_id") == F.lit(last - MERGED) if table in _INCREMENTS else F.col("batch_id") < F.lit(-MERGED // 2)
        return rows.filter(merged | (F.col("batch_id") > F.lit(last)))

    def batch(self, table: str, batch_id: int) -> DataFrame:
        """The rows that one batch has written."""
        self._create(table)
        return self.spark.table(self._name(table)).filter(F.col("batch_id") == F.lit(batch_id))

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing those of an earlier attempt."""
        self._create(table)
        self._write(table, df.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def _write(self, table: str, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` belong to."""
        rows = rows.select([f.name for f in _SCHEMAS[table].fields])
        if table == EVENTS:
            rows = rows.sortWithinPartitions("event_date", "batch_id", "dt")
        rows.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows.write.insertInto(self._name(table), overwrite=True)

    # -- the event table ---------------------------------------------------

    def create_event_table(self) -> DataFrame:
        """The event table, created empty (fixed schema, partitioned by date) if missing."""
        return self.create(EVENTS).select(*EVENT_COLUMNS)

    def events(self) -> DataFrame:
        """The stored events as the fourteen columns."""
        return self.read(EVENTS).select(*EVENT_COLUMNS)

    def first_writes(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``ids`` whose ``id`` no other batch has stored.

        The stored ids are first cut down to the batch's own, which are few.
        """
        stored = self.read(EVENTS).filter(F.col("batch_id") != F.lit(batch_id)).select("id")
        return ids.join(stored.join(ids.select("id"), "id", "left_semi"), "id", "left_anti")

    def append_events(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append event rows whose id is not stored yet; first write wins.

        Re-running a batch adds nothing, and a retried batch keeps its own
        earlier rows.  Returns the rows written.
        """
        if batch_id is None:
            batch_id = time.time_ns() // 1000
        new = self.first_writes(rows, batch_id).withColumn("event_date", utc_date("dt"))
        self.append(EVENTS, new, batch_id)
        return self.batch(EVENTS, batch_id).select(*EVENT_COLUMNS)

    def prune_events(self, as_of=None, retention_hours: float = 6) -> int:
        """Delete events with ``dt`` before ``as_of - retention_hours``; return how many.

        A row exactly on the cutoff stays.
        """
        return self._delete_before(as_of_instant(as_of) - timedelta(hours=retention_hours))

    def _delete_before(self, cutoff: datetime, last_batch: int | None = None) -> int:
        """Delete events before ``cutoff``, of batches up to ``last_batch`` only.

        Partitions that hold only such events are dropped.  Of the others only
        those of the cutoff's date are written again.
        """
        current, day = self.read(EVENTS), cutoff.date()
        if last_batch is not None:
            current = current.filter(F.col("batch_id") <= F.lit(last_batch))
        old = F.col("dt") < ts_lit(cutoff)
        touched = (
            current.filter(F.col("event_date") <= F.lit(day)).groupBy("event_date", "batch_id")
            .agg(F.count_if(old).alias("expired"), F.count(F.lit(1)).alias("n")).filter("expired > 0").collect()
        )
        mixed = [r.batch_id for r in touched if r.expired < r.n]
        if mixed:
            kept = current.filter((F.col("event_date") == F.lit(day)) & F.col("batch_id").isin(mixed) & ~old)
            self._write(EVENTS, kept)
        self._drop(EVENTS, [{"event_date": r.event_date, "batch_id": r.batch_id} for r in touched if r.expired == r.n])
        return sum(r.expired for r in touched)

    def archive_events(self, as_of=None, retention_hours: float = 6) -> int:
        """Add events past retention to the hourly archive, then delete them; return how many.

        The archive files each run's sums under its cutoff and the newest batch
        it saw.  Where a run has failed before all its events were deleted, the
        next one deletes them first, so that none is added twice.
        """
        self._create(ARCHIVE)
        done = [(int(p["cutoff"]), int(p["batch_id"])) for p in self._partitions(ARCHIVE)]
        if done:
            micros, last_batch = max(done)
            self._delete_before(datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros), last_batch)
        cutoff = as_of_instant(as_of) - timedelta(hours=retention_hours)
        expired = self.read(EVENTS).filter((F.col("event_date") <= F.lit(cutoff.date())) & (F.col("dt") < ts_lit(cutoff)))
        last_batch = self.read(EVENTS).agg(F.max("batch_id")).first()[0]
        if last_batch is None:
            return 0
        size = F.col("length").cast("long")
        self._write(ARCHIVE, expired.groupBy(epoch_floor("dt", 3600).alias("hour_ts"), "wiki", "type", "bot").agg(
            F.count(F.lit(1)).alias("event_count"), F.coalesce(F.sum(F.greatest(size, F.lit(0))), F.lit(0)).alias("bytes_added"),
            F.coalesce(F.sum(F.greatest(-size, F.lit(0))), F.lit(0)).alias("bytes_removed"),
        ).withColumns({"cutoff": F.lit((cutoff - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1)), "batch_id": F.lit(last_batch)}))
        return self._delete_before(cutoff, last_batch)

    def archive(self) -> DataFrame:
        """Events, bytes added and bytes removed per hour, wiki, type and bot flag, of all archived events."""
        self._create(ARCHIVE)
        sums = [F.sum(c).alias(c) for c in ("event_count", "bytes_added", "bytes_removed")]
        return self.spark.table(self._name(ARCHIVE)).groupBy("hour_ts", "wiki", "type", "bot").agg(*sums)

    # -- whole store -------------------------------------------------------

    def stream_checkpoint(self) -> str:
        """Checkpoint folder of the ingest stream; a reset starts a new one."""
        self._create(EVENTS)
        properties = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._name(EVENTS)}").collect()}
        return f"{self.root}/_stream/{properties.get('resets', '0')}"

    def reset(self) -> DataFrame:
        """Empty every table, keeping schemas, and discard the stream position.

        Returns one row per table with its row count after the reset.
        """
        resets = int(self.stream_checkpoint().rsplit("/", 1)[1]) + 1
        rows = []
        for table in TABLE_SCHEMAS:
            self._create(table)
            self.spark.sql(f"TRUNCATE TABLE {self._name(table)}")
            self._drop(table, self._partitions(table))
            rows.append((table, self.read(table).count()))
        self.spark.sql(f"ALTER TABLE {self._name(EVENTS)} SET TBLPROPERTIES ('resets' = '{resets}')")
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # -- compaction --------------------------------------------------------

    def merge_batches(self, table: str) -> None:
        """Merge the parts that batches have written, but for the newest one's.

        A stream that resumes may run its newest batch again and then replaces
        just its rows.  Counts become one total per key; other rows are written
        together.  A run that fails before it drops the old parts changes
        nothing that readers see, and the next one drops them.
        """
        self._create(table)
        parts, last = self._partitions(table), self._merged(table)
        batches = [int(p["batch_id"]) for p in parts if int(p["batch_id"]) > -MERGED // 2]
        ready = [b for b in batches if b < max(batches) and (last is None or b > last)]
        if ready:
            rows = self.read(table).filter(F.col("batch_id") <= F.lit(max(ready)))
            if table in _INCREMENTS:
                rows = _totals(rows, table)
            else:
                rows = rows.filter(F.col("batch_id") > F.lit(-MERGED // 2))
            last = max(ready)
            self.append(table, rows, last - MERGED)
        if last is not None:
            self._drop(table, [p for p in parts if _is_merged(table, int(p["batch_id"]), last)])

    def compact(self, table: str) -> DataFrame:
        """Merge the batches of a table of counts; return one total per key."""
        self.merge_batches(table)
        return self.totals(table)

    def totals(self, table: str) -> DataFrame:
        """One total per key of a table of counts."""
        return _totals(self.read(table), table)

    def summary(self) -> DataFrame:
        """``table_name, row_count, total``: the rows of each table, and the sum of its counts.

        Rows of counts are one per key; user scores are those of minutes.
        """
        found = []
        for table, name in ((EVENTS, "events"), (REJECTS, "rejects"), (AUDIT, "outcomes"), (MINUTE_COUNTERS, None), (DAY_COUNTERS, None), (ALL_TIME_COUNTERS, None), (USER_SCORES, None)):
            rows = self.totals(table) if table in _INCREMENTS else self.read(table)
            if table == USER_SCORES:
                rows = rows.filter(F.col("scope") == "minute")
            total = F.coalesce(F.sum(_INCREMENTS[table]), F.lit(0)) if table in _INCREMENTS else F.count(F.lit(1))
            found.append(rows.agg(F.lit(name or table).alias("table_name"), F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("total")))
        return reduce(DataFrame.unionByName, found)


def _is_merged(table: str, batch_id: int, last: int) -> bool:
    """Whether a partition's rows are also in the one merged up to batch ``last``."""
    if batch_id > -MERGED // 2:
        return batch_id <= last
    return table in _INCREMENTS and batch_id < last - MERGED


def _totals(rows: DataFrame, table: str) -> DataFrame:
    value = _INCREMENTS[table]
    keys = [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in (value, "batch_id")]
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
