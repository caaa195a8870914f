"""Streams equal their batch forms, across several files and a restart."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.plans import jobs
from wikitide.sources import store as S
from wikitide.sources import tables as T
from wikitide.streaming import ingest as SI


def _land(df, folder, parts, key="seq"):
    """Write ``df`` as ``parts`` Parquet files in key order, one sub-write each."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landed_copy(paths, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, os.path.basename(p) + "-" + f))


def test_feed_stream_resumes_and_equals_batch(spark, scratch):
    feed = T.change_feed(spark, data_dir("sf0.001"))
    parts = _land(feed, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "landing")
    store = S.EventStore(spark, os.path.join(scratch, "store"))

    _landed_copy(parts, source, 2)
    SI.run_feed_ingest(spark, SI.read_feed_stream(spark, source, max_files_per_trigger=1), store,
                       retention_hours=None)
    first_count = store.events().count()
    _landed_copy(parts[2:], source, 1)
    SI.run_feed_ingest(spark, SI.read_feed_stream(spark, source, max_files_per_trigger=1), store,
                       retention_hours=None)

    batch = jobs.feed_ingest_batch(spark, data_dir("sf0.001"), root=os.path.join(scratch, "batch"))
    assert 0 < first_count < batch.count()
    assert_same(rows(store.events()), rows(batch))

    I.enable_duplicate_json_keys(spark)
    counted = I.feed_counted_events(I.decode_feed(feed))
    expected = M.count_pairs(M.explode_pairs(counted), F.date_trunc("minute", "t").alias("minute_ts"))
    got = store.read(S.MINUTE_COUNTERS).groupBy("minute_ts", "metric_group", "metric_name").agg(
        F.sum("event_count").alias("event_count"))
    assert_same(rows(got), rows(expected))
    audit = dict(rows(store.read(S.AUDIT).groupBy("outcome").agg(F.sum("line_count"))))
    assert sum(audit.values()) == feed.count()
    assert audit["stored"] == batch.count()
    # One file per trigger: the three landed files arrive as three micro-batches.
    assert store.read(S.AUDIT).select("batch_id").distinct().count() == 3


def test_feed_stream_prunes_at_start(spark, scratch):
    store = S.EventStore(spark, os.path.join(scratch, "store"))
    ev = T.raw_events(spark, data_dir("sf0.001"))
    store.append_events(ev, batch_id=-1)
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    SI.run_feed_ingest(spark, SI.read_feed_stream(spark, empty), store, retention_hours=6,
                       start_time="2026-03-02 23:59:30")
    kept = ev.filter(F.col("dt") >= F.lit("2026-03-02 17:59:30").cast("timestamp"))
    assert_same(rows(store.events()), rows(kept))


def test_stream_dedup_within_watermark(spark, scratch):
    ce = T.change_events(spark, data_dir("sf0.001"))
    out = jobs.stream_dedup_within_watermark(spark, data_dir("sf0.001"), lateness="3650 days",
                                             root=os.path.join(scratch, "dedup"))
    ids = [r.id for r in out.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.id for r in I.dedup_by_id(ce).select("id").collect()}


def test_feed_batches_store_each_id_once(spark, scratch):
    d = data_dir("sf0.001")
    store = S.EventStore(spark, scratch)
    feed = jobs._feed(spark, d)
    SI.process_feed_batch(store, feed, batch_id=0, with_counters=False)
    first = rows(store.events())
    SI.process_feed_batch(store, feed, batch_id=1, with_counters=False)
    assert_same(rows(store.events()), first)
    assert_same(first, rows(jobs.feed_ingest_batch(spark, d, root=os.path.join(scratch, "plain"))))


def test_streams_read_tables_of_several_files(spark, scratch):
    small, parts = data_dir("sf0.001"), os.path.join(scratch, "tables")
    for name in ("change_feed", "change_events"):
        T.read_table(spark, small, name).repartition(3).write.parquet(T.table_path(parts, name))
    for job, columns in (
        (jobs.feed_ingest_stream, ["id"]),
        (jobs.watermarked_minute_counts, None),
        (jobs.stream_dedup_within_watermark, ["id"]),
    ):
        one, several = (job(spark, d, root=os.path.join(scratch, job.__name__ + d.replace("/", "_"))) for d in (small, parts))
        assert several.count() > 0
        assert_same(rows(several.select(columns or several.columns)), rows(one.select(columns or one.columns)))
