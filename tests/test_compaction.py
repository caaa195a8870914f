"""Merging counter increments keeps totals, also when the last batch runs again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wikitide.sources import store as S

KEYS = {
    S.MINUTE_COUNTERS: "timestamp'2026-03-01 00:00:00' AS minute_ts, 'type' AS metric_group, 'edit' AS metric_name",
    S.DAY_COUNTERS: "date'2026-03-01' AS day, 'type' AS metric_group, 'edit' AS metric_name",
    S.ALL_TIME_COUNTERS: "'type' AS metric_group, 'edit' AS metric_name",
    S.USER_SCORES: "'all' AS scope, cast(null AS timestamp) AS bucket_start, 'Ann' AS user",
}


@pytest.mark.parametrize("table", KEYS)
def test_last_batch_runs_again_after_compaction(spark, scratch, table):
    value = "events" if table == S.USER_SCORES else "event_count"
    store = S.EventStore(spark, os.path.join(scratch, "store"))

    def add(batch_id, n):
        store.append(table, spark.sql(f"SELECT {KEYS[table]}, {n}L AS {value}"), batch_id)

    def total():
        return store.read(table).agg(F.sum(value)).first()[0]

    for batch_id, n in enumerate([4, 6, 1]):
        add(batch_id, n)
    for _ in range(2):
        assert [r[value] for r in store.compact(table).collect()] == [11]
        add(2, 1)
        assert total() == 11
    assert {r.batch_id for r in store.read(table).select("batch_id").collect()} == {1 - S.MERGED, 2}
    add(3, 5)
    assert [r[value] for r in store.compact(table).collect()] == [16]


def test_empty_table_compacts_to_nothing(spark, scratch):
    store = S.EventStore(spark, os.path.join(scratch, "store"))
    assert store.compact(S.MINUTE_COUNTERS).count() == 0
