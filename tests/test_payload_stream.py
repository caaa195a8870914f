"""Payload ingest over several batches and restarts equals a count of everything at once."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.sources import store as S
from wikitide.sources import tables as T
from wikitide.sources.schema import CHANGE_EVENTS
from wikitide.streaming import ingest as SI


def _expected_days(ce):
    """The reconciliation worked out row by row."""
    judged = {r.seq: r for r in I.enforce_row_constraints(ce).collect()}
    first, days = {}, {}
    for seq, r in sorted(judged.items()):
        if r.reject_reason is None:
            first.setdefault(r.id, seq)
    for r in M.counted_events(ce, ()).select("seq", F.to_date("t").alias("day")).collect():
        row, j = days.setdefault(r.day, [0, 0, 0, 0]), judged[r.seq]
        row[0] += 1
        row[3 if j.reject_reason else 1 if first[j.id] == r.seq else 2] += 1
    return [(day, *row) for day, row in days.items()]


def test_batches_in_order_store_the_first_delivery(spark, scratch):
    ce = T.change_events(spark, data_dir("sf0.001"))
    store, middle = S.EventStore(spark, scratch), ce.agg(F.max("seq")).first()[0] // 2
    for batch_id, part in enumerate([ce.filter(F.col("seq") <= middle), ce.filter(F.col("seq") > middle - 50)]):
        for _ in range(2):  # each batch runs twice, as after a failure
            SI.process_payload_batch(store, part, batch_id)
    assert_same(rows(store.events()), rows(I.payload_stored_events(ce)))
    assert_same(rows(SI.reconciled_days(store)), _expected_days(ce))
    SI.process_payload_batch(store, ce.filter("false"), 2)
    assert_same(rows(SI.reconciled_days(store)), _expected_days(ce))


def test_text_files_are_read_line_by_line(spark, scratch):
    # made-up lines: a carriage return stays in its line; the first valid line of an id wins
    data = lambda i, title: 'data: {"type":"edit","title":"%s","meta":{"id":"%s","dt":"2026-03-01T00:00:00Z"}}' % (title, i)
    files = [[data("a", "first"), "", ":ok", data("b", "x\\\\ry") + "\r"], ["data: {broken", data("a", "second"), data("c", "Größe")], [data("b", "late"), data("d", "one") + "\r" + data("e", "same line")]]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = S.EventStore(spark, os.path.join(scratch, "store"))
    for i, lines in enumerate(files):
        with open(os.path.join(landing, f"{i}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n" * (i != 1))
        if i:  # the first two files arrive together
            SI.run_ingest(SI.read_text_stream(spark, landing), store, SI.process_text_batch)
    assert {r.id: r.title for r in store.events().collect()} == {"a": "first", "b": "x\\ry", "c": "Größe"}
    assert [(r.seq, r.reason) for r in store.read(S.REJECTS).orderBy("seq").collect()] == [(4, "malformed"), (5, "duplicate"), (7, "duplicate"), (8, "malformed")]
    assert store.totals(S.ALL_TIME_COUNTERS).filter("metric_name = 'total'").first().event_count == 5
