"""Activity and feed reports against plain loops over the same rows."""

from __future__ import annotations

import json
import math
import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.operators import feed_health as H
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.sources import tables as T
from wikitide.sources.schema import RAW_EVENTS

START = datetime(2026, 3, 1, 22, 0)
MICRO = timedelta(microseconds=1)


def _made_events(spark):
    """Made-up events: one busy user and page, gaps of exactly 30 minutes, ties, nulls."""
    r, out, at = random.Random(7), [], START
    steps = [timedelta(0), MICRO, timedelta(seconds=40), timedelta(minutes=9), timedelta(minutes=30), timedelta(minutes=30) - MICRO]
    for i in range(900):
        at += r.choices(steps, [2, 1, 9, 4, 1, 1])[0]
        user = r.choice(["Ann", "Ann", "ann", "Bo", "Cy", "", None])
        out.append((f"e{i:04}", None, at, r.choice(["edit", "edit", "edit", "new", "log", None]), 0, r.choice(["Home", "Home", "home", "", None]), None, user,
                    r.choice([False, False, True, None]), r.choice(["a", "b", "c", "d", None]), None, None, None, r.choice([5, -5, 5, -5, 0, None, -(2**31)])))
    return spark.createDataFrame(out, RAW_EVENTS)


@pytest.fixture(scope="module", params=["made", "sf0.001", "odd"])
def events(spark, request):
    frame = _made_events(spark) if request.param == "made" else T.raw_events(spark, data_dir(request.param))
    frame = frame.persist()
    yield frame, sorted(frame.collect(), key=lambda e: (e.dt, e.id))
    frame.unpersist()  # other tests look at plans that read the same files


@pytest.fixture(scope="module", params=["made", "sf0.001", "odd"])
def messages(spark, request):
    if request.param != "made":
        frame = T.feed_messages(spark, data_dir(request.param))
    else:
        r, out = random.Random(3), []
        for i in range(4000):  # made-up messages of one busy partition and a small one
            sent = START + timedelta(seconds=i)
            value = r.choice([json.dumps({"meta": {"dt": sent.isoformat() + "Z"}})] * 6 + [None, "{", "[]", '{"meta": 3}', '{"meta": {"dt": "soon"}}'])
            offset = 65_000 + i if i % 50 else r.choice([0, 65_535, 65_536, 200_000])
            if r.random() < 0.9:
                out.append((i, sent + timedelta(seconds=r.choice([-5, 0, 0.5, 1, 2, 600])), "north" if i % 9 else "south", i % 2 if i % 9 else 0, offset, value))
        frame = spark.createDataFrame(out, T.SCHEMAS["feed_messages"])
    frame = frame.persist()
    yield frame, frame.collect()
    frame.unpersist()


def test_feed_backfill_plan(messages):
    frame, found = messages
    offsets, expected = defaultdict(set), []
    for m in found:
        offsets[m.source, m.partition_id].add(m.message_offset)
    for key, own in offsets.items():
        own = sorted(own)
        expected += ((*key, a + 1, b - 1, b - a - 1) for a, b in zip(own, own[1:]) if b > a + 1)
        expected.append((*key, own[-1] + 1, None, None))
    assert_same(rows(H.feed_backfill_plan(frame)), expected)


def test_source_lateness_limits(spark, messages):
    frame, found = messages
    first, sources = {}, defaultdict(list)
    for m in sorted(found, key=lambda m: m.seq):
        first.setdefault((m.source, m.partition_id, m.message_offset), m)
    I.enable_duplicate_json_keys(spark)
    feed = frame.selectExpr("seq", "received_at", "'data: ' || value AS value")
    sent = {r.seq: r.dt for r in I.decode_feed(feed).select("seq", "dt").collect()}
    for m in first.values():
        delay = None if sent[m.seq] is None else max(0, math.ceil((m.received_at - sent[m.seq]) / timedelta(seconds=1)))
        sources[m.source].append(delay)
    expected = []
    for source, delays in sources.items():
        timed = sorted(d for d in delays if d is not None)
        limits = [timed[-(-len(timed) * share // 1000) - 1] if timed else None for share in (900, 990, 999)]
        expected.append((source, len(delays), delays.count(None), *limits))
    assert_same(rows(H.source_lateness_limits(frame)), expected)


def _expected_incidents(sums: dict, silence: int, threshold: float) -> list[tuple]:
    first, last = min(sums), max(sums)
    minutes = [first + timedelta(minutes=i) for i in range((last - first) // timedelta(minutes=1) + 1)]
    counts = [sums.get(m, 0) for m in minutes]
    marks = {"silence": [(i, None) for i, n in enumerate(counts) if not n], "spike": []}
    for i in range(59, len(counts)):
        short, long = sum(counts[i - 4 : i + 1]), sum(counts[i - 59 : i + 1])
        if long and 12 * short >= threshold * long:
            marks["spike"].append((i, short / (long / 12)))
    out = []
    for kind, found in marks.items():
        runs = []
        for i, score in found:
            if runs and runs[-1][-1][0] == i - 1:
                runs[-1].append((i, score))
            else:
                runs.append([(i, score)])
        out += ((kind, minutes[g[0][0]], minutes[g[-1][0]], len(g), g[0][1] and max(s for _, s in g)) for g in runs if kind == "spike" or len(g) >= silence)
    return out


@pytest.mark.parametrize("name", ["made", "sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [3, 1.5])
def test_health_incidents(spark, name, threshold):
    if name == "made":
        r = random.Random(5)  # made-up counts with long silences and bursts
        made = [(b, START + timedelta(minutes=m), "events", "total", r.choice([1, 2, 90])) for m in range(400) for b in range(2) if m % 100 < 70 and r.random() < 0.6]
        frame = spark.createDataFrame(made, "batch_id long, minute_ts timestamp, metric_group string, metric_name string, event_count long")
    else:
        frame = T.minute_counters(spark, data_dir(name))
    sums = Counter()
    for m in frame.filter("metric_group = 'events' and metric_name = 'total'").collect():
        sums[m.minute_ts] += m.event_count
    assert_same(rows(H.health_incidents(frame, 3, threshold)), [tuple(round(x, 6) if isinstance(x, float) else x for x in e) for e in _expected_incidents(sums, 3, threshold)])
    assert H.health_incidents(frame.filter("false")).count() == 0
