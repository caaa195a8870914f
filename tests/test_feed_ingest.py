"""Feed-line ingest against a plain-Python statement of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import feed_reference as R
from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.operators import ingest as I
from wikitide.plans import jobs
from wikitide.sources.schema import FEED_LINES

BASE = ('{"meta":{"id":"%s","domain":"alpha.example.org","dt":"2024-01-02T12:00:10Z"},"type":"edit",'
        '"namespace":0,"title":"Page","comment":"fix","user":"ann","bot":false,"wiki":"alphawiki",'
        '"minor":true,"patrolled":true,"length":{"old":100,"new":120}}')

# Made-up feed lines covering each rule; ids are invented for the test.
EDGE_LINES = [
    "data: " + BASE % "e1",
    " \t data: " + (BASE % "e2") + " \r",
    "", "event: message", "id: 1", ":ok",
    "data:" + BASE % "e3",
    'data: {"meta":{"id":"e4"', "data: {'meta':{'id':'e5'},'type':'edit'}",
    'data: {"meta":{"id":"e6","dt":"2024-01-02T12:00:10Z"}}',
    'data: {"type":"edit"}',
    'data: {"meta":{"id":"e7","dt":"2024-01-02T12:00:10Z"},"type":null}',
    'data: {"meta":{"id":"e8","dt":"2024-01-02T12:00:10Z"},"type":"external"}',
    'data: {"meta":null,"type":"edit"}',
    'data: {"meta":{"dt":"2024-01-02T12:00:10Z"},"type":"edit"}',
    'data: {"meta":{"id":"e9","dt":"garbage"},"type":"edit"}',
    'data: {"meta":{"id":"e10"},"type":"edit"}',
    "data: " + BASE % "e1",
    'data: {"meta":{"id":"e11","dt":"2024-01-02T12:00:10Z"},"type":"edit"}',
    'data: {"meta":{"id":"e12","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":{"new":50}}',
    'data: {"meta":{"id":"e13","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":{"old":80,"new":50}}',
    'data: {"meta":{"id":"e14","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":null}',
    'data: {"meta":{"id":"e15","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":{"old":5}}',
    'data: {"meta":{"id":"e16","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":{"old":null,"new":5}}',
    'data: {"meta":{"id":"e17","dt":"2024-01-02T12:00:10Z"},"type":"edit","length":{"new":3000000000}}',
    'data: {"meta":{"id":"e18","dt":"2024-01-02T12:00:10Z"},"type":"edit","user":""}',
    "data: 42", "data: null", "data: []", 'data: "text"',
    'data: {"meta":{"id":"e19","dt":"2024-01-02T12:00:10Z"},"type":"edit"} trailing',
    'data: {"meta":{"id":"e20","dt":"2024-01-02T12:00:10Z"},"type":"edit","bot":"true"}',
    'data: {"meta":{"id":"e21","dt":"2024-01-02T12:00:10Z"},"type":"edit","user":"a","user":"b"}',
    'data: {"meta":{"id":"e22","dt":"2024-01-02T12:00:10.123456+00:00"},"type":"log","title":"\\u00e9\\u4e2d"}',
    'data: {"meta":{"id":"e23","dt":"2024-02-30T12:00:10Z"},"type":"edit"}',
    'data: {"meta":{"id":"e24","dt":"2024-01-02 12:00:10"},"type":"edit"}',
    'data: {"meta":{"id":"e25","dt":"2024-01-02T12:00:10Z"},"type":"edit","namespace":3000000000}',
]


def _feed(spark, lines):
    return spark.createDataFrame(
        [(i, None, v) for i, v in enumerate(lines)], FEED_LINES
    ).withColumn("received_at", F.current_timestamp())


def _check(spark, feed_df, lines):
    I.enable_duplicate_json_keys(spark)
    stored, reasons, outcomes = R.ingest(lines)
    decoded = I.decode_feed(feed_df)
    assert_same(rows(I.feed_stored_events(decoded)), stored)
    assert_same(rows(I.rejected_feed_lines(decoded).select("seq", "reason")), list(reasons.items()))
    assert dict(rows(I.ingest_audit(decoded))) == outcomes


def test_edge_lines(spark):
    lines = list(enumerate(EDGE_LINES))
    _check(spark, _feed(spark, EDGE_LINES), lines)
    _, reasons, outcomes = R.ingest(lines)
    assert outcomes["stored"] == 10 and outcomes["duplicate"] == 1
    assert reasons[EDGE_LINES.index('data: {"meta":null,"type":"edit"}')] == "no_meta"


def test_edge_values(spark):
    I.enable_duplicate_json_keys(spark)
    got = {r.id: r for r in I.feed_stored_events(I.decode_feed(_feed(spark, EDGE_LINES))).collect()}
    assert got["e1"].length == 20 and got["e12"].length == 50 and got["e13"].length == -30
    assert got["e11"].length is None and got["e18"].user == ""
    assert got["e20"].bot is True and got["e21"].user == "b"
    assert got["e22"].title == "é中"


def test_counted_flags_are_strict(spark):
    I.enable_duplicate_json_keys(spark)
    counted = I.feed_counted_events(I.decode_feed(_feed(spark, EDGE_LINES)))
    by_seq = {r.seq: r for r in counted.collect()}
    text_flag = EDGE_LINES.index('data: {"meta":{"id":"e20","dt":"2024-01-02T12:00:10Z"},"type":"edit","bot":"true"}')
    assert by_seq[text_flag].bot is None
    # Counters see every valid envelope, including meta null and a repeated id.
    assert EDGE_LINES.index('data: {"meta":null,"type":"edit"}') in by_seq
    assert len(by_seq) == sum(1 for v in EDGE_LINES if R.judge(v)[0] not in ("non_data", "malformed", "bad_envelope"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_feed_tables(spark, folder):
    feed = jobs._feed(spark, data_dir(folder))
    lines = [(r.seq, r.value) for r in feed.collect()]
    _check(spark, feed, lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_level_jobs(spark, folder):
    d = data_dir(folder)
    lines = [(r.seq, r.value) for r in jobs._feed(spark, d).collect()]
    data = [(s, R.payload_of(v)) for s, v in lines if R.payload_of(v) is not None]
    assert_same(rows(jobs.sse_data_lines(spark, d)), data)
    expected = []
    for s, p in data:
        ok, v = R.parse(p)
        obj = ok and isinstance(v, dict)
        expected.append((s, ok, R.kind(v) if ok else None, bool(obj and "type" in v), bool(obj and "meta" in v)))
    assert_same(rows(jobs.parse_event_json(spark, d)), expected)
    env = []
    for s, p in data:
        ok, v = R.parse(p)
        if ok and isinstance(v, dict) and v.get("type") is not None and "meta" in v:
            mid = v["meta"].get("id") if isinstance(v["meta"], dict) else None
            env.append((s, R._text(v["type"]), R._text(mid)))
    assert_same(rows(jobs.validate_envelope(spark, d)), env)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_reasons_per_hour(spark, folder):
    d = data_dir(folder)
    feed = jobs._feed(spark, d)
    arrival = {r.seq: r.received_at for r in feed.collect()}
    _, reasons, _ = R.ingest([(r.seq, r.value) for r in feed.collect()])
    expected = {}
    for seq, reason in reasons.items():
        at = arrival[seq]
        hour = at.replace(minute=0, second=0, microsecond=0) if at is not None else None
        expected[(hour, reason)] = expected.get((hour, reason), 0) + 1
    got = rows(jobs.reject_reasons_per_hour(spark, d))
    assert_same(got, [(h, r, n) for (h, r), n in expected.items()])
    assert sum(n for _, _, n in got) == len(reasons)


def test_feed_ingest_batch_job(spark, scratch):
    d = data_dir("sf0.001")
    lines = [(r.seq, r.value) for r in jobs._feed(spark, d).collect()]
    stored, _, _ = R.ingest(lines)
    assert_same(rows(jobs.feed_ingest_batch(spark, d, root=scratch)), stored)


def test_numbers_beyond_their_range_are_rejected(spark):
    # made-up events whose numbers overflow 32 or 64 bits
    event = '"type": "edit", "meta": {"id": "x", "dt": "2024-01-02T12:00Z"}'
    payloads = [
        '{%s, "namespace": 99999999999999999999}' % event,
        '{%s, "namespace": 3000000000}' % event,
        '{%s, "length": {"old": 1, "new": 99999999999999999999}}' % event,
        '{%s, "length": {"old": -9000000000000000000, "new": 9000000000000000000}}' % event,
        '{%s, "length": {"new": "many"}}' % event,
        '{%s, "namespace": 0, "length": {"old": 5, "new": 7}}' % event,
    ]
    I.enable_duplicate_json_keys(spark)
    feed = spark.createDataFrame([(i, f"data: {p}") for i, p in enumerate(payloads)], "seq long, value string")
    decoded = I.decode_feed(feed.selectExpr("seq", "timestamp'2024-01-02' as received_at", "value"))
    assert [r.reason for r in decoded.orderBy("seq").collect()] == ["out_of_range"] * 4 + ["bad_length", None]

    reason = I.payload_reject_reason().alias("reason")
    parsed = spark.sql("""
        select 'edit' as type, named_struct('id', 'x', 'dt', '2024-01-02T12:00:00+00') as meta, 0L as namespace,
               named_struct('old', -9000000000000000000L, 'new', 9000000000000000000L) as length""")
    assert parsed.select(reason).first().reason == "out_of_range"
