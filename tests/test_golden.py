"""Hand-made golden table: ten events around one morning, results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from wikitide.operators import analytics as A
from wikitide.operators import dashboard as D
from wikitide.operators import metrics as M
from wikitide.sources.schema import CHANGE_EVENTS, RAW_EVENTS
from wikitide.sources.store import EventStore

AS_OF = "2024-01-02 12:00:30"

# Invented events: (id, dt, type, namespace, user, bot, wiki, minor, patrolled, log_type, length)
GOLDEN = [
    ("g01", "2024-01-02 12:00:10", "edit", 0, "ann", False, "alphawiki", True, True, None, 20),
    ("g02", "2024-01-02 12:00:20", "edit", 0, "ann", False, "alphawiki", False, False, None, -5),
    ("g03", "2024-01-02 11:56:00", "new", 0, "robo", True, "betawiki", False, True, None, 100),
    ("g04", "2024-01-02 11:55:59", "edit", 1, "robo", True, "betawiki", True, False, None, 0),
    ("g05", "2024-01-02 11:30:00", "log", -1, "cy", False, "alphawiki", None, None, "abusefilter", None),
    ("g06", "2024-01-02 11:01:00", "categorize", 14, "", False, "alphawiki", None, None, None, None),
    ("g07", "2024-01-02 11:00:10", "edit", 0, "ann", None, None, False, True, None, 8),
    ("g08", "2024-01-02 06:00:30", "external", None, None, False, "betawiki", None, None, None, None),
    ("g09", "2024-01-02 06:00:29", "log", -1, "cy", False, "alphawiki", None, None, "", None),
    ("g10", "2024-01-01 23:59:59", "edit", 0, "dee", False, "alphawiki", False, None, None, 2),
]


def _ts(s):
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def ev(spark):
    data = [(g[0], None, _ts(g[1]), g[2], g[3], None, None, g[4], g[5], g[6], g[7], g[8], g[9], g[10])
            for g in GOLDEN]
    return spark.createDataFrame(data, RAW_EVENTS)


@pytest.fixture(scope="module")
def ce(spark):
    data = [(i, _ts(g[1]), (g[0], None, g[1].replace(" ", "T") + "Z"), g[2], g[3], None, None, g[4], g[5],
             g[6], g[7], g[8], g[9], None if g[10] is None else (0, g[10])) for i, g in enumerate(GOLDEN)]
    return spark.createDataFrame(data, CHANGE_EVENTS)


def test_top_users_by_segment(ev):
    assert rows(A.top_users_today(ev, AS_OF)) == [("ann", 3), ("cy", 2), ("robo", 2), ("", 1)]
    assert rows(A.top_users_today(ev, AS_OF, user_type="BOT")) == [("robo", 2)]
    assert rows(A.top_users_today(ev, AS_OF, user_type="human")) == [("ann", 2), ("cy", 2), ("", 1)]
    assert len(rows(A.top_users_today(ev, AS_OF, user_type=" bot"))) == 4


def test_top_wikis(ev):
    assert rows(A.top_wikis_today(ev, AS_OF)) == [("alphawiki", 5), ("betawiki", 3)]


def test_gap_filled_series(ev):
    out = rows(A.gap_filled_series(ev, AS_OF, 1))
    assert len(out) == 61 and sum(n for _, n in out) == 7
    assert dict(out)[datetime(2024, 1, 2, 11, 0)] == 1
    assert len(rows(A.gap_filled_series(ev, AS_OF, 2))) == 121


def test_type_mix_gap_filled_partial_first_bucket(ev):
    out = rows(A.type_mix_gap_filled(ev, AS_OF))
    assert len(out) == 61 and sum(sum(r[1:]) for r in out) == 6
    assert out[0] == (datetime(2024, 1, 2, 11, 0), 0, 0, 0, 0)


def test_size_segments(ev):
    assert rows(A.event_size_by_segment(ev)) == [(20.83, 50.0, 5.67)]
    assert rows(D.size_segments_long(ev)) == [("all", 20.83), ("bot", 50.0), ("human", 5.67)]


def test_type_share_today(ev):
    assert rows(A.type_share_today(ev, AS_OF)) == [
        ("edit", 4, 50.0), ("log", 2, 25.0), ("categorize", 1, 12.5), ("new", 1, 12.5)
    ]


def test_patrol_by_actor_today(ev):
    assert sorted(rows(A.patrol_by_actor_today(ev, AS_OF))) == [("bot", 2, 1, 1), ("human", 2, 1, 1)]
    assert sorted(rows(D.patrol_status_long(ev, AS_OF))) == [
        ("bot", "patrolled", 1), ("bot", "unpatrolled", 1), ("human", "patrolled", 1), ("human", "unpatrolled", 1)
    ]


def test_saved_queries(ev):
    assert rows(A.minor_major_share(ev)) == [("major", 66.67), ("minor", 33.33)]
    assert rows(A.namespace_counts(ev)) == [(0, 5), (-1, 2), (1, 1), (14, 1)]
    assert sorted(rows(A.log_type_counts(ev))) == [("", 1), ("abusefilter", 1)]
    assert [r[0] for r in rows(A.log_type_inspection(ev))] == ["g05"]


def test_rolling_counters_five_minutes(ce):
    got = {(g, n): c for g, n, c in rows(M.rolling_counters(ce, AS_OF, 5))}
    assert got == {
        ("events", "total"): 3, ("type", "edit"): 2, ("type", "new"): 1, ("namespace", "0"): 3,
        ("edits", "human"): 2, ("edits", "minor"): 1, ("edits", "major"): 1,
        ("patrolled", "patrolled_bot"): 1,
    }


def test_rolling_top_users_and_spike(ce):
    assert rows(M.rolling_top_users(ce, AS_OF, 60)) == [("ann", 2), ("robo", 2), ("cy", 1)]
    assert rows(M.spike_score(ce, AS_OF)) == [(6.0,)]
    report = {(s, n): v for _, s, n, v in rows(M.metrics_report(ce, "5m", AS_OF))}
    assert report[("spike", "spike_score_5m_vs_1h_baseline")] == 6.0
    assert report[("counters", "events:total")] == 3.0


def test_wiki_spike_scores(spark, ce):
    first = ce.filter("seq = 0")
    # Made-up extra deliveries: a NULL wiki, a NULL type, and an unparseable event time
    # that falls back to its arrival time (11:58, inside the last five minutes).
    extra = spark.createDataFrame([
        (100, _ts("2024-01-02 12:00:00"), ("x1", None, "2024-01-02T12:00:00Z"), "edit", 0, None, None,
         "ann", False, None, False, False, None, None),
        (101, _ts("2024-01-02 12:00:00"), ("x2", None, "2024-01-02T12:00:00Z"), None, 0, None, None,
         "ann", False, "alphawiki", False, False, None, None),
        (102, _ts("2024-01-02 11:58:00"), ("x3", None, "garbage"), "edit", 0, None, None,
         "bo", False, "gammawiki", False, False, None, None),
    ], CHANGE_EVENTS)
    got = rows(M.wiki_spike_scores(ce.unionByName(first).unionByName(extra), AS_OF))
    assert got == [("alphawiki", 2, 4, 6.0), ("betawiki", 1, 2, 6.0), ("gammawiki", 1, 1, 12.0)]


def test_multi_window_matches_single_windows(ce):
    multi = rows(M.multi_window_counters(ce, AS_OF, [60, 5, 5]))
    single = [(w, g, n, c) for w in (5, 60) for g, n, c in rows(M.rolling_counters(ce, AS_OF, w))]
    assert sorted(multi) == sorted(single)


def test_type_counters_sum_to_total(ce):
    total = rows(M.counter_events_total(ce))[0][0]
    assert sum(c for _, c in rows(M.counter_type(ce))) == total == 10


def test_unknown_report_scope_is_an_error(ce):
    with pytest.raises(ValueError):
        M.metrics_report(ce, "week", AS_OF)


def test_old_id_is_recognised(spark, ev, scratch):
    store = EventStore(spark, scratch)
    store.append_events(ev, batch_id=0)
    # A made-up redelivery of g10 (stored under 2024-01-01) dated ten days later.
    late = ev.filter("id = 'g10'").withColumn("dt", F.col("dt") + F.expr("INTERVAL 10 DAYS"))
    assert store.append_events(late, batch_id=1).count() == 0


def test_prune_keeps_row_on_cutoff(spark, ev, scratch):
    store = EventStore(spark, scratch)
    store.append_events(ev, batch_id=0)
    assert store.prune_events(AS_OF, 6) == 2
    assert sorted(r[0] for r in rows(store.events().select("id"))) == [f"g0{i}" for i in range(1, 9)]
    assert store.prune_events(AS_OF, 6) == 0
    # Pruned ids are no longer stored, so a re-sent batch brings only them back.
    store.append_events(ev, batch_id=1)
    store.append_events(ev, batch_id=2)
    assert store.events().count() == store.events().select("id").distinct().count() == 10


def test_empty_table(spark):
    empty = spark.createDataFrame([], RAW_EVENTS)
    out = rows(A.gap_filled_series(empty, AS_OF))
    assert len(out) == 61 and all(n == 0 for _, n in out)
    assert rows(A.event_size_by_segment(empty)) == [(None, None, None)]
    assert rows(D.size_segments_long(empty)) == [("all", 0.0), ("bot", 0.0), ("human", 0.0)]
    assert rows(M.spike_score(spark.createDataFrame([], CHANGE_EVENTS), AS_OF)) == [(0.0,)]


def test_means_round_half_away_from_zero(spark):
    def table(lengths, user="u"):
        return [(f"x{user}{i}", None, _ts("2024-01-02 10:00:00"), "edit", 0, None, None, user, True,
                 "w", None, None, None, n) for i, n in enumerate(lengths)]

    cases = {"a": [1] + [0] * 200, "b": [2] * 100 + [1] * 1 + [-1] * 0 + [0] * 99,
             "c": [-2] * 100 + [-1] + [0] * 99}
    for user, lengths, want in (("a", cases["a"], 0.0), ("b", cases["b"], 1.01), ("c", cases["c"], -1.01)):
        df = spark.createDataFrame(table(lengths, user), RAW_EVENTS)
        assert rows(A.event_size_by_segment(df))[0][0] == want


def test_user_avg_size_needs_more_than_ten(spark):
    data = [(f"t{u}{i}", None, _ts("2024-01-02 10:00:00"), "edit", 0, None, None, u, False, "w", None,
             None, None, 1) for u, n in (("ten", 10), ("eleven", 11)) for i in range(n)]
    out = rows(A.user_avg_size(spark.createDataFrame(data, RAW_EVENTS)))
    assert out == [("eleven", 11, 1.0)]
