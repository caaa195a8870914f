"""Hot keys: one delivery copied many times and one user with a third of all rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.compare import rows
from wikitide.operators import ingest as I
from wikitide.operators import metrics as M
from wikitide.sources.schema import CHANGE_EVENTS

AS_OF = "2024-01-02 12:00:30"
START = datetime(2024, 1, 2, 11, 0, 0)


def _row(seq, minute, user, wiki):
    at = START + timedelta(minutes=minute)
    # Invented delivery: the id follows the seq, the event time is the arrival time.
    return (seq, at, (f"id{seq}", None, at.strftime("%Y-%m-%dT%H:%M:%SZ")), "edit", 0, "Page", None,
            user, False, wiki, False, None, None, (0, 1))


@pytest.fixture(scope="module")
def skewed(spark):
    data = [_row(0, 59, "hot", "hotwiki")] * 400                      # one delivery, 400 copies
    data += [_row(1 + i, i % 60, "hot", "hotwiki") for i in range(400)]  # one user, 400 deliveries
    data += [_row(1000 + i, i % 60, f"u{i % 37}", f"w{i % 5}") for i in range(400)]
    return spark.createDataFrame(data, CHANGE_EVENTS).repartition(8), data


def test_hot_copies_and_user_count_once(skewed):
    ce, data = skewed
    distinct = {r[0]: r for r in data}.values()
    assert rows(M.counter_events_total(ce)) == [(len(distinct),)]
    users = Counter(r[7] for r in distinct)
    expected = sorted(users.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows(M.all_time_top_users(ce)) == expected
    per_seq = rows(I.dedup_by_id(ce).groupBy().count())
    assert per_seq == [(len(distinct),)]


def test_hot_wiki_spike(skewed):
    ce, data = skewed
    distinct = {r[0]: r for r in data}.values()
    in_hour = [r for r in distinct if r[1] >= datetime(2024, 1, 2, 11, 1)]
    in_5m = [r for r in in_hour if r[1] >= datetime(2024, 1, 2, 11, 56)]
    hot = [("hotwiki", sum(r[9] == "hotwiki" for r in in_5m), sum(r[9] == "hotwiki" for r in in_hour))]
    got = rows(M.wiki_spike_scores(ce, AS_OF))
    assert [(w, a, b) for w, a, b, _ in got if w == "hotwiki"] == hot


def test_dedup_pre_aggregates_before_the_shuffle(skewed):
    ce, _ = skewed
    plan = M.counter_events_total(ce)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    dedup = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "seq#" in line)
    assert any("HashAggregate" in line for line in lines[dedup + 1:])
