"""The hourly archive holds every deleted event once, also after failed runs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from wikitide.functions import as_of_instant
from wikitide.sources import store as S
from wikitide.sources import tables as T

EARLY, LATE = "2026-03-02 12:30:10", "2026-03-02 23:59:30"


def _expected(events, as_of):
    hours = defaultdict(lambda: [0, 0, 0])
    for e in events:
        if (as_of_instant(as_of).replace(tzinfo=None) - e.dt).total_seconds() > 6 * 3600:
            sums = hours[e.dt.replace(minute=0, second=0, microsecond=0), e.wiki, e.type, e.bot]
            sums[0] += 1
            sums[1] += max(0, e.length or 0)
            sums[2] += max(0, -(e.length or 0))
    return [(*k, *v) for k, v in hours.items()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_counts_deleted_events_once(spark, scratch, name, monkeypatch):
    frame = T.raw_events(spark, data_dir(name)).dropDuplicates(["id"]).persist()
    events = frame.collect()
    store = S.EventStore(spark, os.path.join(scratch, "store"))
    store.append_events(frame.filter("hash(id) % 3 = 0"), 0)
    store.append_events(frame.filter("hash(id) % 3 = 1"), 1)
    store.archive_events(EARLY)

    # The next run fails before it deletes anything; then late events arrive.
    delete = S.EventStore._delete_before
    monkeypatch.setattr(S.EventStore, "_delete_before", lambda self, cutoff, last=None: 1 / 0 if cutoff.hour == 17 else delete(self, cutoff, last))
    with pytest.raises(ZeroDivisionError):
        store.archive_events(LATE)
    monkeypatch.undo()
    store.append_events(frame.filter("hash(id) % 3 not in (0, 1)"), 2)
    for _ in range(2):
        store.archive_events(LATE)
    expected = _expected(events, LATE)
    assert_same(rows(store.archive()), expected)
    assert store.events().count() == len(events) - sum(e[4] for e in expected)


def test_nothing_to_archive(spark, scratch):
    store = S.EventStore(spark, scratch)
    assert store.archive_events(LATE) == 0 and store.archive().count() == 0
