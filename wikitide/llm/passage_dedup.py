"""Passages that an earlier document already has, found in word indexes.

A window is a run of consecutive words of one document.  Every word in a
window that a document with a smaller id holds as well is removed.

An index over a whole corpus would not fit a task, so windows are dealt into
shards by content.  Of the short word groups inside a window one has the
lowest hash, its anchor; equal windows have equal anchors.  Neighbouring windows
mostly share theirs and travel together, as one snippet.  In four steps:

1. Documents, dealt into pages of a few megabytes, name their anchors.
2. Pages learn which of these occur in another document as well, and send
   the snippets around them to the anchors' shards.
3. A shard builds an FM-index over its distinct snippets and searches it for
   each of them.  For every window it reports the smallest document id.
4. Pages remove the windows that a smaller id than the document's own holds.

A passage copied into many documents arrives once from each page.  Where more
than ``MANY`` pages hold an anchor, its windows travel one by one, dealt by their
whole content, so that no shard gets all texts around a frequent phrase.

Defined cases: a null text has no words; a null id is smaller than any other;
rows with the same id don't remove each other's words.  Words count as equal if
40 bits of their hashes are.  Unlike windows that differ in one word only are
taken for equal in about one of 10^12 cases.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitide.llm.fm_index import WordIndex

#: Bytes of text on a page; pages whose anchors one task compares; pages that hold a frequent anchor.
PAGE, TOGETHER, MANY = 8_000_000, 16, 1000
#: Words of an anchor, and bytes kept of a word's hash.
ANCHOR, WIDTH = 5, 5
NO_ID = -(2**63)


class Page:
    """The words of a page's documents, in an order that does not depend on how rows arrive."""

    def __init__(self, rows: pa.Table):
        rows = rows.set_column(rows.column_names.index("text"), "text", pc.fill_null(rows["text"], "")).sort_by([("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
        split = pc.ascii_split_whitespace(rows["text"].combine_chunks())
        split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
        words = split.flatten()
        real = np.asarray(pc.not_equal(words, "")).astype(bool)
        self.words = words.filter(pa.array(real))
        self.offsets = np.concatenate([[0], np.cumsum(real)])[np.asarray(split.offsets) - split.offsets[0].as_py()]
        self.doc_id = rows["doc_id"].combine_chunks()
        self.doc = np.repeat(np.arange(len(rows)), np.diff(self.offsets))
        coded = self.words.dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) if len(coded) else np.zeros(0, "u8")
        self.hashes = hashes[np.asarray(coded.indices)] & np.uint64(2 ** (8 * WIDTH) - 1)

    def ids(self) -> np.ndarray:
        return np.asarray(pc.fill_null(self.doc_id, NO_ID))

    def windows(self, length: int) -> np.ndarray:
        """Where windows start."""
        last = len(self.doc) - length + 1
        return np.flatnonzero(self.doc[:last] == self.doc[length - 1 :]) if last > 0 else np.zeros(0, "i8")


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position on."""
    out = np.full(max(0, len(hashes) - length + 1), length, "u8")
    for i in range(length):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - length + 1 + i]
    return out ^ (out >> np.uint64(29))


def snippets(page: Page, length: int, alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows in a row with one anchor: the first's place, how many, and the anchor.

    Windows whose anchor is in the sorted ``alone`` come one by one.
    """
    starts = page.windows(length)
    groups = run_hashes(page.hashes, min(ANCHOR, length))
    anchor, place = np.full(len(starts), 2**64 - 1, "u8"), starts.copy()
    for i in range(length - min(ANCHOR, length) + 1):
        lower = groups[starts + i] < anchor
        anchor[lower], place[lower] = groups[starts + i][lower], starts[lower] + i
    new = (np.diff(starts, prepend=-2) != 1) | (np.diff(place, prepend=-2) != 0)
    if alone is not None and len(alone):
        new |= isin_sorted(anchor, alone)
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), anchor[first]


def isin_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs, one run after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _split(keys: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """The places of the keys of each shard that has some."""
    shard = (keys % np.uint64(shards)).astype("i8")
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    return [(int(shard[order[a]]), order[a:b]) for a, b in zip(edges[:-1], edges[1:])]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


NAMED = "page long, shard long, anchors binary"
KNOWN = "page long, anchors binary, frequent binary"
SENT = "page long, shard long, places binary, windows binary, words binary, least binary"
REPORTED = "page long, places binary, windows binary, least binary"


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", many: int = MANY, page_bytes: int = PAGE) -> DataFrame:
    """One row per document: ``doc_id, n_words, removed, kept_text``.

    ``removed`` lists the runs of removed words by their first and the place
    after their last; ``kept_text`` has the other words, joined by spaces.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pages = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // page_bytes))
    docs = docs.withColumn("page", F.pmod(F.xxhash64("doc_id", "text"), F.lit(pages)))
    together = max(1, -(-pages // TOGETHER))

    def name(key: tuple, rows: pa.Table) -> pa.Table:
        """The page's distinct anchors; one that several of its documents hold comes twice."""
        page = Page(rows)
        starts, _, anchors = snippets(page, window)
        order = np.lexsort([page.doc[starts], anchors])
        anchors, doc = anchors[order], page.doc[starts][order]
        same = np.diff(anchors, prepend=np.uint64(0)) == 0
        same[:1] = False
        other = same & (np.diff(doc, prepend=-1) != 0)
        anchors = np.concatenate([anchors[~same], np.unique(anchors[other])])
        return _table(NAMED, [(key[0].as_py(), shard, anchors[at].tobytes()) for shard, at in _split(anchors, together)])

    def compare(rows: pa.Table) -> pa.Table:
        found, n = np.unique(_joined(rows["anchors"], "u8"), return_counts=True)
        repeated, frequent = found[n > 1], found[n > many]
        out = []
        for page, anchors in zip(rows["page"].to_pylist(), rows["anchors"].to_pylist()):
            anchors = np.unique(np.frombuffer(anchors, "u8"))
            own = anchors[isin_sorted(anchors, repeated)]
            if len(own):
                out.append((page, own.tobytes(), own[isin_sorted(own, frequent)].tobytes()))
        return _table(KNOWN, out)

    def send(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        """Distinct snippets around repeated anchors, each with the smallest id that holds it."""
        if not len(rows) or not len(known):
            return _table(SENT, [])
        page = Page(rows)
        frequent = np.sort(_joined(known["frequent"], "u8"))
        starts, windows, anchors = snippets(page, window, frequent)
        wanted = isin_sorted(anchors, np.sort(_joined(known["anchors"], "u8")))
        starts, windows, anchors = starts[wanted], windows[wanted], anchors[wanted]
        own = isin_sorted(anchors, frequent)
        anchors[own] = run_hashes(page.hashes, window)[starts[own]]
        # Rows are in order of id, so the first of equal snippets has the smallest.
        first = np.unique(_contents(page.hashes, starts, windows + window - 1), return_index=True)[1]
        starts, windows, anchors, ids = starts[first], windows[first], anchors[first], page.ids()
        out = []
        for shard, at in _split(anchors, pages):
            words = page.hashes[_places(starts[at], windows[at] + window - 1)].view("u1").reshape(-1, 8)[:, :WIDTH]
            out.append((key[0].as_py(), shard, starts[at].astype("i4").tobytes(), windows[at].astype("i4").tobytes(), words.tobytes(), ids[page.doc[starts[at]]].tobytes()))
        return _table(SENT, out)

    def search(rows: pa.Table) -> pa.Table:
        """The smallest id of each window of the shard's snippets."""
        windows, ids = _joined(rows["windows"], "i4").astype("i8"), _joined(rows["least"], "i8")
        packed = _joined(rows["words"], "u1").reshape(-1, WIDTH)
        words = np.zeros((len(packed), 8), "u1")
        words[:, :WIDTH] = packed
        words, sizes = words.view("u8").ravel(), windows + window - 1
        starts = np.cumsum(sizes) - sizes
        _, first, which = np.unique(_contents(words, starts, sizes), return_index=True, return_inverse=True)
        least = np.full(len(first), 2**63 - 1)
        np.minimum.at(least, which, ids)
        index = WordIndex(words[_places(starts[first], sizes[first])], sizes[first], window)
        owner = np.append(np.repeat(least, sizes[first] + 1), 2**63 - 1)[np.append(index.order, -1)]
        place, low, high = index.runs()
        low, at, back = np.unique(low, return_index=True, return_inverse=True)
        smallest = np.full(len(index.text), 2**63 - 1)
        smallest[place] = np.minimum.reduceat(owner, np.stack([low, high[at]], 1).ravel())[::2][back]
        # Each page hears of the windows of its own snippets.
        begins = (index.ends - index.sizes)[which]
        out, done = [], 0
        for page, places, own in zip(rows["page"].to_pylist(), rows["places"].to_pylist(), rows["windows"].to_pylist()):
            part = slice(done, done := done + len(own) // 4)
            found = smallest[_places(begins[part], windows[part])]
            out.append((page, places, own, found.tobytes()))
        return _table(REPORTED, out)

    def remove(rows: pa.Table, reports: pa.Table) -> pa.Table:
        page = Page(rows)
        removed = np.zeros(len(page.hashes) + 1, "i8")
        if len(reports):
            contents, starts = run_hashes(page.hashes, window), page.windows(window)
            reported = contents[_places(_joined(reports["places"], "i4").astype("i8"), _joined(reports["windows"], "i4").astype("i8"))]
            reported, at = np.unique(reported, return_index=True)
            least = _joined(reports["least"], "i8")[at]
            at = np.minimum(np.searchsorted(reported, contents[starts]), len(reported) - 1)
            repeated = starts[(reported[at] == contents[starts]) & (least[at] < page.ids()[page.doc[starts]])]
            np.add.at(removed, repeated, 1)
            np.add.at(removed, np.minimum(repeated + window, len(removed) - 1), -1)
        gone = np.cumsum(removed[:-1]) > 0
        return _result(page, gone)

    grouped = docs.groupBy("page")
    known = grouped.applyInArrow(name, NAMED).groupBy("shard").applyInArrow(compare, KNOWN)
    sent = grouped.cogroup(known.groupBy("page")).applyInArrow(send, SENT)
    reports = sent.groupBy("shard").applyInArrow(search, REPORTED)
    return grouped.cogroup(reports.groupBy("page")).applyInArrow(remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")


def _contents(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of words."""
    out = sizes.astype("u8")
    for i in range(int(sizes.max(initial=0))):
        on = sizes > i
        out[on] = (out[on] ^ (out[on] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[starts[on] + i]
    return out ^ (out >> np.uint64(29))


def _result(page: Page, gone: np.ndarray) -> pa.Table:
    kept = np.concatenate([[0], np.cumsum(~gone)])[page.offsets]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype("i4")), page.words.filter(pa.array(~gone)).cast(pa.string())), " ")
    # A run of removed words ends where the next word stays or belongs to another document.
    doc, at = page.doc, np.flatnonzero(gone)
    begin = at[(np.diff(at, prepend=-2) != 1) | (np.diff(doc[at], prepend=-1) != 0)]
    end = at[(np.diff(at, append=-2) != 1) | (np.diff(doc[at], append=-1) != 0)] + 1
    own = page.offsets[doc[begin]]
    runs = pa.StructArray.from_arrays([pa.array(begin - own), pa.array(end - own)], ["start", "end"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[begin], np.arange(len(page.doc_id) + 1)).astype("i4")), runs)
    return pa.table([page.doc_id, pa.array(np.diff(page.offsets)), runs, texts], ["doc_id", "n_words", "removed", "kept_text"])
