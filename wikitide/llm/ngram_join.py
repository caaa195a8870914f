"""Documents linked by the Jaccard similarity of their word n-grams.

A document's set holds the 64-bit hashes of its distinct n-grams.  Hashes fall
into groups, and how many a document has in each group makes it a point.  Two
sets can't share more than the summed coordinate minima of their points, so an
R-tree over points tells which pairs may be similar enough; those are verified
on the sets themselves.

Points of unrelated documents lie too close together for one tree over a whole
corpus.  So documents first meet by a rare n-gram: two similar sets always
share one among the few that come first when common n-grams are put last.
The further back it comes in one set, the less can follow that both share, so
it brings only sets of fitting sizes together.
Where many meet they are mostly copies of each other.  Of the pairs that may be
similar only as many are verified as it takes to join the sets.  Where one of
these turns out wrong, the sets it seemed to join are compared again without it.

Defined cases: a text without words, or null, has an empty set and no links.
Each row of a repeated id counts.  Unlike sets get the same hash in about one
in 2^64 pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikitide.llm.components import connected_components
from wikitide.llm.steps import written
from wikitide.llm.word_cache import small_slices

#: Cells by which an n-gram is known as common.
CELL_BITS = 22
#: N-grams found in more than one of so many documents are common.
COMMON = 2000
#: Bytes of text whose sets a worker builds at once.
SLICE = 2_000_000
#: Points in a leaf of the tree, bits of its groups, and sets that one task compares at once.
LEAF, COARSE, BLOCK = 16, 6, 1024
BLOCK_KEY = ["ngram", "low", "high"]
#: Points that allow this much more than the wanted similarity are hardly ever wrong.
SURE = 1.04
#: Other pairs that a family tries at first; in each round it tries so many times more.
TRIES = 8
#: Ids up to this number are sent to every task, at 8 bytes each.
BROADCAST_IDS = 1_000_000


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams; a shorter text is one n-gram."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    index = np.asarray(coded.indices)
    real = (names != "")[index] if len(index) else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(real)])[np.asarray(split.offsets) - split.offsets[0].as_py()]
    hashes = pd.util.hash_array(names, categorize=False)[index[real]] if len(index) else np.zeros(0, "u8")
    rolled = _roll(hashes, words)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= words:
            out.append(np.unique(rolled[start : end - words + 1]))
        else:
            out.append(_roll(hashes[start:end], end - start)[: end - start])
    return out


def _roll(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of the ``words`` words from each position on."""
    out = np.full(max(0, len(hashes) - words + 1), words, "u8")
    for i in range(words):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - words + 1 + i]
    return out ^ (out >> np.uint64(29))


def cell_bits(size: int) -> int:
    """A set's hashes fall into ``2 ** cell_bits(size)`` groups: sixteen or more for each hash, unless the set is very large."""
    return min(max(int(size).bit_length() + 4, 6), 14)


def point(hashes: np.ndarray) -> np.ndarray:
    """The groups of a set's sorted hashes, one entry for each hash: the set's counts, written out."""
    return (hashes >> np.uint64(64 - cell_bits(len(hashes)))).astype("i8")


def enough(shared, size_a, size_b, percent: int):
    """Whether sets that share so much reach the similarity."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def counts(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Points as rows of counts per group, folded to ``2 ** COARSE`` groups."""
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    at = np.concatenate(cells) >> (bits - COARSE)
    return np.bincount((row << COARSE) + at, minlength=len(cells) << COARSE).reshape(len(cells), -1)


def summed_minima(cells: list[np.ndarray]) -> np.ndarray:
    """For each two points the sum of their smaller counts, which bounds what the sets share.

    The second hash in a group counts as a place of its own, and so on; the
    smaller count is then the number of places that both have.
    """
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    at = np.concatenate(cells)
    new = (np.diff(at, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    _, place, n = np.unique((at << 24) + np.arange(len(at)) - start, return_inverse=True, return_counts=True)
    shared = n[place] > 1
    column = (np.cumsum(n > 1) - 1)[place[shared]]
    has = np.zeros((len(cells), int((n > 1).sum())), "f4")
    has[row[shared], column] = 1
    return (has @ has.T).astype("i8")


class PointTree:
    """An R-tree of two levels: leaves of similar points, each with its upper corner."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort([*points.T[:4], points.argmax(1), sizes])
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, self.starts)
        self.smallest, self.largest = (f.reduceat(self.sizes, self.starts) for f in (np.minimum, np.maximum))

    def near(self, query: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The numbers of the points whose sets may be similar to the query's."""
        most = np.minimum(np.minimum(self.corners, query).sum(1), self.largest)
        leaves = self.starts[enough(most, size, self.smallest, percent)]
        inside = (leaves[:, None] + np.arange(LEAF)).ravel()
        return self.order[inside[inside < len(self.points)]]


def may_be_similar(cells: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """The highest similarity that each two points allow, or 0 where it is too low.

    Similar sets are about equally large.  Points are compared by size class, at
    the number of groups that its smallest have.
    """
    near = np.zeros((len(cells), len(cells)))
    bits = np.array([cell_bits(n) for n in sizes])
    if len(cells) == 2:  # the usual case
        level = bits.min()
        a, b = (np.bincount(c >> (n - level), minlength=1 << level) for c, n in zip(cells, bits))
        shared = int(np.minimum(a, b).sum())
        near[0, 1] = near[1, 0] = enough(shared, *sizes, percent) * shared / max(1, sizes.sum() - shared)
        return near
    apart = int(np.ceil(np.log2(100 / percent)))
    for level in np.unique(bits):
        own = np.flatnonzero((bits >= level) & (bits <= level + apart))
        if len(own) < 2:
            continue
        folded = [cells[i] >> (bits[i] - level) for i in own]
        # A single leaf needs no tree.
        allowed = np.ones((len(own), len(own)), bool)
        if len(own) > LEAF:
            tree = PointTree(points := counts(folded, level), sizes[own])
            allowed[:] = False
            for i, (p, n) in enumerate(zip(points, sizes[own])):
                allowed[i, tree.near(p, n, percent)] = True
        shared, both = summed_minima(folded), sizes[own][:, None] + sizes[own]
        allowed &= 100 * shared >= percent * (both - shared)
        near[np.ix_(own, own)] = np.maximum(near[np.ix_(own, own)], allowed * shared / np.maximum(1, both - shared))
    np.fill_diagonal(near, 0)
    return near


def joining_pairs(near: np.ndarray, names: np.ndarray, families: np.ndarray, percent: int, tries: int) -> Iterator[tuple[int, int]]:
    """Pairs to verify, so that sets which ``near`` joins become one family.

    Pairs well above the wanted similarity are hardly ever wrong: in the first
    round one for each set that joins a family is enough.  Then each family tries
    its ``tries`` best pairs with others.
    """
    family = np.unique(families, return_inverse=True)[1]
    sure = (near * 100 > percent * SURE) & (tries == TRIES)
    waiting = np.ones(len(names), bool)
    for start in np.lexsort([names, -sure.sum(1)]):
        ahead = [start] if waiting[start] else []
        waiting[start] = False
        own = family[start]
        while ahead:
            i = ahead.pop()
            found = np.flatnonzero(waiting & sure[i] & (family != own))
            found = found[np.unique(family[found], return_index=True)[1]]
            yield from ((i, j) for j in found)
            kin = np.flatnonzero(waiting & (np.isin(family, family[found]) | (family == own)))
            waiting[kin], family[kin] = False, own
            ahead += kin.tolist()
    a, b = np.nonzero((near > 0) & (family[:, None] != family))
    best = np.lexsort([names[b], names[a], -near[a, b], family[a]])
    _, start, n = np.unique(family[a[best]], return_index=True, return_counts=True)
    best = best[np.arange(len(best)) - np.repeat(start, n) < tries]
    yield from zip(a[best], b[best])


def _common_cells(docs: DataFrame, words: int) -> np.ndarray:
    """Marks the cells of n-grams that many documents hold; a wrong mark costs time, not links."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            found, count = np.unique(np.concatenate([np.zeros(0, "u8"), *ngram_sets(batch["text"], words)]), return_counts=True)
            often = count >= max(3, len(batch) // COMMON)
            yield pa.RecordBatch.from_arrays([pa.array((found[often] >> np.uint64(64 - CELL_BITS)).astype("i4")), pa.array(count[often])], ["cell", "n"])

    total = docs.count()
    # At most 2^CELL_BITS cells, whatever the size of the corpus.
    cells = docs.select("text").mapInArrow(repeated, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > total / COMMON)
    marks = np.zeros(1 << CELL_BITS, bool)
    marks[cells.select("cell").toPandas()["cell"].to_numpy("i8")] = True
    return marks


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set by name, size, point and the n-grams by which it meets others."""
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(_common_cells(docs, words)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, met = np.unpackbits(marks.value).astype(bool), set()
        for batch in small_slices(batches, "text", SLICE):
            sets = ngram_sets(batch["text"], words)
            names = [_name(s) for s in sets]
            first = []
            for s, name in zip(sets, names):
                # One of equal sets is enough to meet others.
                n = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) and name not in met else 0
                met.add(name)
                late = common[(s >> np.uint64(64 - CELL_BITS)).astype("i8")]
                first.append(np.concatenate([s[~late], s[late]])[:n])
            ends = np.cumsum([0, *map(len, first)]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array([zlib.compress(np.diff(point(s), prepend=0).astype("<u2").tobytes(), 1) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "u8"), *first]).view("i8"))),
                ],
                ["doc_id", "n_shingles", "set", "point", "first"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set long, point binary, first array<long>")


def _name(hashes: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(hashes, digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def _read_point(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), "<u2"), dtype="i8")


def _verified(pairs: DataFrame, docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, with sets built again from one text of each."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = described.join(ends, "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("_id")).select("_id").distinct().checkpoint()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", SLICE):
            sets = ngram_sets(batch["text"], words)
            yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets])], ["set", "hashes"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["hashes_a"], batch["hashes_b"]):
                a, b = (np.frombuffer(x.as_buffer(), "u8") for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                keep.append(bool(enough(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"]), "left_semi").select("text")
    sets = texts.mapInArrow(build, "set long, hashes binary").dropDuplicates(["set"]).checkpoint()
    a, b = (sets.select(F.col("set").alias(x), F.col("hashes").alias(f"hashes_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "hashes_a", "hashes_b").mapInArrow(verify, "a long, b long").checkpoint()


def _candidates(blocks: DataFrame, percent: int, tries: int) -> DataFrame:
    """Pairs ``a, b`` that join all sets of a block that may be similar, with the block's key.

    ``blocks``: ``ngram, low, high, set, family, n_shingles, point``.  A row without
    a point says that the sets ``set`` and ``family`` are not similar.
    """

    def pairs_of(key: list, rows: list[tuple]) -> Iterator[tuple]:
        refuted = [(name, other) for name, other, _, data in rows if data is None]
        rows = [r for r in rows if r[3] is not None]
        names, families, sizes = (np.array([r[i] for r in rows], "i8") for i in range(3))
        near = may_be_similar([_read_point(r[3]) for r in rows], sizes, percent)
        place = {n: i for i, n in enumerate(names.tolist())}
        for a, b in refuted:
            near[place[a], place[b]] = near[place[b], place[a]] = 0
        if near.any():
            yield from {(*key, int(max(names[i], names[j])), int(min(names[i], names[j]))) for i, j in joining_pairs(near, names, families, percent, tries)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in range(5)], [*BLOCK_KEY, "a", "b"])

        key, rows, found = None, [], []
        for *at, name, family, size, data in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            if at != key:
                if len(rows) > 1:
                    found += pairs_of(key, rows)
                key, rows = at, []
                if len(found) > 100_000:
                    yield done(found)
                    found = []
            rows.append((name, family, size, data))
        if len(rows) > 1:
            found += pairs_of(key, rows)
        yield done(found)

    return blocks.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY).mapInArrow(search, ", ".join(f"{c} long" for c in [*BLOCK_KEY, "a", "b"]))


def _meetings(described: DataFrame, percent: int) -> DataFrame:
    """``ngram, set``: the sets that have an n-gram among their first, if one of them may be similar to another.

    Two sets share nothing ahead of their first common n-gram.  So its place in a
    set bounds what they share, and with it the size of the other set.
    """
    firsts = described.select("set", F.col("n_shingles").cast("int").alias("size"), F.posexplode("first").alias("at", "ngram"))
    most = F.expr(f"cast((size - at) * {100 + percent}L div {percent} - size as int)")
    by_size = Window.partitionBy("ngram").orderBy("size")
    return (
        firsts.select("ngram", "set", "size", most.alias("most"))
        .withColumns({"larger": F.lead("size").over(by_size), "reached": F.max("most").over(by_size.rowsBetween(Window.unboundedPreceding, -1))})
        .where("larger <= most or reached >= size").select("ngram", "set").distinct()
    )


def _blocks(meetings: DataFrame) -> DataFrame:
    """``ngram, low, high, set``: where more than ``BLOCK`` sets meet, each two parts of them are a block."""
    who = F.bit_xor(F.xxhash64("set")).alias("who")
    # Sets that meet by many n-grams need to be compared by one of them only.
    crowds = meetings.groupBy("ngram").agg(F.count("*").alias("n"), who).where("n > 1").groupBy("n", "who").agg(F.min("ngram").alias("ngram"))
    parts = F.ceil(F.col("n") / BLOCK)
    own, other = F.expr("pmod(xxhash64(set), parts)"), F.col("other")
    placed = meetings.join(crowds.select("ngram", parts.alias("parts")), "ngram").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    return placed.select("ngram", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "set")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, set_id``.

    Two documents are linked when their sets' intersection is at least
    ``percent`` of the union; ``component_id`` is the smallest id reachable by
    links.  Documents with equal sets have the same ``set_id``.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = written(_describe(docs, words, percent), "described")
    sets = described.where("set is not null").select("set", "n_shingles", "point").dropDuplicates(["set"])

    every = written(_blocks(written(_meetings(described, percent), "meetings")), "blocks")

    blocks, links, refuted, tries = every.withColumn("family", F.col("set")), None, None, TRIES
    while True:
        rows = blocks.join(sets, "set").select(*BLOCK_KEY, "set", "family", "n_shingles", "point")
        if refuted is not None:
            rows = rows.union(refuted.select(*BLOCK_KEY, F.col("a"), F.col("b"), F.lit(0).cast("long"), F.lit(None).cast("binary")))
        tried = written(_candidates(rows, percent, tries), "candidates")
        tries *= TRIES
        found = _verified(tried.select("a", "b").distinct(), docs, described, words, percent)
        links = found if links is None else links.union(found)
        wrong = tried.join(found, ["a", "b"], "left_anti").checkpoint()
        if wrong.isEmpty():
            break
        # Where a pair was wrong, what it seemed to join is tried again without it.
        again = wrong.select(*BLOCK_KEY).distinct()
        refuted = wrong if refuted is None else refuted.join(again, BLOCK_KEY, "left_semi").unionByName(wrong).checkpoint()
        families = connected_components(links).withColumnRenamed("node", "set")
        blocks = every.join(again, BLOCK_KEY, "left_semi").join(families, "set", "left").withColumn("family", F.coalesce("component", "set")).drop("component")
    component = connected_components(links).withColumnRenamed("node", "set")

    placed = described.select("doc_id", "n_shingles", "set").join(component, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), F.col("set").alias("set_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id; documents without words stay."""
    linked = link_similar(docs, id_col=id_col, text_col=text_col, **options)
    dropped = linked.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
