"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

A score is the inner product of two vectors of whole numbers.  It is not
multiplied out.  An anchor's components are taken eight at a time, and a table
holds the sum of every subset of the eight.  A candidate's components are cut
into bit planes, so that a byte of a plane says which of eight dimensions have
that bit: it names the table entry to add.  Entries are summed plane by plane,
each plane shifted by its place.

Every anchor is scored with every candidate: anchors and candidates are dealt
into blocks, and a task takes one block of each.

Defined cases: a row whose label or vector is null, or whose vector holds a
null, non-finite or scaled component of ``LARGEST`` or more in size, takes no
part.  Of vectors of unlike length the shorter counts as if zeros followed.
Equal scores are ordered by id.  Rows with the anchor's own id are never its
positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Anchors and candidates that meet in one task, and candidates scored at once.
ANCHORS, CANDIDATES, RUN = 1024, 16_384, 2048
#: Scaled components stay below this size, so that sums stay exact.
LARGEST = 2**24
PAIRS = "anchor_id long, positive_id long, positive_score long"
TRIPLES = PAIRS + ", negative_id long, negative_score long"


def subset_sums(vector: np.ndarray) -> np.ndarray:
    """For each eight components the sums of their 256 subsets; the first component has the highest bit."""
    sums = np.zeros((len(vector) // 8, 1), "i8")
    for part in vector.reshape(-1, 8).T[::-1]:
        sums = np.concatenate([sums, sums + part[:, None]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each plane's value, and ``plane, group, row`` numbers of table entries.

    Numbers are in two's complement: the last plane holds the signs and counts as negative.
    """
    count = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1)).bit_length() + 1
    packed = np.stack([np.packbits((vectors >> b & 1).astype("u1"), axis=1).T for b in range(count)])
    values = np.array([*(1 << b for b in range(count - 1)), -(1 << (count - 1))], "i8")
    return values, packed.astype("i8") + 256 * np.arange(packed.shape[1])[:, None]


def lookup_scores(vector: np.ndarray, values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The exact inner products of a vector with the rows behind ``entries``."""
    sums = subset_sums(vector).ravel()
    runs = (sums[entries[:, :, i : i + RUN]].sum(1) for i in range(0, entries.shape[2], RUN))
    return np.concatenate([np.zeros(0, "i8"), *(values @ run for run in runs)])


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort([ids[near], -scores[near]])[:k]]


def _matrix(column: pa.ChunkedArray, groups: int) -> np.ndarray:
    """Vectors as rows, with zeros up to ``groups`` times eight components."""
    column = column.combine_chunks()
    out = np.zeros((len(column), groups * 8), "i8")
    sizes = np.diff(np.asarray(column.offsets))
    out[np.arange(groups * 8) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks))


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, search, schema: str) -> DataFrame:
    """``search(anchors, candidates)`` for each pair of blocks."""
    blocks, parts = max(1, -(-n_anchors // ANCHORS)), max(1, -(-n_rows // CANDIDATES))
    left = anchors.withColumn("block", _one_of(blocks)).withColumn("part", _each_of(parts))
    # New names for the same columns tell the two sides apart.
    right = rows.select([F.col(c).alias(c) for c in rows.columns]).withColumn("part", _one_of(parts)).withColumn("block", _each_of(blocks))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, schema)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each the
    ``negatives`` best rows of other labels follow whose score lies within
    ``percent`` of the positive's.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = (
        vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.coalesce(fits, F.lit(False)))
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.transform(scaled, lambda x: x.cast("int")).alias("vector"), is_anchor.alias("anchor"))
        .checkpoint()
    )
    n_rows, n_anchors, longest = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    groups, (low, high) = max(1, -(-(longest or 0) // 8)), percent
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def find_positives(ours: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("label")
        labels, ids = others["label"].to_numpy(), others["id"].to_numpy()
        values, entries = bit_planes(_matrix(others["vector"], groups))
        found = []
        for own, label, vector in zip(ours["id"].to_pylist(), ours["label"].to_pylist(), _matrix(ours["vector"], groups)):
            start, end = np.searchsorted(labels, label), np.searchsorted(labels, label, "right")
            same = start + np.flatnonzero(ids[start:end] != own)
            scores = lookup_scores(vector, values, entries[:, :, same])
            best = first_rows(scores, ids[same], positives)
            found += zip([own] * len(best), ids[same[best]].tolist(), scores[best].tolist())
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(ours: pa.Table, others: pa.Table) -> pa.Table:
        labels, ids = others["label"].to_numpy(), others["id"].to_numpy()
        values, entries = bit_planes(_matrix(others["vector"], groups))
        found = []
        for own, label, vector, pairs in zip(ours["id"].to_pylist(), ours["label"].to_pylist(), _matrix(ours["vector"], groups), ours["pairs"].to_pylist()):
            scores = lookup_scores(vector, values, entries)
            other = np.flatnonzero(labels != label)
            for pair in pairs:
                limit = pair["positive_score"]
                near = other[(100 * scores[other] >= low * limit) & (100 * scores[other] <= high * limit)]
                best = near[first_rows(scores[near], ids[near], negatives)]
                found += ((own, pair["positive_id"], limit, int(ids[i]), int(scores[i])) for i in best)
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = _meet(anchors, rows, n_anchors, n_rows, find_positives, PAIRS)
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    known = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _meet(anchors.join(known, "id"), rows, n_anchors, n_rows, find_negatives, TRIPLES)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
