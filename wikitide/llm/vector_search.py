"""Nearest vectors by a kd-tree over a few stable projections.

Vectors are projected on ``PLANES`` random directions.  The squared projected
distance of two vectors, over their squared true distance, follows a chi-square
distribution.  A search takes projected neighbours from a kd-tree, nearest
first, and verifies them on the original vectors, until a neighbour as near as
the worst one found would with the wanted probability have come up already.

The upper levels of the tree are cells that Spark spreads over tasks; a task
builds the levels below for the rows it holds.  A query first searches the cell
it lies in, then those that the test leaves open.

Defined cases: a vector that is null, zero or of another length than
most, or holds a null or non-finite component, takes no part.  Rows with
the query's id are its own.  Of equally near rows the smaller ids come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PLANES = 8
#: Rows of a leaf, of a cell and of one task's share of a cell; queries a task answers at once.
LEAF, CELL, SHARE, QUERIES = 128, 16_384, 32_768, 2_048
#: Vectors on which the cells are fitted; every row is then indexed.
SAMPLE = 20_000
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(chance: float) -> float:
    """The value that a chi-square variable of ``PLANES`` (an even number) degrees stays below with that chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x**i / math.factorial(i) for i in range(PLANES // 2))
        low, high = (2 * x, high) if below < chance else (low, 2 * x)
    return high


def projections(length: int, seed: int = 5) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, PLANES))


class Cells:
    """A kd-tree's leaves as boxes: ``low`` and ``high`` corners, and the rows of each when built."""

    def __init__(self, points: np.ndarray, most: int):
        self.splits: list[tuple[int, float, int, int]] = []
        self.low, self.high, self.rows = [], [], []
        self.root = self._split(points, np.arange(len(points)), np.full(PLANES, -np.inf), np.full(PLANES, np.inf), most)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, points: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> int:
        """The number of a split, or the number of a leaf as ``-1 - leaf``."""
        axis = int(np.ptp(points[rows], axis=0).argmax()) if len(rows) > most else 0
        middle = float(np.median(points[rows, axis])) if len(rows) > most else 0.0
        left = points[rows, axis] < middle
        if len(rows) <= most or not left.any():
            self.low.append(low)
            self.high.append(high)
            self.rows.append(rows)
            return -len(self.rows)
        here = len(self.splits)
        self.splits.append((axis, middle, 0, 0))
        upper, lower = high.copy(), low.copy()
        upper[axis] = lower[axis] = middle
        self.splits[here] = (axis, middle, self._split(points, rows[left], low, upper, most), self._split(points, rows[~left], lower, high, most))
        return here

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        at = np.full(len(points), self.root)
        while (at >= 0).any():
            for split in np.unique(at[at >= 0]):
                axis, middle, left, right = self.splits[split]
                here = at == split
                at[here] = np.where(points[here, axis] < middle, left, right)
        return -1 - at

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance of a point from each box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def usual_length(vectors: DataFrame, vector_col: str = "embedding") -> int:
    """The length that most usable vectors have; of equally common ones the greatest, and 1 without any vector."""
    lengths = vectors.where(_usable(F.col(vector_col))).groupBy(F.size(vector_col).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 1


def _matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), "f8").reshape(-1, length)


def _search(rows: pa.Table, queries: pa.Table, k: int, length: int, quantile: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its nearest among ``rows``."""
    planes = projections(length)
    vectors, ids = _matrix(rows["vector"], length), np.asarray(rows["vec_id"])
    cells = Cells(vectors @ planes, LEAF)
    wanted = _matrix(queries["vector"], length)
    for query, point, own, bound in zip(wanted, wanted @ planes, queries["vec_id"].to_pylist(), queries["bound"].to_pylist()):
        best_ids, best = np.zeros(0, "i8"), np.zeros(0)
        gaps = cells.distances(point)
        order = np.argsort(gaps, kind="stable")
        # A few leaves at a time: more with each step, so that a search through most of them stays quick.
        at, step = 0, 1
        while at < len(order) and gaps[order[at]] < quantile * bound**2:
            near = np.concatenate([cells.rows[c] for c in order[at : at + step]])
            near = near[ids[near] != own]
            distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best_ids, best = np.concatenate([best_ids, ids[near]]), np.concatenate([best, distance])
            first = np.lexsort([best_ids, best])[:k]
            best_ids, best = best_ids[first], best[first]
            if len(best) == k:
                # still open where a row would be exactly as far
                bound = min(bound, max(float(best[-1]), 1e-300))
            at, step = at + step, step * 2
        yield own, best_ids, best


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, chance: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance.  Each true neighbour is found with at
    least the probability ``chance``.
    """
    length = usual_length(vectors, vector_col)
    quantile, planes = chi_square_quantile(chance), projections(length)
    usable = vectors.where(_usable(F.col(vector_col)) & (F.size(vector_col) == length)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copies = W.partitionBy("vector").orderBy("vec_id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "is_query").checkpoint()
    fitted_on = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(fitted_on["vector"], length) @ planes
    cells = Cells(sample, max(LEAF, math.ceil(len(sample) * CELL / max(rows.count(), 1))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(cells.cell_of(_matrix(batch["vector"], length) @ planes), pa.int64()))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, point in enumerate(_matrix(batch["vector"], length) @ planes):
                open_ = np.flatnonzero(cells.distances(point) < quantile * batch["bound"][i].as_py() ** 2)
                open_ = open_[open_ != batch["cell"][i].as_py()]
                yield pa.RecordBatch.from_arrays([batch[c].take(pa.array(np.full(len(open_), i))) for c in ("vec_id", "vector", "bound")] + [pa.array(open_, pa.int64())], ["vec_id", "vector", "bound", "cell"])

    def answer(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.full(len(i), q), i, d) for q, i, d in _search(rows, queries, k, length, quantile)] if len(rows) and len(queries) else []
        columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0) for c in range(3)]
        return pa.table([pa.array(columns[0].astype("i8")), pa.array(columns[1].astype("i8")), pa.array(columns[2])], ["query_id", "vec_id", "score"])

    placed = rows.mapInArrow(place, "vec_id long, vector array<double>, cell long").checkpoint()
    shares = placed.groupBy("cell").agg(F.ceil(F.count("*") / SHARE).alias("shares"))

    def search(queries: DataFrame) -> DataFrame:
        """Each query with each share of its cell; rows go to as many tasks as their cell has lots of queries."""
        lots = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).alias("lots"))
        sized = shares.join(lots, "cell").checkpoint()
        here = placed.join(sized, "cell").withColumn("share", F.expr("pmod(xxhash64(vec_id), shares)")).withColumn("lot", F.explode(F.expr("sequence(0L, lots - 1)")))
        asked = queries.join(sized, "cell").withColumn("lot", F.expr("pmod(xxhash64(vec_id), lots)")).withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)")))
        keys = ["cell", "share", "lot"]
        return here.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(asked.select(*keys, "vec_id", "vector", "bound").groupBy(*keys)).applyInArrow(answer, FOUND)

    best_first = W.partitionBy("query_id").orderBy("score", "vec_id")
    asked = usable.where("is_query").select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, cell long").checkpoint()
    at_home = search(asked.withColumn("bound", F.lit(float("inf")))).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).drop("rank").checkpoint()
    worst = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("worst")).where(F.col("n") == k)
    bound = F.greatest(F.coalesce("worst", F.lit(float("inf"))), F.lit(1e-300))
    further = asked.join(worst, asked["vec_id"] == worst["query_id"], "left").select("vec_id", "vector", bound.alias("bound"), "cell")
    abroad = search(further.mapInArrow(others, "vec_id long, vector array<double>, bound double, cell long").checkpoint())
    return (
        at_home.union(abroad).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
