"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash.  It starts
as one bucket; a bucket that exceeds the byte limit splits on the next bit,
the others stay as they are.

Defined cases: a null text has no bytes.  A bucket that holds a single
document, or only rows equal in id and text, can't split and may exceed the
limit.  An empty table has no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits looked at beyond those that evenly filled buckets would need.
SPARE_BITS = 4


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, shard, n_bytes, shard_bytes``.

    ``shard`` spells the leading hash bits its documents share (empty: all).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("hash"), F.octet_length(text).cast("long").alias("n_bytes")
    ).checkpoint()
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS
    assigned, depth = [], 0
    while rows is not None:
        # Sizes of all buckets from the last depth down to the new one, from one sum per cell of the new depth.
        low, depth = depth, min(63, depth + bits)
        cells = rows.groupBy(F.shiftrightunsigned("hash", 64 - depth).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("first"), F.max("hash").alias("last")
        )
        paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(depth)))).withColumn(
            "bucket", F.expr(f"shiftrightunsigned(cell, {depth} - depth)")
        ).checkpoint()
        buckets = paths.groupBy("depth", "bucket").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.min("first").alias("first"), F.max("last").alias("last")
        )
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("first") == F.col("last")) | (F.col("depth") == 63)
        directory = (
            paths.select("cell", "depth", "bucket")
            .join(buckets.where(fits).drop("first", "last"), ["depth", "bucket"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("found"))
        )
        placed = rows.withColumn("cell", F.shiftrightunsigned("hash", 64 - depth)).join(directory, "cell", "left").checkpoint()
        assigned.append(
            placed.where("found is not null").select(
                "doc_id",
                F.expr("lpad(bin(found.bucket), found.depth, '0')").alias("shard"),
                "n_bytes",
                F.col("found.shard_bytes").alias("shard_bytes"),
            )
        )
        rest = placed.where("found is null").select("doc_id", "hash", "n_bytes")
        rows, bits = (None if rest.isEmpty() else rest), SPARE_BITS
    out = assigned[0]
    for more in assigned[1:]:
        out = out.unionByName(more)
    return out


def write_shards(docs: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder ``_shard=<bits>`` per shard; ids must be unique."""
    shards = assign_shards(docs, max_bytes, id_col, text_col).select(F.col("doc_id").alias(id_col), F.concat(F.lit("b"), "shard").alias("_shard"))
    docs.join(shards, id_col).repartition("_shard").write.partitionBy("_shard").parquet(path)
