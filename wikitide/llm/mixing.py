"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as the corpus, in blocks of equally many words.  The
blocks are given to the sources one by one by highest quotient ``target / (2 *
blocks so far + 1)``.  This rule never takes back a block when the mix grows, so
the first ``k`` output shards hold the fair share of ``k`` shards.  The smallest
target fills several blocks, and a source's last block is cut or filled up to
its target, so that a source meets it however small it is beside the corpus.
Each source lays its documents out in a seeded random order and gives its first
blocks, starting again from the front when its quota exceeds its size.

Defined cases: a null text has no words and is never taken; a null source is a
source of its own, last in order; each row of a repeated id counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wikitide.llm.steps import unused

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source whose documents are laid out independently: no task orders a whole source.
PARTS = 4096
#: Blocks that the smallest target fills, if it has as many words.
LEAST_BLOCKS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    The weights repeat over the sources in code-point order.  A source stops at
    ``most_repeats`` times its size, and the others share the excess by weight.
    """
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    most = F.col("source_size") * most_repeats
    by_level = W.orderBy("full_at", F.col("source").asc_nulls_last())
    everywhere = W.partitionBy()
    # full_at: words per unit of weight at which a source is full.  The level that holds is the one
    # at which all sources that fill up earlier are full and the source itself is not.
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everywhere))
        .withColumn("full", F.coalesce(F.sum("most").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (F.col("words") - F.col("full")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "words", "most", "target")
    )


def word_quotas(targets: DataFrame, shards: int) -> DataFrame:
    """Add ``quotas``, the words a source has in the first 1, 2, ... shards.

    With ``s`` sources and ``n`` blocks, a source of share ``v`` gets at least ``v (n - s/2) - 1/2`` and at most
    ``v (n + s/2) + 1/2`` blocks, so only the quotients between those bounds are ranked: a few per source, for any ``n``.
    """
    everywhere = W.partitionBy()
    sized = (
        targets.withColumn("sources", F.count("*").over(everywhere))
        .withColumn("share", F.coalesce(F.try_divide("target", "words"), F.lit(0.0)))
        .withColumn("smallest", F.min(F.when(F.col("target") > 0, F.col("target"))).over(everywhere))
        .withColumn("block", F.greatest(F.lit(1), F.floor(F.col("smallest") / LEAST_BLOCKS)))
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("given", F.round(F.col("words") / F.col("block") * F.col("shard") / shards).cast("long"))
        .withColumn("sure", F.expr("greatest(0, floor(share * (given - sources / 2) - 0.5))"))
        .withColumn("possible", F.expr("ceil(share * (given + sources / 2) + 0.5)"))
    )
    in_shard = W.partitionBy("shard")
    ranked = (
        sized.withColumn("left", F.col("given") - F.sum("sure").over(in_shard))
        .withColumn("seat", F.explode(F.expr("sequence(sure, greatest(sure, possible))")))
        .withColumn("quotient", F.col("share") / (2 * F.col("seat") + 1))
        .withColumn("place", F.row_number().over(in_shard.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "seat")))
    )
    won = F.sum(F.when((F.col("place") <= F.col("left")) & (F.col("share") > 0), 1).otherwise(0))
    whole = F.round("target").cast("long")
    blocks = F.least((F.first("sure") + won) * F.first("block"), whole)
    return (
        ranked.groupBy("source", "source_size", "most", "target", "shard")
        .agg(F.when(F.col("shard") == shards, whole).otherwise(blocks).alias("quota"))
        .groupBy("source", "source_size", "most", "target")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "quota")))["quota"].alias("quotas"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    shards: int = 16,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, shard, copies``.

    ``taken`` counts the words the mix takes from the document, repeats
    included; ``shard`` is the output shard of its first copy (null if none).
    At most one document of a source is taken in part.  ``copies`` is how often
    the mix holds the document when none is cut: that one then counts whole or
    not at all, whichever is nearer, but whole if its source had no other.
    """
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        # a null source and any text stay apart in one plain join key
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("key"),
        order.alias("place"),
        F.pmod(order, F.lit(PARTS)).alias("part"),
        word_count(F.col(text_col)).alias("size"),
    ).checkpoint()
    parts = sizes.groupBy("key", "part").agg(F.first("source").alias("source"), F.sum("size").alias("words")).checkpoint()
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    quotas = word_quotas(source_targets(sources, weights, most_repeats), shards).withColumn(
        "quota_words", F.least(F.element_at("quotas", -1), F.col("most"))
    )
    starts = parts.withColumn(
        "start",
        F.coalesce(F.sum("words").over(W.partitionBy("key").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)),
    ).drop("source", "words")
    quotas = quotas.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    before = W.partitionBy("key", "part").orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    nearer_whole = (2 * F.col("part_taken") >= F.col("size")) | ((F.col("passes") == 0) & (F.col("from") == 0))
    return (
        sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts.join(quotas, "key"), ["key", "part"])
        .withColumn("from", F.col("start") + F.col("before"))
        .withColumn("passes", F.coalesce(F.expr("try_divide(quota_words, source_size)"), F.lit(0)).cast("long"))
        .withColumn("rest", F.col("quota_words") - F.col("passes") * F.col("source_size"))
        .withColumn("part_taken", F.greatest(F.lit(0), F.least(F.col("from") + F.col("size"), F.col("rest")) - F.col("from")))
        .withColumn("taken", (F.col("passes") * F.col("size") + F.col("part_taken")).cast("long"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            F.when(F.col("taken") > 0, F.expr("cast(least(size(filter(quotas, q -> q <= `from`)), size(quotas) - 1) as int)")).alias("shard"),
            F.when(F.col("taken") > 0, F.col("passes") + F.when((F.col("part_taken") > 0) & nearer_whole, 1).otherwise(0)).otherwise(0).alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs``, whole, as often as the mix holds it."""
    taken, copies, copy = (unused(docs, c) for c in ("taken_id", "copies", "copy"))
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **options).where("copies > 0")
    mix = mix.groupBy(F.col("doc_id").alias(taken)).agg(F.max("copies").alias(copies))
    return (
        docs.join(mix, F.col(id_col).eqNullSafe(F.col(taken)))
        .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
