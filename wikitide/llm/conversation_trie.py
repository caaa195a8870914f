"""The prefix trie of conversations that borrow their first turns from another one.

A conversation is rebuilt as the first turns of its base, then its own later
ones.  Rebuilt texts are never put together.  A run of turns has a
fingerprint, a sum of powers of a base, one for each turn, times the turns'
digests.  The fingerprint of two runs in a row follows from theirs and the
first one's length.  So each stored conversation gets its running fingerprints
once, and a rebuilt prefix is composed of its base's head and what its own
conversation adds.  Prefixes with equal fingerprints are one node; each refers
to the stored turn that ends it, and these must agree as well.

Sums over subtrees need no walk down the tree.  From some depth on a
conversation is the smallest member of its nodes.  What it adds to the sums of
the nodes above is a difference of running word counts, so that one grouping
of members gives every node its sums.

Defined cases: turns are ordered by number, null first, those with the same
number by digest; null roles and texts are empty; rows without ``conv_id`` take
no part.  Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A fingerprint has a part for each base, below the prime.
PRIME, BASES = 2**31 - 1, (1_103_515_245, 1_597_334_677, 1_812_433_253, 741_103_597)
PARTS = range(len(BASES))
#: Turn numbers of a conversation ordered in one task, and conversation ids hashed as one text.
SLICE, RUN = 1000, 4096
#: Keys held by more than this share of all rows are joined apart; there are at most so many.
HOT = 1000
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "high", "low"]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the ``exponent`` modulo the prime, by binary digits."""
    digits = F.regexp_extract_all(F.bin(exponent), F.lit("[01]"), F.lit(0))
    return F.aggregate(digits, F.lit(1).cast("long"), lambda x, d: x * x % PRIME * F.when(d == "1", base).otherwise(1) % PRIME)


def _running_sums(rows: DataFrame, order: list, sums: dict[str, str]) -> DataFrame:
    """Running sums over each conversation's turns: within slices, plus the totals of earlier slices."""
    inside = W.partitionBy("conv", "slice").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy("conv").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    totals = rows.groupBy("conv", "slice").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    earlier = totals.select("conv", "slice", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    rows = rows.withColumns({to: F.sum(c).over(inside) for c, to in sums.items()}).join(earlier, ["conv", "slice"])
    return rows.withColumns({to: F.col(to) + F.col(f"_{c}") for c, to in sums.items()}).drop(*[f"_{c}" for c in sums])


def stored_prefixes(turns: DataFrame) -> DataFrame:
    """Each stored turn with its position, its words and digest, and the running words and fingerprint up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.col("turn").alias("number"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62))).alias("slice"),
        F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.lit(1).cast("long").alias("one"),
    )
    order = [F.asc_nulls_first("number"), F.asc("digest")]
    rows = _running_sums(rows, order, {"one": "position", "words": "total"})
    digits = lambda start, count: F.conv(F.substring("digest", start, count), 16, 10).cast("long")
    terms = {f"term_{i}": digits(1 + 11 * i, 11) % PRIME * _power(BASES[i], F.col("position")) % PRIME for i in PARTS}
    rows = _running_sums(rows.withColumns(terms).withColumn("turn_ref", digits(46, 15)), order, {f"term_{i}": f"sum_{i}" for i in PARTS})
    return rows.select("conv", "position", "words", "total", "turn_ref", *[F.array(*[F.col(f"{c}_{i}") % PRIME for i in PARTS]).alias(c) for c in ("term", "sum")])


def _rebuilt(stored: DataFrame, base: Column, borrowed: Column) -> DataFrame:
    """Each conversation with the parts it is rebuilt from.

    ``head``: the base's first prefixes; ``skipped``: the own prefix that they
    replace; ``depth`` and ``words``: those of the whole.
    """
    zero = F.struct(F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("total"),
                    F.lit(0).cast("long").alias("turn_ref"), *[F.array(*[F.lit(0).cast("long")] * len(BASES)).alias(c) for c in ("term", "sum")])
    prefix = F.struct("position", "words", "total", "turn_ref", "term", "sum")
    first = stored.groupBy("conv").agg(F.max("position").alias("turns"), F.max("total").alias("all_words"), F.sort_array(F.collect_list(F.when(F.col("position") <= 3, prefix))).alias("first"))
    first = first.withColumn("first", F.concat(F.array(zero), "first")).checkpoint()
    bases = first.select(F.col("conv").alias("base"), F.col("turns").alias("base_turns"), F.col("first").alias("base_first"))
    both = first.withColumns({"base": base, "borrowed": borrowed}).join(bases, "base", "left")
    taken = F.least("borrowed", F.coalesce("base_turns", F.lit(0))).cast("int")
    head = F.slice(F.coalesce("base_first", F.array(zero)), F.lit(1), taken + 1)
    both = both.select("conv", "turns", "all_words", "borrowed", head.alias("head"), F.get("first", F.least("borrowed", "turns").cast("int")).alias("skipped"))
    own = F.greatest(F.lit(0), F.col("turns") - F.col("borrowed"))
    return both.withColumns({"last": F.element_at("head", -1), "whole": F.size("head") - 1 + own}).withColumn("all_words", F.col("last.total") + F.col("all_words") - F.col("skipped.total"))


def _key(parts: list[Column]) -> list[Column]:
    return [(parts[0] * 2**31 + parts[1]).alias("high"), (parts[2] * 2**31 + parts[3]).alias("low")]


def _named(columns: list[Column], prefix: str) -> list[Column]:
    return [c.alias(prefix + n) for c, n in zip(columns, ("high", "low"))]


def _members(stored: DataFrame, rebuilt: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row for each rebuilt conversation and prefix: its node, the one above, and the words before its last turn.

    ``more`` names further columns of ``rebuilt`` to keep.
    """
    info = ["conv", "whole", *more]
    heads = rebuilt.select(*info, F.inline("head"))
    sums, above = ([F.col("sum")[i] for i in PARTS], [F.pmod(F.col("sum")[i] - F.col("term")[i], F.lit(PRIME)) for i in PARTS])
    heads = heads.select(*info, F.col("position").alias("depth"), "words", (F.col("total") - F.col("words")).alias("before"), "turn_ref", *_named(_key(sums), ""), *_named(_key(above), "up_"))

    # Own turns move up or down by the difference between the turns borrowed and replaced.
    moved = F.size("head") - 1 - F.col("borrowed")
    factor = [F.element_at(F.array(*[F.lit(pow(b, -k, PRIME)) for k in range(4)]), (1 - moved).cast("int")) for b in BASES]
    added = lambda s: [(F.col("last.sum")[i] + factor[i] * F.pmod(s(i) - F.col("skipped.sum")[i], F.lit(PRIME)) % PRIME) % PRIME for i in PARTS]
    hot = F.col("turns") * HOT > stored.count()
    lookup = rebuilt.select(*info, "turns", "borrowed", "head", "skipped", "last")
    own = join_one(stored, lookup, ["conv"], hot).where("position > borrowed")
    own = own.select(
        *info, (F.col("position") + moved).alias("depth"), "words", (F.col("last.total") + F.col("total") - F.col("words") - F.col("skipped.total")).alias("before"), "turn_ref",
        *_named(_key(added(lambda i: F.col("sum")[i])), ""), *_named(_key(added(lambda i: F.col("sum")[i] - F.col("term")[i])), "up_"),
    )
    return heads.union(own)


def join_one(rows: DataFrame, lookup: DataFrame, keys: list[str], hot: Column) -> DataFrame:
    """``rows`` with the one row of ``lookup`` that has their keys.

    ``hot`` tells which keys hold more than one in ``HOT`` of the rows.  These
    are so few that they are sent to every task; the others are shuffled.
    """
    often = F.broadcast(lookup.where(hot))
    return rows.join(often, keys).unionByName(rows.join(F.broadcast(lookup.where(hot).select(*keys)), keys, "left_anti").join(lookup.where(~hot), keys))


def _ends(members: DataFrame) -> DataFrame:
    """For each node that conversations end at, the hash of their ids in order, as text with commas."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for *node, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
                if node != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield out(done)
            done = []
        yield out([(*key, state.hexdigest())] if key else [])

    def out(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * len(NODE) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])

    runs = members.where("depth = whole").groupBy(*NODE, F.floor(F.col("conv") / RUN).alias("run")).agg(F.array_join(F.sort_array(F.collect_set("conv")), ",").alias("ids"))
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(digest, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, borrowed: Column) -> DataFrame:
    """One row for each node of the trie of rebuilt conversations.

    ``turns``: ``conv_id, turn, role, text``.  ``base`` and ``borrowed``, of the
    column ``conv``, name the conversation whose first turns are borrowed and
    their number, at most three.

    Returned are the node's smallest member ``conv_id`` and its ``depth``; that of
    the node above; the numbers of members, children and leaves;
    ``saved_tokens``, the words that need no second encoding in the subtree;
    and the hash of the ids of the conversations that end here.
    """
    stored = stored_prefixes(turns).checkpoint()
    rebuilt = _rebuilt(stored, base, borrowed).checkpoint()
    members = _members(stored, rebuilt)
    alike = F.assert_true(F.min("turn_ref") == F.max("turn_ref"), F.lit("unlike prefixes have one fingerprint"))
    nodes = (
        members.groupBy(*NODE)
        .agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.count_if(F.col("depth") == F.col("whole")).alias("n_ends"),
             F.min("before").alias("before"), F.max("up_high").alias("up_high"), F.max("up_low").alias("up_low"), alike.alias("alike"))
        .where("alike is null").drop("alike").checkpoint()
    )

    # From depth ``first`` on a conversation is the smallest member, from ``alone`` on the only one.
    firsts = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.min("depth").alias("first"), F.min("before").alias("own_from"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaf"),
        F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"),
    ).checkpoint()
    never = F.lit(2**62)
    shared = _members(
        stored,
        rebuilt.join(firsts, "conv", "left").withColumns({
            "first": F.coalesce("first", never), "alone": F.coalesce("alone", never), "own_from": F.coalesce("own_from", "all_words"), "leaf": F.coalesce("leaf", F.lit(0)),
        }),
        ("first", "alone", "own_from", "leaf"),
    ).where("depth < alone")
    sums = shared.groupBy(*NODE).agg(
        F.count_if(F.expr("first <= depth + 1 and depth < whole")).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.col("own_from") - F.col("before"))).alias("saved_tokens"),
    )
    nodes = nodes.join(sums, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", (F.col("n_ends") == 0).cast("long")), "n_leaves": F.coalesce("n_leaves", F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", F.lit(0)),
    }).checkpoint()

    # Where a conversation becomes the smallest member, the node above has another one.
    entries = nodes.join(firsts.select(F.col("conv").alias("conv_id"), F.col("first").alias("depth")), ["conv_id", "depth"], "left_semi").select("conv_id", "depth", "up_high", "up_low")
    above = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    above = join_one(entries, above, ["depth", "up_high", "up_low"], F.col("n_children") * HOT > firsts.count()).select("conv_id", "depth", "parent_conv_id")
    return nodes.join(above, ["conv_id", "depth"], "left").join(_ends(members), NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
