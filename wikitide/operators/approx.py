"""Bounded-memory estimates: distinct users, quantiles and heavy hitters.

Each estimate is a mergeable sketch built by Spark's own aggregates, so it
runs as a partial aggregate per task and a merge after the shuffle, with a
fixed-size buffer per group whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitide.functions import minute_floor

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard
# error; small groups stay exact in the sketch's sparse modes.
HLL_LG_K = 14
# Rank error of the quantile summaries: 1 / accuracy of n.
QUANTILE_ACCURACY = 2000
# Items tracked by the frequent-items sketch; the count error is at most
# about 3.5 / (0.75 * tracked) of all events.
HEAVY_HITTER_TRACKED = 4096


def approx_distinct_users_per_minute(ev: DataFrame) -> DataFrame:
    """Estimated distinct non-null users per minute (HLL sketch per minute).

    The value is prefixed before hashing so the empty user name, which the
    sketch would otherwise skip, counts as a user.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("u:"), F.col("user")), HLL_LG_K)
    return (
        ev.groupBy(minute_floor("dt").alias("minutes"))
        .agg(sketch.alias("s"), F.count("user").alias("n"))
        .select("minutes", F.when(F.col("n") == 0, F.lit(0.0))
                .otherwise(F.hll_sketch_estimate("s").cast("double")).alias("user_count_approx"))
        .orderBy(F.desc("minutes"))
    )


def approx_length_quantiles(ev: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of ``length`` for all, bots and humans.

    One pass computes the three summaries side by side; ``n`` is exact.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    length = F.col("length")
    segments = {
        "all": length,
        "bot": F.when(F.col("bot"), length),
        "human": F.when(~F.col("bot"), length),
    }
    aggs = []
    for name, expr in segments.items():
        aggs += [F.count(expr).alias(f"{name}_n"), F.percentile_approx(expr, qs, accuracy).alias(f"{name}_q")]
    wide = ev.filter(length.isNotNull()).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("segment"), F.col(f"{name}_n").alias("n"), F.col(f"{name}_q").alias("q"))
        for name in segments
    ])
    return (
        wide.select(F.inline(rows))
        .filter(F.col("n") > 0)
        .select("segment", "n", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))
    )


def approx_top_users(ev: DataFrame, share: float = 0.01, tracked: int = HEAVY_HITTER_TRACKED) -> DataFrame:
    """Users with more than ``share`` of all events, from one frequent-items pass.

    The sketch's estimate is an upper bound on the true count, at most about
    0.1% of all events above it with 4,096 tracked items.  Every user above
    ``share`` is therefore reported, and none below half of ``share``.
    """
    users = ev.filter(F.col("user").isNotNull() & (F.col("user") != ""))
    top = users.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(user, {tracked}, {tracked})").alias("top"),
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("user"), F.col("t.count").cast("bigint").alias("events_approx"), "n")
        .filter(F.col("events_approx") > F.col("n") * F.lit(share))
        .select("user", "events_approx")
    )
