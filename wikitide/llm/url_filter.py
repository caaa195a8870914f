"""URL filtering: listed host and path rules, then mined association rules.

Urls that a listed rule judges are the labelled examples.  FP-growth finds the
combinations of url tokens that go with a verdict; combinations with enough
support and confidence become rules, kept in an index by their rarest token.
A url without a listed rule takes the verdict of its most confident mined rule,
or else the commoner verdict.

Defined cases: a null url, or one without ``://``, has an empty host and path.
Without any labelled url every other url is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``(verdict, host, path)`` that fits, as a struct ``size, rule, verdict``; else null.

    For a list of hand-written exceptions: each url is compared with every rule.
    """
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def url_tokens(host: Column, path: Column) -> Column:
    """At most six tokens, so that the combinations of a url stay few: parts of the host, folder, file type."""
    folder = F.regexp_extract(path, r"^/([^/]*)/", 1)
    ending = F.regexp_extract(path, r"\.([A-Za-z]{1,5})$", 1)
    tokens = [
        F.concat(F.lit("top:"), F.substring_index(host, ".", -1)),
        F.concat(F.lit("site:"), F.substring_index(host, ".", -2)),
        F.concat(F.lit("host:"), host),
        F.concat(F.lit("first:"), F.substring_index(host, ".", 1)),
        F.when(folder != "", F.concat(F.lit("folder:"), folder)),
        F.when(ending != "", F.concat(F.lit("type:"), F.lower(ending))),
    ]
    return F.when(host != "", F.array_sort(F.array_compact(F.array(*tokens)))).otherwise(F.array().cast("array<string>"))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``token, tokens, verdict, confidence, support`` from rows of ``tokens, verdict``; ``token`` is the rarest."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        rules.withColumn("token", F.explode("tokens")).join(single, "token")
        .groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    min_support: float = 0.001,
    min_confidence: float = 0.6,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, confidence``.

    ``rule`` is the listed rule that fits; where it is null, ``confidence`` is
    that of the mined rule, null if the verdict is the commoner one.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, URL, 2).alias("path"),
    )
    judged = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"))
    ).checkpoint()
    labelled = judged.where("listed is not null").select("tokens", "listed.verdict")
    commoner = labelled.groupBy("verdict").count().orderBy(F.desc("count"), "verdict").first()
    if commoner is None:
        return judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"), F.lit(None).cast("double").alias("confidence"))
    index = mined_rules(labelled, min_support, min_confidence)
    # Urls with the same tokens get the same verdict, so each set of tokens is matched once.
    best = (
        judged.where("listed is null").select("tokens").distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(index.withColumnRenamed("tokens", "needed"), "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "needed", "verdict")).alias("mined"))
    )
    return judged.join(best, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(commoner.verdict)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined.confidence")).alias("confidence"),
    )
