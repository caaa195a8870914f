"""Exact duplicates by content-defined chunk recipes.

A text is cut at sentence and line ends into chunks of about half a kilobyte.
Each chunk gets a 64-bit identifier, verified against the SHA-256 of its
content; a text is then the ordered list of its chunks' identifiers, its
recipe.  Grouping and joining move recipes, never texts.

Defined cases: a null text counts as empty, and empty texts are equal.  A row
repeated with its id and text is the same document twice and counts twice.
Null ids order before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitide.llm.steps import unused

#: At least 512 characters up to a sentence or line end, at most 4,096.
CHUNK = r"(?s).{512,4096}?[.!?\n]|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the largest id is kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    documents = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(
            chunks(text), lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
        ).alias("chunks"),
    ).checkpoint()

    # Identifiers that stand for more than one content.  Among n chunks n^2 / 2^65 are expected:
    # a few hundred in 100 TB of text, so the list is small at any size.
    shared = [
        r.id
        for r in documents.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
        .groupBy("id").count().where("count > 1").select("id").collect()
    ]
    recipes = documents.select(
        "doc_id",
        "text_sha256",
        F.col("chunks.id").alias("recipe"),
        F.filter("chunks", lambda c: c["id"].isin(shared))["digest"].alias("told_apart_by"),
    )
    groups = (
        recipes.groupBy("recipe", "told_apart_by")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, ["recipe", "told_apart_by"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged."""
    # One plain key for the join and for repeated rows: texts are shuffled once.
    key = unused(docs, "key")
    named = lambda i, digest: F.sha2(F.concat(F.coalesce(i.cast("string"), F.lit("none")), F.lit(":"), digest), 256).alias(key)
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(named(F.col("doc_id"), F.col("text_sha256")))
    rows = docs.withColumn(key, named(F.col(id_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
