"""Recurring lines dropped by log template.

Each token holding a digit counts as a variable field, so a line such as
``Posted on 3 May`` has the template ``Posted on <*> May``.  A tree tells
which plain words are fields too: its leaves hold the lines of one length that
begin with the same ``LEADING`` tokens, and a word that few of a leaf's texts
have in its place is a field, such as the name in ``Posted by Ann in the news
section``.  Templates found in many documents are boilerplate, and their lines
are dropped.

Unlike sentences may begin alike.  So a template with plain words as fields
needs words that stay the same behind the first of them: three for each field.

A short line such as ``Yes.`` also turns up by chance, in a share of the texts
that stays the same when the corpus grows and falls with each further word.  So
a template of ``w`` fixed words must be in one of ``10 ** (w + 1)`` texts too.

Defined cases: a null text stays null.  Blank lines have no template and stay.
Documents with the same text count once, so that copies of a whole document
don't turn its lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitide.llm.steps import written

VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*+"
#: Tokens by which the tree's branches part, below the number of tokens.
LEADING = 2
#: A field needs this many tokens from the first field on, itself included.
WORDS_PER_FIELD = 4
#: The lowest bits of a template's name hold its number of fixed words, up to this many.
MOST_WORDS = 7


def general_lines(text: Column) -> Column:
    """The text's lines with single spaces, and ``<*>`` for each token holding a digit."""
    spaced = F.regexp_replace(F.regexp_replace(text, VARIABLE, "<*>"), r"[^\S\n]+", " ")
    return F.transform(F.split(spaced, "\n"), F.trim)


def template_name(tokens: Column) -> Column:
    """The 64-bit name of a template."""
    fixed = F.least(F.size(F.array_remove(tokens, "<*>")), F.lit(MOST_WORDS)).cast("long")
    return F.xxhash64(tokens).bitwiseAND(F.lit(~MOST_WORDS)).bitwiseOR(fixed)


def _alike(kinds: DataFrame, min_documents: int) -> DataFrame:
    """``template`` of the lines that may differ from enough others of their leaf in fields only.

    The tokens behind the leading ones are dealt into hands, one more than a line may have fields.  Lines that
    differ only in their fields have a hand without any field, and so in common.
    """
    fields = F.floor((F.size("tokens") - LEADING) / WORDS_PER_FIELD).cast("int")
    # No hand has more than WORDS_PER_FIELD tokens.  Places behind the line's end are null.
    dealt = [F.get("tokens", F.col("hand") + LEADING + turn * (fields + 1)) for turn in range(WORDS_PER_FIELD)]
    hands = (
        kinds.select("leaf", "template", "n", F.split("line", " ").alias("tokens")).where(fields > 0)
        .select("leaf", "template", "n", "tokens", F.explode(F.sequence(F.lit(0), fields)).alias("hand"))
        .select("template", "n", F.xxhash64("leaf", "hand", *dealt).alias("hand"))
    )
    common = written(hands.groupBy("hand").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("hand"), "common-hands")
    return written(hands.join(common, "hand").select("template").distinct(), "lines-alike")


def _with_word_fields(lines: DataFrame, min_documents: int) -> DataFrame:
    """``template, wider``: for templates with plain words as fields, the name of the one without these words."""
    full = lines.select("leaf", "same_text").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents)
    # Each different line of these leaves, with the number of its texts.
    kinds = lines.join(full.select("leaf"), "leaf").groupBy("leaf", "template", "line").agg(F.count_distinct("same_text").alias("n"))
    kinds = written(kinds, "lines-in-leaves")
    alike = kinds.join(_alike(kinds, min_documents), "template")
    tokens = F.split("line", " ")
    words = alike.select("leaf", "template", "n", F.posexplode(tokens).alias("place", "word"))
    spot = ["leaf", "place", "word"]
    usual = words.groupBy(*spot).agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select(*spot)
    fields = words.join(usual, spot, "left_anti").groupBy("template").agg(F.collect_set(F.struct("place", "word")).alias("fields"))
    first = F.array_min("fields.place")
    found = alike.join(fields, "template").where((first >= LEADING) & (WORDS_PER_FIELD * F.size("fields") <= F.size(tokens) - first))
    found = written(found.select("leaf", "template", "line", "fields"), "lines-with-fields")

    # A word is no field if the leaf's other lines make it usual in its place.
    rare = found.select("leaf", "template", F.inline("fields"))
    places = written(rare.groupBy("leaf").agg(F.collect_set("place").alias("places")), "places-of-fields")
    usual = (
        kinds.join(places, "leaf").select("leaf", "n", "places", F.posexplode(tokens).alias("place", "word"))
        .where(F.array_contains("places", F.col("place")))
        .join(rare.select(*spot).distinct(), spot)
        .groupBy(*spot).agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
    )
    found = found.join(rare.join(usual, spot).select("template"), "template", "left_anti")
    wider = F.transform(tokens, lambda word, place: F.when(F.array_contains("fields.place", place), "<*>").otherwise(word))
    return found.select("template", template_name(wider).alias("wider"))


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_dropped``, the text without recurring lines."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("same_text"))
    tokens = F.split("line", " ")
    lines = written(
        texts.select("doc_id", "same_text", F.posexplode(general_lines(F.col("text"))).alias("at", "line")).where("line != ''")
        .withColumns({"template": template_name(tokens), "leaf": F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING))}),
        "lines",
    )
    own = lines.select("doc_id", "same_text", "at", "template")
    wider = own.join(_with_word_fields(lines, min_documents), "template").select("doc_id", "same_text", "at", F.col("wider").alias("template"))
    named = own.union(wider)

    texts_in_all = texts.where("text is not null").agg(F.count_distinct("same_text").alias("texts"))
    by_chance = F.col("texts") / F.pow(F.lit(10), F.col("template").bitwiseAND(F.lit(MOST_WORDS)) + 1)
    recurring = (
        named.select("same_text", "template").distinct()
        .groupBy("template").count().where(F.col("count") >= min_documents)
        # one row, the number of texts
        .crossJoin(F.broadcast(texts_in_all)).where(F.col("count") >= by_chance).select("template")
    )
    dropped = (
        named.join(recurring, "template")
        .groupBy(F.col("doc_id").alias("_id"), F.col("same_text").alias("_text")).agg(F.collect_set("at").alias("_dropped"))
    )
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("_dropped", at))
    return (
        texts.join(dropped, texts["doc_id"].eqNullSafe(dropped["_id"]) & (texts["same_text"] == dropped["_text"]), "left")
        .withColumn("kept", F.when(F.col("_dropped").isNull(), F.split("text", "\n")).otherwise(kept))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size(F.split("text", "\n")) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
