"""The operators applied to whole tables of a dataset folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitide.llm import (
    conversation_trie,
    exact_dedup,
    hard_negatives,
    langid,
    line_dedup,
    mixing,
    ngram_join,
    passage_dedup,
    sentencepiece_codec,
    sharding,
    token_blocks,
    url_filter,
    vector_search,
)
from wikitide.sources import tables
from wikitide.sources.store import checkpoint_folder, work_root

#: Hosts and folders judged by hand: verdict, host (with its subdomains), start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SHARD_BYTES = 64 * 1024**2


#: Id that ends a document in the token blocks.
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session that can checkpoint."""
    checkpoint_folder(spark)
    return tables.read_table(spark, folder, name)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file of the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_block_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token blocks, read them back and check each document's ids."""
    path = work_root(spark, "token-blocks")
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    token_blocks.write_token_blocks(read_table(spark, folder, "documents"), path, tokenizer, END_ID)
    return token_blocks.document_checksums(token_blocks.read_token_blocks(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one kept of its equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without boilerplate lines."""
    return line_dedup.drop_recurring_lines(read_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its shard of at most 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page with the verdict on its url."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id that it reaches by links of similarity 0.8 on five-word shingles."""
    return ngram_join.link_similar(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    return sentencepiece_codec.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by models that have not seen the fifth of documents held out by their id's hash."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = langid.identify(docs, langid.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row counts under the next label."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations; groups of twenty share up to three first turns of their first one."""
    conv = F.col("conv")
    borrowed = F.crc32(conv.cast("string").cast("binary")) % 4
    return conversation_trie.prefix_trie(read_table(spark, folder, "conversations"), conv - conv % 20, borrowed)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of 13 words that an earlier one has, and a hash of what stays."""
    kept = passage_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return kept.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
