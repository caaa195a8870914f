"""From raw documents to token ids, in five stages.

``run`` applies ``STAGES`` to the documents of a dataset folder.  Each stage is
written and read again, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikitide.llm import exact_dedup, langid, mixing, ngram_join, sentencepiece_codec
from wikitide.llm.queries import read_table, tokenizer_file
from wikitide.sources.store import work_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; text in none of them goes."""
    return langid.keep_identified(docs, langid.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar shingles."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, checked by decoding them."""
    return sentencepiece_codec.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents of ``sf_dir`` that pass all stages."""
    docs, root = read_table(spark, sf_dir, "documents"), work_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
