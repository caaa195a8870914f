"""Readers for the tables of one dataset folder.

A dataset folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Reads use the declared schema, so nothing is inferred and a scan only reads
the columns a query selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wikitide.sources.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds table ``name``: a pattern, which serves one file and a folder of part files alike."""
    return os.path.join(folder, f"{name}.parque[t]")


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_events")


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_events")


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_feed")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def minute_counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_counters")


def minute_user_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_user_scores")
