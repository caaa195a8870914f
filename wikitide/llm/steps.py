"""Small helpers for steps over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wikitide.sources.store import work_root


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the session's shared folder.

    ``checkpoint()`` computes a frame twice, once to count it and once to write it.
    """
    path = work_root(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """A column name that ``frame`` does not have, in any case of its letters."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
