"""Result comparison between Spark and DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

TABLES = ("raw_events", "change_events", "change_feed", "minute_counters", "minute_user_scores")


def duck(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def norm_rows(rs) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rs]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple]):
    a, b = sorted(spark_rows, key=_key), sorted(norm_rows(duck_rows), key=_key)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in DuckDB: {only_b}"
        )
