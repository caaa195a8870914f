"""Column expressions shared across operators."""

from wikitide.functions.time import (
    as_of_instant,
    day_start,
    minute_floor,
    minute_spine,
    ts_lit,
    utc_date,
    utc_text,
)
from wikitide.functions.numeric import avg2, pct2, ratio_or_zero
from wikitide.functions.types import KNOWN_TYPES, type_count_columns

__all__ = [
    "as_of_instant",
    "day_start",
    "minute_floor",
    "minute_spine",
    "ts_lit",
    "utc_date",
    "utc_text",
    "avg2",
    "pct2",
    "ratio_or_zero",
    "KNOWN_TYPES",
    "type_count_columns",
]
