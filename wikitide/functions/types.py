"""Event-type pivots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types the dashboards treat as known, in their display order.
KNOWN_TYPES = ("edit", "new", "log", "categorize")


def type_count_columns(order=KNOWN_TYPES, names: dict | None = None) -> list[Column]:
    """One ``count_if(type == t)`` aggregate per known type, named ``<t>_count``."""
    names = names or {}
    return [
        F.count_if(F.col("type") == F.lit(t)).alias(names.get(t, f"{t}_count")) for t in order
    ]
