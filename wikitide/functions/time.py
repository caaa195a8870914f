"""Time helpers.

All bucketing is done in UTC and independent of the session time zone: minute
buckets come from ``date_trunc`` (whole-minute offsets do not move them) and
dates from the Unix day number.  ``as_of`` is always an explicit instant so
replays and tests are repeatable.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_of_instant(as_of: str | datetime | None) -> datetime:
    """Return ``as_of`` as an aware UTC datetime; ``None`` means now.

    Strings are ISO-like (``2026-03-02 23:59:30`` or with ``T``/``Z``/offset);
    a string or datetime without a zone is read as UTC.
    """
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        text = as_of.strip().replace(" UTC", "").replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def floor_minute(instant: datetime) -> datetime:
    return instant.replace(second=0, microsecond=0)


def day_start(instant: datetime | date) -> datetime:
    """UTC midnight of the instant's (or date's) UTC date."""
    if isinstance(instant, datetime):
        instant = instant.astimezone(timezone.utc).date()
    return datetime(instant.year, instant.month, instant.day, tzinfo=timezone.utc)


def ts_lit(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime (folded and pushed to scans)."""
    return F.lit(instant.astimezone(timezone.utc))


def minute_floor(col: Column | str) -> Column:
    """Timestamp truncated to its minute."""
    return F.date_trunc("minute", F.col(col) if isinstance(col, str) else col)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(col: Column | str) -> Column:
    """Render a timestamp as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``.

    Built from the UTC date and the second of the UTC day, both plain epoch
    arithmetic, so the text is the same in every session zone, including
    across daylight-saving changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    second = F.pmod(F.unix_seconds(c), F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d", utc_date(c).cast("string"),
        F.floor(second / F.lit(3600)).cast("int"),
        F.floor(F.pmod(second, F.lit(3600)) / F.lit(60)).cast("int"),
        F.pmod(second, F.lit(60)).cast("int"),
    )


def minute_spine(spark, start: datetime, end: datetime, name: str = "minutes_ts"):
    """One row per minute from ``start`` to ``end`` inclusive (both floored)."""
    start, end = floor_minute(start), floor_minute(end)
    return spark.range(1).select(
        F.explode(F.sequence(ts_lit(start), ts_lit(end), F.expr("INTERVAL 1 MINUTE"))).alias(name)
    )


def minutes(n: int) -> timedelta:
    return timedelta(minutes=n)


# ISO-8601 date-time with a zone designator: Z or a numeric offset.  Anything
# else (no zone, a space for the T, other layouts) is not an instant.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def parse_iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with Z or an offset as a timestamp; NULL if not such text.

    Impossible dates (a 30 February, hour 24) also give NULL.  Fractions are
    kept to the microsecond.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Spark wants the seconds that the text may leave out.
    full = F.when(F.substring(c, 17, 1) == ":", c).otherwise(F.concat(F.substring(c, 1, 16), F.lit(":00"), F.substring(c, 17, 6)))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(full))


def epoch_floor(col: Column | str, seconds: int) -> Column:
    """Timestamp floored to a whole multiple of ``seconds`` since the epoch (UTC)."""
    c = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(c - F.pmod(c, step))
