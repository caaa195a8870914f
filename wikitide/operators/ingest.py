"""Ingest: from feed lines or parsed payloads to stored event rows.

Two inputs reach the event table:

* **feed lines** (``seq, received_at, value``): server-sent-event text.  A line
  stripped of white space is a data line only if it starts with ``data: ``;
  its payload must be one strict JSON value (double quotes, no trailing text,
  the last of repeated keys wins).  Payloads are parsed once into a VARIANT,
  so key presence, JSON null and value kinds can all be told apart.
* **parsed payloads** (``change_events``): the same fields already as a struct.

From either, a row is stored only if it passes the storage rules (``id``
present, ``dt`` an ISO-8601 instant, a usable ``length``, 32-bit integers), and
for each id the accepted delivery with the lowest ``seq`` wins.  The winner is
chosen with ``min_by`` in one aggregation with a map-side partial step: a hot
id is reduced to one row per map task before the shuffle and never lands whole
on one task.

Rejected rows are kept with their reason so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitide.functions.time import epoch_floor, parse_iso_instant
from wikitide.sources.schema import EVENT_COLUMNS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# White space stripped from both ends of a feed line: ASCII controls that are
# spaces, the file/group/record/unit separators, NEL, and Unicode separators.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
DATA_PREFIX = "data: "

# The payload fields read from a feed line, as one struct type.
FEED_PAYLOAD_DDL = (
    "struct<meta: variant, type: variant, namespace: variant, title: string, comment: string, "
    "user: string, bot: variant, wiki: string, minor: variant, patrolled: variant, "
    "log_type: string, length: variant>"
)

# Reasons a delivery is not stored, in the order they are checked.
PAYLOAD_REJECT_REASONS = ("no_type", "no_meta", "no_id", "bad_dt", "bad_length", "out_of_range")
FEED_REJECT_REASONS = ("malformed", "bad_envelope", "no_meta", "no_id", "bad_dt", "bad_length",
                       "out_of_range", "duplicate")
AUDIT_OUTCOMES = ("non_data", "malformed", "bad_envelope", "rejected", "duplicate", "stored")


def enable_duplicate_json_keys(spark) -> None:
    """Parse JSON objects with repeated keys, keeping the last value.

    The setting is read when a plan is built, so call it before building any
    DataFrame that parses payloads.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _overflows(v: Column) -> Column:
    """Whether a VARIANT holds a number too large for 64 bits."""
    return F.coalesce(F.abs(F.try_variant_get(v, "$", "double")) >= F.lit(2.0**63), F.lit(False))


def _delta_out_of_range(new: Column, old: Column) -> Column:
    """Whether ``new - old`` leaves 32 bits, however large the two are."""
    wide = new.cast("decimal(20,0)") - F.coalesce(old, F.lit(0)).cast("decimal(20,0)")
    return F.coalesce(~_in_int32(wide), F.lit(False))


def _in_int32(c: Column) -> Column:
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))


# --------------------------------------------------------------------------
# Feed lines
# --------------------------------------------------------------------------


def sse_data_lines(feed: DataFrame) -> DataFrame:
    """``seq, payload`` of every data line (``data: `` after stripping white space)."""
    stripped = F.regexp_replace("value", f"^{_WS}+|{_WS}+$", "")
    return (
        feed.select("seq", "received_at", stripped.alias("line"))
        .filter(F.col("line").startswith(DATA_PREFIX))
        .select("seq", "received_at", F.substr("line", F.lit(len(DATA_PREFIX) + 1)).alias("payload"))
    )


def _json_kind(first: Column) -> Column:
    """Kind of a valid JSON text from its first significant character."""
    return (
        F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )


def decode_payloads(lines: DataFrame) -> DataFrame:
    """Add ``parsed``, ``json_kind`` and the parsed value ``v`` to data lines.

    Strictness: the text is parsed wrapped as ``[p]``, which must give a
    one-element array, and ``[p,0]`` must be a two-element array.  Together
    these reject trailing text after the first value, which a plain parse
    ignores.  Single quotes and truncated text fail the parse itself.
    Each payload is parsed once; later steps read the parsed column.
    """
    payload = F.col("payload")
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    w = F.col("w")
    parsed = (
        w.isNotNull()
        & F.variant_get(w, "$[1]", "variant").isNull()
        & (F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2)
    )
    first = F.substr(F.ltrim(payload, F.lit(" \t\n\r")), F.lit(1), F.lit(1))
    return (
        lines.withColumn("w", wrapped)
        .withColumn("parsed", F.coalesce(parsed, F.lit(False)))
        .withColumn("v", F.when(F.col("parsed"), F.variant_get(w, "$[0]", "variant")))
        .withColumn("json_kind", F.when(F.col("parsed"), _json_kind(first)))
        .drop("w")
    )


def _present(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def parse_event_json(feed: DataFrame) -> DataFrame:
    """Per data line: strict-JSON flag, top-level kind, and type/meta key presence."""
    d = decode_payloads(sse_data_lines(feed))
    is_obj = F.col("json_kind") == "object"
    return d.select(
        "seq", "parsed", "json_kind",
        F.coalesce(is_obj & _present(F.col("v"), "$.type"), F.lit(False)).alias("has_type"),
        F.coalesce(is_obj & _present(F.col("v"), "$.meta"), F.lit(False)).alias("has_meta"),
    )


def decode_feed(feed: DataFrame) -> DataFrame:
    """Classify every feed line and extract its event fields.

    Columns: ``seq, received_at, is_data, payload, reason`` (first failed rule
    among malformed, bad_envelope, no_meta, no_id, bad_dt, bad_length,
    out_of_range; NULL when storable), ``counted`` (valid envelope), the
    fourteen event columns, and strict flags for counters (a flag sent as
    text is NULL there, while storage reads it as a boolean).
    """
    stripped = F.regexp_replace("value", f"^{_WS}+|{_WS}+$", "")
    lines = feed.select("seq", "received_at", stripped.alias("line")).withColumn(
        "is_data", F.col("line").startswith(DATA_PREFIX)
    ).withColumn(
        "payload", F.when(F.col("is_data"), F.substr("line", F.lit(len(DATA_PREFIX) + 1)))
    ).drop("line")
    d = decode_payloads(lines)
    # One cast extracts every field.  Fields whose presence, JSON null or raw
    # kind matters stay VARIANT (an absent key is NULL, JSON null is a VARIANT
    # null); the rest are typed, absent keys and JSON null giving NULL.
    p = F.col("p")
    meta = F.try_variant_get(p["meta"], "$", "struct<id: string, domain: string, dt: string>")
    type_v, length_v = p["type"], p["length"]
    new_v = F.variant_get(length_v, "$.new", "variant")
    old_v = F.variant_get(length_v, "$.old", "variant")
    new = F.try_variant_get(new_v, "$", "bigint")
    old = F.try_variant_get(old_v, "$", "bigint")
    bad_length = length_v.isNotNull() & (
        F.is_variant_null(length_v) | new_v.isNull() | F.is_variant_null(new_v)
        | (new.isNull() & ~_overflows(new_v))
        | (old_v.isNotNull() & (F.is_variant_null(old_v) | (old.isNull() & ~_overflows(old_v))))
    )
    namespace = F.try_variant_get(p["namespace"], "$", "bigint")
    out_of_range = (
        _overflows(p["namespace"]) | F.coalesce(~_in_int32(namespace), F.lit(False))
        | _overflows(new_v) | _overflows(old_v) | _delta_out_of_range(new, old)
    )
    delta = F.when(length_v.isNotNull(), F.try_subtract(new, F.coalesce(old, F.lit(0))))
    envelope_ok = (
        (F.col("json_kind") == "object") & type_v.isNotNull() & ~F.is_variant_null(type_v)
        & p["meta"].isNotNull()
    )

    def flag(name: str) -> Column:
        return F.try_variant_get(p[name], "$", "boolean")

    def strict_flag(name: str) -> Column:
        return F.when(F.schema_of_variant(p[name]) == "BOOLEAN", flag(name))

    out = d.withColumn("p", F.try_variant_get(F.col("v"), "$", FEED_PAYLOAD_DDL)).withColumn(
        "m", meta
    ).select(
        "seq", "received_at", "is_data", "payload", "parsed",
        F.coalesce(envelope_ok, F.lit(False)).alias("counted"),
        F.col("m").isNotNull().alias("meta_obj"),
        F.col("m.id").alias("id"), F.col("m.domain").alias("domain"),
        parse_iso_instant(F.col("m.dt")).alias("dt"), F.col("m.dt").alias("meta_dt"),
        F.try_variant_get(type_v, "$", "string").alias("type"), namespace.alias("namespace"),
        p["title"].alias("title"), p["comment"].alias("comment"), p["user"].alias("user"),
        flag("bot").alias("bot"), p["wiki"].alias("wiki"), flag("minor").alias("minor"),
        flag("patrolled").alias("patrolled"), p["log_type"].alias("log_type"),
        delta.alias("length"), bad_length.alias("bad_length"),
        out_of_range.alias("out_of_range"),
        strict_flag("bot").alias("bot_flag"), strict_flag("minor").alias("minor_flag"),
        strict_flag("patrolled").alias("patrolled_flag"),
    )
    reason = (
        F.when(~F.col("is_data"), F.lit(None).cast("string"))
        .when(~F.col("parsed"), "malformed")
        .when(~F.col("counted"), "bad_envelope")
        .when(~F.col("meta_obj"), "no_meta")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("dt").isNull(), "bad_dt")
        .when(F.col("bad_length"), "bad_length")
        .when(F.col("out_of_range"), "out_of_range")
    )
    return out.withColumn("reason", reason).drop("out_of_range")


def validate_envelope(feed: DataFrame) -> DataFrame:
    """Data lines whose payload is an object with keys type (non-null) and meta.

    Reads only the envelope (type, meta, meta.id) from the parsed payload.
    """
    d = decode_payloads(sse_data_lines(feed))
    env = d.select(
        "seq", "json_kind",
        F.variant_get("v", "$.type", "variant").alias("type_v"),
        F.variant_get("v", "$.meta", "variant").alias("meta_v"),
    )
    ok = (
        (F.col("json_kind") == "object") & F.col("type_v").isNotNull()
        & ~F.is_variant_null("type_v") & F.col("meta_v").isNotNull()
    )
    # Rows are emitted through a generator rather than a filter, which would
    # be pushed below the projection and parse every payload twice.
    row = F.struct(
        F.col("seq"), F.try_variant_get("type_v", "$", "string").alias("type"),
        F.try_variant_get("meta_v", "$.id", "string").alias("event_id"),
    )
    return env.select(F.inline(F.when(ok, F.array(row))))


def feed_counted_events(decoded: DataFrame) -> DataFrame:
    """Counted feed events in the shape the counters read (strict flags)."""
    return decoded.filter("counted").select(
        "seq", "received_at", "type", "namespace", "log_type", "user",
        F.col("bot_flag").alias("bot"), F.col("minor_flag").alias("minor"),
        F.col("patrolled_flag").alias("patrolled"), "meta_dt",
        F.coalesce(parse_iso_instant("meta_dt"), F.col("received_at")).alias("t"),
    )


def _accepted_feed(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("is_data") & F.col("reason").isNull())


def stored_rows(accepted: DataFrame) -> DataFrame:
    """Per id, the accepted row with the lowest ``seq``, as the fourteen columns.

    ``min_by`` over a struct keeps a partial step, so a heavily redelivered id
    is pre-reduced on every map task.  Its struct buffer makes Spark plan a
    sort-based aggregate; a hash ``min(seq)`` would need a second, full-width
    shuffle to fetch the winning rows, which costs more than the sort.
    """
    fields = [c for c in EVENT_COLUMNS if c != "id"]
    best = accepted.groupBy("id").agg(F.min_by(F.struct(*fields), F.col("seq")).alias("r"))
    return event_rows(best.select("id", "r.*"))


def event_rows(accepted: DataFrame) -> DataFrame:
    """Accepted rows as the fourteen stored columns."""
    narrow = {"namespace": F.col("namespace").cast("int"), "length": F.col("length").cast("int")}
    return accepted.withColumns(narrow).select(*EVENT_COLUMNS)


def feed_stored_events(decoded: DataFrame) -> DataFrame:
    """The event rows the feed stores: accepted lines, first delivery per id."""
    return stored_rows(_accepted_feed(decoded))


def _rejected(decoded: DataFrame, cols: list[str]) -> DataFrame:
    """Data lines not stored: ``reason`` plus ``cols`` of each line."""
    data = decoded.filter("is_data")
    rejected = data.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    accepted = _accepted_feed(decoded)
    first = accepted.groupBy("id").agg(F.min("seq").alias("seq"))
    dups = accepted.join(first, "seq", "left_anti").select(*cols, F.lit("duplicate").alias("reason"))
    return rejected.unionByName(dups)


def rejected_feed_lines(decoded: DataFrame) -> DataFrame:
    """Every data line not stored, with its reason and payload.

    Duplicates are accepted lines whose ``seq`` is not the first of its id;
    they are found by an anti-join on ``seq``, which is unique and so never
    skewed.
    """
    return _rejected(decoded, ["seq", "payload"]).select("seq", "reason", "payload")


def reject_reasons_per_hour(decoded: DataFrame) -> DataFrame:
    """Rejected data lines per UTC arrival hour and reason.

    The lines and reasons of ``rejected_feed_lines``, counted per hour of
    ``received_at`` so that a feed breakage (a burst of malformed lines, a
    schema change turning into ``bad_envelope``) shows up at the hour it
    started.  Lines without an arrival time count under a NULL hour.
    """
    return (
        _rejected(decoded, ["received_at"])
        .groupBy(epoch_floor("received_at", 3600).alias("arrival_hour"), "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.asc_nulls_last("arrival_hour"), "reason")
    )


def ingest_audit(decoded: DataFrame, stored: int | None = None) -> DataFrame:
    """Line counts per outcome, exactly six rows, zero counts included.

    ``stored`` overrides the number of stored lines when some accepted ids
    were already in the table before this input (incremental ingest); by
    default every distinct accepted id is stored once.
    """
    accepted = F.col("is_data") & F.col("reason").isNull()
    storage_rules = F.col("reason").isin(*PAYLOAD_REJECT_REASONS[1:])
    stored_col = (F.count_distinct(F.when(accepted, F.col("id"))) if stored is None
                  else F.lit(stored).cast("bigint"))
    counts = decoded.agg(
        F.count_if(~F.col("is_data")).alias("non_data"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "bad_envelope").alias("bad_envelope"),
        F.count_if(storage_rules).alias("rejected"),
        F.count_if(accepted).alias("accepted"),
        stored_col.alias("stored"),
    ).withColumn("duplicate", F.col("accepted") - F.col("stored")).drop("accepted")
    return counts.unpivot([], list(AUDIT_OUTCOMES), "outcome", "line_count").select(
        "outcome", F.col("line_count").cast("bigint")
    )


# --------------------------------------------------------------------------
# Parsed payloads
# --------------------------------------------------------------------------


def distinct_deliveries(ce: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``: the distinct rows of ``columns`` (default all).

    Rows equal in ``seq`` are copies, so distinct rows of any column set that
    holds ``seq`` are one per delivery.  ``distinct`` groups on the columns
    themselves, a hash aggregation with a map-side partial step that removes
    copies before the shuffle; ``dropDuplicates(["seq"])`` would carry the
    other columns in ``first()`` buffers, which forces a sort-based aggregate.
    """
    return ce.select(*(columns or ce.columns)).distinct()


def length_delta_expr(length: Column) -> Column:
    """``new - old`` with a NULL old as 0; NULL for a NULL struct or NULL new."""
    return F.when(length.isNotNull() & length["new"].isNotNull(),
                  F.try_subtract(length["new"], F.coalesce(length["old"], F.lit(0))))


def length_delta(ce: DataFrame) -> DataFrame:
    """``seq, length``: the signed size change of each delivery, no range check."""
    return distinct_deliveries(ce, ["seq", "length"]).select(
        "seq", length_delta_expr(F.col("length")).alias("length")
    )


def flatten_events(ce: DataFrame) -> DataFrame:
    """Project each delivery onto the stored columns without rejecting anything."""
    return distinct_deliveries(ce).select(
        "seq", F.col("meta.id").alias("id"), F.col("meta.domain").alias("domain"),
        parse_iso_instant(F.col("meta.dt")).alias("dt"),
        "type", F.col("namespace").cast("bigint").alias("namespace"), "title", "comment", "user",
        "bot", "wiki", "minor", "patrolled", "log_type",
        length_delta_expr(F.col("length")).alias("length"),
    )


def payload_reject_reason() -> Column:
    """The first storage rule a parsed delivery breaks, or NULL."""
    length = F.col("length")
    return (
        F.when(F.col("type").isNull(), "no_type")
        .when(F.col("meta").isNull(), "no_meta")
        .when(F.col("meta.id").isNull(), "no_id")
        .when(parse_iso_instant(F.col("meta.dt")).isNull(), "bad_dt")
        .when(length.isNotNull() & length["new"].isNull(), "bad_length")
        .when(
            (F.col("namespace").isNotNull() & ~_in_int32(F.col("namespace")))
            | _delta_out_of_range(length["new"], length["old"]),
            "out_of_range",
        )
    )


def enforce_row_constraints(ce: DataFrame) -> DataFrame:
    """``seq, id, reject_reason`` for each distinct delivery."""
    return distinct_deliveries(ce, ["seq", "type", "meta", "namespace", "length"]).select(
        "seq", F.col("meta.id").alias("id"), payload_reject_reason().alias("reject_reason")
    )


def accepted_payloads(ce: DataFrame) -> DataFrame:
    """Distinct deliveries passing every storage rule, flattened."""
    return flatten_payloads(distinct_deliveries(ce).filter(payload_reject_reason().isNull()))


def flatten_payloads(deliveries: DataFrame) -> DataFrame:
    """``seq`` and the stored columns of parsed deliveries, numbers as wide as sent."""
    return deliveries.select(
        "seq", F.col("meta.id").alias("id"), F.col("meta.domain").alias("domain"),
        parse_iso_instant(F.col("meta.dt")).alias("dt"), "type", "namespace", "title", "comment",
        "user", "bot", "wiki", "minor", "patrolled", "log_type",
        length_delta_expr(F.col("length")).alias("length"),
    )


def dedup_by_id(ce: DataFrame) -> DataFrame:
    """Per id among accepted deliveries: the first ``seq`` and the number of them."""
    accepted = distinct_deliveries(ce, ["seq", "type", "meta", "namespace", "length"]).filter(payload_reject_reason().isNull())
    return accepted.groupBy(F.col("meta.id").alias("id")).agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("deliveries")
    )


def payload_stored_events(ce: DataFrame) -> DataFrame:
    """The event rows stored from parsed payloads: first accepted delivery per id."""
    return stored_rows(accepted_payloads(ce))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the parsed-payload path
# --------------------------------------------------------------------------

_ISO_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$'"
_DT_SQL = f"CASE WHEN regexp_matches(meta.dt, {_ISO_SQL}) THEN TRY_CAST(meta.dt AS TIMESTAMPTZ) END"
_DELTA_SQL = "CASE WHEN length IS NOT NULL AND length.new IS NOT NULL THEN length.new - coalesce(length.old, 0) END"

_DELIVERIES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_events),
judged AS (
  SELECT *, CASE
      WHEN type IS NULL THEN 'no_type'
      WHEN meta IS NULL THEN 'no_meta'
      WHEN meta.id IS NULL THEN 'no_id'
      WHEN {_DT_SQL} IS NULL THEN 'bad_dt'
      WHEN length IS NOT NULL AND length.new IS NULL THEN 'bad_length'
      WHEN (namespace IS NOT NULL AND namespace NOT BETWEEN -2147483648 AND 2147483647)
        OR ({_DELTA_SQL}) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
    END AS reject_reason
  FROM d
)
"""

SSE_DATA_LINES_SQL = r"""
WITH s AS (
  SELECT seq, regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
         AS line
  FROM change_feed
)
SELECT seq, substr(line, 7) AS payload FROM s WHERE starts_with(line, 'data: ')
"""
LENGTH_DELTA_SQL = f"SELECT DISTINCT ON (seq) seq, {_DELTA_SQL} AS length FROM change_events"
FLATTEN_EVENTS_SQL = f"""
SELECT DISTINCT ON (seq) seq, meta.id AS id, meta.domain AS domain, {_DT_SQL} AS dt, type, namespace, title,
       comment, "user", bot, wiki, minor, patrolled, log_type, {_DELTA_SQL} AS length
FROM change_events
"""
ENFORCE_ROW_CONSTRAINTS_SQL = _DELIVERIES_SQL + "SELECT seq, meta.id AS id, reject_reason FROM judged"
DEDUP_BY_ID_SQL = _DELIVERIES_SQL + """
SELECT meta.id AS id, min(seq) AS seq, count(*) AS deliveries FROM judged
WHERE reject_reason IS NULL GROUP BY 1
"""
PAYLOAD_INGEST_BATCH_SQL = _DELIVERIES_SQL + f"""
, firsts AS (SELECT meta.id AS id, min(seq) AS seq FROM judged WHERE reject_reason IS NULL GROUP BY 1)
SELECT j.meta.id AS id, j.meta.domain AS domain, {_DT_SQL.replace('meta.dt', 'j.meta.dt')} AS dt, j.type,
       CAST(j.namespace AS INTEGER) AS namespace, j.title, j.comment, j."user", j.bot, j.wiki, j.minor,
       j.patrolled, j.log_type,
       CAST(CASE WHEN j.length IS NOT NULL AND j.length.new IS NOT NULL
                 THEN j.length.new - coalesce(j.length.old, 0) END AS INTEGER) AS length
FROM judged j JOIN firsts f ON j.seq = f.seq
"""
APPEND_RAW_EVENTS_SQL = f"""
WITH batch AS ({PAYLOAD_INGEST_BATCH_SQL})
SELECT * FROM raw_events
UNION ALL
SELECT * FROM batch WHERE id NOT IN (SELECT id FROM raw_events)
"""
PRUNE_RETENTION_SQL = "SELECT * FROM raw_events WHERE dt >= TIMESTAMPTZ '2026-03-02 17:59:30+00'"
CREATE_EVENT_TABLE_SQL = "SELECT * FROM raw_events"
