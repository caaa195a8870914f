"""A plain-Python statement of the feed ingest rules, for checking the Spark jobs.

Python's ``json`` module is strict in the ways the rules need (double quotes
only, no trailing text, the last repeated key wins); ``NaN`` and
``Infinity`` are refused explicitly.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
INT32 = (-(2**31), 2**31 - 1)


def _no_constants(name):
    raise ValueError(name)


def payload_of(line: str):
    s = line.strip()
    return s[6:] if s.startswith("data: ") else None


def parse(payload: str):
    """(ok, value)."""
    try:
        return True, json.loads(payload, parse_constant=_no_constants)
    except ValueError:
        return False, None


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    frac = re.search(r"\.(\d+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _flag(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.strip().lower() in ("true", "false"):
        return v.strip().lower() == "true"
    return None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def judge(line: str):
    """(reason or None, row) for a data line; (None, None) for other lines."""
    p = payload_of(line)
    if p is None:
        return "non_data", None
    ok, v = parse(p)
    if not ok:
        return "malformed", None
    if not (isinstance(v, dict) and "type" in v and v["type"] is not None and "meta" in v):
        return "bad_envelope", None
    meta = v["meta"]
    if not isinstance(meta, dict):
        return "no_meta", None
    if meta.get("id") is None:
        return "no_id", None
    dt = instant(meta.get("dt"))
    if dt is None:
        return "bad_dt", None
    length = None
    if "length" in v:
        ln = v["length"]
        if not isinstance(ln, dict) or _int(ln.get("new")) is None:
            return "bad_length", None
        if "old" in ln and _int(ln["old"]) is None:
            return "bad_length", None
        length = ln["new"] - (ln.get("old") or 0)
    ns = _int(v.get("namespace"))
    if (ns is not None and not INT32[0] <= ns <= INT32[1]) or (
        length is not None and not INT32[0] <= length <= INT32[1]
    ):
        return "out_of_range", None
    row = (
        _text(meta["id"]), _text(meta.get("domain")), dt, _text(v.get("type")), ns,
        _text(v.get("title")), _text(v.get("comment")), _text(v.get("user")), _flag(v.get("bot")),
        _text(v.get("wiki")), _flag(v.get("minor")), _flag(v.get("patrolled")), _text(v.get("log_type")),
        length,
    )
    return None, row


def ingest(lines):
    """lines: iterable of (seq, value).  Returns (stored rows, {seq: reason}, outcome counts)."""
    outcomes = {k: 0 for k in ("non_data", "malformed", "bad_envelope", "rejected", "duplicate", "stored")}
    reasons, accepted = {}, []
    for seq, value in sorted(lines):
        reason, row = judge(value)
        if reason == "non_data":
            outcomes["non_data"] += 1
        elif reason is not None:
            reasons[seq] = reason
            outcomes[reason if reason in ("malformed", "bad_envelope") else "rejected"] += 1
        else:
            accepted.append((seq, row))
    stored = {}
    for seq, row in accepted:
        if row[0] in stored:
            reasons[seq] = "duplicate"
            outcomes["duplicate"] += 1
        else:
            stored[row[0]] = row
            outcomes["stored"] += 1
    return list(stored.values()), reasons, outcomes
