"""Plain-Python statements of the event and configuration rules, used as test models.

They are written independently of the Spark code, one record or one notification
at a time, so a test can compare the distributed result with a brute-force one.
"""

from __future__ import annotations

import calendar
import json
import re
from datetime import datetime, timedelta, timezone

WS = " \t\r\n"


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    """``(obj, repeated)`` if text is one standard JSON object, else ``(None, False)``."""
    if text is None or text.startswith("﻿"):
        return None, False
    repeated = []

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            repeated.append(True)
        return dict(items)

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, False
    if not isinstance(value, dict):
        return None, False
    # Only top-level repeats count; nested ones are appended first by the hook.
    top_keys = _top_level_keys(text)
    return value, top_keys is not None and len(top_keys) != len(set(top_keys))


def _top_level_keys(text):
    keys = []

    def hook(items):
        return items

    try:
        items = json.loads(text, object_pairs_hook=hook, parse_constant=_reject_constant)
    except ValueError:
        return None
    return [k for k, _ in items]


MISSING = object()


def kind(value):
    if value is MISSING:
        return "absent"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, dict):
        return "object"
    return "array"


def text_of(value):
    return value if isinstance(value, str) else json.dumps(value)


SHAPE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|([+-])(\d{2}):(\d{2})(?::(\d{2}))?)"
)


def parse_timestamp(raw):
    """``(instant, canonical text)`` or ``(None, None)``."""
    m = SHAPE.fullmatch(raw.upper())
    if not m:
        return None, None
    y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
    s = int(m.group(6) or 0)
    frac = m.group(7) or ""
    if h > 23 or mo < 1 or mo > 12 or d < 1 or d > calendar.monthrange(y, mo)[1] or mi > 59 or s > 59:
        return None, None
    if m.group(8) == "Z":
        off = timedelta(0)
    else:
        oh, om, os_ = int(m.group(10)), int(m.group(11)), int(m.group(12) or 0)
        if oh > 18 or om > 59 or os_ > 59:
            return None, None
        off = timedelta(hours=oh, minutes=om, seconds=os_)
        if m.group(9) == "-":
            off = -off
        if abs(off) > timedelta(hours=18):
            return None, None
    micros = int((frac + "000000")[:6]) if frac else 0
    local = datetime(y, mo, d, h, mi, s, micros)
    instant = (local - off).replace(tzinfo=timezone.utc)
    nine = (frac + "000000000")[:9]
    if int(nine) == 0:
        ftext = ""
    elif nine[3:] == "000000":
        ftext = "." + nine[:3]
    elif nine[6:] == "000":
        ftext = "." + nine[:6]
    else:
        ftext = "." + nine
    stext = "" if (s == 0 and not ftext) else f":{s:02d}"
    if off == timedelta(0):
        otext = "Z"
    else:
        otext = m.group(8)
    return instant, raw.upper()[:16] + stext + ftext + otext


def customer_key(text, key="customerId"):
    obj, _ = parse_object(text)
    if obj is None:
        return None
    v = obj.get(key, MISSING)
    return text_of(v) if kind(v) in ("string", "number") else None


def normalize(text, keep_object_context=False):
    """The normalized event of one payload, as a dict of the output columns."""
    out = dict(customer_id=customer_key(text), event_ts=None, timestamp_text=None, log_type=None,
               log_context=None, user_id=None, error=None)
    obj, repeated = parse_object(text)
    if obj is None or repeated:
        out["error"] = "bad_json"
        return out
    ts = obj.get("timestamp", MISSING)
    instant = None
    if kind(ts) == "string":
        instant, canon = parse_timestamp(ts)
    if instant is None:
        out["error"] = "bad_timestamp"
        return out
    t = obj.get("type", MISSING)
    if kind(t) in ("absent", "boolean", "object", "array"):
        out["error"] = "bad_type"
        return out
    ctx = obj.get("context", MISSING)
    user = obj.get("userId", MISSING)

    def scalar(v, default):
        k = kind(v)
        if k in ("string", "number"):
            return text_of(v)
        if k == "null":
            return None
        return default

    context = scalar(ctx, "{}")
    if keep_object_context and kind(ctx) == "object":
        context = json.dumps(ctx)
    out.update(event_ts=instant, timestamp_text=canon, log_type=scalar(t, None), log_context=context,
               user_id=scalar(user, "NA"))
    return out


def apply_notifications(state, notes, table, table_ok, lenient=False):
    """Sequential model of configuration changes.

    ``state``: {customer: (id, settings)}; ``notes``: (outcome, object_id) in order;
    ``table``: {id: (customer, settings, valid)}.
    """
    def latest():
        best = {}
        for i in sorted(table):
            c, s, _ = table[i]
            if c is not None:
                best[c] = (i, s)
        return best

    state = dict(state)
    for outcome, object_id in notes:
        if outcome == "upsert":
            row = table.get(object_id)
            if row is not None and row[2]:
                state[row[0]] = (object_id, row[1])
        elif outcome == "delete":
            state = {c: v for c, v in state.items() if v[0] != object_id}
        elif outcome == "refresh" and table_ok:
            state = latest()
    return state
