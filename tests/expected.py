"""Brute-force expected results, computed in plain Python straight from the Parquet files."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq

from tests import model


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def records(data_dir: str, name: str = "log_records") -> list[dict]:
    """One dict per position: partition, offset, value_text, arrival_ts (UTC-aware), utf8_ok."""
    seen = {}
    for r in _rows(data_dir, name):
        key = (r["partition"], r["offset"])
        if key in seen:
            continue
        raw = r["value"]
        ok = None
        if raw is not None:
            try:
                raw.decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
        seen[key] = {
            "partition": r["partition"], "offset": r["offset"], "value_text": decode(raw),
            "arrival_ts": r["timestamp"].astimezone(timezone.utc), "utf8_ok": ok,
        }
    return list(seen.values())


def config_rows(data_dir: str, name: str) -> list[dict]:
    return _rows(data_dir, name)


def settings_error(customer_id, settings_json):
    if customer_id is None:
        return "null_customer"
    obj, _ = model.parse_object(settings_json)
    if obj is None:
        return "bad_settings"
    strings = ["transform_segment_event", "segment_write_key", "advertiser_id", "spark_segment_write_key",
               "consumer_key", "private_key"]
    for f in strings:
        if f in obj and obj[f] is not None and not isinstance(obj[f], str):
            return "bad_settings"
    rl = obj.get("recorder_list")
    if rl is not None and not (isinstance(rl, list) and all(x is None or isinstance(x, str) for x in rl)):
        return "bad_settings"
    pn = obj.get("packagenames")
    if pn is not None and not (isinstance(pn, dict) and all(x is None or isinstance(x, str) for x in pn.values())):
        return "bad_settings"
    return None


def latest(rows) -> dict:
    best = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        if r["customer_id"] is not None:
            best[r["customer_id"]] = (r["id"], r["settings_json"])
    return best


def notifications(data_dir: str) -> list[dict]:
    recs = sorted(records(data_dir, "change_records"), key=lambda r: (r["arrival_ts"], r["partition"], r["offset"]))
    out = []
    for seq, r in enumerate(recs, start=1):
        obj, _ = model.parse_object(r["value_text"])
        malformed = obj is None
        table = action = None
        oid = None
        if not malformed:
            t, a, o = obj.get("tableName"), obj.get("action"), obj.get("objectId", None)
            if (t is not None and not isinstance(t, str)) or (a is not None and not isinstance(a, str)):
                malformed = True
            if o is None:
                oid = -1
            elif isinstance(o, bool):
                malformed = True
            elif isinstance(o, int) and -(2**63) <= o < 2**63:
                oid = o
            elif isinstance(o, str) and o.lstrip("-").isdigit() and o.count("-") <= 1 and (o[0] == "-" or o[0].isdigit()):
                v = int(o)
                oid = v if -(2**63) <= v < 2**63 else None
                malformed = malformed or oid is None
            else:
                malformed = True
            table = "" if t is None else t
            action = "" if a is None else a
        if malformed:
            outcome, table, oid, action = "malformed", None, None, None
        elif oid == -1 and table != "*":
            outcome = "missing_id"
        elif oid == -1:
            outcome = "ignored"
        elif table == "*" and action == "REFRESH":
            outcome = "refresh"
        elif table == "customer_config" and action in ("INSERT", "UPDATE"):
            outcome = "upsert"
        elif table == "customer_config" and action == "DELETE":
            outcome = "delete"
        elif table == "customer_config":
            outcome = "invalid_action"
        else:
            outcome = "invalid_table"
        out.append(dict(partition=r["partition"], offset=r["offset"], seq=seq, table_name=table,
                        object_id=oid, action=action, outcome=outcome, malformed=malformed,
                        arrival_ts=r["arrival_ts"]))
    return out


def final_configuration(data_dir: str) -> dict:
    start = latest(config_rows(data_dir, "customer_config_start"))
    now = config_rows(data_dir, "customer_config")
    table = {r["id"]: (r["customer_id"], r["settings_json"], settings_error(r["customer_id"], r["settings_json"]) is None) for r in now}
    ok = all(v[2] for v in table.values())
    return model.apply_notifications(start, [(n["outcome"], n["object_id"]) for n in notifications(data_dir)], table, ok)


def normalized(data_dir: str) -> list[dict]:
    out = []
    for r in records(data_dir):
        n = model.normalize(r["value_text"])
        n.update(partition=r["partition"], offset=r["offset"], arrival_ts=r["arrival_ts"], value_text=r["value_text"])
        out.append(n)
    return out


def good(data_dir: str) -> list[dict]:
    return [n for n in normalized(data_dir) if n["error"] is None and n["customer_id"] is not None]


def counts(rows, key) -> Counter:
    return Counter(key(r) for r in rows)


def grouped(rows, key) -> dict:
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def json_equal(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
