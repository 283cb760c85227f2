"""Report and configuration queries against brute-force Python over the same files."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from livegate.plans import config_jobs as CJ
from livegate.plans import event_jobs as EJ
from livegate.plans import topic_jobs as TJ
from tests import expected as X
from tests import model


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def any_dir(request, data_root):
    """Folders whose start snapshot need not be valid: the odd copy and sf0.01."""
    return os.path.join(data_root, request.param)


def utc(ts):
    return None if ts is None else ts.replace(tzinfo=timezone.utc)


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_type_and_hour_counts(spark, any_dir):
    good = X.good(any_dir)
    got = {(r.customer_id, r.log_type): r.events for r in EJ.customer_event_type_counts(spark, any_dir).collect()}
    assert got == dict(X.counts(good, lambda n: (n["customer_id"], n["log_type"])))
    got = {(r.customer_id, utc(r.hour), r.log_type): r.events for r in EJ.hourly_customer_event_counts(spark, any_dir).collect()}
    assert got == dict(X.counts(good, lambda n: (n["customer_id"], hour_of(n["event_ts"]), n["log_type"])))


def test_user_counts_and_spans(spark, any_dir):
    good = X.good(any_dir)
    users = [n for n in good if n["user_id"] not in (None, "NA")]
    exp = {}
    for key, rows in X.grouped(users, lambda n: (n["customer_id"], n["user_id"])).items():
        ts = [n["event_ts"] for n in rows]
        exp[key] = (len(rows), min(ts), max(ts))
    got = {(r.customer_id, r.user_id): (r.events, utc(r.first_event_ts), utc(r.last_event_ts)) for r in EJ.user_event_counts(spark, any_dir).collect()}
    assert got == exp
    exp = {}
    for c, rows in X.grouped(good, lambda n: n["customer_id"]).items():
        ts = [n["event_ts"] for n in rows]
        exp[c] = (len(rows), len({n["user_id"] for n in rows if n["user_id"] not in (None, "NA")}), min(ts), max(ts))
    got = {r.customer_id: (r.events, r.users, utc(r.first_event_ts), utc(r.last_event_ts)) for r in EJ.customer_activity_span(spark, any_dir).collect()}
    assert got == exp


def test_daily_summary(spark, sf):
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    rows = [n for n in X.normalized(sf) if n["customer_id"] is not None]
    exp = {}
    for (c, day), g in X.grouped(rows, lambda n: (n["customer_id"], n["arrival_ts"].date())).items():
        goods = [n for n in g if n["error"] is None]
        exp[(c, day)] = (len(g), len(goods), len(g) - len(goods),
                         len({n["user_id"] for n in goods if n["user_id"] not in (None, "NA")}), c in start)
    got = {(r.customer_id, r.day): (r.records, r.good, r.bad, r.users, r.configured) for r in EJ.daily_customer_summary(spark, sf).collect()}
    assert got == exp


def test_late_events_and_lag_quantiles(spark, any_dir):
    good = X.good(any_dir)
    exp = {}
    lags = {}
    for c, g in X.grouped(good, lambda n: n["customer_id"]).items():
        ls = sorted((n["arrival_ts"] - n["event_ts"]) / timedelta(microseconds=1) / 1e6 for n in g)
        lags[c] = ls
        exp[c] = (len(g), sum(x > 3600 for x in ls), sum(x < -60 for x in ls), max(ls))
    got = {r.customer_id: (r.events, r.late, r.ahead, r.max_lag_s) for r in EJ.late_event_report(spark, any_dir).collect()}
    assert set(got) == set(exp)
    for c in exp:
        assert got[c][:3] == exp[c][:3]
        assert got[c][3] == pytest.approx(exp[c][3], abs=1e-6)
    for r in EJ.approx_arrival_lag_quantiles(spark, any_dir).collect():
        ls = lags[r.customer_id]
        n = len(ls)
        assert r.events == n
        for q, value in ((0.5, r.p50_lag_s), (0.99, r.p99_lag_s)):
            ranks = [i + 1 for i, x in enumerate(ls) if abs(x - value) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_estimates(spark, any_dir):
    good = X.good(any_dir)
    exact = {c: len({n["user_id"] for n in g if n["user_id"] not in (None, "NA")}) for c, g in X.grouped(good, lambda n: n["customer_id"]).items()}
    for r in EJ.approx_distinct_users_per_customer(spark, any_dir).collect():
        e = exact[r.customer_id]
        assert abs(r.users_estimate - e) <= max(1, 0.05 * e)
    recs = [(r, model.customer_key(r["value_text"])) for r in X.records(any_dir)]
    per_hour = X.grouped([(r, c) for r, c in recs if c is not None], lambda rc: hour_of(rc[0]["arrival_ts"]))
    got = {utc(r.hour): r.customers_estimate for r in EJ.approx_distinct_customers_per_hour(spark, any_dir).collect()}
    assert set(got) == set(per_hour)
    for h, rows in per_hour.items():
        e = len({c for _, c in rows})
        assert abs(got[h] - e) <= max(1, 0.05 * e)


def test_errors_heavy_and_unconfigured(spark, sf):
    recs = X.records(sf)
    norm = X.normalized(sf)
    got = {(r.customer_id, r.error): r.records for r in EJ.event_error_summary(spark, sf).collect()}
    assert got == dict(X.counts(norm, lambda n: (n["customer_id"], n["error"])))
    keyed = Counter(n["customer_id"] for n in norm if n["customer_id"] is not None)
    top = sorted(keyed.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.rank, r.customer_id, r.records) for r in sorted(EJ.heavy_customers(spark, sf).collect(), key=lambda r: r.rank)]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    exp = {}
    for c, g in X.grouped([n for n in norm if n["customer_id"] is not None and n["customer_id"] not in start], lambda n: n["customer_id"]).items():
        ts = [n["arrival_ts"] for n in g]
        exp[c] = (len(g), min(ts), max(ts))
    got = {r.customer_id: (r.records, utc(r.first_arrival), utc(r.last_arrival)) for r in EJ.unconfigured_customer_events(spark, sf).collect()}
    assert got == exp
    assert len(recs) == sum(keyed.values()) + sum(1 for n in norm if n["customer_id"] is None)


def test_gate_quarantine_and_export(spark, sf):
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    norm = X.normalized(sf)
    kept = [n for n in norm if n["customer_id"] in start]
    got = {(r.partition, r.offset) for r in EJ.gate_by_config(spark, sf).collect()}
    assert got == {(n["partition"], n["offset"]) for n in kept}
    got = {(r.partition, r.offset): (r.customer_id, r.error) for r in EJ.quarantined_events(spark, sf).collect()}
    assert got == {(n["partition"], n["offset"]): (n["customer_id"], n["error"]) for n in kept if n["error"]}
    exported = {(r.partition, r.offset): r.value for r in EJ.configured_event_export(spark, sf).collect()}
    assert set(exported) == {(n["partition"], n["offset"]) for n in kept if n["error"] is None}
    by_pos = {(n["partition"], n["offset"]): n for n in kept}
    for pos, value in exported.items():
        n = by_pos[pos]
        doc = json.loads(value)
        assert set(doc) == {"customerId", "timeStampStr", "logType", "logContext", "userId"}
        assert (doc["customerId"], doc["timeStampStr"], doc["logType"], doc["userId"]) == (
            n["customer_id"], n["timestamp_text"], n["log_type"], n["user_id"])


def test_batch_gate_summary(spark, sf):
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    exp = {}
    for n in X.normalized(sf):
        b = n["arrival_ts"].replace(microsecond=0)
        row = exp.setdefault(b, [0, 0, 0, 0, 0])
        row[0] += 1
        c = n["customer_id"]
        if c is None:
            row[1] += 1
        elif c not in start:
            row[2] += 1
        else:
            row[3] += 1
            row[4] += n["error"] is not None
    got = {utc(r.batch_start): [r.records, r.no_key, r.unconfigured, r.kept, r.kept_bad] for r in TJ.batch_gate_summary(spark, sf).collect()}
    assert got == exp


def test_topic_health(spark, any_dir):
    recs = X.records(any_dir)
    exp = {}
    for r in recs:
        if r["value_text"] is None:
            exp[(r["partition"], r["offset"])] = "null"
        elif not r["utf8_ok"]:
            exp[(r["partition"], r["offset"])] = "not_utf8"
        elif model.parse_object(r["value_text"])[0] is None:
            exp[(r["partition"], r["offset"])] = "not_object"
    got = {(r.partition, r.offset): r.problem for r in TJ.undecodable_payloads(spark, any_dir).collect()}
    assert got == exp
    groups = X.grouped([r for r in recs if r["value_text"] is not None], lambda r: r["value_text"])
    exp = {}
    for text, g in groups.items():
        if len(g) >= 2:
            first = min(g, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"]))
            exp[(first["partition"], first["offset"])] = (len(g), model.customer_key(text))
    got = {(r.first_partition, r.first_offset): (r.copies, r.customer_id) for r in TJ.repeated_payloads(spark, any_dir).collect()}
    assert got == exp


def test_group_and_audit(spark, sf):
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    recs = sorted(X.records(sf), key=lambda r: (r["partition"], r["offset"]))
    exp = {}
    for r in recs:
        exp.setdefault((r["arrival_ts"].replace(microsecond=0), model.customer_key(r["value_text"])), []).append(r["value_text"])
    got = {(utc(r.batch_start), r.customer_id): r.events for r in TJ.group_by_customer(spark, sf).collect()}
    assert got == exp
    audit = TJ.customer_batch_audit(spark, sf).collect()
    assert {(utc(r.batch_start), r.customer_id): (r.size, r.configured) for r in audit} == {
        k: (len(v), k[1] in start) for k, v in exp.items()}
    assert len({r.batch_uuid for r in audit}) == len(audit)
    assert all(r.batch_uuid.startswith("_") and len(r.batch_uuid) == 37 for r in audit)


def test_activity(spark, any_dir):
    recs = X.records(any_dir, "activity_records")
    top = {(r.partition, r.offset): r for r in EJ.extract_user_activity(spark, any_dir).collect()}
    nested = {(r.partition, r.offset): r.user_id for r in EJ.extract_user_activity_nested(spark, any_dir).collect()}
    assert len(top) == len(recs)

    def scalar(v, default):
        k = model.kind(v)
        return model.text_of(v) if k in ("string", "number") else (None if k == "null" else default)

    users = {}
    for r in recs:
        pos = (r["partition"], r["offset"])
        obj, _ = model.parse_object(r["value_text"])
        if obj is None:
            assert top[pos].error == "bad_json"
            continue
        ts = obj.get("timestamp", model.MISSING)
        if model.kind(ts) in ("absent", "boolean", "object", "array"):
            assert top[pos].error == "bad_timestamp"
            continue
        assert top[pos].error is None
        assert top[pos].timestamp_text == scalar(ts, None)
        assert top[pos].user_id == scalar(obj.get("user_id", model.MISSING), "no_user_")
        data = obj.get("data", model.MISSING)
        want = scalar(data.get("user_id", model.MISSING), "no_user_") if isinstance(data, dict) else "no_user_"
        assert nested[pos] == want
        cid = model.customer_key(r["value_text"], "customer_id")
        assert top[pos].customer_id == cid
        if cid is not None:
            users.setdefault(cid, [0, set()])
            users[cid][0] += 1
            if top[pos].user_id not in (None, "no_user_"):
                users[cid][1].add(top[pos].user_id)
    got = {r.customer_id: (r.records, r.users) for r in EJ.users_per_customer(spark, any_dir).collect()}
    assert got == {c: (n, len(u)) for c, (n, u) in users.items()}


def test_notifications_and_outcomes(spark, any_dir):
    notes = X.notifications(any_dir)
    got = {(r.partition, r.offset): r for r in CJ.decode_notifications(spark, any_dir).collect()}
    for n in notes:
        r = got[(n["partition"], n["offset"])]
        assert (r.seq, r.table_name, r.object_id, r.action, r.malformed) == (
            n["seq"], n["table_name"], n["object_id"], n["action"], n["malformed"]), n
    got = {(r.partition, r.offset): r.outcome for r in CJ.classify_notifications(spark, any_dir).collect()}
    assert got == {(n["partition"], n["offset"]): n["outcome"] for n in notes}
    got = {r.outcome: r.notifications for r in CJ.notification_outcome_counts(spark, any_dir).collect()}
    assert got == dict(Counter(n["outcome"] for n in notes))


def test_config_queries(spark, sf):
    now = X.config_rows(sf, "customer_config")
    start_rows = X.config_rows(sf, "customer_config_start")
    errors = {r["id"]: X.settings_error(r["customer_id"], r["settings_json"]) for r in now}
    got = {r.id: r.error for r in CJ.decode_customer_config(spark, sf).collect()}
    assert got == errors
    got = {(r.snapshot, r.id): r.error for r in CJ.config_snapshot_validation(spark, sf).collect()}
    exp = {("now", i): e for i, e in errors.items() if e}
    exp.update({("start", r["id"]): X.settings_error(r["customer_id"], r["settings_json"]) for r in start_rows
                if X.settings_error(r["customer_id"], r["settings_json"])})
    assert got == exp
    by_id = {r["id"]: r for r in now}
    notes = X.notifications(sf)
    exp = {}
    for n in notes:
        if n["outcome"] != "upsert":
            continue
        row = by_id.get(n["object_id"])
        err = "absent" if row is None else errors[row["id"]]
        exp[(n["partition"], n["offset"])] = (n["seq"], None if row is None else row["customer_id"], err)
    got = {(r.partition, r.offset): (r.seq, r.customer_id, r.error) for r in CJ.resolve_changed_rows(spark, sf).collect()}
    assert got == exp
    got = {(r.partition, r.offset): r.error for r in CJ.orphan_change_notices(spark, sf).collect()}
    assert got == {k: v[2] for k, v in exp.items() if v[2]}

    start = X.latest(start_rows)
    deleted = {n["object_id"] for n in notes if n["outcome"] == "delete"}
    got = {r.customer_id: (r.id, r.settings_json) for r in CJ.delete_config_by_id(spark, sf).collect()}
    assert got == {c: v for c, v in start.items() if v[0] not in deleted}
    up = dict(start)
    for n in notes:
        row = by_id.get(n["object_id"]) if n["outcome"] == "upsert" else None
        if row is not None and errors[row["id"]] is None:
            up[row["customer_id"]] = (row["id"], row["settings_json"])
    got = {r.customer_id: (r.id, r.settings_json) for r in CJ.upsert_config(spark, sf).collect()}
    assert got == up
    table_ok = all(e is None for e in errors.values())
    got = {r.customer_id: (r.id, r.settings_json) for r in CJ.refresh_config(spark, sf).collect()}
    assert got == (X.latest(now) if table_ok else start)

    final = X.final_configuration(sf)
    valid_latest = X.latest([r for r in now if errors[r["id"]] is None])
    exp = {}
    for c in set(final) | set(valid_latest):
        a, b = final.get(c), valid_latest.get(c)
        if a != b:
            exp[c] = (a[0] if a else None, b[0] if b else None)
    got = {r.customer_id: (r.state_id, r.table_id) for r in CJ.config_state_drift(spark, sf).collect()}
    assert got == exp
    settings = {r.customer_id: r for r in CJ.config_state_settings(spark, sf).collect()}
    assert set(settings) == set(final)
    rec_exp, pkg_exp = {}, {}
    for c, (i, s) in final.items():
        obj = json.loads(s)
        assert settings[c].id == i and settings[c].advertiser_id == obj.get("advertiser_id")
        for x, k in Counter(obj.get("recorder_list") or []).items():
            rec_exp[(c, x)] = k
        for p, v in (obj.get("packagenames") or {}).items():
            pkg_exp[(c, p)] = v
    assert {(r.customer_id, r.recorder): r.occurrences for r in CJ.recorder_assignments(spark, sf).collect()} == rec_exp
    assert {(r.customer_id, r.platform): r.package for r in CJ.package_name_index(spark, sf).collect()} == pkg_exp

    keyed = Counter(model.customer_key(r["value_text"]) for r in X.records(sf))
    exp = {}
    for c, n in keyed.items():
        if c is not None and (c in start) != (c in final):
            exp[c] = ("gained" if c in final else "lost", n)
    assert {r.customer_id: (r.status, r.records) for r in EJ.gate_change_impact(spark, sf).collect()} == exp


def test_as_of_gate(spark, sf):
    start = X.latest(X.config_rows(sf, "customer_config_start"))
    now = X.config_rows(sf, "customer_config")
    table = {r["id"]: (r["customer_id"], r["settings_json"], X.settings_error(r["customer_id"], r["settings_json"]) is None) for r in now}
    ok = all(v[2] for v in table.values())
    notes = X.notifications(sf)
    # Configuration after each arrival instant, by replaying the notifications in order.
    times = sorted({n["arrival_ts"] for n in notes})
    states = []
    state = dict(start)
    i = 0
    for t in times:
        while i < len(notes) and notes[i]["arrival_ts"] <= t:
            state = model.apply_notifications(state, [(notes[i]["outcome"], notes[i]["object_id"])], table, ok)
            i += 1
        states.append((t, set(state)))

    def configured_at(c, t):
        keys = set(start)
        for when, ks in states:
            if when <= t:
                keys = ks
            else:
                break
        return c in keys

    exp = {(n["partition"], n["offset"]) for n in X.normalized(sf)
           if n["customer_id"] is not None and configured_at(n["customer_id"], n["arrival_ts"])}
    got = {(r.partition, r.offset) for r in EJ.events_gated_as_of_config(spark, sf).collect()}
    assert got == exp
    at = datetime(2026, 10, 4, tzinfo=timezone.utc)
    cut = model.apply_notifications(start, [(n["outcome"], n["object_id"]) for n in notes if n["arrival_ts"] <= at], table, ok)
    assert {r.customer_id: (r.id, r.settings_json) for r in CJ.config_state_as_of(spark, sf).collect()} == cut


def test_config_decoding_on_dirty_rows(spark, any_dir):
    for name, snapshot in (("customer_config", "now"), ("customer_config_start", "start")):
        rows = X.config_rows(any_dir, name)
        errors = {r["id"]: X.settings_error(r["customer_id"], r["settings_json"]) for r in rows}
        if name == "customer_config":
            got = {r.id: r.error for r in CJ.decode_customer_config(spark, any_dir).collect()}
            assert got == errors
        got = {r.id: r.error for r in CJ.config_snapshot_validation(spark, any_dir).collect() if r.snapshot == snapshot}
        assert got == {i: e for i, e in errors.items() if e}
    shared = {r.customer_id: (r.rows, list(r.ids), r.kept_id) for r in CJ.shared_customer_rows(spark, any_dir).collect()}
    ids = {}
    for r in X.config_rows(any_dir, "customer_config"):
        if r["customer_id"] is not None:
            ids.setdefault(r["customer_id"], []).append(r["id"])
    assert shared == {c: (len(v), sorted(v), max(v)) for c, v in ids.items() if len(v) >= 2}
