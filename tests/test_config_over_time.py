"""Jobs that need the configuration as it was at every moment, against replays in plain Python."""

from __future__ import annotations

import bisect
import os
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from livegate.operators import config_over_time as T
from livegate.operators.ordered import as_of, running_total
from livegate.plans import config_jobs, event_jobs
from livegate.plans.tables import Tables
from livegate.streaming import storage as S
from tests import expected as X
from tests import model
from tests.test_reports import utc


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


class TableThroughTime:
    """The config table at any instant, from rows ``id, customer_id, settings_json, valid_from, deleted``."""

    def __init__(self, rows):
        self.versions = {}
        for row in rows:
            self.versions.setdefault(row["id"], {})[row["valid_from"]] = row

    def row(self, row_id, at):
        versions = self.versions.get(row_id, {})
        times = sorted(versions)
        n = bisect.bisect_right(times, at)
        return versions[times[n - 1]] if n and not versions[times[n - 1]]["deleted"] else None

    def rows(self, at):
        return [row for row in (self.row(i, at) for i in self.versions) if row]


def error_of(row):
    return X.settings_error(row["customer_id"], row["settings_json"]) if row else "absent"


def states(start, notes, table):
    """The configuration after each notification, applied one at a time."""
    state, out = dict(start), []
    for n in notes:
        if n["outcome"] == "upsert":
            row = table.row(n["object_id"], n["arrival_ts"])
            if error_of(row) is None:
                state = state | {row["customer_id"]: (row["id"], row["settings_json"])}
        elif n["outcome"] == "delete":
            state = {c: v for c, v in state.items() if v[0] != n["object_id"]}
        elif n["outcome"] == "refresh":
            rows = table.rows(n["arrival_ts"])
            if not any(error_of(row) for row in rows):
                state = X.latest(rows)
        out.append(state)
    return out


def history_of(folder):
    rows = X.config_rows(folder, "customer_config_history")
    return TableThroughTime([row | {"valid_from": row["valid_from"].astimezone(timezone.utc)} for row in rows])


def test_config_rows_at_notification(spark, folder):
    table = history_of(folder)
    want = {}
    for n in X.notifications(folder):
        if n["outcome"] == "upsert":
            row = table.row(n["object_id"], n["arrival_ts"])
            known = (row["customer_id"], row["settings_json"], row["valid_from"]) if row else (None, None, None)
            want[n["partition"], n["offset"]] = (n["seq"], n["object_id"], *known, error_of(row))
    got = config_jobs.config_rows_at_notification(spark, folder).collect()
    assert {(r.partition, r.offset): (r.seq, r.object_id, r.customer_id, r.settings_json, utc(r.valid_from), r.error) for r in got} == want
    assert len(got) == len(want) > 50


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"], indirect=True)  # a start table that can be loaded
def test_dropped_event_backfill(spark, folder, scratch):
    notes = X.notifications(folder)
    start = X.latest(X.config_rows(folder, "customer_config_start"))
    after = [start, *states(start, notes, history_of(folder))]
    arrivals = [n["arrival_ts"] for n in notes]
    dropped = [
        n for n in X.normalized(folder)
        if n["customer_id"] in after[-1] and n["customer_id"] not in after[bisect.bisect_right(arrivals, n["arrival_ts"])]
    ]
    want = {(n["partition"], n["offset"]): n for n in dropped}
    rendered = {(r.partition, r.offset): r.value for r in event_jobs.render_events(spark, folder).collect()}
    for _ in range(2):  # a second run replaces what the first one published
        event_jobs.recover_dropped_events(Tables(spark, folder), scratch)
        good, bad = S.published_table(spark, scratch, "recovered").collect(), S.published_table(spark, scratch, "bad").collect()
        assert {(r.partition, r.offset): (r.customer_id, r.value) for r in good} == {
            place: (n["customer_id"], rendered[place]) for place, n in want.items() if n["error"] is None
        }
        assert {(r.partition, r.offset): (r.error, r.value_text) for r in bad} == {
            place: (n["error"], n["value_text"]) for place, n in want.items() if n["error"]
        }
        assert len(good) + len(bad) == len(want) > 0


# A made-up table: row 1 is edited and put back, row 2 is invalid for a while, row 3 moves between customers.
GOOD, OTHER, BAD = "{}", '{"consumer_key": "x"}', "cut {"
VERSIONS = [
    (1, "a", GOOD, 0, False), (1, "a", OTHER, 20, False), (1, "a", GOOD, 30, False),
    (2, "b", GOOD, 0, False), (2, "b", BAD, 20, False), (2, "b", GOOD, 40, False),
    (3, "c", GOOD, 0, False), (3, "a", GOOD, 50, False), (3, "c", GOOD, 60, False), (3, None, None, 80, True), (3, "c", OTHER, 90, False),
]
NOTES = [
    ("upsert", 1, 25), ("refresh", 0, 35), ("upsert", 2, 36), ("delete", 1, 37), ("refresh", 0, 40), ("refresh", 0, 55), ("upsert", 3, 60),
    ("refresh", 0, 61), ("upsert", 3, 85), ("delete", 3, 86), ("refresh", 0, 87), ("upsert", 3, 90), ("delete", 1, 91), ("upsert", 9, 92),
]


def test_every_notification_sees_the_table_of_its_time(spark):
    at = lambda name: F.timestamp_seconds(name).alias(name)
    versions = spark.createDataFrame(VERSIONS, "id long, customer_id string, settings_json string, valid_from long, deleted boolean")
    versions = versions.select("id", "customer_id", "settings_json", at("valid_from"), "deleted")
    rows = [(0, seq, seq, outcome, row_id, t) for seq, (outcome, row_id, t) in enumerate(NOTES, 1)]
    notes = spark.createDataFrame(rows, "partition int, offset long, seq long, outcome string, object_id long, arrival_ts long")
    notes = notes.select("partition", "offset", "seq", "outcome", "object_id", at("arrival_ts"))
    state = spark.createDataFrame([("a", 1, GOOD), ("old", 7, GOOD)], "customer_id string, id long, settings_json string")
    history = T.config_history_as_looked_up(state, notes, versions).collect()

    names = ["id", "customer_id", "settings_json", "valid_from", "deleted"]
    table = TableThroughTime([dict(zip(names, version)) for version in VERSIONS])
    start = {"a": (1, GOOD), "old": (7, GOOD)}
    want = states(start, [dict(zip(["outcome", "object_id", "arrival_ts"], note)) for note in NOTES], table)
    for seq, state in enumerate([start, *want]):
        known = {}
        for r in sorted((r for r in history if r.seq <= seq), key=lambda r: r.seq):
            known[r.customer_id] = (r.after_id, r.after_settings)
        assert {c: v for c, v in known.items() if v[0] is not None} == state, seq


def test_running_total_and_as_of_with_a_hot_key(spark):
    versions = spark.range(0, 1000, 10).select(F.lit("hot").alias("k"), F.col("id").alias("t"), (F.col("id") * 2).alias("v"))
    versions = versions.union(spark.createDataFrame([("a", 5, 1), ("b", 5, 2)], "k string, t long, v long"))
    rows = spark.range(1000).select(F.lit("hot").alias("key"), "id").union(
        spark.createDataFrame([("a", 4), ("a", 5), ("b", 9), ("c", 9), (None, 9)], "key string, id long")
    )
    found = as_of(rows, versions, "key", "id", "k", "t", "was").collect()
    want = {("a", 4): None, ("a", 5): 1, ("b", 9): 2, ("c", 9): None, (None, 9): None} | {("hot", i): i // 10 * 20 for i in range(1000)}
    assert {(r.key, r.id): r.was and r.was.v for r in found} == want and len(found) == len(want)
    total = running_total(spark.range(5000).repartition(7), ["id"], F.col("id"), "total")
    assert [r.total for r in total.orderBy("id").collect()] == [i * (i + 1) // 2 for i in range(5000)]
    assert running_total(spark.range(0), ["id"], F.col("id"), "total").collect() == []


def second_of(ts):
    return ts.replace(microsecond=0)


def saved_versions(folder):
    """``(batch_start, configuration, outcomes)`` of each version, by replaying notifications second by second."""
    state = X.latest(X.config_rows(folder, "customer_config_start"))
    now = X.config_rows(folder, "customer_config")
    errors = {r["id"]: X.settings_error(r["customer_id"], r["settings_json"]) for r in now}
    table = {r["id"]: (r["customer_id"], r["settings_json"], errors[r["id"]] is None) for r in now}
    versions = [(None, state, {})]
    for second, notes in sorted(X.grouped(X.notifications(folder), lambda n: second_of(n["arrival_ts"])).items()):
        after = model.apply_notifications(state, [(n["outcome"], n["object_id"]) for n in notes], table, not any(errors.values()))
        if after != state:
            versions.append((second, after, dict(X.counts(notes, lambda n: n["outcome"]))))
        state = after
    return versions


@pytest.fixture(params=["sf0.001", "sf0.01"])
def valid_folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_config_versions(spark, valid_folder):
    want = saved_versions(valid_folder)
    got = config_jobs.config_version_history(spark, valid_folder).collect()
    assert {r.version: (utc(r.batch_start), r.entries, r.outcomes) for r in got} == {
        n: (second, len(state), outcomes) for n, (second, state, outcomes) in enumerate(want)
    }
    assert len(got) == len(want) > 3
    changes = X.grouped(config_jobs.config_version_deltas(spark, valid_folder).collect(), lambda r: r.version)
    state = {}
    for version, (_, after, _) in enumerate(want):
        kinds = {c: "added" if c not in state else "removed" if c not in after else "replaced"
                 for c in state.keys() | after.keys() if state.get(c) != after.get(c)}
        assert {r.customer_id: (r.change, r.id, r.settings_json) for r in changes[version]} == {
            c: (kind, *after.get(c, (None, None))) for c, kind in kinds.items()
        }
        state = after


def test_event_job_batch_report(spark, valid_folder):
    versions = saved_versions(valid_folder)
    starts = [second for second, _, _ in versions[1:]]
    want = {}
    for second, events in X.grouped(X.normalized(valid_folder), lambda n: second_of(n["arrival_ts"])).items():
        version = bisect.bisect_right(starts, second)
        kept = [n for n in events if n["customer_id"] in versions[version][1]]
        want[second] = (version, len(events), len(kept), sum(n["error"] is not None for n in kept))
    got = event_jobs.event_job_batch_report(spark, valid_folder).collect()
    assert {utc(r.batch_start): tuple(r)[1:] for r in got} == want and len(got) == len(want)
