"""Streaming jobs: batch cuts, restarts, replays, failing and quarantining bad events."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from livegate.operators import config as C
from livegate.operators import events as E
from livegate.functions.timestamps import utc_second
from livegate.plans import config_jobs, event_jobs
from livegate.plans.tables import CONFIG_NOW, CONFIG_START, Tables
from livegate.sources.topics import TOPIC_SCHEMA, topic_stream
from livegate.streaming import config_versions
from livegate.streaming import jobs as J
from livegate.streaming import storage as S


def _split_dump(spark, source_path, target_dir, parts):
    """Write a topic dump as ``parts`` files cut by offset order, like successive deliveries."""
    raw = spark.read.schema(TOPIC_SCHEMA).parquet(source_path)
    ordered = sorted(raw.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{target_dir}/part={i:03d}")


def _stream(spark, folder):
    return topic_stream(spark, "parquet", {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}, folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _state_rows(df):
    return sorted((r.customer_id, r.id, r.settings_json) for r in df.collect())


def test_config_sync_matches_batch_however_cut_and_restarted(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    t = Tables(spark, data_dir)
    expected = _state_rows(t.final_configuration())

    incoming = f"{scratch}/incoming"
    _split_dump(spark, t.path("change_records"), f"{scratch}/all", 4)
    versions = J.ConfigVersions(spark, f"{scratch}/config")
    J.load_start_configuration(versions, t.config_table(CONFIG_START))
    fn = J.config_sync_batch(versions, lambda: t.config_table(CONFIG_NOW))
    checkpoint = f"{scratch}/checkpoint"

    # First run sees two deliveries, the restart from the same checkpoint the rest.
    os.makedirs(incoming)
    for i in (0, 1):
        os.rename(f"{scratch}/all/part={i:03d}", f"{incoming}/part={i:03d}")
    _run(J.start(_stream(spark, incoming), fn, checkpoint, available_now=True))
    assert versions.latest() >= 1
    for i in (2, 3):
        os.rename(f"{scratch}/all/part={i:03d}", f"{incoming}/part={i:03d}")
    _run(J.start(_stream(spark, incoming), fn, checkpoint, available_now=True))

    assert _state_rows(versions.read(versions.latest())) == expected
    outcomes = spark.read.parquet(f"{versions.root}_outcomes")
    assert outcomes.agg(F.sum("notifications")).first()[0] == t.notifications().count()


def test_replayed_config_batch_keeps_its_version(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    versions = J.ConfigVersions(spark, f"{scratch}/config")
    J.load_start_configuration(versions, t.config_table(CONFIG_START))
    fn = J.config_sync_batch(versions, lambda: t.config_table(CONFIG_NOW))
    batch = t.records("change_records")
    fn(batch, 0)
    first = _state_rows(versions.read(1))
    fn(batch, 0)
    assert _state_rows(versions.read(1)) == first
    assert versions.complete() == [0, 1]


def test_start_fails_on_invalid_config_rows(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "odd"))
    versions = J.ConfigVersions(spark, f"{scratch}/config")
    with pytest.raises(C.InvalidConfigurationError):
        J.load_start_configuration(versions, t.config_table(CONFIG_START))
    assert versions.complete() == []


# Made-up log events: one bad event of a configured customer, one of an unconfigured one.
GOOD = '{"timestamp":"2026-10-01T00:00:00Z","customerId":"a","type":"T"}'
BAD_CONFIGURED = '{"timestamp":"not a time","customerId":"a","type":"T"}'
BAD_UNCONFIGURED = '{"timestamp":"not a time","customerId":"zz","type":"T"}'


def _batch(spark, payloads):
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, value_text string").withColumn(
        "arrival_ts", F.current_timestamp()
    )


def _config(spark):
    return spark.createDataFrame([("a", 1, "{}")], "customer_id string, id long, settings_json string")


def test_event_batch_fails_before_writing_on_bad_configured_event(spark, scratch):
    paths = J.EventJobPaths(f"{scratch}/events")
    fn = J.event_batch(spark, paths, lambda _: _config(spark), on_error=J.FAIL)
    fn(_batch(spark, [GOOD, BAD_UNCONFIGURED, GOOD]), 0)
    assert spark.read.parquet(paths.batch("output", 0)).count() == 2
    with pytest.raises(J.BadEventError):
        fn(_batch(spark, [GOOD, BAD_CONFIGURED]), 1)
    assert not os.path.exists(paths.batch("output", 1))


def test_event_batch_quarantines_and_replays_without_repeats(spark, scratch):
    paths = J.EventJobPaths(f"{scratch}/events")
    fn = J.event_batch(spark, paths, lambda _: _config(spark), on_error=J.QUARANTINE)
    batch = _batch(spark, [GOOD, BAD_CONFIGURED, BAD_UNCONFIGURED, GOOD])
    fn(batch, 0)
    fn(batch, 0)
    out = spark.read.parquet(paths.table("output"))
    assert out.count() == 2
    bad = spark.read.parquet(paths.table("quarantine")).collect()
    assert [(r.offset, r.error) for r in bad] == [(1, "bad_timestamp")]
    audit = spark.read.parquet(paths.table("audit"))
    assert sorted((r.customer_id, r.size, r.configured) for r in audit.collect()) == [("a", 3, True), ("zz", 1, False)]


def test_activity_job_counts_and_fails_on_bad_record(spark, scratch):
    paths = J.EventJobPaths(f"{scratch}/activity")
    fn = J.activity_batch(spark, paths, on_error=J.FAIL)
    fn(_batch(spark, ['{"timestamp":"t","customer_id":"a","user_id":1}']), 0)
    assert spark.read.parquet(paths.batch("counts", 0)).first().records == 1
    with pytest.raises(J.BadEventError):
        fn(_batch(spark, ['{"customer_id":"a"}']), 1)


def test_archive_replay_replaces_its_own_rows(spark, data_root, scratch):
    raw = Tables(spark, os.path.join(data_root, "sf0.001")).raw_topic("log_records")
    table = f"{scratch}/archive"
    fn = J.archive_batch(table, "customerId", True)
    fn(raw, 0)
    fn(raw, 0)
    fn(raw.limit(0), 1)
    archived = spark.read.parquet(table)
    positions = raw.select("partition", "offset").distinct().count()
    assert archived.count() == positions
    assert archived.select("partition", "offset").distinct().count() == positions


def test_live_pipeline_runs_both_queries_on_a_trigger(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    t = Tables(spark, data_dir)

    def dump(name):
        return topic_stream(spark, "parquet", {"pathGlobFilter": f"{name}.parquet"}, data_dir)

    config_q, event_q = J.start_live_config_pipeline(
        spark,
        dump("log_records"),
        dump("change_records"),
        t.config_table(CONFIG_START),
        lambda: t.config_table(CONFIG_NOW),
        f"{scratch}/live",
        on_error=J.QUARANTINE,
        trigger="1 second",
    )
    try:
        config_q.processAllAvailable()
        event_q.processAllAvailable()
    finally:
        config_q.stop()
        event_q.stop()
    versions = J.ConfigVersions(spark, f"{scratch}/live/config")
    assert _state_rows(versions.read(versions.latest())) == _state_rows(t.final_configuration())
    out = spark.read.parquet(f"{scratch}/live/events/output")
    assert out.select("partition", "offset").distinct().count() == out.count()
    allowed = {r.customer_id for r in t.start_configuration.collect()} | {
        r.customer_id for r in t.final_configuration().collect()
    }
    assert {r.customer_id for r in out.select("customer_id").distinct().collect()} <= allowed


def test_records_delivered_again_or_out_of_order_count_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    t = Tables(spark, data_dir)
    _split_dump(spark, t.path("change_records"), f"{scratch}/changes", 3)
    _split_dump(spark, t.path("log_records"), f"{scratch}/logs", 2)
    versions = J.ConfigVersions(spark, f"{scratch}/config")
    J.load_start_configuration(versions, t.config_table(CONFIG_START))
    sync = J.config_sync_batch(versions, lambda: t.config_table(CONFIG_NOW))
    archive = J.archive_batch(f"{scratch}/archive", "customerId", True)

    def deliver(topic, part, name):
        shutil.copytree(f"{scratch}/{topic}/part={part:03d}", f"{scratch}/{topic}-in/{name}")

    def drain():
        _run(J.start(_stream(spark, f"{scratch}/changes-in"), sync, f"{scratch}/c1", available_now=True))
        raw = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/logs-in")
        _run(J.start(raw, archive, f"{scratch}/c2", available_now=True))

    # The newest part arrives first, and the oldest part a second time at the end.
    for name, (changes, logs) in enumerate([(2, 1), (0, 0), (1, 1), (0, 0)]):
        deliver("changes", changes, f"delivery-{name}")
        deliver("logs", logs, f"delivery-{name}")
        drain()

    assert _state_rows(versions.read(versions.latest())) == _state_rows(t.final_configuration())
    outcomes = spark.read.parquet(f"{versions.root}_outcomes")
    assert outcomes.agg(F.sum("notifications")).first()[0] == t.notifications().count()
    archived = spark.read.parquet(f"{scratch}/archive").select("partition", "offset")
    assert archived.count() == archived.distinct().count() == t.records().select("partition", "offset").distinct().count()


def test_sync_job_saves_the_versions_that_the_history_lists(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(config_versions, "VERSIONS_PER_COPY", 3)
    data_dir = scratch
    for name in (CONFIG_NOW, CONFIG_START):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", scratch)
    # A few seconds are enough: the first ones, which change nothing, and some that save a version.
    changes = spark.read.parquet(f"{data_root}/sf0.001/change_records.parquet").withColumn("second", utc_second(F.col("timestamp")))
    saving = config_jobs.config_version_history(spark, f"{data_root}/sf0.001").where("version > 0").orderBy("version").limit(7)
    some = saving.select("batch_start").union(changes.select("second").distinct().orderBy("second").limit(3)).distinct()
    some = [r.batch_start for r in some.collect()]
    changes.where(F.col("second").isin(some)).drop("second").coalesce(1).write.parquet(f"{scratch}/change_records.parquet")
    t = Tables(spark, data_dir)
    versions = J.ConfigVersions(spark, f"{scratch}/config")
    J.load_start_configuration(versions, t.config_table(CONFIG_START))
    fn = J.config_sync_batch(versions, lambda: t.config_table(CONFIG_NOW))
    records = t.distinct_records("change_records").withColumn("second", utc_second(F.col("arrival_ts"))).persist()
    seconds = [r.second for r in records.select("second").distinct().orderBy("second").collect()]
    for batch_id, second in enumerate(seconds):
        fn(records.where(F.col("second") == second).drop("second"), batch_id)
    fn(records.where(F.col("second") == seconds[0]).drop("second"), 0)  # a replay adds no version

    saved = versions.report().orderBy("version").collect()
    listed = config_jobs.config_version_history(spark, data_dir).orderBy("version").collect()
    assert [r.batch_id is None or seconds[r.batch_id] for r in saved] == [r.batch_start or True for r in listed]
    assert 4 < len(saved) < len(seconds) + 1
    assert [r.outcomes for r in saved] == [r.outcomes for r in listed]
    assert [sum(r.growth for r in saved[: n + 1]) for n in range(len(saved))] == [r.entries for r in listed]
    deltas = config_jobs.config_version_deltas(spark, data_dir).collect()
    state = {}
    for n, row in enumerate(saved):  # every version can be restored, whether copied or kept as changes
        for d in (d for d in deltas if d.version == n):
            state[d.customer_id] = (d.customer_id, d.id, d.settings_json)
        assert _state_rows(versions.read(row.version)) == sorted(v for v in state.values() if v[1] is not None)
    copies = S.child_numbers(spark, versions.root, "version=")
    assert len(copies) == 1 + (len(saved) - 1) // 3
    written = spark.read.parquet(f"{versions.root}_changes").count()
    assert written == sum(d.version > 0 for d in deltas)


def test_event_batch_reports_its_figures_and_keeps_its_version(spark, scratch):
    versions, paths = J.ConfigVersions(spark, f"{scratch}/config"), J.EventJobPaths(f"{scratch}/events")
    versions.save(_config(spark), 0)
    fn = J.event_batch(spark, paths, J.pinned_versions(spark, versions, paths), on_error=J.QUARANTINE)
    batch = _batch(spark, [GOOD, BAD_CONFIGURED, BAD_UNCONFIGURED, GOOD]).persist()
    fn(batch, 0)
    first = spark.read.parquet(paths.table("report")).collect()
    assert [tuple(r)[1:] for r in first] == [(0, 4, 3, 1, 0)]  # version, records, kept, quarantined, batch
    versions.save(_config(spark).limit(0), 1)
    fn(batch, 0)  # a replay gates as before
    assert spark.read.parquet(paths.table("report")).collect() == first
    fn(batch, 1)
    assert sorted(tuple(r)[1:] for r in spark.read.parquet(paths.table("report")).collect()) == [(0, 4, 3, 1, 0), (1, 4, 0, 0, 1)]


def test_export_fails_before_writing_unless_bad_events_go_aside(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(J.BadEventError):
        event_jobs.export_configured_events(t, f"{scratch}/export")
    assert not os.path.exists(f"{scratch}/export")
    event_jobs.export_configured_events(t, f"{scratch}/export", J.QUARANTINE)
    table = lambda name: S.published_table(spark, f"{scratch}/export", name)
    kept = E.gate_by_config(E.normalize_events(t.records()), t.start_configuration)
    assert table("events").count() == kept.where("error IS NULL").count()
    assert table("bad").count() == kept.where("error IS NOT NULL").count() > 0
    total = t.distinct_records().count()
    assert table("counts").agg(F.sum("record_count")).first()[0] == table("audit").agg(F.sum("size")).first()[0] == total
