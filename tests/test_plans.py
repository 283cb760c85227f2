"""Physical plans: everything stays in the JVM and scans read only what they need."""

from __future__ import annotations

import inspect
import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from livegate.plans import config_jobs, event_jobs, topic_jobs
from livegate.plans.tables import Tables
from livegate.sources import topics
from livegate.sources.topics import number_in_order
from livegate.streaming.storage import published_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _jobs():
    for module in (event_jobs, config_jobs, topic_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_in_plans(spark, data_root, name, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, name


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(event_jobs.normalize_events(spark, data_dir))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in plan
    plan = _plan(event_jobs.late_event_report(spark, data_dir))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary,timestamp:timestamp>" in plan
    plan = _plan(config_jobs.latest_config_per_customer(spark, data_dir))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_timestamp_text_is_taken_from_the_payload_once(spark, small_tables):
    plan = event_jobs.normalize_events(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"try_variant_get\(_obj#\d+\.timestamp, \$, StringType", plan)) == 1


def test_export_reads_its_tables_once(spark, small_tables, scratch, monkeypatch):
    plans, publish = {}, event_jobs.publish_tables

    def watched(session, folder, tables):
        plans.update({name: df._jdf.queryExecution().optimizedPlan().toString() for name, df in tables.items()})
        publish(session, folder, tables)

    monkeypatch.setattr(event_jobs, "publish_tables", watched)
    event_jobs.export_configured_events(Tables(spark, small_tables), scratch, on_error="quarantine")
    for name, plan in plans.items():
        assert "InMemoryRelation" in plan and "Relation [" not in plan.replace("InMemoryRelation [", ""), name
    assert plans["counts"].count("Aggregate [") == 1  # positions are known to be there once

    read = lambda name: published_table(spark, scratch, name)
    assert sorted(r.offset for r in read("events").collect()) == [0, 1, 2, 4, 5, 6, 8, 9, 10, 18]
    assert [(r.offset, r.customer_id, r.error) for r in read("bad").collect()] == [(16, "a", "bad_timestamp")]
    assert [r.record_count for r in read("counts").orderBy("batch_start").collect()] == [3, 2, 3, 2, 3, 2, 3, 1]
    audit = read("audit").groupBy("customer_id", "configured").agg(F.sum("size").alias("n")).collect()
    assert {(r.customer_id, r.configured, r.n) for r in audit} == {("a", True, 8), ("b", True, 3), ("z", False, 4), (None, False, 4)}


def test_records_are_parsed_in_short_tasks_however_they_are_stored(spark, monkeypatch):
    monkeypatch.setattr(topics, "RECORDS_PER_TASK", 1000)
    position = [F.lit(0).alias("partition"), F.col("id").alias("offset")]
    cores = spark.sparkContext.defaultParallelism
    even = spark.range(0, 40_000, 1, 2 * cores).select(*position)
    one_large = spark.range(0, 20_000, 1, 1).union(spark.range(20_000, 40_000, 1, 400)).select(*position)
    for records in (even, one_large):
        spread = topics.spread_narrow_scan(records)
        tasks = spread.groupBy(F.spark_partition_id()).count()
        total, longest = tasks.agg(F.sum("count"), F.max("count")).first()
        assert total == 40_000 and longest < 1500
    small = spark.range(0, 1000, 1, 2 * cores).select(*position)
    assert topics.spread_narrow_scan(small) is small
    assert topics.spread_narrow_scan(small.limit(0)).count() == 0


def test_settings_are_parsed_in_short_tasks_however_they_are_stored(spark, scratch, monkeypatch):
    monkeypatch.setattr(topics, "RECORDS_PER_TASK", 1000)
    rows = spark.range(20_000).select("id", F.lit("a").alias("customer_id"), F.lit("{}").alias("settings_json"))
    for name, n in (("large", 20_000), ("small", 500), ("empty", 0)):
        rows.where(F.col("id") < n).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        table = Tables(spark, scratch).config_table(name)
        tasks = table.groupBy(F.spark_partition_id()).count()
        total, longest = tasks.agg(F.sum("count"), F.max("count")).first()
        assert (total or 0) == n and (longest or 0) < 1500


def test_numbers_in_order_are_unique_at_a_million_rows(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("place"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    numbered = number_in_order(rows, ["place"])
    got = numbered.agg(F.count_distinct("seq").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"), F.min(F.length("payload")).alias("chars")).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000, 64)
