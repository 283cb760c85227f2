"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from livegate.plans.tables import CONFIG_SCHEMA
from livegate.session import prepare_session
from livegate.sources.topics import TOPIC_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("livegate-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="livegate-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def small_tables(spark):
    """Folder with a few made-up log records and the configuration of the customers ``a`` and ``b``."""
    event = '{"timestamp":"2026-10-01T00:00:0%dZ","customerId":"%s","type":"T","context":"[%d, 2]"}'
    payloads = [event % (i % 3, "aabz"[i % 4], i) for i in range(12)]
    payloads += [None, "", "{", '{"customerId":null}', '{"timestamp":"soon","customerId":"a","type":"T"}', '{"customerId":"z"}', payloads[0]]
    arrived = datetime(2026, 10, 1, tzinfo=timezone.utc)
    rows = [("log", i % 2, i, None, None if p is None else p.encode(), arrived + timedelta(milliseconds=400 * i), 0) for i, p in enumerate(payloads)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows + rows[3:6], TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/log_records.parquet")  # three positions come twice
    config = [(1, "a", "{}"), (2, "b", "{}"), (3, "a", "{}")]
    spark.createDataFrame(config, CONFIG_SCHEMA).coalesce(1).write.parquet(f"{folder}/customer_config_start.parquet")
    return folder
