"""Session settings the JSON rules depend on, and a session builder for local runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A JSON object that repeats a key keeps the last value, at any depth, as the event
# rules require; Spark's VARIANT builder rejects such objects by default.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs out: adaptive execution on, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("livegate")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    return prepare_session(spark)
