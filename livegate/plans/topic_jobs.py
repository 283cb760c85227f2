"""Jobs about the topic dumps themselves: positions, copies, gaps, payload health, batches.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.functions import payload as P
from livegate.functions.columns import settled
from livegate.functions.timestamps import utc_second
from livegate.operators import batches as B
from livegate.operators import events as E
from livegate.plans.tables import ACTIVITY_TOPIC, LOG_TOPIC, Tables
from livegate.sources.topics import one_per_position


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions the log dump holds more than once, and how many rows each has."""
    raw = Tables(spark, data_dir).raw_topic(LOG_TOPIC)
    counts = raw.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= 2)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct positions and missing offsets."""
    raw = Tables(spark, data_dir).raw_topic(LOG_TOPIC).select("partition", "offset")
    per = raw.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("positions"),
    )
    return per.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions"))


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload texts found at two or more positions (producer retries).

    Texts are grouped by a SHA-256 digest together with their length instead of by
    the text itself, so the shuffle carries 40 bytes per record instead of the
    payload.
    """
    t = Tables(spark, data_dir)
    text = F.col("value_text")
    keyed = E.with_customer_key(t.records(LOG_TOPIC).where(text.isNotNull()))
    per_position = one_per_position(
        keyed.select(
            "partition",
            "offset",
            "arrival_ts",
            F.sha2(text, 256).alias("_digest"),
            F.length(text).alias("_length"),
            "customer_id",
        )
    )
    first = F.min(F.struct("arrival_ts", "partition", "offset", "customer_id")).alias("_first")
    groups = per_position.groupBy("_digest", "_length").agg(F.count(F.lit(1)).alias("copies"), first)
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        F.col("_first.customer_id").alias("customer_id"),
    )


def undecodable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records whose payload cannot be read as a JSON object, with the reason."""
    raw = Tables(spark, data_dir).raw_topic(LOG_TOPIC)
    text = P.utf8_text(F.col("value"))
    problem = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~P.utf8_ok(F.col("value")), F.lit("not_utf8"))
        .when(P.parse_object(text, []).isNull(), F.lit("not_object"))
    )
    checked = settled(raw.select("partition", "offset", problem.alias("problem"), text.alias("value_text")))
    return one_per_position(checked.where(F.col("problem").isNotNull()))


def batch_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records per one-second arrival batch, whatever their payload."""
    return B.batch_record_count(Tables(spark, data_dir).raw_topic(LOG_TOPIC))


def user_activity_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records per one-second arrival batch, before extraction."""
    return B.batch_record_count(Tables(spark, data_dir).raw_topic(ACTIVITY_TOPIC))


def group_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads of each customer key within each one-second batch, in position order."""
    t = Tables(spark, data_dir)
    keyed = E.with_customer_key(t.records(LOG_TOPIC))
    per_position = one_per_position(
        keyed.select(
            "partition", "offset", utc_second(F.col("arrival_ts")).alias("batch_start"), "customer_id", "value_text"
        )
    )
    return B.group_by_customer(per_position, ["batch_start"])


def customer_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group size, configured flag and a correlation id per one-second batch and customer key."""
    t = Tables(spark, data_dir)
    keyed = E.with_customer_key(t.records(LOG_TOPIC))
    per_position = one_per_position(
        keyed.select("partition", "offset", utc_second(F.col("arrival_ts")).alias("batch_start"), "customer_id")
    )
    return B.customer_batch_audit(per_position, t.start_configuration, ["batch_start"])


def batch_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-second batch: records without key, unconfigured, kept, and kept but bad."""
    t = Tables(spark, data_dir)
    checked = E.normalize_events(t.records(LOG_TOPIC), extra=["arrival_ts"]).select(
        "customer_id", "error", utc_second(F.col("arrival_ts")).alias("batch_start")
    )
    return B.gate_summary(checked, t.start_configuration, ["batch_start"])


# Reference SQL (DuckDB, tables as views of their names) for the queries it can state.
REDELIVERED_RECORDS_SQL = """
SELECT "partition", "offset", count(*) AS rows
FROM log_records GROUP BY "partition", "offset" HAVING count(*) >= 2
"""

OFFSET_GAP_REPORT_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS positions,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM log_records GROUP BY "partition"
"""

BATCH_RECORD_COUNT_SQL = """
SELECT make_timestamp(us - us % 1000000) AS batch_start, count(*) AS record_count
FROM (SELECT DISTINCT "partition", "offset", epoch_us("timestamp") AS us FROM log_records)
GROUP BY 1
"""

USER_ACTIVITY_BATCH_COUNTS_SQL = """
SELECT make_timestamp(us - us % 1000000) AS batch_start, count(*) AS record_count
FROM (SELECT DISTINCT "partition", "offset", epoch_us("timestamp") AS us FROM activity_records)
GROUP BY 1
"""
