"""Message-topic records, in batch (topic dumps) and as streams.

A topic dump holds the usual message-source columns.  A record is one position
``(partition, offset)``; a dump can hold a position more than once as identical
rows, so every operator ends with :func:`one_per_position` on the narrowest
projection it needs.  Because copies are identical, anything derived from a row is
identical across its copies, and the de-duplicating shuffle then carries only the
derived columns instead of whole payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livegate.functions.payload import utf8_text
from livegate.streaming.storage import reliable_checkpoint

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), False),
    ]
)

POSITION = ["partition", "offset"]
RECORDS_PER_TASK = 50_000  # that are parsed; some seconds of work


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (Parquet) with the declared source schema; nothing is inferred."""
    return spread_narrow_scan(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def spread_narrow_scan(raw: DataFrame) -> DataFrame:
    """Hash-partition records by position unless they already come in many small splits.

    Parsing JSON is the costliest step, and a split holds whole row groups however many records those
    have, so a dump stored as a few large files, or a micro-batch of a topic with few partitions, would
    be parsed in a few long tasks.  Then the raw rows are spread by ``(partition, offset)`` over as many
    tasks as their number asks for, so that a task stays short whatever the size of the topic; the
    de-duplication by position that every operator ends with reuses that partitioning, so it adds no
    second shuffle.  A scan over many small files is left as it is, and its operators shuffle only the
    narrow derived columns.  The records of each split are counted first, which reads no payload.
    """
    spark = raw.sparkSession
    cores = spark.sparkContext.defaultParallelism
    filled, records, largest = _split_sizes(raw)
    if filled >= cores and largest <= RECORDS_PER_TASK:
        return raw
    tasks = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-records // RECORDS_PER_TASK))
    return raw.repartition(tasks, *POSITION)


def _split_sizes(df: DataFrame) -> tuple[int, int, int]:
    """How many splits hold rows, their rows, and those of the largest."""
    splits = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("n"))
    return tuple(n or 0 for n in splits.agg(F.count("n"), F.sum("n"), F.max("n")).first())


def spread_large_splits(table: DataFrame, key: str) -> DataFrame:
    """``table``, spread by ``key`` if a split holds more rows than one task should parse."""
    _, rows, largest = _split_sizes(table)
    if largest <= RECORDS_PER_TASK:
        return table
    return table.repartition(max(table.sparkSession.sparkContext.defaultParallelism, -(-rows // RECORDS_PER_TASK)), key)


def topic_records(raw: DataFrame) -> DataFrame:
    """Project raw topic rows to ``partition, offset, value_text, arrival_ts``.

    ``value_text`` is the payload decoded as UTF-8 with invalid bytes replaced by
    U+FFFD; a NULL payload stays NULL.  Copies of a position are not removed here.
    """
    return raw.select(
        "partition",
        "offset",
        utf8_text(F.col("value")).alias("value_text"),
        F.col("timestamp").alias("arrival_ts"),
    )


def one_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per record position.

    Spark removes copies within each map task first; the key is unique per record, so
    no partition of the shuffle can be skewed.
    """
    return df.dropDuplicates(POSITION)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record position of a topic dump (``log_stream_source`` in batch form)."""
    return one_per_position(topic_records(read_topic_dump(spark, path)))


def number_in_order(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3, ... in the total order ``order`` without a single-task window.

    Rows are range-partitioned on the order (balanced by sampling whatever the key
    skew), sorted within each range, and numbered locally with
    ``monotonically_increasing_id``, whose upper bits hold the partition index.  The
    row counts of the ranges, one small row per partition, give each range its
    starting number through a broadcast join whose size is bounded by the number of
    partitions.  The rows are saved between the two steps: a range partitioning that
    runs twice can cut its ranges differently.  ``order`` must be unique per row for the numbering to be
    reproducible.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = (
        reliable_checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
        .withColumn("_range", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_range",
        (F.sum("_n").over(_running_by("_range")) - F.col("_n")).alias("_start"),
    )
    return (
        local.join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_start") + F.col("_local") + F.lit(1))
        .drop("_mid", "_range", "_local", "_start")
    )


def _running_by(col: str):
    # The frame covers the per-partition size table only (one row per partition).
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Change-topic records numbered by ``seq`` in application order.

    The order is arrival time, then partition, then offset.  Columns:
    ``partition, offset, seq, value_text, arrival_ts``.
    """
    records = read_records(spark, path)
    numbered = number_in_order(records, ["arrival_ts", "partition", "offset"])
    return numbered.select("partition", "offset", "seq", "value_text", "arrival_ts")


def topic_stream(
    spark: SparkSession,
    source_format: str,
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read a topic as a stream of ``partition, offset, value_text, arrival_ts``.

    With ``source_format="kafka"`` the options go to the Kafka source
    (``kafka.bootstrap.servers``, ``subscribe``; ``startingOffsets`` defaults to
    ``earliest``).  Any other format reads files of the topic-dump schema from
    ``path``, which is how topic dumps are replayed as streams.  The schema is
    declared, never inferred.
    """
    options = dict(options or {})
    if source_format == "kafka":
        options.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**options).load()
        raw = raw.select("partition", "offset", "value", "timestamp")
    else:
        reader = spark.readStream.format(source_format).schema(TOPIC_SCHEMA).options(**options)
        raw = reader.load(path)
    return topic_records(raw)


def event_stream_source(
    spark: SparkSession, source_format: str, options: dict[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """The log-event topic as a stream of records (see :func:`topic_stream`).

    With Kafka, starting offsets are taken from ``options`` when given, else the
    earliest; the checkpoint of the query that reads it decides where a restart
    resumes.
    """
    return topic_stream(spark, source_format, options, path)


def notification_stream_source(
    spark: SparkSession, source_format: str, options: dict[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """The config-change topic as a stream of records, read from the earliest offset on first start.

    It is read by its own query with its own checkpoint, so notifications are
    never split between instances of the event job.
    """
    options = dict(options or {})
    if source_format == "kafka":
        options["startingOffsets"] = "earliest"
    return topic_stream(spark, source_format, options, path)
