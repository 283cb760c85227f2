"""Per-batch operators: record counts, customer groups, audits and gate summaries.

A batch is either a Structured Streaming micro-batch (inside ``foreachBatch``, with
no grouping column) or, over a topic dump, the records of one trigger interval
(grouping column ``batch_start``).  Every operator aggregates first and joins the
small aggregate to the configuration afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livegate.functions.timestamps import utc_second
from livegate.sources.topics import one_per_position


def batch_record_count(raw: DataFrame, copies: bool = True) -> DataFrame:
    """Records (positions) per whole UTC second of arrival: ``batch_start, record_count``.

    ``raw`` has ``partition, offset`` and the arrival ``timestamp``; payloads are not
    read, so unreadable and NULL ones count like any other.  With ``copies=False`` each position
    is in ``raw`` once already, and they need not be brought together to find out.
    """
    positions = raw.select("partition", "offset", utc_second(F.col("timestamp")).alias("batch_start"))
    if copies:
        positions = one_per_position(positions)
    return positions.groupBy("batch_start").agg(F.count(F.lit(1)).alias("record_count"))


def group_by_customer(keyed: DataFrame, by: list[str]) -> DataFrame:
    """Raw payloads of each customer key (NULL included) per group of ``by``, in position order.

    Output: ``*by, customer_id, events ARRAY<STRING>``.  This materializes a whole
    group as one value, so it is meant for bounded groups such as one trigger
    interval of one customer; the pipelines only ever shuffle counts.
    """
    ordered = F.sort_array(F.collect_list(F.struct("partition", "offset", "value_text")))
    return keyed.groupBy(*by, "customer_id").agg(ordered.alias("_events")).select(
        *by, "customer_id", F.transform("_events", lambda e: e["value_text"]).alias("events")
    )


def _configured_flag(df: DataFrame, config: DataFrame) -> DataFrame:
    keys = config.select("customer_id", F.lit(True).alias("_configured"))
    flagged = df.join(keys, "customer_id", "left")
    return flagged.withColumn("configured", F.coalesce(F.col("_configured"), F.lit(False))).drop("_configured")


def gate_figures(normalized: DataFrame, config: DataFrame) -> DataFrame:
    """One row for a batch: ``batch_start, records, kept, quarantined``.

    ``normalized`` holds the batch's events with ``customer_id``, ``error`` and ``arrival_ts``.  Events of
    configured customers are kept, and the bad ones among them are also counted as quarantined.
    """
    per_key = normalized.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("error").alias("bad"), F.min("arrival_ts").alias("first")
    )
    flagged = _configured_flag(per_key, config)
    of = lambda column: F.coalesce(F.sum(F.when(F.col("configured"), F.col(column))), F.lit(0))
    return flagged.agg(
        utc_second(F.min("first")).alias("batch_start"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"),
        of("n").alias("kept"),
        of("bad").alias("quarantined"),
    )


def customer_batch_audit(keyed: DataFrame, config: DataFrame, by: list[str]) -> DataFrame:
    """One row per group of ``by`` and customer key: ``size``, ``configured`` and ``batch_uuid``.

    ``batch_uuid`` is ``_`` followed by a random UUID, different on every row.
    """
    sizes = keyed.groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("size"))
    audited = _configured_flag(sizes, config)
    return audited.select(
        *by, "customer_id", "size", "configured", F.concat(F.lit("_"), F.expr("uuid()")).alias("batch_uuid")
    )


def gate_summary(checked: DataFrame, config: DataFrame, by: list[str]) -> DataFrame:
    """Split records into no-key, unconfigured, kept and kept-but-bad counts per group of ``by``.

    ``checked`` holds ``customer_id`` and the validation ``error`` of each record.
    """
    per_key = checked.groupBy(*by, "customer_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("_bad"),
    )
    flagged = _configured_flag(per_key, config)
    no_key = F.col("customer_id").isNull()
    kept = F.col("configured")
    return flagged.groupBy(*by).agg(
        F.sum("_records").alias("records"),
        F.coalesce(F.sum(F.when(no_key, F.col("_records"))), F.lit(0)).alias("no_key"),
        F.coalesce(F.sum(F.when(~no_key & ~kept, F.col("_records"))), F.lit(0)).alias("unconfigured"),
        F.coalesce(F.sum(F.when(kept, F.col("_records"))), F.lit(0)).alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.col("_bad"))), F.lit(0)).alias("kept_bad"),
    )
