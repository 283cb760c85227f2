"""Running totals and as-of lookups over a total order, without a window that one task computes.

Rows are cut into ranges of the order, balanced by sampling, so a key that holds a large share of
the rows is spread over as many tasks as it fills.  Only one total for each range is carried from
range to range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livegate.streaming.storage import reliable_checkpoint


def running_total(df: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to each row in ``order``.

    Rows that ``order`` does not tell apart are taken in any sequence.  The rows are saved between
    the two steps, because a range partitioning that runs twice can cut its ranges differently.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_value", value.cast("long")).repartitionByRange(parts, *order)
    ranged = reliable_checkpoint(ranged.withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    totals = ranged.groupBy("_range").agg(F.sum("_value").alias("_total"))
    totals = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    running = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.join(F.broadcast(totals), "_range").withColumn(name, F.col("_before") + F.sum("_value").over(running))
    return summed.select(*[c for c in df.columns if c != name], name)


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, since: str, name: str) -> DataFrame:
    """Add ``name``, the version of each row's ``key`` that was in force at the row's time ``at``.

    That is the row of ``versions`` with the same key and the greatest ``since`` not after ``at``, as a
    struct, or NULL if there is none.  ``versions`` has one row for each ``version_key`` and ``since``.
    Versions and rows are put in one order and every row takes the number of the last version before
    it, so the join is on that number and no row meets the other versions of its key.
    """
    placed = lambda df, k, t, kind, column: df.select(
        F.col(k).alias("_key"), F.col(t).alias("_at"), F.lit(kind).alias("_kind"), F.struct(*df.columns).alias(column)
    )
    both = placed(versions, version_key, since, 0, "_version").unionByName(placed(rows, key, at, 1, "_row"), allowMissingColumns=True)
    numbered = running_total(both, ["_key", "_at", "_kind"], F.col("_kind") == 0, "_number")
    found = numbered.where("_kind = 0").select("_number", "_key", F.col("_version").alias(name))
    wanted = numbered.where("_kind = 1").select("_number", "_key", "_row")
    return wanted.join(found, ["_number", "_key"], "left").select("_row.*", name)
