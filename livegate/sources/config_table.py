"""The customer config table, from a relational database or from Parquet snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONFIG_COLUMNS = ["id", "customer_id", "settings_json"]


def read_config_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "customer_config",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read the whole config table over JDBC, split into ``num_partitions`` ranges of ``id``.

    The id bounds come from one small ``min/max`` query; each range is then read
    by its own task.  Rows are returned unordered and unfiltered.  Each range is
    its own statement, so the database should serve them from one snapshot (for
    example a read-only replica or a snapshot-isolated session) when the table can
    change during the read.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props).select(*CONFIG_COLUMNS)
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    ).select(F.col("id").cast("long"), "customer_id", "settings_json")
