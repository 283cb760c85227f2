"""Jobs over the config snapshots and the change topic.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The only
driver-side step is the validity check of the start snapshot, which a full load
needs before anything can be gated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.operators import config as C
from livegate.operators import config_over_time as T
from livegate.plans.tables import CONFIG_NOW, CONFIG_START, Tables
from livegate.streaming.config_versions import ConfigVersions
from livegate.streaming.storage import new_work_dir

log = logging.getLogger(__name__)

# Instant at which config_state_as_of looks at the configuration by default.
DEFAULT_AS_OF = "2026-10-04T00:00:00Z"


def config_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole current config table, unfiltered."""
    return Tables(spark, data_dir).config_table(CONFIG_NOW)


def decode_customer_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed settings of every current config row, or the reason it is invalid."""
    return C.decode_customer_config(Tables(spark, data_dir).config_table(CONFIG_NOW))


def latest_config_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-id row of each customer of the current table, settings unchecked."""
    return C.latest_config_per_customer(Tables(spark, data_dir).config_table(CONFIG_NOW))


def config_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration at start, saved as version 0; raises when the start snapshot has an invalid row."""
    versions = ConfigVersions(spark, f"{new_work_dir(spark, 'config_snapshot_load')}/config")
    versions.save_start(Tables(spark, data_dir).start_configuration)
    return versions.read(0)


def config_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of either snapshot that would abort a full load (settings never shown)."""
    t = Tables(spark, data_dir)
    now = C.invalid_rows(t.config_table(CONFIG_NOW)).select(F.lit("now").alias("snapshot"), "*")
    start = C.invalid_rows(t.config_table(CONFIG_START)).select(F.lit("start").alias("snapshot"), "*")
    return now.unionByName(start)


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table name, row id and action of every change notification, or malformed."""
    decoded = C.decode_notifications(Tables(spark, data_dir).notifications())
    return decoded.drop("arrival_ts")


def classify_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every change notification; a bad one is a skip reason, never a failure."""
    return Tables(spark, data_dir).classified().drop("arrival_ts")


def notification_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change notifications per outcome."""
    classified = Tables(spark, data_dir).classified()
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("notifications"))


def _resolved(t: Tables) -> DataFrame:
    upserts = t.classified().where(F.col("outcome") == C.UPSERT)
    return C.resolve_changed_rows(upserts, t.config_table(CONFIG_NOW))


def resolve_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row named by each upsert, or why it cannot be used."""
    return _resolved(Tables(spark, data_dir))


def config_rows_at_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The config row named by each upsert as it was when the notification arrived, or why it could not be used."""
    t = Tables(spark, data_dir)
    return T.config_rows_at_notification(t.classified().where(F.col("outcome") == C.UPSERT), t.config_versions())


def orphan_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts whose row is gone from the table or invalid (settings not shown)."""
    resolved = _resolved(Tables(spark, data_dir))
    return resolved.where(F.col("error").isNotNull()).select("partition", "offset", "seq", "object_id", "error")


def delete_config_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration at start minus every entry whose row id a delete names."""
    t = Tables(spark, data_dir)
    deletes = t.classified().where(F.col("outcome") == C.DELETE)
    return C.delete_config_by_id(t.start_configuration, deletes)


def upsert_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration at start with every usable upsert applied (deletes ignored)."""
    t = Tables(spark, data_dir)
    return C.upsert_config(t.start_configuration, _resolved(t))


def refresh_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full reload of the current table, or the configuration at start if it has invalid rows.

    The invalid rows of the reloaded table are listed by ``config_snapshot_validation``.
    """
    t = Tables(spark, data_dir)
    table = t.config_table(CONFIG_NOW)
    count, folder = C.report_invalid_rows(table)
    if count:
        log.warning("refresh keeps the configuration at start; the table has %d invalid rows, listed in %s", count, folder)
    return C.refresh_config(t.start_configuration, table)


def apply_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration after every notification, applied in order to the one at start."""
    return Tables(spark, data_dir).final_configuration()


def apply_config_changes_lenient_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`apply_config_changes`, a ``*`` REFRESH without an id also reloading."""
    return Tables(spark, data_dir).final_configuration(refresh_requires_id=False)


def config_state_as_of(spark: SparkSession, data_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """The configuration after the notifications that had arrived by the instant ``at``."""
    t = Tables(spark, data_dir)
    cut = C.notifications_until(t.classified(), F.to_timestamp(F.lit(at)))
    return C.apply_config_changes(t.start_configuration, cut, t.config_table(CONFIG_NOW))


def config_state_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-secret settings of the final configuration, one row per customer."""
    return C.public_settings(Tables(spark, data_dir).final_configuration())


def recorder_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorders each configured customer uses, with how often each is listed."""
    settings = C.public_settings(Tables(spark, data_dir).final_configuration())
    exploded = settings.select("customer_id", F.explode("recorder_list").alias("recorder"))
    return exploded.groupBy("customer_id", "recorder").agg(F.count(F.lit(1)).alias("occurrences"))


def package_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application package names of the final configuration, by customer and platform."""
    settings = C.public_settings(Tables(spark, data_dir).final_configuration())
    return settings.select("customer_id", F.explode("packagenames").alias("platform", "package"))


def shared_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers owning two or more rows of the current table, with the row a full load keeps."""
    table = Tables(spark, data_dir).config_table(CONFIG_NOW)
    grouped = table.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.max("id").alias("kept_id"),
    )
    return grouped.where(F.col("rows") >= 2)


def config_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed or changed between the start snapshot and the current table."""
    t = Tables(spark, data_dir)
    start = t.config_table(CONFIG_START).select(
        "id", F.col("customer_id").alias("old_customer_id"), F.col("settings_json").alias("_old_settings"),
        F.lit(True).alias("_in_start"),
    )
    now = t.config_table(CONFIG_NOW).select(
        "id", F.col("customer_id").alias("new_customer_id"), F.col("settings_json").alias("_new_settings"),
        F.lit(True).alias("_in_now"),
    )
    both = start.join(now, "id", "full_outer")
    status = (
        F.when(F.col("_in_start").isNull(), F.lit("added"))
        .when(F.col("_in_now").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = (
        F.col("_in_start").isNull()
        | F.col("_in_now").isNull()
        | ~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id"))
        | ~F.col("_old_settings").eqNullSafe(F.col("_new_settings"))
    )
    settings_changed = F.when(
        F.col("_in_start").isNotNull() & F.col("_in_now").isNotNull(),
        ~F.col("_old_settings").eqNullSafe(F.col("_new_settings")),
    )
    return both.where(differs).select(
        "id", status.alias("status"), "old_customer_id", "new_customer_id", settings_changed.alias("settings_changed")
    )


def config_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose kept configuration differs from what the current table's valid rows imply."""
    t = Tables(spark, data_dir)
    state = t.final_configuration().select(
        "customer_id", F.col("id").alias("state_id"), F.col("settings_json").alias("_state_settings")
    )
    valid = C.with_row_error(t.config_table(CONFIG_NOW)).where(F.col("error").isNull())
    table = C.latest_config_per_customer(valid).select(
        "customer_id", F.col("id").alias("table_id"), F.col("settings_json").alias("_table_settings")
    )
    both = state.join(table, "customer_id", "full_outer")
    differs = ~F.col("state_id").eqNullSafe(F.col("table_id")) | ~F.col("_state_settings").eqNullSafe(
        F.col("_table_settings")
    )
    return both.where(differs).select("customer_id", "state_id", "table_id")


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every effective change to the configuration as notifications apply, with old and new row ids."""
    t = Tables(spark, data_dir)
    return C.config_change_log(t.start_configuration, t.classified(), t.config_table(CONFIG_NOW))


def _version_changes(t: Tables) -> DataFrame:
    history = C.config_history(t.start_configuration, t.classified(), t.config_table(CONFIG_NOW))
    return T.version_changes(history, t.classified().select("seq", F.col("arrival_ts").alias("at")))


def config_version_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers that each configuration version adds, removes or replaces, with batches of one second."""
    return _version_changes(Tables(spark, data_dir)).drop("batch_start")


def config_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration version with its batch of one second, its size and the batch's outcomes."""
    t = Tables(spark, data_dir)
    return T.version_report(_version_changes(t), t.classified())


# Reference SQL (DuckDB, tables as views of their names) for the queries it can state.
CONFIG_TABLE_SCAN_SQL = "SELECT id, customer_id, settings_json FROM customer_config"

LATEST_CONFIG_PER_CUSTOMER_SQL = """
SELECT customer_id, max(id) AS id, arg_max(settings_json, id) AS settings_json
FROM customer_config WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SHARED_CUSTOMER_ROWS_SQL = """
SELECT customer_id, count(*) AS rows, list_sort(list(id)) AS ids, max(id) AS kept_id
FROM customer_config WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
"""

CONFIG_SNAPSHOT_DIFF_SQL = """
SELECT coalesce(s.id, n.id) AS id,
  CASE WHEN s.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS status,
  s.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
  CASE WHEN s.id IS NOT NULL AND n.id IS NOT NULL
       THEN s.settings_json IS DISTINCT FROM n.settings_json END AS settings_changed
FROM customer_config_start s FULL OUTER JOIN customer_config n ON s.id = n.id
WHERE s.id IS NULL OR n.id IS NULL
   OR s.customer_id IS DISTINCT FROM n.customer_id
   OR s.settings_json IS DISTINCT FROM n.settings_json
"""
