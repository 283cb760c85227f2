"""The configuration as it was at every moment, from the history of the config table.

A lookup or a reload sees the table as it stood when the notification arrived, so an edit that was
changed back, moved or deleted later still had its effect.  ``versions`` are rows of the history:
``id, customer_id, settings_json, valid_from, deleted``, one for each time a row was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livegate.functions.timestamps import utc_second
from livegate.operators import config as C
from livegate.operators.ordered import as_of, running_total
from livegate.streaming.storage import reliable_checkpoint

RESOLVED = ["partition", "offset", "seq", "object_id", "customer_id", "settings_json", "valid_from", "error"]


def table_versions(history: DataFrame) -> DataFrame:
    """The versions of every config row, each once."""
    return history.dropDuplicates(["id", "valid_from"])


def config_rows_at_notification(upserts: DataFrame, versions: DataFrame) -> DataFrame:
    """The config row that each upsert found when it arrived.

    ``upserts`` are classified notifications with ``arrival_ts``.  Adds ``customer_id, settings_json,
    valid_from`` of the version in force then, also when it is invalid, and ``error``: ``absent`` when
    the row did not exist or was deleted, else the error of :func:`~livegate.operators.config.with_row_error`.
    """
    rows = upserts.select("partition", "offset", "seq", "object_id", "arrival_ts")
    found = as_of(rows, versions, "object_id", "arrival_ts", "id", "valid_from", "_version")
    there = ~F.coalesce(F.col("_version.deleted"), F.lit(True))
    parts = [F.when(there, F.col(f"_version.{c}")).alias(c) for c in ("customer_id", "settings_json", "valid_from")]
    checked = C.with_row_error(found.select("partition", "offset", "seq", "object_id", there.alias("_there"), *parts))
    return checked.withColumn("error", F.when(F.col("_there"), F.col("error")).otherwise(C.ABSENT_ROW)).select(*RESOLVED)


def _in_force(versions: DataFrame) -> DataFrame:
    """Rows of the table with the times they stood there: ``since``, ``until`` (NULL: to this day) and ``error``."""
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    stood = versions.withColumn("until", until).where(~F.col("deleted"))
    return C.with_row_error(stood.select("id", "customer_id", "settings_json", F.col("valid_from").alias("since"), "until"))


def _with_refreshes_before(classified: DataFrame, stood: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Everything a reload can follow, and the reloads that take effect.

    The first has ``seq`` for a notification or ``customer_id`` for a change of the table, and
    ``refreshes``, the effective reloads up to then; the second has ``number, seq, at`` of these.
    A reload takes effect when no row of the table is invalid at its time.
    """
    none = F.lit(None)
    starts = stood.select(F.col("since").alias("at"), "customer_id", F.col("error").isNotNull().cast("int").alias("invalid"))
    ends = stood.where("until IS NOT NULL").select(F.col("until").alias("at"), "customer_id", -F.col("error").isNotNull().cast("int"))
    changes = starts.union(ends).select("at", none.cast("long").alias("seq"), "customer_id", "invalid", F.lit(False).alias("refresh"))
    notes = classified.select(
        F.col("arrival_ts").alias("at"), "seq", none.cast("string"), F.lit(0), F.col("outcome") == C.REFRESH
    )
    # At the same time, changes of the table come first: their seq is NULL.
    counted = running_total(changes.union(notes), ["at", "seq"], F.col("invalid"), "invalid_rows")
    effective = counted.withColumn("refresh", F.col("refresh") & (F.col("invalid_rows") == 0))
    ranked = running_total(effective, ["at", "seq"], F.col("refresh"), "refreshes")
    return ranked, ranked.where("refresh").select(F.col("refreshes").alias("number"), "seq", "at")


def config_history_as_looked_up(state: DataFrame, classified: DataFrame, versions: DataFrame) -> DataFrame:
    """The entry of every customer before and after each notification that can change it.

    As :func:`~livegate.operators.config.config_history`, but every lookup and reload reads the table
    as it was when the notification arrived.  A reload matters to a customer when it is the first one
    after the start, after another notification that touched the customer, or after one of the
    customer's rows changed in the table; only these reloads look its row up.
    """
    stood = _in_force(versions)
    found = config_rows_at_notification(classified.where(F.col("outcome") == C.UPSERT), versions).where("error IS NULL")
    upserts = found.select("customer_id", "seq", F.col("object_id").alias("id"), "settings_json")
    held = state.select("customer_id", "id").union(stood.select("customer_id", "id")).distinct()
    deletes = classified.where(F.col("outcome") == C.DELETE).select("seq", F.col("object_id").alias("id"))
    deletes = deletes.join(held, "id").select("customer_id", "seq", F.col("id").alias("_deleted_id"))

    ranked, refreshes = _with_refreshes_before(classified, stood)
    touched = upserts.select("seq", "customer_id").union(deletes.select("seq", "customer_id"))
    before = (
        state.select("customer_id", F.lit(0).cast("long").alias("refreshes"))
        .union(ranked.where("seq IS NULL").select("customer_id", "refreshes"))
        .union(touched.join(ranked.where("seq IS NOT NULL").select("seq", "refreshes"), "seq").select("customer_id", "refreshes"))
    )
    due = before.where("customer_id IS NOT NULL").select("customer_id", (F.col("refreshes") + 1).alias("number")).distinct()
    due = due.join(refreshes, "number").select("customer_id", "seq", "at")
    rows = stood.select("customer_id", "id", "settings_json", "since", "until")
    there = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    last = due.join(rows, "customer_id").where(there).groupBy("customer_id", "seq").agg(F.max(F.struct("id", "settings_json")).alias("row"))
    refreshed = due.join(last, ["customer_id", "seq"], "left").select("customer_id", "seq", "row.id", "row.settings_json")
    return C.entries_over_time(state, upserts, refreshed, deletes)


def configured_periods(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """When each customer was configured: ``customer_id, since, until``.

    ``history`` comes from either history function and ``arrivals`` gives the time ``at`` of each
    ``seq``.  ``since`` is NULL from the start on, ``until`` is NULL while it lasts.  A period holds its
    first instant and not its last, so notifications of one instant all apply to a record of it.
    """
    present, before = F.col("after_id").isNotNull(), F.col("before_id").isNotNull()
    turns = history.where((F.col("seq") == 0) | (present != before)).select("customer_id", "seq", present.alias("present"))
    turns = turns.join(arrivals, "seq", "left")
    until = F.lead("at").over(Window.partitionBy("customer_id").orderBy("seq"))
    periods = turns.select("customer_id", "present", F.col("at").alias("since"), until.alias("until")).where("present")
    return periods.where("since IS NULL OR until IS NULL OR since < until").drop("present")


def final_entries(history: DataFrame) -> DataFrame:
    """The configuration after the last notification of a history: ``customer_id, id, settings_json``."""
    last = history.groupBy("customer_id").agg(F.max(F.struct("seq", "after_id", "after_settings")).alias("last"))
    last = last.select("customer_id", F.col("last.after_id").alias("id"), F.col("last.after_settings").alias("settings_json"))
    return last.where("id IS NOT NULL")


def version_changes(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What each second of notifications changed in the configuration, as numbered versions.

    ``version, batch_start, customer_id, change, id, settings_json``: the entries that differ between
    the start and the end of a second, as in :func:`~livegate.operators.config.changed_entries`.  Seconds
    that change nothing, or put everything back, make no version.  Version 0 is the start, with a NULL
    ``batch_start`` and all its customers ``added``.
    """
    entry = lambda kind: F.struct(F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_settings").alias("settings_json"))
    placed = history.join(arrivals.select("seq", utc_second(F.col("at")).alias("batch_start")), "seq", "left")
    net = placed.groupBy("batch_start", "customer_id").agg(
        F.min_by(entry("before"), "seq").alias("old"), F.max_by(entry("after"), "seq").alias("new")
    )
    net = reliable_checkpoint(net.where(~F.col("old").eqNullSafe(F.col("new"))))
    batches = running_total(net.where("batch_start IS NOT NULL").select("batch_start").distinct(), ["batch_start"], F.lit(1), "version")
    change = C.how_changed(F.col("old.id").isNotNull(), F.col("new.id").isNotNull())
    numbered = net.join(batches, "batch_start", "left").withColumn("version", F.coalesce("version", F.lit(0).cast("long")))
    return numbered.select("version", "batch_start", "customer_id", change.alias("change"), "new.id", "new.settings_json")


def version_report(changes: DataFrame, classified: DataFrame) -> DataFrame:
    """``version, batch_start, entries, outcomes`` of every version, from its changes and the notifications.

    ``entries`` is the number of customers in the version and ``outcomes`` maps the outcomes of the
    batch's notifications to their number.  Version 0 has a row even if it is empty.
    """
    none = changes.sparkSession.range(1).select(F.lit(0).cast("long").alias("version"), F.lit(None).cast("timestamp").alias("batch_start"), F.lit(0).alias("growth"))
    growth = F.when(F.col("change") == C.ADDED, 1).when(F.col("change") == C.REMOVED, -1).otherwise(0)
    grown = changes.select("version", "batch_start", growth.alias("growth")).unionByName(none)
    versions = grown.groupBy("version", "batch_start").agg(F.sum("growth").alias("growth"))
    counts = classified.groupBy(utc_second(F.col("arrival_ts")).alias("batch_start"), "outcome").agg(F.count("*").alias("n"))
    outcomes = counts.groupBy("batch_start").agg(F.map_from_entries(F.collect_list(F.struct("outcome", "n"))).alias("outcomes"))
    counted = running_total(versions, ["version"], F.col("growth"), "entries").join(outcomes, "batch_start", "left")
    return counted.select("version", "batch_start", "entries", F.coalesce("outcomes", F.create_map().cast("map<string,bigint>")).alias("outcomes"))
