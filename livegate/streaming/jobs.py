"""The streaming jobs: configuration sync, the live event job, the activity job and archives.

Every job is a ``foreachBatch`` function over a topic stream.  Per micro-batch it
uses only the batch operators, writes each output into a folder named by the batch
id (overwritten when a batch is replayed) and reads the configuration from
versioned Parquet folders, so lineage never grows across batches and a lost
executor only costs a task retry.  Within a batch the rows that feed several
outputs are persisted and released at the end of the batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livegate.functions import payload as P
from livegate.functions.timestamps import utc_date
from livegate.operators import batches as B
from livegate.operators import config as C
from livegate.operators import events as E
from livegate.sources.topics import number_in_order, one_per_position, spread_narrow_scan
from livegate.streaming import storage as S
from livegate.streaming.config_versions import ConfigVersions
from livegate.streaming.deliveries import first_deliveries
from livegate.streaming.micro_batch import DEFAULT_TRIGGER, run_micro_batches
from livegate.streaming.sinks import event_sink

log = logging.getLogger(__name__)

FAIL = "fail"
QUARANTINE = "quarantine"


class BadEventError(RuntimeError):
    """A micro-batch held events that cannot be normalized, and the job is set to fail on them."""


def raise_bad_event(bad: DataFrame, where: str) -> None:
    """Raise for the first of the ``bad`` events, if there is one."""
    r = bad.select("partition", "offset", "customer_id", "error").first()
    if r:
        raise BadEventError(
            f"{where}: event at partition {r.partition} offset {r.offset} of customer {r.customer_id!r} is invalid: {r.error}"
        )


def load_start_configuration(versions: ConfigVersions, table: DataFrame) -> None:
    """Full load of the table as version 0; raises on invalid rows, so the job never starts."""
    if S.is_complete(versions.spark, versions.folder(0)):
        return
    versions.save_start(C.load_configuration(table))


EFFECTIVE = [C.UPSERT, C.DELETE, C.REFRESH]


NOTIFICATION_ORDER = ["arrival_ts", "partition", "offset"]


def config_sync_batch(
    versions: ConfigVersions,
    read_table: Callable[[], DataFrame],
    refresh_requires_id: bool = True,
) -> Callable[[DataFrame, int], None]:
    """Batch function that applies one batch of notifications and saves a new version.

    Version ``batch_id + 1`` is written only when the configuration differs from the one
    before; a replay of a batch whose version is complete does nothing.
    Outcome counts per batch go to ``<root>_outcomes/batch_id=<n>``, the notifications
    themselves to ``<root>_records/batch_id=<n>``.  A batch with a notification older than
    one of an earlier batch rebuilds the configuration from version 0 and all saved
    notifications, so the order of delivery does not matter.
    """
    spark = versions.spark
    outcomes_root, records_root, newest_root = (f"{versions.root}_{kind}" for kind in ("outcomes", "records", "newest"))

    def classified(records: DataFrame) -> DataFrame:
        return C.classified_notifications(number_in_order(records, NOTIFICATION_ORDER), refresh_requires_id)

    def newest_before(batch_id: int) -> list[int]:
        text = S.read_text_marker(spark, f"{newest_root}/batch_id={batch_id - 1}")
        return [int(n) for n in text.split()] if text else []

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = batch_id + 1
        if versions.has(n):
            return
        records = one_per_position(batch.select("partition", "offset", "value_text", "arrival_ts"))
        S.write_batch_folder(records, f"{records_root}/batch_id={batch_id}")
        records = spark.read.schema(records.schema).parquet(f"{records_root}/batch_id={batch_id}")
        place = F.struct(F.unix_micros("arrival_ts"), "partition", "offset")
        oldest, newest = records.agg(F.min(place), F.max(place)).first()
        before = newest_before(batch_id)
        late = bool(before and oldest and list(oldest) < before)
        S.write_text_marker(spark, f"{newest_root}/batch_id={batch_id}", " ".join(map(str, max(before, list(newest or [])))))
        own = classified(records).persist()
        try:
            counts = own.groupBy("outcome").agg(F.count(F.lit(1)).alias("notifications"))
            S.write_batch_folder(counts, f"{outcomes_root}/batch_id={batch_id}")
            outcomes = {r["outcome"]: r["notifications"] for r in counts.collect()}
            if not outcomes.keys() & set(EFFECTIVE):
                return
            state = versions.read(versions.latest(below=n))
            if late:
                saved = spark.read.parquet(records_root).where(F.col("batch_id") <= batch_id).drop("batch_id")
                changes = C.changed_entries(state, C.apply_config_changes(versions.read(0), classified(saved), read_table()))
            else:
                changes = C.changes_of_batch(state, own, read_table(), reloads=C.REFRESH in outcomes)
            versions.save_changes(changes, n, batch_id, outcomes)
        finally:
            own.unpersist()

    return apply


# ------------------------------------------------------------------ event jobs


@dataclass
class EventJobPaths:
    root: str

    def batch(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def table(self, kind: str) -> str:
        return f"{self.root}/{kind}"


BATCH_REPORT = "batch_start timestamp, config_version long, records long, kept long, quarantined long"


def event_batch(
    spark: SparkSession,
    paths: EventJobPaths,
    config_for_batch: Callable[[int], DataFrame],
    on_error: str = FAIL,
) -> Callable[[DataFrame, int], None]:
    """Batch function of the main job: count, gate, audit, validate, render and write.

    The batch's figures (all records, kept and bad ones, and the configuration version
    used) are saved as ``report``, its groups per customer key as ``audit``.  Only
    events of configured customers are checked, so a bad event of an unconfigured
    customer can never fail the job.  With ``on_error="fail"`` a bad configured
    event raises before anything of the batch's events is written; with
    ``"quarantine"`` bad events are written aside with their reason.  A replay replaces
    all of a batch's tables.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        config = config_for_batch(batch_id)
        normalized = E.normalize_events(spread_narrow_scan(batch), extra=["value_text", "arrival_ts"]).persist()
        try:
            figures = B.gate_figures(normalized, config).first()
            bad = E.gate_by_config(normalized.where(F.col("error").isNotNull()), config)
            if on_error == FAIL and figures["quarantined"]:
                raise_bad_event(bad, f"batch {batch_id}")
            used = S.read_text_marker(spark, f"{paths.root}/config_used/batch_id={batch_id}")
            report = [(figures["batch_start"], used and int(used), figures["records"], figures["kept"], figures["quarantined"])]
            S.write_batch_folder(spark.createDataFrame(report, BATCH_REPORT).coalesce(1), paths.batch("report", batch_id))
            audit = B.customer_batch_audit(normalized.select("customer_id"), config, [])
            S.write_batch_folder(audit, paths.batch("audit", batch_id))
            if on_error == QUARANTINE:
                quarantined = bad.select("partition", "offset", "customer_id", "error", "value_text")
                S.write_batch_folder(quarantined, paths.batch("quarantine", batch_id))
            event_sink(E.configured_output(normalized, config), batch_id, paths.table("output"))
        finally:
            normalized.unpersist()

    return process


def pinned_versions(spark: SparkSession, versions: ConfigVersions, paths: EventJobPaths) -> Callable[[int], DataFrame]:
    """Configuration per event batch: the newest complete version, remembered per batch id.

    A replayed batch reads the version its first run recorded, so it gates exactly
    as before even if the configuration moved on in between.
    """

    current: dict[int, DataFrame] = {}

    def choose(batch_id: int) -> DataFrame:
        marker = f"{paths.root}/config_used/batch_id={batch_id}"
        used = S.read_text_marker(spark, marker)
        if used is None:
            used = str(versions.latest())
            S.write_text_marker(spark, marker, used)
        n = int(used)
        # Versions change only when notifications change something, so the one in
        # use stays cached across event batches and is released when it is replaced.
        if n not in current:
            for old in current.values():
                old.unpersist()
            current.clear()
            current[n] = versions.read(n).persist()
        return current[n]

    return choose


def reloaded_table(
    spark: SparkSession, versions: ConfigVersions, read_table: Callable[[], DataFrame]
) -> Callable[[int], DataFrame]:
    """Configuration per event batch by re-reading the table (the simple mode, no notifications).

    A reload that finds invalid rows keeps the previous configuration.
    """

    def choose(batch_id: int) -> DataFrame:
        n = batch_id + 1
        if not S.is_complete(spark, versions.folder(n)):
            table = read_table()
            bad = C.invalid_rows(table).limit(1).count()
            if bad:
                log.warning("config reload for batch %s has invalid rows; keeping the previous configuration", batch_id)
                versions.save(versions.read(versions.latest(below=n)), n)
            else:
                versions.save(C.latest_config_per_customer(table), n)
        return versions.read(n)

    return choose


def activity_batch(
    spark: SparkSession, paths: EventJobPaths, nested_user: bool = False, on_error: str = FAIL
) -> Callable[[DataFrame, int], None]:
    """Batch function of the second job: count, extract timestamp and user, fail or quarantine, write."""

    def process(batch: DataFrame, batch_id: int) -> None:
        extracted = E.extract_user_activity(spread_narrow_scan(batch), nested_user).persist()
        try:
            counts = extracted.agg(F.count(F.lit(1)).alias("records"))
            S.write_batch_folder(counts, paths.batch("counts", batch_id))
            bad = extracted.where(F.col("error").isNotNull())
            if on_error == FAIL:
                first = bad.limit(1).collect()
                if first:
                    r = first[0]
                    raise BadEventError(
                        f"batch {batch_id}: activity record at partition {r.partition} offset {r.offset} is invalid: {r.error}"
                    )
            else:
                S.write_batch_folder(bad, paths.batch("quarantine", batch_id))
            S.write_batch_folder(extracted.where(F.col("error").isNull()), paths.batch("output", batch_id))
        finally:
            extracted.unpersist()

    return process


def audit_batch(spark: SparkSession, paths: EventJobPaths, config: DataFrame) -> Callable[[DataFrame, int], None]:
    """Batch function of the streaming audit: group sizes per customer key and the batch total."""

    def process(batch: DataFrame, batch_id: int) -> None:
        obj_key = E.extract_customer_key(spread_narrow_scan(batch)).select("customer_id").persist()
        try:
            audit = B.customer_batch_audit(obj_key, config, [])
            S.write_batch_folder(audit, paths.batch("audit", batch_id))
            total = obj_key.agg(F.count(F.lit(1)).alias("records"))
            S.write_batch_folder(total, paths.batch("totals", batch_id))
        finally:
            obj_key.unpersist()

    return process


def records_batch(table: str) -> Callable[[DataFrame, int], None]:
    """Batch function that saves a topic's records as they are, one row per position."""

    def process(batch: DataFrame, batch_id: int) -> None:
        records = one_per_position(batch.select("partition", "offset", "value_text", "arrival_ts"))
        S.write_batch_folder(records, f"{table}/batch_id={batch_id}")

    return process


def archive_batch(table: str, key: str, with_utf8_flag: bool) -> Callable[[DataFrame, int], None]:
    """Batch function that lands raw topic rows into a table partitioned by arrival date.

    Rows are written under ``arrival_date=<d>/batch_id=<n>`` with dynamic partition
    overwrite: a replayed batch replaces exactly the folders it wrote before, and
    other batches are appended, never repeated.
    """
    def process(raw: DataFrame, batch_id: int) -> None:
        cols = [
            "partition",
            "offset",
            F.col("timestamp").alias("arrival_ts"),
            P.utf8_text(F.col("value")).alias("value_text"),
        ]
        if with_utf8_flag:
            cols.append(P.utf8_ok(F.col("value")).alias("utf8_ok"))
        cols += [utc_date(F.col("timestamp")).alias("arrival_date"), F.lit(batch_id).cast("long").alias("batch_id")]
        rows = one_per_position(E.with_customer_key(spread_narrow_scan(raw).select(*cols), key))
        S.write_partitions(rows, table, ["arrival_date", "batch_id"])

    return process


def start(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a job's batch function over a record stream; a record delivered again is left out.

    The positions already handled are kept in ``<checkpoint>_positions``.
    """
    return run_micro_batches(stream, first_deliveries(fn, f"{checkpoint}_positions"), checkpoint, trigger, available_now)


def start_live_config_pipeline(
    spark: SparkSession,
    events: DataFrame,
    notifications: DataFrame,
    start_table: DataFrame,
    read_table: Callable[[], DataFrame],
    work_dir: str,
    on_error: str = FAIL,
    trigger: str = DEFAULT_TRIGGER,
    refresh_requires_id: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the main job: two queries sharing versioned configuration folders.

    The configuration at start is loaded first (an invalid row stops the start).
    The configuration query applies each batch of ``notifications`` and saves a
    version; the event query gates each batch of ``events`` by the newest complete
    version, then validates, renders and writes it.  Both run on ``trigger`` with
    checkpoints under ``work_dir``; stop both if either fails.
    """
    versions = ConfigVersions(spark, f"{work_dir}/config")
    load_start_configuration(versions, start_table)
    config_query = start(
        notifications,
        config_sync_batch(versions, read_table, refresh_requires_id),
        f"{work_dir}/checkpoints/config",
        available_now=False,
        trigger=trigger,
    )
    paths = EventJobPaths(f"{work_dir}/events")
    event_query = start(
        events,
        event_batch(spark, paths, pinned_versions(spark, versions, paths), on_error),
        f"{work_dir}/checkpoints/events",
        available_now=False,
        trigger=trigger,
    )
    return config_query, event_query


def start_user_activity_pipeline(
    spark: SparkSession,
    activity: DataFrame,
    work_dir: str,
    nested_user: bool = False,
    on_error: str = FAIL,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start the second job: count, extract timestamp and user, fail or quarantine, write."""
    paths = EventJobPaths(f"{work_dir}/activity")
    fn = activity_batch(spark, paths, nested_user, on_error)
    return start(activity, fn, f"{work_dir}/checkpoints/activity", available_now=False, trigger=trigger)
