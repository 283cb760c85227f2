"""Jobs over the log-event and activity topics: normalized events and their reports.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Reports
aggregate after de-duplicating narrow rows, so the only wide shuffles carry a few
derived columns, and every aggregate has a map-side partial step that absorbs a
hot customer before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livegate.functions import payload as P
from livegate.functions.timestamps import seconds_between, utc_date, utc_hour, utc_second
from livegate.operators import batches as B
from livegate.operators import events as E
from livegate.operators import config as C
from livegate.operators import config_over_time as T
from livegate.plans.tables import ACTIVITY_TOPIC, CONFIG_NOW, Tables
from livegate.streaming.jobs import FAIL, QUARANTINE, raise_bad_event
from livegate.streaming.storage import new_work_dir, publish_tables, published_table, reliable_checkpoint

# Lag limits of the late-event report, in seconds.
LATE_AFTER_S = 3600.0
AHEAD_AFTER_S = 60.0
# Relative standard deviation asked of distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000
TOP_CUSTOMERS = 10


def _good_events(t: Tables, extra: list[str] | None = None) -> DataFrame:
    """Normalized events without error and with a customer key, configured or not."""
    normalized = E.normalize_events(t.records(), extra=extra)
    return normalized.where(F.col("error").isNull() & F.col("customer_id").isNotNull())


def _keyed_records(t: Tables) -> DataFrame:
    """``partition, offset, customer_id, value_text, arrival_ts`` for every log record."""
    keyed = E.with_customer_key(t.records())
    return E.one_per_position(keyed.select("partition", "offset", "customer_id", "value_text", "arrival_ts"))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized event of every log record, any customer, with its validation error."""
    return E.normalize_events(Tables(spark, data_dir).records())


def normalize_events_keep_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`normalize_events`, keeping an object-valued context as JSON text."""
    return E.normalize_events(Tables(spark, data_dir).records(), keep_object_context=True)


def extract_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing key of every log record, parsed without the rest of the event."""
    return E.extract_customer_key(Tables(spark, data_dir).records())


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reason each log record cannot be normalized, if any."""
    return E.validate_events(Tables(spark, data_dir).records())


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant and canonical text of every string timestamp in the log topic."""
    return E.normalize_timestamps(Tables(spark, data_dir).records())


def gate_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records of customers in the configuration at start; the rest dropped silently."""
    t = Tables(spark, data_dir)
    keyed = E.extract_customer_key(t.records())
    return E.gate_by_config(keyed, t.start_configuration)


def render_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good normalized event as one valid JSON text (no gate)."""
    return E.render_events(E.normalize_events(Tables(spark, data_dir).records()))


def render_events_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good normalized event in the original seven-line layout (no gate)."""
    return E.render_events(E.normalize_events(Tables(spark, data_dir).records()), style="legacy")


def configured_events(t: Tables, config: DataFrame) -> DataFrame:
    """Normalized events of the customers of ``config``, errors included, with raw text.

    Records are gated by the key before anything else is read from them, so a bad
    event of an unconfigured customer can never reach a check.
    """
    normalized = E.normalize_events(t.records(), extra=["value_text", "arrival_ts"])
    return E.gate_by_config(normalized, config)


def export_configured_events(t: Tables, folder: str, on_error: str = FAIL) -> None:
    """Publish the events of customers configured at start, rendered, as one run of the main job.

    With ``on_error="fail"`` a bad event of a configured customer raises before anything is written;
    with ``"quarantine"`` such events are published aside.  The tables ``events``, ``bad``, ``counts``
    (all records by second) and ``audit`` (groups by second and customer) of ``folder`` replace those
    of the run before.
    """
    config = t.start_configuration.select("customer_id").persist()  # three of the tables ask who is configured
    normalized = E.normalize_events(t.records(), extra=["value_text", "arrival_ts"]).persist()
    try:
        bad = E.gate_by_config(normalized.where("error IS NOT NULL"), config).select("partition", "offset", "customer_id", "error", "value_text")
        if on_error == FAIL:
            raise_bad_event(bad, "export")
        tables = {
            "events": E.configured_output(normalized, config),
            "bad": bad,
            "counts": B.batch_record_count(normalized.withColumnRenamed("arrival_ts", "timestamp"), copies=False),
            "audit": B.customer_batch_audit(
                normalized.select("customer_id", utc_second(F.col("arrival_ts")).alias("batch_start")), config, ["batch_start"]
            ),
        }
        publish_tables(t.spark, folder, tables)
    finally:
        normalized.unpersist()
        config.unpersist()


def configured_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered good events of configured customers, exported with the bad ones set aside."""
    folder = new_work_dir(spark, "configured_event_export")
    export_configured_events(Tables(spark, data_dir), folder, QUARANTINE)
    return published_table(spark, folder, "events")


def publish_delivery_batches(t: Tables, folder: str, batch_size: int = 100) -> None:
    """Publish the events of configured customers in delivery batches, and the bad ones aside.

    The tables ``batches`` and ``bad`` of ``folder`` replace those of the run before.
    """
    events = configured_events(t, t.start_configuration)
    # Putting events in order reads them twice, first to find the ranges, so what is kept is their output
    # text.  The payload is needed of bad events only.
    payload = F.when(F.col("error").isNotNull(), F.col("value_text")).alias("value_text")
    rendered = E.render_events(events, extra=["arrival_ts", "error", payload], only_good=False).persist()
    try:
        good = rendered.where("error IS NULL").drop("error", "value_text")
        bad = rendered.where("error IS NOT NULL").select("partition", "offset", "customer_id", "error", "value_text")
        publish_tables(t.spark, folder, {"batches": E.delivery_batches(good, batch_size), "bad": bad})
    finally:
        rendered.unpersist()


def forward_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered events of each configured customer in ordered batches of 100, ready to be sent on."""
    folder = new_work_dir(spark, "forward_customer_events")
    publish_delivery_batches(Tables(spark, data_dir), folder)
    return published_table(spark, folder, "batches")


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad events of configured customers, with the reason and the raw payload."""
    t = Tables(spark, data_dir)
    kept = configured_events(t, t.start_configuration)
    return kept.where(F.col("error").isNotNull()).select(
        "partition", "offset", "customer_id", "error", "value_text"
    )


def events_gated_by_final_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized events of the customers configured after all notifications."""
    t = Tables(spark, data_dir)
    normalized = E.normalize_events(t.records())
    return E.gate_by_config(normalized, t.final_configuration()).select(*E.NORMALIZED_COLUMNS)


def hourly_customer_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events per customer key, UTC event hour and type."""
    good = _good_events(Tables(spark, data_dir))
    return good.groupBy("customer_id", utc_hour(F.col("event_ts")).alias("hour"), "log_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def customer_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events per customer key and exact event type."""
    good = _good_events(Tables(spark, data_dir))
    return good.groupBy("customer_id", "log_type").agg(F.count(F.lit(1)).alias("events"))


def _real_user(col: str = "user_id", placeholder: str = E.DEFAULT_USER):
    return F.when(F.col(col) != placeholder, F.col(col))


def _user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events that name a user."""
    return _good_events(Tables(spark, data_dir)).where(F.col("user_id").isNotNull() & (F.col("user_id") != E.DEFAULT_USER))


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's events cut into sessions at gaps of inactivity longer than ``gap``."""
    return E.user_sessions(_user_events(spark, data_dir), gap)


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events per customer key and user, with first and last event time."""
    good = _user_events(spark, data_dir)
    return good.groupBy("customer_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events, distinct users and first/last event time per customer key.

    Distinct users are counted with two partial aggregations (per customer and
    user, then per customer), which avoids duplicating rows for a distinct count.
    """
    good = _good_events(Tables(spark, data_dir)).select("customer_id", _real_user().alias("_user"), "event_ts")
    per_user = good.groupBy("customer_id", "_user").agg(
        F.count(F.lit(1)).alias("_events"), F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")
    )
    return per_user.groupBy("customer_id").agg(
        F.sum("_events").alias("events"),
        F.count("_user").alias("users"),
        F.min("_first").alias("first_event_ts"),
        F.max("_last").alias("last_event_ts"),
    )


def daily_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, good and bad events and distinct users per customer key and UTC arrival day."""
    t = Tables(spark, data_dir)
    normalized = E.normalize_events(t.records(), extra=["arrival_ts"]).where(F.col("customer_id").isNotNull())
    good = F.col("error").isNull()
    keyed = normalized.select(
        "customer_id",
        utc_date(F.col("arrival_ts")).alias("day"),
        good.alias("_good"),
        F.when(good, _real_user()).alias("_user"),
    )
    # Two partial aggregations give the distinct user count without duplicating rows.
    per_user = keyed.groupBy("customer_id", "day", "_user").agg(
        F.count(F.lit(1)).alias("_records"), F.count(F.when(F.col("_good"), F.lit(1))).alias("_good")
    )
    daily = per_user.groupBy("customer_id", "day").agg(
        F.sum("_records").alias("records"),
        F.sum("_good").alias("good"),
        (F.sum("_records") - F.sum("_good")).alias("bad"),
        F.count("_user").alias("users"),
    )
    configured = t.start_configuration.select("customer_id", F.lit(True).alias("_configured"))
    return daily.join(configured, "customer_id", "left").select(
        "customer_id",
        "day",
        "records",
        "good",
        "bad",
        "users",
        F.coalesce(F.col("_configured"), F.lit(False)).alias("configured"),
    )


def _lagged(t: Tables) -> DataFrame:
    good = _good_events(t, extra=["arrival_ts"])
    return good.select("customer_id", seconds_between(F.col("arrival_ts"), F.col("event_ts")).alias("lag"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: events, late and ahead-of-arrival counts, and the worst lag."""
    lagged = _lagged(Tables(spark, data_dir))
    return lagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > LATE_AFTER_S, F.lit(1))).alias("late"),
        F.count(F.when(F.col("lag") < -AHEAD_AFTER_S, F.lit(1))).alias("ahead"),
        F.max("lag").alias("max_lag_s"),
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th-percentile arrival lag per customer key, from a mergeable sketch."""
    lagged = _lagged(Tables(spark, data_dir))
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    return lagged.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "customer_id",
        "events",
        F.col("_q")[0].alias("p50_lag_s"),
        F.col("_q")[1].alias("p99_lag_s"),
    )


def approx_distinct_users_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per customer key (HyperLogLog sketches of 2^14 cells, near exact for small counts)."""
    good = _good_events(Tables(spark, data_dir))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_real_user(), F.lit(14)))
    return good.groupBy("customer_id").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("users_estimate"))


def approx_distinct_customers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer keys per UTC arrival hour."""
    keyed = _keyed_records(Tables(spark, data_dir)).where(F.col("customer_id").isNotNull())
    return keyed.groupBy(utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def event_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per customer key and validation error, over all records."""
    checked = E.validate_events(Tables(spark, data_dir).records())
    return checked.groupBy("customer_id", "error").agg(F.count(F.lit(1)).alias("records"))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer keys with the most log records, and their share of all records.

    Counting is one partial aggregate; the top ten is a per-partition top-k merged
    on one task (ten rows per partition), never a global sort.
    """
    t = Tables(spark, data_dir)
    keyed = E.extract_customer_key(t.records()).select("customer_id")
    total = keyed.select(F.count(F.lit(1))).scalar()
    top = (
        keyed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("customer_id").asc())
        .limit(TOP_CUSTOMERS)
    )
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_id",
        "records",
        (F.col("records").cast("double") / total).alias("share"),
    )


def unconfigured_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dropped per customer key absent from the configuration at start, and when."""
    t = Tables(spark, data_dir)
    keyed = _keyed_records(t).where(F.col("customer_id").isNotNull())
    counts = keyed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return counts.join(t.start_configuration.select("customer_id"), "customer_id", "left_anti")


def gate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per customer key whose gate decision differs between start and final configuration."""
    t = Tables(spark, data_dir)
    counts = (
        E.extract_customer_key(t.records())
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    start = t.start_configuration.select("customer_id", F.lit(True).alias("_start"))
    final = t.final_configuration().select("customer_id", F.lit(True).alias("_final"))
    sides = start.join(final, "customer_id", "full_outer").where(
        F.col("_start").isNull() | F.col("_final").isNull()
    )
    status = F.when(F.col("_final").isNotNull(), F.lit("gained")).otherwise(F.lit("lost"))
    return counts.join(sides, "customer_id").select("customer_id", status.alias("status"), "records")


def extract_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, raw timestamp text and top-level user of every activity record."""
    return E.extract_user_activity(Tables(spark, data_dir).records(ACTIVITY_TOPIC))


def extract_user_activity_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`extract_user_activity`, reading the user from ``data.user_id``."""
    return E.extract_user_activity(Tables(spark, data_dir).records(ACTIVITY_TOPIC), nested_user=True)


def users_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good activity records and distinct users per customer key."""
    activity = E.extract_user_activity(Tables(spark, data_dir).records(ACTIVITY_TOPIC))
    good = activity.where(F.col("error").isNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", _real_user(placeholder=E.DEFAULT_ACTIVITY_USER).alias("_user")
    )
    per_user = good.groupBy("customer_id", "_user").agg(F.count(F.lit(1)).alias("_records"))
    return per_user.groupBy("customer_id").agg(
        F.sum("_records").alias("records"), F.count("_user").alias("users")
    )


def _arrivals(classified: DataFrame) -> DataFrame:
    return classified.select("seq", F.col("arrival_ts").alias("at"))


def events_gated_as_of_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized events whose customer was configured when the record arrived."""
    t = Tables(spark, data_dir)
    classified = t.classified()
    history = C.config_history(t.start_configuration, classified, t.config_table(CONFIG_NOW))
    periods = T.configured_periods(history, _arrivals(classified))
    kept = E.gate_by_periods(E.with_customer_key(t.records()), periods)
    return E.normalize_events(kept)


def event_job_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second of the live event job: records, kept and bad ones, and the configuration version used."""
    t = Tables(spark, data_dir)
    classified = t.classified()
    history = reliable_checkpoint(C.config_history(t.start_configuration, classified, t.config_table(CONFIG_NOW)))
    seconds = classified.select("seq", utc_second(F.col("arrival_ts")).alias("at"))
    versions = T.version_changes(history, seconds).select("version", "batch_start")
    return E.gate_figures_by_second(t.records(), T.configured_periods(history, seconds), versions)


def recover_dropped_events(t: Tables, folder: str) -> None:
    """Publish the events that were dropped on arrival and whose customer is configured by now.

    Lookups and reloads of the configuration see the config table as it was at their time.  Good
    events go to the table ``recovered`` of ``folder``, bad ones with their error and payload to
    ``bad``.  Both depend on the records alone, and a run replaces the tables of the run before it,
    so running again neither repeats nor loses an event.
    """
    classified = t.classified()
    history = reliable_checkpoint(T.config_history_as_looked_up(t.start_configuration, classified, t.config_versions()))
    keyed = E.gate_by_config(E.with_customer_key(t.records()), T.final_entries(history))
    dropped = E.gate_by_periods(keyed, T.configured_periods(history, _arrivals(classified)), dropped=True)
    events = E.normalize_events(dropped, extra=["value_text"]).persist()
    try:
        bad = events.where("error IS NOT NULL").select("partition", "offset", "customer_id", "error", "value_text")
        publish_tables(t.spark, folder, {"recovered": E.render_events(events), "bad": bad})
    finally:
        events.unpersist()


def dropped_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered events that the live job dropped because their customer was configured only later."""
    folder = new_work_dir(spark, "dropped_event_backfill")
    recover_dropped_events(Tables(spark, data_dir), folder)
    return published_table(spark, folder, "recovered")
