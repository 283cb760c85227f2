"""Event path: routing key, validation, normalization, gating and activity extraction.

All operators take record DataFrames (``partition, offset, value_text, arrival_ts``,
copies of a position allowed) and return one row per position.  Each payload is
parsed once per operator by a single ``from_json`` over the members the rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livegate.functions import payload as P
from livegate.functions.columns import settled
from livegate.functions.render import event_json, event_legacy_text
from livegate.functions.timestamps import canonical_text_of, instant_of, timestamp_fields, utc_hour, utc_second
from livegate.operators.ordered import as_of
from livegate.sources.topics import number_in_order, one_per_position
from livegate.streaming.storage import reliable_checkpoint

# Members of a log event payload.
LOG_EVENT_MEMBERS = ["timestamp", "customerId", "type", "userId", "context"]
# Members of an activity payload.
ACTIVITY_MEMBERS = ["timestamp", "customer_id", "user_id", "data"]

BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TYPE = "bad_type"

# Defaults the event rules give to members of the wrong kind.
DEFAULT_CONTEXT = "{}"
DEFAULT_USER = "NA"
DEFAULT_ACTIVITY_USER = "no_user_"


def key_from(obj: Column, member: str, text: Column) -> Column:
    """Routing key of the object ``obj`` read from ``text``: a string as is, a number as written, else NULL."""
    field = obj.getField(member)
    return P.text_as_written(field, P.json_kind(field), text, member)


def with_customer_key(df: DataFrame, key: str = "customerId", text: str = "value_text") -> DataFrame:
    """``df`` plus ``customer_id``, the routing key read from the JSON text column ``text``.

    Only the key member is parsed, once per row: the parse and the kind of the
    member are computed in projections of their own, which Catalyst keeps apart.
    Keys are exact text: case, white space and Unicode are kept.  Unreadable
    payloads, a NULL payload and keys that are null, absent or of another kind
    give NULL.
    """
    parsed = df.select("*", P.parse_object(F.col(text), [key]).getField(key).alias("_key"))
    kinded = parsed.select("*", P.json_kind(F.col("_key")).alias("_key_kind"))
    return kinded.select(
        *df.columns, P.text_as_written(F.col("_key"), F.col("_key_kind"), F.col(text), key).alias("customer_id")
    )


def extract_customer_key(records: DataFrame, key: str = "customerId") -> DataFrame:
    """``partition, offset, customer_id, value_text``: the routing key of every record."""
    keyed = with_customer_key(records.select("partition", "offset", "value_text"), key)
    return one_per_position(keyed.select("partition", "offset", "customer_id", "value_text"))


def _with_log_event_columns(records: DataFrame, keep_object_context: bool, extra: list[str]) -> DataFrame:
    """Derive key, error and normalized members of log records, parsing each payload once.

    The work is split into stacked projections: Catalyst keeps them apart because
    collapsing them would repeat the JSON parse, so every expensive expression is
    computed once per row.
    """
    text = F.col("value_text")
    parsed = records.select(
        "partition",
        "offset",
        *extra,
        P.parse_object(text, LOG_EVENT_MEMBERS).alias("_obj"),
        text,
    )
    obj = F.col("_obj")
    members = {m: obj.getField(m) for m in LOG_EVENT_MEMBERS}
    kinds = parsed.select(
        "*",
        *[P.json_kind(members[m]).alias(f"_k_{m}") for m in ("timestamp", "type", "context", "userId")],
        key_from(obj, "customerId", text).alias("customer_id"),
    )
    ts_text = F.when(F.col("_k_timestamp") == P.STRING, P.string_text(members["timestamp"]))
    checked = (
        kinds.select("*", ts_text.alias("_ts_text"))
        .select("*", timestamp_fields(F.col("_ts_text")).alias("_ts_fields"))
        .select("*", instant_of(F.col("_ts_fields")).alias("_event_ts"))
        .select(
            "*",
            F.when(obj.isNull() | P.has_repeated_top_level_key(text), F.lit(BAD_JSON))
            .when(F.col("_event_ts").isNull(), F.lit(BAD_TIMESTAMP))
            .when(F.col("_k_type").isin(P.ABSENT, P.BOOLEAN, P.OBJECT, P.ARRAY), F.lit(BAD_TYPE))
            .alias("error"),
        )
    )
    ctx, ctx_kind = members["context"], F.col("_k_context")
    context = P.scalar_or_default(ctx, ctx_kind, DEFAULT_CONTEXT)
    if keep_object_context:
        context = F.when(ctx_kind == P.OBJECT, F.to_json(ctx)).otherwise(context)
    good = F.col("error").isNull()
    return checked.select(
        "partition",
        "offset",
        *extra,
        "customer_id",
        F.when(good, F.col("_event_ts")).alias("event_ts"),
        F.when(good, canonical_text_of(F.col("_ts_fields"), F.col("_event_ts"))).alias("timestamp_text"),
        F.when(good, P.scalar_text(members["type"], F.col("_k_type"))).alias("log_type"),
        F.when(good, context).alias("log_context"),
        F.when(good, P.scalar_or_default(members["userId"], F.col("_k_userId"), DEFAULT_USER)).alias(
            "user_id"
        ),
        "error",
    )


NORMALIZED_COLUMNS = [
    "partition",
    "offset",
    "customer_id",
    "event_ts",
    "timestamp_text",
    "log_type",
    "log_context",
    "user_id",
    "error",
]


def normalize_events(
    records: DataFrame, keep_object_context: bool = False, extra: list[str] | None = None
) -> DataFrame:
    """The normalized event of every record, any customer, with its validation error.

    Columns: ``partition, offset, customer_id, event_ts, timestamp_text, log_type,
    log_context, user_id, error`` plus any ``extra`` record columns (for example
    ``arrival_ts``).  When ``error`` is set the event columns are NULL.  With
    ``keep_object_context`` an object-valued context is kept as JSON text instead
    of ``'{}'``.
    """
    extra = extra or []
    out = _with_log_event_columns(records, keep_object_context, extra)
    return one_per_position(out.select(*NORMALIZED_COLUMNS, *extra))


def validate_events(records: DataFrame) -> DataFrame:
    """``partition, offset, customer_id, error``: the first reason a record cannot be normalized.

    Checked in order: ``bad_json`` (NULL, not one standard JSON object, or a
    repeated top-level key), ``bad_timestamp`` (absent, not a string, or invalid),
    ``bad_type`` (absent, boolean, object or array); NULL when the record is good.
    """
    out = _with_log_event_columns(records, False, [])
    return one_per_position(out.select("partition", "offset", "customer_id", "error"))


def normalize_timestamps(records: DataFrame) -> DataFrame:
    """Parse the string ``timestamp`` member of every record that has one.

    Columns: ``partition, offset, timestamp_raw, event_ts, timestamp_text, valid``.
    """
    parsed = records.select(
        "partition", "offset", P.parse_object(F.col("value_text"), ["timestamp"]).getField("timestamp").alias("_ts")
    )
    raw = F.when(P.json_kind(F.col("_ts")) == P.STRING, P.member_text(F.col("_ts")))
    fields = parsed.select("partition", "offset", raw.alias("timestamp_raw")).where(
        F.col("timestamp_raw").isNotNull()
    ).select("*", timestamp_fields(F.col("timestamp_raw")).alias("_fields"))
    with_instant = fields.select("*", instant_of(F.col("_fields")).alias("event_ts"))
    out = with_instant.select(
        "partition",
        "offset",
        "timestamp_raw",
        "event_ts",
        canonical_text_of(F.col("_fields"), F.col("event_ts")).alias("timestamp_text"),
        F.col("event_ts").isNotNull().alias("valid"),
    )
    return one_per_position(out)


def gate_by_config(keyed: DataFrame, config: DataFrame) -> DataFrame:
    """Keep rows whose ``customer_id`` is exactly a key of ``config``; drop the rest silently.

    A left semi join on ``customer_id``: NULL keys never match.  The configuration
    side is one row per customer; Spark broadcasts it only when its measured size
    is under the broadcast threshold, and otherwise plans a shuffle join whose hot
    keys adaptive execution splits.
    """
    keys = config.select("customer_id").where(F.col("customer_id").isNotNull())
    return keyed.join(keys, "customer_id", "left_semi").select(*keyed.columns)


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """``customer_id, user_id, session_start, session_end, events``: sessions cut at gaps of inactivity.

    ``events`` has ``customer_id, user_id, event_ts``, none of them NULL.  An event more than ``gap`` after
    the user's event before it starts a session; one exactly ``gap`` later does not.  Sessions are cut
    within each hour first, so a busy user is spread over as many tasks as there are hours, and the
    pieces are joined across the hours' edges: an hour leaves few pieces, however many its events.
    """
    by_user, by_hour = ["customer_id", "user_id"], ["customer_id", "user_id", "hour"]

    def joined(pieces: DataFrame, by: list[str]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("session_start")
        starts = F.col("session_start") > F.lag("session_end").over(order) + F.expr(f"INTERVAL {gap}")
        cut = pieces.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
        cut = cut.withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return cut.groupBy(*by, "session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
        )

    single = events.select(
        *by_user, utc_hour(F.col("event_ts")).alias("hour"), F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"), F.lit(1).cast("long").alias("events"),
    )
    return joined(joined(single, by_hour), by_user).drop("session")


def delivery_batches(events: DataFrame, batch_size: int = 100) -> DataFrame:
    """``customer_id, batch_no, events, body``: each customer's events packed in order of arrival.

    ``events`` has ``customer_id, arrival_ts, partition, offset`` and ``value``, a JSON object as text.  A
    body is a JSON array of up to ``batch_size`` values; only a customer's last batch may be smaller.
    All events are numbered in one order across ranges and a customer's own numbers follow from its
    first one, so a customer with most of the events is spread over many tasks.
    """
    numbered = number_in_order(events, ["customer_id", "arrival_ts", "partition", "offset"], "place")
    first = numbered.groupBy("customer_id").agg(F.min("place").alias("first"))
    placed = numbered.join(first, "customer_id").withColumn("place", F.col("place") - F.col("first"))
    batch_no = F.floor(F.col("place") / batch_size) + 1
    batches = placed.groupBy("customer_id", batch_no.alias("batch_no")).agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("sent"))
    body = F.concat(F.lit("["), F.array_join(F.col("sent.value"), ","), F.lit("]"))
    return batches.select("customer_id", "batch_no", F.size("sent").cast("long").alias("events"), body.alias("body"))


def gate_figures_by_second(records: DataFrame, periods: DataFrame, versions: DataFrame) -> DataFrame:
    """``batch_start, config_version, records, kept, quarantined`` for every second with records.

    A second's records are gated by the configuration after all notifications up to the end of that
    second: ``periods`` (see :func:`gate_by_periods`) and ``versions`` (``version, batch_start``) count
    in whole seconds.  Records are reduced to one row per second and customer before they are gated.
    """
    checked = _with_log_event_columns(records, False, ["arrival_ts"])
    checked = one_per_position(checked.select("partition", "offset", "customer_id", "error", utc_second(F.col("arrival_ts")).alias("arrival_ts")))
    groups = checked.groupBy("arrival_ts", "customer_id").agg(F.count(F.lit(1)).alias("n"), F.count("error").alias("bad"))
    groups = reliable_checkpoint(groups)
    all_records = groups.groupBy("arrival_ts").agg(F.sum("n").alias("records"))
    kept = gate_by_periods(groups, periods).groupBy("arrival_ts").agg(F.sum("n").alias("kept"), F.sum("bad").alias("quarantined"))
    started = versions.where("batch_start IS NOT NULL").select(F.lit(0).alias("key"), "batch_start", "version").distinct()
    seconds = as_of(all_records.withColumn("key", F.lit(0)), started, "key", "arrival_ts", "key", "batch_start", "used")
    or_none = lambda column: F.coalesce(column, F.lit(0).cast("long")).alias(column.split(".")[-1])
    return seconds.join(kept, "arrival_ts", "left").select(
        F.col("arrival_ts").alias("batch_start"), or_none("used.version").alias("config_version"), "records", or_none("kept"), or_none("quarantined")
    )


def extract_user_activity(records: DataFrame, nested_user: bool = False) -> DataFrame:
    """``partition, offset, customer_id, timestamp_text, user_id, error`` for activity records.

    ``error`` is ``bad_json`` when the payload is not one standard JSON object,
    else ``bad_timestamp`` when ``timestamp`` is absent, boolean, object or array.
    ``timestamp_text`` is a string as is or a number's text (not parsed).
    ``user_id`` comes from top-level ``user_id``, or with ``nested_user`` from
    ``data.user_id``; members of the wrong kind give ``no_user_``.
    """
    parsed = records.select(
        "partition", "offset", "value_text", P.parse_object(F.col("value_text"), ACTIVITY_MEMBERS).alias("_obj")
    )
    obj = F.col("_obj")
    if nested_user:
        data = obj.getField("data")
        user = F.when(P.json_kind(data) == P.OBJECT, F.try_variant_get(data, "$.user_id", "variant"))
    else:
        user = obj.getField("user_id")
    staged = parsed.select(
        "*",
        P.json_kind(obj.getField("timestamp")).alias("_ts_kind"),
        user.alias("_user"),
    ).select("*", P.json_kind(F.col("_user")).alias("_user_kind"))
    ts_kind = F.col("_ts_kind")
    error = F.when(obj.isNull(), F.lit(BAD_JSON)).when(
        ts_kind.isin(P.ABSENT, P.BOOLEAN, P.OBJECT, P.ARRAY), F.lit(BAD_TIMESTAMP)
    )
    user_id = P.scalar_or_default(F.col("_user"), F.col("_user_kind"), DEFAULT_ACTIVITY_USER)
    checked = staged.select("*", error.alias("error"))
    good = F.col("error").isNull()
    out = checked.select(
        "partition",
        "offset",
        key_from(obj, "customer_id", F.col("value_text")).alias("customer_id"),
        F.when(good, P.scalar_text(obj.getField("timestamp"), ts_kind)).alias("timestamp_text"),
        F.when(good, user_id).alias("user_id"),
        "error",
    )
    return one_per_position(out)


def render_events(
    normalized: DataFrame, style: str = "json", extra: list[str | Column] | None = None, only_good: bool = True
) -> DataFrame:
    """``partition, offset, customer_id, value`` and ``extra``: the output text of good normalized events.

    ``style="json"`` gives one valid JSON object per event; ``style="legacy"`` the
    original seven-line layout.  Events with an error or without a customer are
    left out; with ``only_good=False`` they stay, and the text of a bad one has NULL members.
    """
    render = {"json": event_json, "legacy": event_legacy_text}[style]
    if only_good:
        normalized = normalized.where(F.col("error").isNull() & F.col("customer_id").isNotNull())
    value = render(
        F.col("customer_id"), F.col("timestamp_text"), F.col("log_type"), F.col("log_context"), F.col("user_id")
    )
    return normalized.select("partition", "offset", "customer_id", value.alias("value"), *(extra or []))


def configured_output(normalized: DataFrame, config: DataFrame) -> DataFrame:
    """The output (see :func:`render_events`) of the events whose customer is a key of ``config``.

    Events are rendered where they are, before they are gated.  A large configuration is joined by a
    shuffle that brings a customer's events together, however many, and rendering them there, the
    costliest step after the parse, would take as long as the busiest customer asks for.
    """
    return gate_by_config(settled(render_events(normalized)), config)


def gate_by_periods(rows: DataFrame, periods: DataFrame, dropped: bool = False) -> DataFrame:
    """Keep rows whose customer was configured at the row's ``arrival_ts``, or with ``dropped`` all others.

    ``periods`` says when each customer was configured (``customer_id, since, until``; NULL means
    without a beginning or end).  A customer's periods do not overlap and there are few of them, so
    this is an ordinary equi-join: Spark broadcasts the periods when they are small and adaptive
    execution splits a hot customer's rows otherwise.  Rows without a customer never match.
    """
    spans = periods.select(F.col("customer_id").alias("_customer"), "since", "until")
    within = (F.col("since").isNull() | (F.col("since") <= F.col("arrival_ts"))) & (
        F.col("until").isNull() | (F.col("arrival_ts") < F.col("until"))
    )
    return rows.join(spans, (F.col("customer_id") == F.col("_customer")) & within, "left_anti" if dropped else "left_semi")
