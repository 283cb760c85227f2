"""Customer configuration: decoding, snapshot loads and change notifications.

The configuration is a DataFrame with one row per ``customer_id``
(``customer_id, id, settings_json``).  Notifications name a config row by ``id``
but the configuration is keyed by customer, which is where the subtle rules come
from.  Applying a batch of notifications is done set-wise, with no per-notification
loop:

1. The last effective refresh, if any, resets the state to the table's latest row
   per customer and makes every earlier notification irrelevant.
2. The usable upserts after it are unioned with that base (the base sorting first)
   and the highest ``seq`` row per customer wins.
3. A winner is removed when a delete names its row id after it was put in place.

Winning before removing is what keeps a replaced row from coming back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livegate.functions import payload as P
from livegate.functions.columns import settled
from livegate.sources.topics import number_in_order
from livegate.streaming.storage import new_work_dir

CONFIG_TABLE = "customer_config"
ALL_TABLES = "*"

# Settings members: six strings, a list of strings and a map of strings.
SETTINGS_STRING_FIELDS = [
    "transform_segment_event",
    "segment_write_key",
    "advertiser_id",
    "spark_segment_write_key",
    "consumer_key",
    "private_key",
]
SETTINGS_FIELDS = SETTINGS_STRING_FIELDS + ["recorder_list", "packagenames"]
DECODED_COLUMNS = [
    "id",
    "customer_id",
    "transform_segment_event",
    "segment_write_key",
    "advertiser_id",
    "spark_segment_write_key",
    "recorder_list",
    "consumer_key",
    "private_key",
    "packagenames",
    "error",
]
# Settings that are not credentials and may leave the configuration job.
PUBLIC_SETTINGS = ["transform_segment_event", "advertiser_id", "recorder_list", "packagenames"]

NULL_CUSTOMER = "null_customer"
BAD_SETTINGS = "bad_settings"
ABSENT_ROW = "absent"

# Outcomes of a notification.
MALFORMED = "malformed"
MISSING_ID = "missing_id"
IGNORED = "ignored"
REFRESH = "refresh"
UPSERT = "upsert"
DELETE = "delete"
INVALID_ACTION = "invalid_action"
INVALID_TABLE = "invalid_table"

STATE_COLUMNS = ["customer_id", "id", "settings_json"]

# How an entry of the configuration changes.
ADDED = "added"
REMOVED = "removed"
REPLACED = "replaced"


class InvalidConfigurationError(RuntimeError):
    """A full load of the config table met rows that would make the configuration invalid."""

    def __init__(self, count: int, folder: str):
        self.count, self.folder = count, folder
        super().__init__(f"config table has {count} invalid rows, listed in {folder}")


def _elements_are(values: Column, kind: str) -> Column:
    """True when no element of a VARIANT array/map-values is of another kind than ``kind`` or null."""
    return ~F.exists(values, lambda x: ~P.json_kind(x).isin(kind, P.NULL))


def _checked_rows(table: DataFrame) -> DataFrame:
    """Table rows with the parsed settings ``_obj`` and the row ``error``.

    Settings are unusable when NULL, empty, not one standard JSON object, or when
    a known member is present, not null and of the wrong kind; unknown members are
    ignored.  The checks run in stacked projections so that the JSON is parsed
    once and each generated expression stays small.
    """
    parsed = table.select("*", P.parse_object(F.col("settings_json"), SETTINGS_FIELDS).alias("_obj"))
    obj = F.col("_obj")
    kinds = parsed.select(
        "*", *[P.json_kind(obj.getField(f)).alias(f"_k_{f}") for f in SETTINGS_FIELDS]
    )
    wrong = [~F.col(f"_k_{f}").isin(P.ABSENT, P.NULL, P.STRING) for f in SETTINGS_STRING_FIELDS]
    recorder_kind, package_kind = F.col("_k_recorder_list"), F.col("_k_packagenames")
    recorders = F.try_variant_get(obj.getField("recorder_list"), "$", "array<variant>")
    packages = F.map_values(F.try_variant_get(obj.getField("packagenames"), "$", "map<string,variant>"))
    wrong.append(
        ~recorder_kind.isin(P.ABSENT, P.NULL)
        & ~((recorder_kind == P.ARRAY) & _elements_are(recorders, P.STRING))
    )
    wrong.append(
        ~package_kind.isin(P.ABSENT, P.NULL)
        & ~((package_kind == P.OBJECT) & _elements_are(packages, P.STRING))
    )
    any_wrong = obj.isNull()
    for w in wrong:
        any_wrong = any_wrong | w
    error = (
        F.when(F.col("customer_id").isNull(), F.lit(NULL_CUSTOMER))
        .when(any_wrong, F.lit(BAD_SETTINGS))
    )
    return settled(kinds.select(*table.columns, "_obj", error.alias("error")))


def with_row_error(table: DataFrame) -> DataFrame:
    """The config table with an ``error`` column: ``null_customer``, ``bad_settings`` or NULL."""
    return _checked_rows(table).drop("_obj")


def decode_customer_config(table: DataFrame) -> DataFrame:
    """Typed settings of every config row, or the reason the row is invalid.

    Columns: ``id, customer_id`` and the eight settings, then ``error``.  When
    ``error`` is set the settings are NULL.  This is the only output that carries
    the credential members.
    """
    staged = _checked_rows(table)
    obj = F.col("_obj")
    good = F.col("error").isNull()
    decoded = {f: P.member_text(obj.getField(f)) for f in SETTINGS_STRING_FIELDS}
    decoded["recorder_list"] = F.try_variant_get(obj.getField("recorder_list"), "$", "array<string>")
    decoded["packagenames"] = F.try_variant_get(obj.getField("packagenames"), "$", "map<string,string>")
    return staged.select(
        "id",
        "customer_id",
        *[F.when(good, decoded[c]).alias(c) for c in DECODED_COLUMNS[2:-1]],
        "error",
    )


def latest_config_per_customer(table: DataFrame) -> DataFrame:
    """The highest-id row of each non-NULL customer, settings unchecked.

    One aggregate: ``max(struct(id, settings_json))`` per customer, which Spark
    computes partially before the shuffle, so a customer with many rows costs one
    partial row per input partition.
    """
    best = F.max(F.struct("id", "settings_json")).alias("_best")
    return (
        table.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(best)
        .select("customer_id", "_best.id", "_best.settings_json")
    )


def invalid_rows(table: DataFrame) -> DataFrame:
    """``id, customer_id, error`` of the rows that would abort a full load."""
    return with_row_error(table).where(F.col("error").isNotNull()).select("id", "customer_id", "error")


def report_invalid_rows(table: DataFrame) -> tuple[int, str]:
    """Write every invalid row (``id, customer_id, error``) to a new shared folder; their count and the folder."""
    folder = new_work_dir(table.sparkSession, "invalid-config-rows")
    invalid_rows(table).write.parquet(folder)
    return table.sparkSession.read.parquet(folder).count(), folder


def load_configuration(table: DataFrame) -> DataFrame:
    """Full load of a config table: latest row per customer, or fail on any invalid row.

    Raises :class:`InvalidConfigurationError` with the number of invalid rows and the
    folder that lists them all.
    """
    count, folder = report_invalid_rows(table)
    if count:
        raise InvalidConfigurationError(count, folder)
    return latest_config_per_customer(table)


def refresh_config(state: DataFrame, table: DataFrame) -> DataFrame:
    """Full reload of ``table`` if every row is valid, else ``state`` unchanged.

    The validity of the table is one scalar aggregate, evaluated by Spark as a
    scalar subquery, so the choice stays inside one plan.
    """
    table_ok = _table_is_valid(table)
    fresh = latest_config_per_customer(table).where(table_ok)
    kept = state.select(*STATE_COLUMNS).where(~table_ok)
    return fresh.unionByName(kept)


def _table_is_valid(table: DataFrame) -> Column:
    return with_row_error(table).select(F.coalesce(F.every(F.col("error").isNull()), F.lit(True))).scalar()


# ---------------------------------------------------------------- notifications


def decode_notifications(notifications: DataFrame) -> DataFrame:
    """Parse numbered notification records into ``table_name, object_id, action, malformed``.

    Input: ``partition, offset, seq, value_text`` (one row per position).
    ``malformed`` when the text is NULL or not one standard JSON object, when
    ``tableName`` or ``action`` hold a non-string, non-null value, or when
    ``objectId`` is not null, an integer or a string of an optional ``-`` and
    digits.  Otherwise absent or null members become ``''``, ``-1`` and ``''``.
    """
    obj = P.parse_object(F.col("value_text"), ["tableName", "objectId", "action"])
    keep = _passed_through(notifications)
    staged = notifications.select(
        "partition",
        "offset",
        "seq",
        *keep,
        obj.alias("_obj"),
    ).select(
        "*",
        *[P.json_kind(F.col("_obj").getField(m)).alias(f"_k_{m}") for m in ("tableName", "objectId", "action")],
    )
    o = F.col("_obj")
    object_id = o.getField("objectId")
    id_kind = F.col("_k_objectId")
    id_type = F.schema_of_variant(object_id)
    id_text = P.member_text(object_id)
    as_long = (
        F.when(id_kind.isin(P.ABSENT, P.NULL), F.lit(-1).cast("long"))
        .when((id_kind == P.NUMBER) & id_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), id_text.try_cast("long"))
        .when((id_kind == P.STRING) & id_text.rlike(r"^-?[0-9]+\z"), id_text.try_cast("long"))
    )
    staged = staged.select("*", as_long.alias("_id"))
    malformed = (
        o.isNull()
        | ~F.col("_k_tableName").isin(P.ABSENT, P.NULL, P.STRING)
        | ~F.col("_k_action").isin(P.ABSENT, P.NULL, P.STRING)
        | F.col("_id").isNull()
    )

    def text_or_empty(member: str) -> Column:
        return F.coalesce(P.member_text(o.getField(member)), F.lit(""))

    return settled(staged.select(
        "partition",
        "offset",
        "seq",
        F.when(~malformed, text_or_empty("tableName")).alias("table_name"),
        F.when(~malformed, F.col("_id")).alias("object_id"),
        F.when(~malformed, text_or_empty("action")).alias("action"),
        malformed.alias("malformed"),
        *keep,
    ))


def _passed_through(df: DataFrame) -> list[str]:
    # Arrival time rides along when present, for jobs that cut notifications by time.
    return [c for c in ("arrival_ts",) if c in df.columns]


def classify_notifications(decoded: DataFrame, refresh_requires_id: bool = True) -> DataFrame:
    """Add ``outcome``: upsert, delete, refresh or the reason the notification is skipped.

    Comparisons are exact.  With ``refresh_requires_id=False`` a ``*`` REFRESH
    without an id reloads instead of being ignored.
    """
    t, a, i = F.col("table_name"), F.col("action"), F.col("object_id")
    refresh = (t == ALL_TABLES) & (a == "REFRESH")
    missing = i == -1
    chain = F.when(F.col("malformed"), F.lit(MALFORMED))
    if not refresh_requires_id:
        chain = chain.when(missing & refresh, F.lit(REFRESH))
    outcome = (
        chain.when(missing & (t != ALL_TABLES), F.lit(MISSING_ID))
        .when(missing, F.lit(IGNORED))
        .when(refresh, F.lit(REFRESH))
        .when((t == CONFIG_TABLE) & a.isin("INSERT", "UPDATE"), F.lit(UPSERT))
        .when((t == CONFIG_TABLE) & (a == "DELETE"), F.lit(DELETE))
        .when(t == CONFIG_TABLE, F.lit(INVALID_ACTION))
        .otherwise(F.lit(INVALID_TABLE))
    )
    return settled(
        decoded.select(
            "partition",
            "offset",
            "seq",
            "table_name",
            "object_id",
            "action",
            outcome.alias("outcome"),
            *_passed_through(decoded),
        )
    )


def resolve_changed_rows(upserts: DataFrame, table: DataFrame) -> DataFrame:
    """Look up the current config row named by each upsert.

    Input: classified notifications with outcome ``upsert``.  Output:
    ``partition, offset, seq, object_id, customer_id, settings_json, error`` with
    ``error`` ``absent`` (no such row), the row's own error, or NULL when usable.
    An equi-join on the row id; Spark chooses broadcast or shuffle by measured size.
    """
    rows = with_row_error(table).select(
        F.col("id").alias("_row_id"), "customer_id", "settings_json", F.col("error").alias("_row_error")
    )
    joined = upserts.select("partition", "offset", "seq", "object_id").join(
        rows, F.col("object_id") == F.col("_row_id"), "left"
    )
    return joined.select(
        "partition",
        "offset",
        "seq",
        "object_id",
        "customer_id",
        "settings_json",
        F.when(F.col("_row_id").isNull(), F.lit(ABSENT_ROW)).otherwise(F.col("_row_error")).alias("error"),
    )


def delete_config_by_id(state: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every entry whose row ``id`` is named by a delete, in any order."""
    ids = deletes.select(F.col("object_id").alias("_deleted_id"))
    return state.join(ids, F.col("id") == F.col("_deleted_id"), "left_anti").select(*STATE_COLUMNS)


def upsert_config(state: DataFrame, resolved: DataFrame) -> DataFrame:
    """Put each usable upserted row under its customer; the highest ``seq`` wins.

    Deletes and refreshes are not considered here.
    """
    rows = _usable_rows(resolved)
    base = state.select(*STATE_COLUMNS, F.lit(0).cast("long").alias("seq"))
    return _highest_seq_per_customer(base.unionByName(rows)).select(*STATE_COLUMNS)


def _usable_rows(resolved: DataFrame) -> DataFrame:
    """State rows (with ``seq``) of the resolved upserts that can be used."""
    return resolved.where(F.col("error").isNull()).select(
        "customer_id", F.col("object_id").alias("id"), "settings_json", "seq"
    )


def _highest_seq_per_customer(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("seq", "id", "settings_json")).alias("_best")
    return rows.groupBy("customer_id").agg(best).select(
        "customer_id", "_best.id", "_best.settings_json", "_best.seq"
    )


def classified_notifications(notifications: DataFrame, refresh_requires_id: bool = True) -> DataFrame:
    """Decode and classify numbered notification records in one step."""
    return classify_notifications(decode_notifications(notifications), refresh_requires_id)


def how_changed(before: Column, after: Column) -> Column:
    return F.when(~before & after, ADDED).when(before & ~after, REMOVED).otherwise(REPLACED)


def changed_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """``customer_id, change, id, settings_json`` where two configurations differ.

    ``change`` is ``added``, ``removed`` or ``replaced``; id and settings are those of ``after``.
    """
    old = before.select("customer_id", F.struct("id", "settings_json").alias("_old"))
    new = after.select("customer_id", F.struct("id", "settings_json").alias("_new"))
    both = old.join(new, "customer_id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = how_changed(F.col("_old").isNotNull(), F.col("_new").isNotNull())
    return both.select("customer_id", change.alias("change"), "_new.id", "_new.settings_json")


MAX_LISTED_IDS = 1000


def notified_rows(table: DataFrame, upserts: DataFrame) -> DataFrame:
    """The rows of ``table`` that upserts name.

    A short list of ids becomes a filter that the table's source applies itself; a longer one is joined.
    """
    ids = upserts.select(F.col("object_id").alias("id")).distinct()
    listed = [r["id"] for r in ids.limit(MAX_LISTED_IDS + 1).collect()]
    return table.where(F.col("id").isin(listed)) if len(listed) <= MAX_LISTED_IDS else table.join(ids, "id", "left_semi")


def changes_of_batch(state: DataFrame, classified: DataFrame, table: DataFrame, reloads: bool) -> DataFrame:
    """What a batch of notifications changes in ``state`` (see :func:`changed_entries`).

    Without reloads, only the rows that upserts name are read and only the entries that the batch can
    touch are compared.
    """
    if reloads:
        return changed_entries(state, apply_config_changes(state, classified, table))
    upserts = classified.where(F.col("outcome") == UPSERT)
    rows = notified_rows(table, upserts)
    deleted = classified.where(F.col("outcome") == DELETE).select(F.col("object_id").alias("id"))
    customers = rows.where("customer_id IS NOT NULL").select("customer_id").distinct().withColumn("_upserted", F.lit(True))
    held = deleted.distinct().withColumn("_deleted", F.lit(True))
    touched = state.join(customers, "customer_id", "left").join(held, "id", "left").where("_upserted OR _deleted").select(*STATE_COLUMNS)
    return changed_entries(touched, _apply_without_reloads(touched.withColumn("seq", F.lit(0).cast("long")), classified, rows))


def apply_config_changes(
    state: DataFrame,
    classified: DataFrame,
    table: DataFrame,
) -> DataFrame:
    """Apply classified notifications, in ``seq`` order, to ``state``; returns the final state.

    ``table`` is the config table the notifications are resolved against.  A
    refresh takes effect only when every row of ``table`` is valid.  The result
    equals applying the notifications one at a time, computed with one aggregate
    and one anti join (see the module docstring).
    """
    table_ok = _table_is_valid(table)
    last_refresh = (
        classified.where(F.col("outcome") == REFRESH)
        .select(F.when(table_ok, F.max("seq")))
        .scalar()
    )
    since = F.coalesce(last_refresh, F.lit(0).cast("long"))
    base = (
        state.select(*STATE_COLUMNS, F.lit(0).cast("long").alias("seq"))
        .where(last_refresh.isNull())
        .unionByName(
            latest_config_per_customer(table)
            .select(*STATE_COLUMNS, last_refresh.cast("long").alias("seq"))
            .where(last_refresh.isNotNull())
        )
    )
    return _apply_without_reloads(base, classified.where(F.col("seq") > since), table)


def _apply_without_reloads(base: DataFrame, later: DataFrame, table: DataFrame) -> DataFrame:
    """Apply the upserts and deletes of ``later`` to ``base``, state rows with the ``seq`` they date from."""
    usable = resolve_changed_rows(later.where(F.col("outcome") == UPSERT), table).where(
        F.col("error").isNull()
    )
    winners = _highest_seq_per_customer(base.unionByName(_usable_rows(usable)))
    deletes = later.where(F.col("outcome") == DELETE).select(
        F.col("object_id").alias("_deleted_id"), F.col("seq").alias("_deleted_seq")
    )
    removed = (F.col("id") == F.col("_deleted_id")) & (F.col("_deleted_seq") > F.col("seq"))
    return winners.join(deletes, removed, "left_anti").select(*STATE_COLUMNS)


def notifications_until(classified_with_arrival: DataFrame, at: Column) -> DataFrame:
    """Notifications that had arrived by the instant ``at`` (inclusive)."""
    return classified_with_arrival.where(F.col("arrival_ts") <= at)


def public_settings(state: DataFrame) -> DataFrame:
    """Decode a configuration into its non-secret settings, one row per customer."""
    decoded = decode_customer_config(state.select("id", "customer_id", "settings_json"))
    return decoded.select("customer_id", "id", *PUBLIC_SETTINGS)


# ------------------------------------------------------------------ history


def _next_refresh(classified: DataFrame, table_ok: Column) -> tuple[DataFrame, DataFrame]:
    """Ranks that find "the first effective refresh after seq s" with equi-joins only.

    Returns ``epochs`` (``seq, epoch``: effective refreshes at or before each
    non-refresh notification) and ``refreshes`` (``r_rank, r_seq``).  The refresh
    after ``s`` is the one of rank ``epoch + 1``; for the start it is rank 1.
    Three distributed numberings replace a global running window.
    """
    flagged = classified.select("seq", ((F.col("outcome") == REFRESH) & table_ok).alias("_is_refresh"))
    ranked = number_in_order(flagged, ["seq"], "_all_rank")
    others = number_in_order(ranked.where(~F.col("_is_refresh")), ["seq"], "_other_rank")
    epochs = others.select("seq", (F.col("_all_rank") - F.col("_other_rank")).alias("epoch"))
    refreshes = number_in_order(ranked.where(F.col("_is_refresh")).select("seq"), ["seq"], "r_rank").select(
        "r_rank", F.col("seq").alias("r_seq")
    )
    return epochs, refreshes


def config_history(state: DataFrame, classified: DataFrame, table: DataFrame) -> DataFrame:
    """The entry of every customer before and after each notification that can change it.

    Output: ``customer_id, seq`` and ``before_id, before_settings, after_id,
    after_settings`` (NULL ids where there is no entry), for the start (``seq 0``)
    and for each notification that touches the customer: its usable upserts, the
    deletes of any row id it has held, and the first effective refresh after the
    start and after each of those (later refreshes before any new touch leave the
    entry as the previous refresh set it).  Windows run per customer over these
    few events only, never over the event stream.
    """
    table_ok = _table_is_valid(table)
    latest = latest_config_per_customer(table)
    usable = _usable_rows(
        resolve_changed_rows(classified.where(F.col("outcome") == UPSERT), table)
    )
    deletes = classified.where(F.col("outcome") == DELETE).select(
        F.col("object_id").alias("_deleted_id"), "seq"
    )
    # Whether any refresh takes effect is one small aggregate; without one, the
    # refresh ranking below is not needed at all.
    any_refresh = bool(
        classified.where(F.col("outcome") == REFRESH).select(F.count(F.lit(1)) > 0).first()[0]
        and spark_value(table_ok, classified)
    )
    if any_refresh:
        epochs, refreshes = _next_refresh(classified, F.lit(True))
    else:
        epochs = classified.select("seq", F.lit(0).cast("long").alias("epoch")).where(F.lit(False))
        refreshes = classified.select(
            F.lit(0).cast("long").alias("r_rank"), F.col("seq").alias("r_seq")
        ).where(F.lit(False))
    refresh_flag = F.lit(any_refresh)

    held_ids = (
        state.select("customer_id", "id")
        .unionByName(usable.select("customer_id", "id"))
        .unionByName(latest.select("customer_id", "id").where(refresh_flag))
        .distinct()
    )
    matched = deletes.join(held_ids, F.col("_deleted_id") == F.col("id")).select(
        "customer_id", "seq", F.col("_deleted_id")
    )
    anchors = (
        state.select("customer_id", F.lit(0).cast("long").alias("epoch"))
        .unionByName(latest.select("customer_id", F.lit(0).cast("long").alias("epoch")).where(refresh_flag))
        .unionByName(usable.select("customer_id", "seq").join(epochs, "seq").select("customer_id", "epoch"))
        .unionByName(matched.select("customer_id", "seq").join(epochs, "seq").select("customer_id", "epoch"))
        .distinct()
    )
    refresh_points = (
        anchors.join(refreshes, F.col("r_rank") == F.col("epoch") + 1)
        .select("customer_id", F.col("r_seq").alias("seq"))
        .distinct()
    )
    refresh_setters = refresh_points.join(latest, "customer_id", "left").select(
        "customer_id", "seq", "id", "settings_json"
    )

    return entries_over_time(state, usable, refresh_setters, matched)


def entries_over_time(state: DataFrame, upserts: DataFrame, refreshed: DataFrame, deletes: DataFrame) -> DataFrame:
    """The entry of every customer before and after each of its events, in ``seq`` order.

    ``upserts`` and ``refreshed`` hold the entry that each event puts in place (``customer_id, seq, id,
    settings_json``; a NULL id leaves none) and ``deletes`` the row ids that deletes name, for the
    customers that may hold them (``customer_id, seq, _deleted_id``).  ``state`` stands at ``seq`` 0.
    """

    def setter(df: DataFrame) -> DataFrame:
        return df.select(
            "customer_id", "seq", "id", "settings_json",
            F.lit(True).alias("_setter"), F.lit(None).cast("long").alias("_deleted_id"),
        )

    events = (
        setter(state.select("customer_id", F.lit(0).cast("long").alias("seq"), "id", "settings_json"))
        .unionByName(setter(upserts))
        .unionByName(setter(refreshed))
        .unionByName(
            deletes.select(
                "customer_id", "seq", F.lit(None).cast("long").alias("id"),
                F.lit(None).cast("string").alias("settings_json"), F.lit(False).alias("_setter"), "_deleted_id",
            )
        )
    )
    by_customer = Window.partitionBy("customer_id").orderBy("seq")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segmented = events.withColumn("_segment", F.sum(F.col("_setter").cast("int")).over(running))
    in_segment = Window.partitionBy("customer_id", "_segment").orderBy("seq")
    seg_running = in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_setter = segmented.select(
        "customer_id",
        "seq",
        "_segment",
        "_deleted_id",
        F.first("id").over(in_segment).alias("_set_id"),
        F.first("settings_json").over(in_segment).alias("_set_settings"),
    )
    killed = F.max(
        F.coalesce(F.col("_deleted_id") == F.col("_set_id"), F.lit(False)).cast("int")
    ).over(seg_running)
    after = with_setter.select(
        "customer_id",
        "seq",
        F.when(killed == 0, F.col("_set_id")).alias("after_id"),
        F.when(killed == 0, F.col("_set_settings")).alias("after_settings"),
    )
    return after.select(
        "customer_id",
        "seq",
        F.lag("after_id").over(by_customer).alias("before_id"),
        F.lag("after_settings").over(by_customer).alias("before_settings"),
        "after_id",
        "after_settings",
    )


def spark_value(condition: Column, df: DataFrame) -> bool:
    """Evaluate a scalar condition (such as a scalar subquery) once, on the driver."""
    return bool(df.sparkSession.range(1).select(condition.alias("v")).first()["v"])


def config_change_log(state: DataFrame, classified: DataFrame, table: DataFrame) -> DataFrame:
    """Every effective change: ``seq, customer_id, change, old_id, new_id``.

    ``change`` is ``added``, ``removed`` or ``replaced``; a notification that leaves
    an entry as it was gives no row.
    """
    history = config_history(state, classified, table).where(F.col("seq") > 0)
    same = F.col("before_id").eqNullSafe(F.col("after_id")) & F.col("before_settings").eqNullSafe(
        F.col("after_settings")
    )
    change = how_changed(F.col("before_id").isNotNull(), F.col("after_id").isNotNull())
    return history.where(~same).select(
        "seq", "customer_id", change.alias("change"), F.col("before_id").alias("old_id"),
        F.col("after_id").alias("new_id"),
    )
