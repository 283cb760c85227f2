"""Configuration: decoding, notifications and the set-wise application of changes."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from livegate.operators import config as C
from tests import model

# Settings of the one config row the scenarios share (made up for the test).
ROW_SETTINGS = json.dumps(
    {
        "private_key": "made-up-private", "consumer_key": "made-up-consumer", "advertiser_id": "shop-41",
        "segment_write_key": "w-one", "spark_segment_write_key": "w-two", "transform_segment_event": "rename",
        "packagenames": {}, "recorder_list": [],
    }
)
GOOD = '{"advertiser_id":"x"}'


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, customer_id string, settings_json string")


def _state(spark, entries):
    return spark.createDataFrame(entries, "customer_id string, id long, settings_json string")


def _notes(spark, notes):
    """``notes``: (payload text) in application order."""
    rows = [(0, i + 1, i + 1, text) for i, text in enumerate(notes)]
    df = spark.createDataFrame(rows, "partition int, offset long, seq long, value_text string")
    return C.classified_notifications(df)


def _note(table, action, object_id=None):
    body = {"tableName": table, "action": action}
    if object_id is not None:
        body["objectId"] = object_id
    return json.dumps(body)


def _final(spark, state, table, notes):
    out = C.apply_config_changes(_state(spark, state), _notes(spark, notes), _table(spark, table))
    return sorted((r.customer_id, r.id) for r in out.collect())


def test_decode_settings_and_errors(spark):
    table = _table(
        spark,
        [
            (1, "t1", ROW_SETTINGS),
            (2, None, GOOD),
            (3, "t3", None),
            (4, "t4", ""),
            (5, "t5", "[1]"),
            (6, "t6", '{"recorder_list":"r1"}'),
            (7, "t7", '{"packagenames":{"a":1}}'),
            (8, "t8", '{"advertiser_id":5}'),
            (9, "t9", '{"unknown":[1],"advertiser_id":null,"recorder_list":["a","b"],"packagenames":{"ios":"x"}}'),
            (10, "t10", '{"advertiser_id":"x"'),
        ],
    )
    rows = {r.id: r for r in C.decode_customer_config(table).collect()}
    assert rows[1].error is None and rows[1].private_key == "made-up-private" and rows[1].recorder_list == []
    assert rows[2].error == "null_customer"
    for i in (3, 4, 5, 6, 7, 8, 10):
        assert rows[i].error == "bad_settings", i
        assert rows[i].advertiser_id is None
    assert rows[9].error is None and rows[9].recorder_list == ["a", "b"] and rows[9].packagenames == {"ios": "x"}


def test_decode_notifications(spark):
    notes = [
        '{"tableName":"customer_config","action":"UPDATE","objectId":90817}',
        '{"objectId":1,"action":"UPDATE","tableName":"customer_config"}',
        '{"tableName":"customer_config","action":"DELETE"}',
        '{"tableName":"customer_config","action":"DELETE","objectId":"7"}',
        '{"tableName":"customer_config","action":"DELETE","objectId":"x7"}',
        '{"tableName":1,"action":"DELETE","objectId":7}',
        '{"tableName":"*","action":"REFRESH"}',
        '{"tableName":"CUSTOMER_CONFIG","action":"INSERT","objectId":7}',
        '{"tableName":"customer_config","action":"insert","objectId":7}',
        '{"tableName":"customer_config","action":"REFRESH","objectId":7}',
        '{"tableName":"*","action":"REFRESH","objectId":3}',
        "not json",
        '{"tableName":"customer_config","action":"DELETE","objectId":7.5}',
        '{"tableName":"","action":"REFRESH","objectId":1}',
    ]
    got = {r.seq: (r.table_name, r.object_id, r.action, r.outcome) for r in _notes(spark, notes).collect()}
    assert got[1] == ("customer_config", 90817, "UPDATE", "upsert")
    assert got[2] == ("customer_config", 1, "UPDATE", "upsert")
    assert got[3] == ("customer_config", -1, "DELETE", "missing_id")
    assert got[4][1:] == (7, "DELETE", "delete")
    assert got[5][3] == "malformed" and got[6][3] == "malformed" and got[12][3] == "malformed"
    assert got[7][3] == "ignored"
    assert got[8][3] == "invalid_table"
    assert got[9][3] == "invalid_action" and got[10][3] == "invalid_action"
    assert got[11][3] == "refresh"
    assert got[13][3] == "malformed"
    assert got[14][3] == "invalid_table"


def test_reference_scenarios(spark):
    row = [(1, "t1", ROW_SETTINGS)]
    entry = [("t1", 1, ROW_SETTINGS)]
    empty = []
    assert _final(spark, empty, empty, [_note("", "REFRESH", 1)]) == []
    assert _final(spark, empty, row, [_note("customer_config", "INSERT", 1)]) == [("t1", 1)]
    assert _final(spark, empty, row, [_note("customer_config", "UPDATE", 1)]) == [("t1", 1)]
    assert _final(spark, entry, row, [_note("customer_config", "INSERT", 7)]) == [("t1", 1)]
    assert _final(spark, entry, row, [_note("customer_config", "INSERT", 1)]) == [("t1", 1)]
    assert _final(spark, entry, row, [_note("customer_config", "DELETE", 1)]) == []


def test_histories(spark):
    cc = "customer_config"
    assert _final(spark, [("a", 1, GOOD)], [(1, "b", GOOD)], [_note(cc, "UPDATE", 1)]) == [("a", 1), ("b", 1)]
    assert _final(spark, [("a", 1, GOOD)], [(1, "b", GOOD)], [_note(cc, "UPDATE", 1), _note(cc, "DELETE", 1)]) == []
    assert _final(spark, [("a", 1, GOOD)], [(1, "a", GOOD)], [_note(cc, "DELETE", 1), _note(cc, "INSERT", 1)]) == [("a", 1)]
    assert _final(spark, [("a", 1, GOOD)], [(1, "a", GOOD), (2, "a", GOOD)], [_note(cc, "INSERT", 2), _note(cc, "DELETE", 2)]) == []
    assert _final(spark, [("a", 2, GOOD)], [(2, "a", GOOD)], [_note(cc, "DELETE", 1)]) == [("a", 2)]
    assert _final(spark, [("z", 9, GOOD)], [(1, "a", GOOD), (2, "a", GOOD)], [_note("*", "REFRESH", 5)]) == [("a", 2)]
    assert _final(spark, [("z", 9, GOOD)], [(1, "a", GOOD)], [_note("*", "REFRESH")]) == [("z", 9)]
    assert _final(spark, [("z", 9, GOOD)], [(1, "a", GOOD), (2, None, GOOD)], [_note("*", "REFRESH", 5)]) == [("z", 9)]


def test_lenient_refresh_reloads_without_id(spark):
    df = spark.createDataFrame([(0, 1, 1, _note("*", "REFRESH"))], "partition int, offset long, seq long, value_text string")
    classified = C.classified_notifications(df, refresh_requires_id=False)
    out = C.apply_config_changes(_state(spark, [("z", 9, GOOD)]), classified, _table(spark, [(1, "a", GOOD)]))
    assert sorted((r.customer_id, r.id) for r in out.collect()) == [("a", 1)]


def test_latest_row_per_customer_and_load(spark):
    unnamed = [(i, None, GOOD) for i in range(10, 40)]
    table = _table(spark, [(1, "a", GOOD), (5, "a", GOOD), (3, "b", GOOD), *unnamed])
    got = sorted((r.customer_id, r.id) for r in C.latest_config_per_customer(table).collect())
    assert got == [("a", 5), ("b", 3)]
    try:
        C.load_configuration(table)
    except C.InvalidConfigurationError as err:
        listed = spark.read.parquet(err.folder).collect()
        assert err.count == 30 and sorted((r.id, r.error) for r in listed) == [(i, "null_customer") for i in range(10, 40)]
    else:
        raise AssertionError("a NULL customer must fail the load")


OUTCOMES = ["upsert", "delete", "refresh"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.dictionaries(st.sampled_from("abc"), st.integers(1, 5), max_size=3),
    table=st.dictionaries(
        st.integers(1, 5), st.tuples(st.sampled_from(["a", "b", "c", None]), st.booleans()), max_size=5
    ),
    notes=st.lists(st.tuples(st.sampled_from(OUTCOMES), st.integers(1, 6)), max_size=8),
)
def test_set_wise_application_equals_sequential_model(spark, start, table, notes):
    rows = [(i, c, GOOD if ok else "{bad") for i, (c, ok) in table.items()]
    model_table = {i: (c, GOOD if ok else "{bad", ok and c is not None) for i, (c, ok) in table.items()}
    table_ok = all(v[2] for v in model_table.values())
    state = {c: (i, GOOD) for c, i in start.items()}
    texts = []
    for outcome, object_id in notes:
        if outcome == "upsert":
            texts.append(_note("customer_config", "UPDATE", object_id))
        elif outcome == "delete":
            texts.append(_note("customer_config", "DELETE", object_id))
        else:
            texts.append(_note("*", "REFRESH", object_id))
    expected = model.apply_notifications(state, notes, model_table, table_ok)
    got = _final(spark, [(c, i, s) for c, (i, s) in state.items()], rows, texts)
    assert got == sorted((c, v[0]) for c, v in expected.items())

    # The change log replays to the same final state.
    log = C.config_change_log(_state(spark, [(c, i, s) for c, (i, s) in state.items()]), _notes(spark, texts), _table(spark, rows))
    replay = {c: i for c, (i, _) in state.items()}
    for r in sorted(log.collect(), key=lambda r: r.seq):
        assert replay.get(r.customer_id) == r.old_id
        if r.new_id is None:
            replay.pop(r.customer_id)
        else:
            replay[r.customer_id] = r.new_id
    assert sorted(replay.items()) == got
