"""Event path: routing key, validation, normalization, timestamps and rendering."""

from __future__ import annotations

import json
import os
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from livegate.functions.render import event_json, event_legacy_text
from livegate.operators import events as E
from livegate.plans.tables import Tables
from tests import model

# Payloads made up for the test: every kind of member, odd texts and odd timestamps.
PAYLOADS = [
    '{"timestamp":"2024-03-05T08:15:30+00:00","customerId":"north-shop","type":"CLICK","userId":"u-77","context":{}}',
    '{"timestamp":"2019-07-18t23:59:59z","customerId":"c","type":7,"userId":42,"context":"free \\"text\\""}',
    '{"timestamp":"2019-07-18T23:59+05:30","customerId":12,"type":null,"userId":null,"context":null}',
    '{"timestamp":"2019-07-18T23:59:59.5+05:30","customerId":"c","type":"A","userId":{"id":1},"context":[1,2]}',
    '{"timestamp":"2019-07-18T23:59:59.123456789Z","customerId":"c","type":"A","userId":true,"context":true}',
    '{"timestamp":"2019-07-18T23:59:59+05:30:15","customerId":"c","type":"A","context":{"a":{"b":[1,"x"]}}}',
    '{"timestamp":"2019-07-18T23:59:00.000Z","customerId":"c ","type":"A","context":3}',
    '{"timestamp":"2019-07-18T23:59:59","customerId":"c","type":"A"}',
    '{"timestamp":"2019-07-18T23:59:59+0530","customerId":"c","type":"A"}',
    '{"timestamp":"2019-07-18 23:59:59Z","customerId":"c","type":"A"}',
    '{"timestamp":"2019-02-30T00:00:00Z","customerId":"c","type":"A"}',
    '{"timestamp":"2019-07-18T24:00:00Z","customerId":"c","type":"A"}',
    '{"timestamp":"2019-07-18T23:59.5Z","customerId":"c","type":"A"}',
    '{"timestamp":1563494399000,"customerId":"c","type":"A"}',
    '{"timestamp":null,"customerId":"c","type":"A"}',
    '{"customerId":"c","type":"A"}',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"c"}',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":{"x":1}}',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"a","customerId":"b","type":"A"}',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":"A","context":{"k":1,"k":2}}',
    "{'timestamp':'2019-07-18T23:59:59Z','customerId':'c','type':'A'}",
    '﻿{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":"A"}',
    ' \n{"timestamp":"2019-07-18T23:59:59Z","customerId":"CST_X","type":"A"}\n ',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":"A"} trailing',
    '[{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":"A"}]',
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"c","type":"A"',
    "not json",
    "",
    "null",
    None,
    '{"timestamp":"2019-07-18T23:59:59Z","customerId":"ñandú \\u00e9","type":"A","userId":"","context":"{\\"a\\":1}"}',
    '{"timestamp":"2024-03-05T08:15:30Z","customerId":"a","type":"A"}]',
    '{"timestamp":"2024-03-05T08:15:30Z","customerId":"a","type":"A"}] junk',
    '{"timestamp":"2024-03-05T08:15:30Z","customerId":"a","type":"A"},{"customerId":"b"}',
    '{"timestamp":"2024-03-05T08:15:30Z","customerId":"a","type":"A","context":NaN}',
]


def _records(spark, payloads):
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "partition int, offset long, value_text string")
    return df.withColumn("arrival_ts", F.current_timestamp())


def _as_utc(value):
    return None if value is None else value.replace(tzinfo=timezone.utc)


def _compare_normalized(spark, payloads, keep=False):
    got = {
        r.offset: r.asDict()
        for r in E.normalize_events(_records(spark, payloads), keep_object_context=keep).collect()
    }
    assert len(got) == len(payloads)
    for i, text in enumerate(payloads):
        expected = model.normalize(text, keep)
        row = dict(got[i])
        row["event_ts"] = _as_utc(row["event_ts"])
        if keep and expected["log_context"] and row["log_context"] and expected["error"] is None:
            try:
                assert json.loads(row["log_context"]) == json.loads(expected["log_context"]), text
                row["log_context"] = expected["log_context"]
            except ValueError:
                pass
        for col, value in expected.items():
            assert row[col] == value, (text, col, row[col], value)


def test_normalize_matches_rules(spark):
    _compare_normalized(spark, PAYLOADS)


def test_normalize_keep_object_context(spark):
    _compare_normalized(spark, PAYLOADS, keep=True)


def test_customer_key_is_exact_text(spark):
    keyed = {r.offset: r.customer_id for r in E.extract_customer_key(_records(spark, PAYLOADS)).collect()}
    for i, text in enumerate(PAYLOADS):
        assert keyed[i] == model.customer_key(text), text
    assert keyed[2] == "12"
    assert keyed[6] == "c "
    assert keyed[18] == "b"


def test_copies_of_a_position_count_once(spark):
    rows = _records(spark, PAYLOADS[:3])
    doubled = rows.unionByName(rows)
    assert E.validate_events(doubled).count() == 3


def test_timestamp_cases(spark):
    cases = {
        "2019-07-18t23:59:59z": "2019-07-18T23:59:59Z",
        "2019-07-18T23:59+05:30": "2019-07-18T23:59+05:30",
        "2019-07-18T23:59:59.5+05:30": "2019-07-18T23:59:59.500+05:30",
        "2019-07-18T23:59:59.123456789Z": "2019-07-18T23:59:59.123456789Z",
        "2019-07-18T23:59:59+05:30:15": "2019-07-18T23:59:59+05:30:15",
        "2019-07-18T23:59:00.0000010-00:00": "2019-07-18T23:59:00.000001Z",
        "2019-07-18T23:59:59.1234Z": "2019-07-18T23:59:59.123400Z",
        "2019-07-18T23:59:59": None,
        "2019-07-18T23:59:59+0530": None,
        "2019-07-18": None,
        "2019-02-30T00:00:00Z": None,
        "2019-07-18T10:20:30+05:30:00": "2019-07-18T10:20:30+05:30:00",
        "2019-07-18T24:00:00Z": None,
    }
    payloads = [json.dumps({"timestamp": k}) for k in cases]
    got = {r.timestamp_raw: r for r in E.normalize_timestamps(_records(spark, payloads)).collect()}
    for raw, text in cases.items():
        row = got[raw]
        assert row.timestamp_text == text, raw
        assert row.valid == (text is not None)
        instant, _ = model.parse_timestamp(raw)
        assert _as_utc(row.event_ts) == instant, raw


def test_validate_errors_in_order(spark):
    got = {r.offset: r.error for r in E.validate_events(_records(spark, PAYLOADS)).collect()}
    for i, text in enumerate(PAYLOADS):
        assert got[i] == model.normalize(text)["error"], text


def test_render_sample_event(spark):
    df = spark.createDataFrame(
        [("north-shop", "2024-03-05T08:15:30Z", "CLICK", "{}", "u-77")],
        "c string, t string, l string, x string, u string",
    )
    cols = [F.col(c) for c in "ctlxu"]
    row = df.select(event_json(*cols).alias("j"), event_legacy_text(*cols).alias("legacy")).first()
    assert json.loads(row.j) == {
        "customerId": "north-shop", "timeStampStr": "2024-03-05T08:15:30Z", "logType": "CLICK",
        "logContext": {}, "userId": "u-77",
    }
    assert row.legacy == (
        '{\n "customerId" : "north-shop",\n  "timeStampStr" : "2024-03-05T08:15:30Z",\n'
        '  "logType" : "CLICK",\n  "logContext" : {},\n  "userId" : "u-77",\n}'
    )


def test_render_escapes_and_nulls(spark):
    # Made-up context texts: not JSON, a JSON number, and text with quotes and a backslash.
    df = spark.createDataFrame(
        [("a", "plain \"q\" \\ x"), ("b", "42"), ("c", None), ("d", '{"k": [1, 2]}')], "c string, x string"
    )
    n = F.lit(None).cast("string")
    rows = dict(df.select("c", event_json(F.col("c"), n, n, F.col("x"), n).alias("j")).collect())
    assert json.loads(rows["a"])["logContext"] == 'plain "q" \\ x'
    assert json.loads(rows["b"])["logContext"] == 42
    assert json.loads(rows["c"]) == {"customerId": "c", "timeStampStr": None, "logType": None, "logContext": None, "userId": None}
    assert json.loads(rows["d"])["logContext"] == {"k": [1, 2]}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_normalize_whole_topic_against_model(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    texts = {(r.partition, r.offset): r.value_text for r in t.distinct_records().collect()}
    got = E.normalize_events(t.records()).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = model.normalize(texts[(r.partition, r.offset)])
        assert r.error == expected["error"], texts[(r.partition, r.offset)]
        assert r.customer_id == expected["customer_id"]
        assert r.timestamp_text == expected["timestamp_text"]
        assert _as_utc(r.event_ts) == expected["event_ts"]
        assert (r.log_type, r.log_context, r.user_id) == (
            expected["log_type"], expected["log_context"], expected["user_id"],
        ), texts[(r.partition, r.offset)]


def test_activity_extraction(spark):
    # Made-up activity payloads.
    payloads = [
        '{"timestamp":"t1","customer_id":"a","user_id":7}',
        '{"timestamp":5,"customer_id":"a","user_id":"u","data":{"user_id":"n"}}',
        '{"timestamp":null,"customer_id":"a","user_id":null,"data":{"user_id":null}}',
        '{"timestamp":true,"customer_id":"a"}',
        '{"customer_id":"a"}',
        '{"timestamp":"t","user_id":{"x":1},"data":[1]}',
        '{"timestamp":"t","data":{"other":1}}',
        "cut {",
    ]
    recs = _records(spark, payloads)
    top = {r.offset: (r.customer_id, r.timestamp_text, r.user_id, r.error) for r in E.extract_user_activity(recs).collect()}
    nested = {r.offset: r.user_id for r in E.extract_user_activity(recs, nested_user=True).collect()}
    assert top[0] == ("a", "t1", "7", None)
    assert top[1] == ("a", "5", "u", None)
    assert top[2] == ("a", None, None, None)
    assert top[3] == ("a", None, None, "bad_timestamp")
    assert top[4] == ("a", None, None, "bad_timestamp")
    assert top[5] == (None, "t", "no_user_", None)
    assert top[7] == (None, None, None, "bad_json")
    assert nested[1] == "n" and nested[2] is None and nested[5] == "no_user_" and nested[6] == "no_user_"


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_gate_by_periods(spark, broadcast_limit):
    # Made-up rows: "h" has many records and is configured twice, "c" until second 5, "n" never.
    rows = spark.createDataFrame(
        [(p, i, c, i) for p, c in enumerate(["h", "c", "n", None]) for i in range(200 if c == "h" else 10)],
        "partition int, offset long, customer_id string, t long",
    ).withColumn("arrival_ts", F.timestamp_seconds("t")).drop("t")
    periods = spark.createDataFrame(
        [("h", 50, 150), ("h", 180, None), ("c", None, 5), (None, None, None)], "customer_id string, a long, b long"
    ).select("customer_id", F.timestamp_seconds("a").alias("since"), F.timestamp_seconds("b").alias("until"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        kept, dropped = E.gate_by_periods(rows, periods).collect(), E.gate_by_periods(rows, periods, dropped=True).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = {("h", i) for i in [*range(50, 150), *range(180, 200)]} | {("c", i) for i in range(5)}
    assert {(r.customer_id, r.offset) for r in kept} == want and len(kept) == len(want)
    assert len(dropped) == 230 - len(want) and not {(r.customer_id, r.offset) for r in dropped} & want


def test_events_are_rendered_before_customers_are_brought_together(spark):
    payload = '{"timestamp":"2026-01-01T00:00:00Z","type":"a","customerId":%s}'
    records = _records(spark, [payload % key for key in ('"a"', '"b"', "null", '"a"', '"c"')] + ['{"customerId":"a"}', None])
    config = spark.createDataFrame([("a",), ("c",), ("d",), (None,)], "customer_id string")
    normalized = E.normalize_events(records)
    output = E.configured_output(normalized, config)
    wanted = E.render_events(E.gate_by_config(normalized, config))
    assert sorted(output.collect()) == sorted(wanted.collect()) and output.count() == 3
    plan = output._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("LeftSemi") < plan.index("customerId, customer_id")  # the object that is written


def test_numbers_read_as_text(spark):
    # Made-up payloads whose members are numbers written in several ways.
    want = {"7": "7", "1.50": "1.5", "2.0": "2.0", "-0.10": "-0.1", "1e3": "1000.0", "12345678.5": "1.23456785E7", "0.00012": "1.2E-4",
            "0.001": "0.001", "12345678901234567890123": "12345678901234567890123"}
    recs = _records(spark, [f'{{"timestamp":"2026-10-01T00:00:00Z","customerId":{n},"type":{n},"userId":{n}}}' for n in want])
    got = E.normalize_events(recs).orderBy("offset").collect()
    assert [(r.customer_id, r.log_type, r.user_id) for r in got] == [(written, text, text) for written, text in want.items()]


def test_customer_keys_keep_numbers_as_written(spark):
    # Made-up payloads; strings around the key hold digits, quotes and many escapes.
    numbers = ["7", "0", "-0", "1.50", "-0.10", "1e3", "1E+400", "0.0", "1" * 60, "2.5000000000000000000001"]
    around = '"a 1.5 \\" 2 \\\\":[1,"' + '\\\\n 1 ' * 20_000 + '",{"%s":3}]'
    for key, read in (("customerId", E.extract_customer_key), ("customerId", E.normalize_events), ("customer_id", E.extract_user_activity)):
        recs = _records(spark, [f'{{{around % key},"{key}": {n} ,"timestamp":1.5}}' for n in numbers])
        assert [r.customer_id for r in read(recs).orderBy("offset").collect()] == numbers
