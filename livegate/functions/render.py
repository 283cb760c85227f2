"""Output text of a normalized event.

Two layouts are offered: valid JSON (the default) and the original seven-line
layout, which has a trailing comma on every field and no escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from livegate.functions.payload import json_value_or_string


def event_json(
    customer_id: Column,
    timestamp_text: Column,
    log_type: Column,
    log_context: Column,
    user_id: Column,
) -> Column:
    """One JSON object with the keys customerId, timeStampStr, logType, logContext, userId.

    The context is embedded as a JSON value when it is valid JSON text, else as a
    string; NULLs are written as ``null``.
    """
    return F.to_json(
        F.struct(
            customer_id.alias("customerId"),
            timestamp_text.alias("timeStampStr"),
            log_type.alias("logType"),
            json_value_or_string(log_context).alias("logContext"),
            user_id.alias("userId"),
        ),
        {"ignoreNullFields": "false"},
    )


def event_legacy_text(
    customer_id: Column,
    timestamp_text: Column,
    log_type: Column,
    log_context: Column,
    user_id: Column,
) -> Column:
    """The original multi-line layout, byte for byte (not valid JSON)."""

    def quoted(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat_ws(
        "\n",
        F.lit("{"),
        F.concat(F.lit(' "customerId" : "'), quoted(customer_id), F.lit('",')),
        F.concat(F.lit('  "timeStampStr" : "'), quoted(timestamp_text), F.lit('",')),
        F.concat(F.lit('  "logType" : "'), quoted(log_type), F.lit('",')),
        F.concat(F.lit('  "logContext" : '), quoted(log_context), F.lit(",")),
        F.concat(F.lit('  "userId" : "'), quoted(user_id), F.lit('",')),
        F.lit("}"),
    )
