"""Column expressions that read message payloads as strict JSON.

Every payload is parsed at most once per query with ``from_json`` into a struct of
VARIANT fields, so the work stays inside the JVM and whole-stage codegen.  The
helpers below turn a VARIANT field into the kind of JSON value it held and into
its text, which is what the event rules are written in terms of.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of a JSON member as seen by the event rules.
ABSENT = "absent"
NULL = "null"
STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"
OBJECT = "object"
ARRAY = "array"

_MARK = "_end_of_payload"
# A JSON string, or a number outside of strings.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def utf8_text(value: Column) -> Column:
    """Decode a BINARY payload as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def utf8_ok(value: Column) -> Column:
    """True when the BINARY payload is valid UTF-8, NULL when it is NULL."""
    return F.is_valid_utf8(value.cast("string"))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrapped(text: Column, mark: Column) -> Column:
    # A payload that is exactly one JSON value parses as the first of two elements once
    # it stands in brackets before a mark.  Trailing text, a byte-order mark, an empty
    # payload or two concatenated values all break that.  The mark is a hash of the
    # payload, so a payload that closes the brackets itself cannot supply it.
    return F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as one standard JSON object and keep the named top-level members.

    Returns a struct with one VARIANT field per name, or NULL when the text is not a
    single JSON object (single quotes, unquoted keys and a byte-order mark are
    rejected; white space around the object is allowed).  A repeated key takes its
    last value.  A member that is absent gives a NULL field; JSON ``null`` gives a
    VARIANT null.
    """
    schema = T.ArrayType(
        T.StructType([*(T.StructField(name, T.VariantType(), True) for name in fields), T.StructField(_MARK, T.StringType(), True)])
    )
    mark = F.concat(F.lit(f'{{"{_MARK}":"'), _mark(text), F.lit('"}'))
    parsed = F.from_json(_wrapped(text, mark), schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(parsed) == 2) & (F.get(parsed, 1)[_MARK] == _mark(text))
    return F.when(whole, F.get(parsed, 0))


def has_repeated_top_level_key(text: Column) -> Column:
    """True when a JSON object text names one top-level key more than once."""
    keys = F.json_object_keys(text)
    return F.size(keys) != F.size(F.array_distinct(keys))


def json_kind(member: Column) -> Column:
    """The kind of a VARIANT member: absent, null, string, number, boolean, object or array."""
    type_name = F.schema_of_variant(member)
    return (
        F.when(member.isNull(), F.lit(ABSENT))
        .when(F.is_variant_null(member), F.lit(NULL))
        .when(type_name == "STRING", F.lit(STRING))
        .when(type_name == "BOOLEAN", F.lit(BOOLEAN))
        .when(type_name.startswith("OBJECT"), F.lit(OBJECT))
        .when(type_name.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(F.lit(NUMBER))
    )


def string_text(member: Column) -> Column:
    """Text of a member known to be a string, without looking at its type again."""
    return F.try_variant_get(member, "$", "string")


def member_text(member: Column) -> Column:
    """Text of a string (unescaped) or number member; NULL for JSON null or absent.

    An integer gives its digits, any other number the shortest text of the nearest 64-bit float.
    """
    # A short decimal without a scale was written like 2.0: integers of that length are BIGINT.
    fraction = F.schema_of_variant(member).rlike(r"^DECIMAL\((\d+,[1-9]|(\d|1[0-8]),0)")
    return F.when(fraction, F.try_variant_get(member, "$", "double").cast("string")).otherwise(
        F.try_variant_get(member, "$", "string")
    )


def scalar_or_default(member: Column, kind: Column, default: str) -> Column:
    """String and number members give their text, null gives NULL, anything else ``default``."""
    return (
        F.when(kind == STRING, string_text(member))
        .when(kind == NUMBER, member_text(member))
        .when(kind == NULL, F.lit(None).cast("string"))
        .otherwise(F.lit(default))
    )


def scalar_text(member: Column, kind: Column) -> Column:
    """String and number members give their text; every other kind gives NULL."""
    return F.when(kind == STRING, string_text(member)).when(kind == NUMBER, member_text(member))


def text_as_written(member: Column, kind: Column, text: Column, name: str) -> Column:
    """Like ``scalar_text`` for the member ``name`` of ``text``, but numbers keep every character.

    Only numbers that their value does not show exactly, such as ``1.50``, are read from the text again,
    with all numbers in quotes.  The marks that become quotes are not allowed inside JSON strings.
    """
    marked = F.replace(F.regexp_replace(text, _STRING_OR_NUMBER, "$1\u0001$2\u0002"), F.lit("\u0001\u0002"), F.lit(""))
    written = member_text(parse_object(F.translate(marked, "\u0001\u0002", '""'), [name]).getField(name))
    whole = (F.schema_of_variant(member) == "BIGINT") & (F.try_variant_get(member, "$", "bigint") != 0)
    return F.when((kind == NUMBER) & ~whole, written).otherwise(scalar_text(member, kind))


def json_value_or_string(text: Column) -> Column:
    """A VARIANT holding ``text`` parsed as one standard JSON value, else the text as a string."""
    wrapped = F.try_parse_json(_wrapped(text, F.concat(F.lit('"'), _mark(text), F.lit('"'))))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    marked = F.try_variant_get(wrapped, "$[1]", "string") == _mark(text)
    single = first.isNotNull() & marked & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    # The first condition is always computed, so Spark parses the text once for it and its value.
    return F.when(single, first).otherwise(text.cast("variant"))
