"""Event timestamps: ISO-8601 local date-time with a mandatory offset.

Accepted form (letters in any case): ``YYYY-MM-DDTHH:MM``, optional ``:SS``, then,
only after seconds, an optional fraction of 1 to 9 digits, then ``Z``, ``+HH:MM``,
``-HH:MM``, ``+HH:MM:SS`` or ``-HH:MM:SS``.  The date must exist and hours run
00-23.

One regular expression checks the shape and splits the text into its parts once;
a datetime pattern then resolves the calendar, and the canonical text is built
from the parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted timestamp, applied to the upper-cased text.
TIMESTAMP_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"
)
# Datetime pattern that resolves the instant once the shape is known to be right.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXXXX"
_FRACTION = r"^:\d{2}\.(\d{1,9})"
_OFFSET = r"(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"
_ZERO_OFFSET = r"^(Z|[+-]00:00(:00)?)$"
DAY_MICROS = 86_400_000_000
SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600_000_000


def timestamp_fields(text: Column) -> Column:
    """The parts of a well-shaped timestamp text as a struct, NULL when the shape is wrong.

    Compute it once in its own projection and derive :func:`instant_of` and
    :func:`canonical_text_of` from it.
    """
    upper = F.upper(text)
    rest = F.substring(upper, 17, 64)
    return F.when(
        upper.rlike(TIMESTAMP_SHAPE),
        F.struct(
            upper.alias("text"),
            F.substring(upper, 1, 16).alias("minutes_text"),
            F.when(rest.startswith(":"), F.substring(rest, 2, 2)).alias("second"),
            F.regexp_extract(rest, _FRACTION, 1).alias("fraction"),
            F.regexp_extract(rest, _OFFSET, 1).alias("offset"),
        ),
    )


def instant_of(fields: Column) -> Column:
    """The UTC instant of :func:`timestamp_fields`, truncated to microseconds; NULL if invalid.

    The shape is already checked, so the datetime pattern only resolves the
    calendar: a day that does not exist, hour 24 or an offset beyond 18 hours give NULL.
    """
    return F.try_to_timestamp(fields["text"], F.lit(TIMESTAMP_PATTERN))


def canonical_text_of(fields: Column, instant: Column) -> Column:
    """Canonical zoned text of a valid timestamp (``instant`` not NULL), else NULL.

    Upper case; local date-time and offset as given; a zero offset is written ``Z``;
    ``:SS`` is left out when seconds and
    fraction are zero; a non-zero fraction is printed with 3, 6 or 9 digits, the
    fewest that hold it exactly.
    """
    fraction = fields["fraction"]
    nine = F.rpad(fraction, 9, "0")
    fraction_text = (
        F.when((fraction == "") | (nine == "000000000"), F.lit(""))
        .when(F.substring(nine, 4, 6) == "000000", F.concat(F.lit("."), F.substring(nine, 1, 3)))
        .when(F.substring(nine, 7, 3) == "000", F.concat(F.lit("."), F.substring(nine, 1, 6)))
        .otherwise(F.concat(F.lit("."), nine))
    )
    second = F.coalesce(fields["second"], F.lit("00"))
    seconds_text = F.when((fraction_text == "") & (second == "00"), F.lit("")).otherwise(
        F.concat(F.lit(":"), second)
    )
    offset = fields["offset"]
    offset_text = F.when(offset.rlike(_ZERO_OFFSET), F.lit("Z")).otherwise(offset)
    return F.when(
        instant.isNotNull(),
        F.concat(fields["minutes_text"], seconds_text, fraction_text, offset_text),
    )


def parse_event_timestamp(text: Column) -> Column:
    """The UTC instant of a timestamp text, truncated to microseconds; NULL if invalid."""
    return instant_of(timestamp_fields(text))


def canonical_timestamp_text(text: Column) -> Column:
    """Canonical zoned text of a timestamp text; NULL if invalid (see :func:`canonical_text_of`)."""
    fields = timestamp_fields(text)
    return canonical_text_of(fields, instant_of(fields))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def truncate_utc(ts: Column, unit_micros: int) -> Column:
    """Truncate an instant to a whole number of ``unit_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_second(ts: Column) -> Column:
    """The whole UTC second an instant falls in."""
    return truncate_utc(ts, SECOND_MICROS)


def utc_hour(ts: Column) -> Column:
    """The whole UTC hour an instant falls in."""
    return truncate_utc(ts, HOUR_MICROS)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)
