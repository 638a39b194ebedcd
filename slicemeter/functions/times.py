"""Epoch-second conversions that are independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    least,
    lit,
    minute,
    overlay,
    regexp_extract,
    second,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from slicemeter.functions.grid import WindowGrid

# The last second of the year 9999.
MAX_TIMESTAMP_SECONDS = 253402300799

# ISO-8601 extended format. Group 1 is the datetime without fractional seconds; group 2 is the zone.
_ISO_8601 = (
    r"^(\d{4}-\d{2}-\d{2}(?:\z|[T ]\d{2}(?::\d{2}){0,2}))"
    r"(?:(?<=:\d{2}:\d{2})[.,]\d+)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?\z"
)
# Pads missing time components. Not a valid date itself, so unmatched input parses to null.
_DATE_TIME_TEMPLATE = "0000-00-00T00:00:00"


def is_valid_time(epoch_seconds: Column) -> Column:
    """Check whether a time is at or after the Unix epoch. There is no upper bound."""
    return epoch_seconds >= 0


def arrival_second() -> Column:
    """Return ``arrived_at`` in epoch seconds, rounded down."""
    return unix_seconds("arrived_at")


def arrival_hour() -> Column:
    """Return the arrival time truncated to the hour, in epoch seconds."""
    return WindowGrid(3600).floor(arrival_second()).alias("arrival_hour")


def seconds_to_timestamp(epoch_seconds: int | Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP, capped at the end of the year 9999."""
    return timestamp_seconds(least(lit(epoch_seconds), lit(MAX_TIMESTAMP_SECONDS)))


def iso_zone(text: Column) -> Column:
    """Extract the trailing ``Z`` or UTC offset from an ISO-8601 string, or '' if absent."""
    return regexp_extract(text, _ISO_8601, 2)


def iso_to_epoch_seconds(text: Column) -> Column:
    """Parse an ISO-8601 string (default UTC) to epoch seconds, rounded down; null if invalid."""
    date_time = overlay(lit(_DATE_TIME_TEMPLATE), regexp_extract(text, _ISO_8601, 1), 1)
    zone = overlay(lit("Z"), iso_zone(text), 1)
    return unix_seconds(concat(date_time, zone).try_cast("timestamp"))


def number_to_epoch_seconds(number: Column) -> Column:
    """Round numeric epoch seconds down to a BIGINT; null if negative or out of range."""
    as_double = number.try_cast("double")
    as_bigint = number.try_cast("bigint")
    # The double 2^63 casts to the maximum BIGINT, so a decimal is needed to distinguish the two.
    fits_bigint = (as_double < 2.0**63) | (
        number.try_cast("decimal(38, 18)") < Decimal(2**63)
    )
    return when((as_double >= 0) & fits_bigint, as_bigint)


def to_epoch_seconds(time: Column, data_type: DataType) -> Column:
    """Convert a numeric, ISO-8601 string, date or timestamp column to epoch seconds."""
    if isinstance(data_type, IntegralType):
        return time.cast("bigint")
    if isinstance(data_type, NumericType):
        return number_to_epoch_seconds(time)
    if isinstance(data_type, TimestampType):
        return unix_seconds(time)
    if isinstance(data_type, TimestampNTZType | DateType):
        naive_ts = time.cast("timestamp_ntz")
        midnight = unix_date(naive_ts.cast("date")).cast("bigint") * 86400
        return (
            midnight + hour(naive_ts) * 3600 + minute(naive_ts) * 60 + second(naive_ts)
        )
    if isinstance(data_type, StringType):
        return iso_to_epoch_seconds(time)
    raise TypeError(f"a column of type {data_type.simpleString()} does not hold times")
