"""Strict parsers for CSV fields, numbers and timestamps.

Spark's casts trim spaces and accept forms such as `1d`, `Infinity` or a date without a time.
These parsers validate with a regex and use the cast only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    timestamp_seconds,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_TIMESTAMP_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d%s\d\d:\d\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields; null if a quoted field is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        _full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_blank(field: Column) -> Column:
    """Check whether the field is a missing-value marker: an empty string or `NaN`."""
    return field.isin("", "NaN")


def is_integer(field: Column) -> Column:
    return _full_match(field, r"[+-]?\d++")


def is_decimal(field: Column) -> Column:
    return _full_match(field, r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")


def to_number(field: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. Overflow yields infinity."""
    return when(is_decimal(field), field.try_cast("double"))


def parse_offset_timestamp(field: Column) -> Column:
    """Parse a timestamp like `2022-07-29 07:00:00+02:00`, returning null if it is invalid."""
    is_well_formed = _full_match(
        field, _TIMESTAMP_MINUTE_PATTERN % " " + r":\d\d[+-]\d\d:\d\d"
    )
    return when(is_well_formed, field.try_cast("timestamp"))


def to_utc_minute(text: Column) -> Column:
    """Parse a UTC timestamp like `2023-01-01T05:00`, returning null if it is invalid."""
    # Subtracting the epoch is much cheaper than having the cast look up a time zone per value.
    since_epoch = text.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return when(
        _full_match(text, _TIMESTAMP_MINUTE_PATTERN % "T"),
        timestamp_seconds(since_epoch.cast("long")),
    )
