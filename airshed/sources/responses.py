"""Decode the feeds' JSON responses, whose `hourly` object contains parallel arrays."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    exists,
    expr,
    from_json,
    greatest,
    isnull,
    json_array_length,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from airshed.functions.text import to_utc_minute
from airshed.operators.joins import join_lookup
from airshed.operators.reshape import with_computed_once
from airshed.schema import CITY, FETCHED_AT, RESPONSE_FIELDS, SITE, TIME
from airshed.workspace import Sized

USABLE = "usable"

_RESPONSE_METADATA_COLUMNS = (
    "response_id",
    "location_id",
    "feed",
    FETCHED_AT,
    "http_status",
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_MATCHES_SCHEMA_SQL = "_typed.misfit IS NULL"
_NUMERIC_ARRAY_PATTERN = r"^ARRAY<(VOID|BIGINT|DECIMAL|DOUBLE)"


def decode(
    responses_df: DataFrame, locations: Sized, feed: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each response of `feed` into one row with its site, typed arrays and a `verdict`.

    `verdict` is 'usable' or the first validation error: 'unknown_location', 'no_hourly',
    'missing_array', 'unequal_lengths', 'bad_time' or 'bad_value'. Validation ignores the HTTP
    status. The site comes from `locations` because a response body only identifies the API's grid
    cell, which differs between the two feeds. The arrays are only valid in usable rows. `keep`
    lists additional columns to pass through.
    """
    fields = RESPONSE_FIELDS[feed]
    field_types = {"time": "array<string>"} | dict.fromkeys(
        fields.values(), "array<double>"
    )
    # If a body doesn't match the schema, fall back to VARIANT parsing, which is several times
    # slower but identifies the cause of the mismatch.
    variant_fallback = when(
        ~expr(_MATCHES_SCHEMA_SQL), _parse_body(dict.fromkeys(field_types, "variant"))
    )
    feed_df = responses_df.filter(col("feed") == feed).select(
        *_RESPONSE_METADATA_COLUMNS, *keep, "body"
    )
    return (
        join_lookup(feed_df, locations, ["location_id"], "left")
        .transform(
            with_computed_once, "body", when(_is_single_json_value(), col("body"))
        )
        .transform(with_computed_once, "_typed", _parse_body(field_types))
        .transform(with_computed_once, "_loose", variant_fallback)
        .transform(
            with_computed_once, "_content", _extract_content(fields, field_types)
        )
        .select(*_RESPONSE_METADATA_COLUMNS, *keep, *SITE, "_content.*")
        .withColumn("verdict", _classify_response(fields))
        .drop("_has_hourly", "_all_numbers")
    )


def _is_single_json_value() -> Column:
    """Check that the body parses as exactly one element when wrapped in a JSON array.

    `_parse_body` wraps it in an object. The only trailing content valid in both is whitespace.
    """
    return json_array_length(concat(lit("["), "body", lit("]"))) == 1


def _parse_body(field_types: Mapping[str, str]) -> Column:
    """Parse the body into `answer`, a `complete` flag and the corrupt record field `misfit`."""
    fields_ddl = ", ".join(
        f"`{field}`: {dtype}" for field, dtype in field_types.items()
    )
    schema = (
        f"answer struct<hourly: struct<{fields_ddl}>>, complete boolean, misfit string"
    )
    # Spark ignores text after a JSON value and returns partial results on error. The parser only
    # reaches the trailing sentinel field if the body is complete.
    envelope = concat(lit('{"answer":'), "body", lit(',"complete":true}'))
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _extract_content(
    fields: Mapping[str, str], field_types: Mapping[str, str]
) -> Column:
    """Extract the arrays and validation flags from `_typed`, falling back to `_loose`."""

    def variant_schema_sql(field: str) -> str:
        return f"schema_of_variant(_loose.answer.hourly.{field})"

    def extract_array(field: str) -> Column:
        return expr(f"""
            CASE WHEN {_MATCHES_SCHEMA_SQL} THEN _typed.answer.hourly.{field}
                 WHEN startswith({variant_schema_sql(field)}, 'ARRAY<')
                 THEN try_cast(_loose.answer.hourly.{field} AS {field_types[field]}) END
        """)

    has_hourly_sql = (
        "({0}.complete IS NOT NULL AND {0}.answer.hourly IS NOT NULL)".format
    )
    all_numeric_sql = " AND ".join(
        f"{variant_schema_sql(field)} RLIKE '{_NUMERIC_ARRAY_PATTERN}'"
        for field in fields.values()
    )
    return struct(
        expr(
            f"if({_MATCHES_SCHEMA_SQL}, {has_hourly_sql('_typed')}, {has_hourly_sql('_loose')})"
        ).alias("_has_hourly"),
        expr(f"{_MATCHES_SCHEMA_SQL} OR ({all_numeric_sql})").alias("_all_numbers"),
        transform(extract_array("time"), to_utc_minute).alias(TIME),
        *[extract_array(field).alias(name) for name, field in fields.items()],
    )


def _classify_response(measures: Iterable[str]) -> Column:
    array_columns = [TIME, *measures]
    lengths = [array_size(name) for name in array_columns]
    return (
        when(isnull(CITY), "unknown_location")
        .when(~col("_has_hourly"), "no_hourly")
        .when(greatest(*map(isnull, array_columns)), "missing_array")
        .when(least(*lengths) != greatest(*lengths), "unequal_lengths")
        .when(exists(TIME, lambda timestamp: timestamp.isNull()), "bad_time")
        .when(~col("_all_numbers"), "bad_value")
        .otherwise(USABLE)
    )


def explode_hourly_readings(
    decoded: DataFrame, feed: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode usable responses into one reading per array `position`, retaining `keep` columns."""
    measures = list(RESPONSE_FIELDS[feed])
    exploded_readings = posexplode(arrays_zip(TIME, *measures)).alias(
        "position", "hour"
    )
    return (
        decoded.filter(col("verdict") == USABLE)
        .select("response_id", "feed", FETCHED_AT, *SITE, *keep, exploded_readings)
        .select("*", "hour.*")
        .select(
            "response_id", "position", "feed", TIME, *SITE, *measures, FETCHED_AT, *keep
        )
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the responses that failed validation, each with its rejection `reason`."""
    return decoded.filter(col("verdict") != USABLE).select(
        "response_id", "location_id", "feed", col("verdict").alias("reason")
    )


def summarize_response_validation(decoded: DataFrame, feed: str) -> DataFrame:
    """Return each response's validation status, with hour and null counts for usable responses."""
    is_usable = col("verdict") == USABLE
    values = concat(*RESPONSE_FIELDS[feed])
    n_nulls = array_size(F.filter(values, lambda value: value.isNull()))
    return decoded.select(
        "response_id",
        "feed",
        CITY,
        "http_status",
        "verdict",
        when(is_usable, array_size(TIME)).cast("long").alias("n_hours"),
        when(is_usable, n_nulls).cast("long").alias("n_nulls"),
    )
