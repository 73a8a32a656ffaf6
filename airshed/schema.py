"""Column names and declared schemas of the datasets."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"
TIME = "timestamp_utc"
CITY = "city"
FETCHED_AT = "fetched_at"
TARGET = "us_aqi"

COORDINATES = ("latitude", "longitude")
SITE = (CITY, *COORDINATES)
KEY = (TIME, *SITE)

# For each feed, maps measure columns to their fields in the API response's "hourly" object.
RESPONSE_FIELDS = {
    "air": {
        "pm2_5": "pm2_5",
        "pm10": "pm10",
        "co": "carbon_monoxide",
        "no2": "nitrogen_dioxide",
        "so2": "sulphur_dioxide",
        "o3": "ozone",
        "us_aqi": "us_aqi",
    },
    "weather": {
        "temperature": "temperature_2m",
        "humidity": "relative_humidity_2m",
        "pressure": "surface_pressure",
        "wind_speed": "wind_speed_10m",
        "wind_direction": "wind_direction_10m",
        "precipitation": "precipitation",
        "cloud_cover": "cloud_cover",
    },
}

FEEDS = tuple(RESPONSE_FIELDS)
AIR_MEASURES = tuple(RESPONSE_FIELDS["air"])
WEATHER_MEASURES = tuple(RESPONSE_FIELDS["weather"])
MEASURES = (*AIR_MEASURES, *WEATHER_MEASURES)
POLLUTANTS = tuple(name for name in AIR_MEASURES if name != TARGET)
PREDICTORS = (*POLLUTANTS, *WEATHER_MEASURES)
DATASET_MEASURES = {
    "air": AIR_MEASURES,
    "weather": WEATHER_MEASURES,
    "combined": MEASURES,
}


class InputError(ValueError):
    """Raised for a missing or incomplete input, a missing column or an output path conflict."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_SITE_SCHEMA = build_schema(
    city=StringType(), latitude=DoubleType(), longitude=DoubleType()
)
KEY_SCHEMA = build_schema(build_schema(timestamp_utc=TimestampType()), _SITE_SCHEMA)


def dataset_schema(dataset: str) -> StructType:
    """Return the schema (key and measures) of the 'air', 'weather' or 'combined' dataset."""
    return build_schema(
        KEY_SCHEMA, **dict.fromkeys(DATASET_MEASURES[dataset], DoubleType())
    )


TABLE_SCHEMAS = {
    "feeds": build_schema(
        feed=StringType(),
        url=StringType(),
        time_zone=StringType(),
        hourly_fields=ArrayType(StringType()),
    ),
    "locations": build_schema(build_schema(location_id=LongType()), _SITE_SCHEMA),
    "api_responses": build_schema(
        response_id=LongType(),
        location_id=LongType(),
        feed=StringType(),
        start_date=DateType(),
        end_date=DateType(),
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    "csv_lines": build_schema(
        line_id=LongType(),
        file_name=StringType(),
        dataset=StringType(),
        line_text=StringType(),
    ),
    "air_readings": build_schema(dataset_schema("air"), fetched_at=TimestampType()),
    "weather_readings": build_schema(
        dataset_schema("weather"), fetched_at=TimestampType()
    ),
    "observations": build_schema(
        build_schema(row_id=LongType()), dataset_schema("combined")
    ),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise an `InputError` listing any required columns that are missing from `df`."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"{input_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the row ID because it is metadata."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != ROW_ID
    ]
