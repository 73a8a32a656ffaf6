"""Ordinal encoding of city names.

Uses a lookup table rather than a `StringIndexer`, which holds all names in one process.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType

from airshed.operators.joins import join_lookup
from airshed.operators.ordering import with_position
from airshed.schema import CITY, build_schema
from airshed.sources.tables import read_parquet
from airshed.workspace import BYTES_PER_VALUE, Sized, materialize, measure_size

CITY_CODE = "city_code"
CODES_SCHEMA = build_schema(city=StringType(), city_code=IntegerType())


def fit_city_codes(df: DataFrame) -> Sized:
    """Map each distinct city to its zero-based rank in code-point order."""
    return assign_city_codes(materialize(df.select(CITY).distinct()))


def assign_city_codes(cities: Sized) -> Sized:
    """Assign codes to a materialized table that has one row per city."""
    ranked = with_position(cities.rows, [CITY], n_rows=cities.n_rows)
    codes = ranked.select(CITY, col("position").cast("int").alias(CITY_CODE))
    return replace(
        cities, rows=codes, n_bytes=cities.n_bytes + BYTES_PER_VALUE * cities.n_rows
    )


def with_city_codes(df: DataFrame, codes: Sized) -> DataFrame:
    """Add `city_code`, which is null for cities missing from the lookup table."""
    return join_lookup(df, codes, [CITY], "left")


def read_city_codes(spark: SparkSession, path: str) -> Sized:
    return measure_size(read_parquet(spark, path, CODES_SCHEMA))
