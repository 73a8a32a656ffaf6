"""Data profiling: table shape, first rows, missing values and city summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from airshed.functions.missing import nan_to_null
from airshed.operators.ordering import rank_by, with_position
from airshed.schema import CITY, MEASURES, ROW_ID, SITE, TIME
from airshed.workspace import materialize


def _replace_nan_with_null(rows: DataFrame) -> DataFrame:
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns({name: nan_to_null(name) for name in float_columns})


def shape(rows: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_columns`."""
    return rows.agg(
        F.count("*").alias("n_rows"), lit(len(rows.columns)).alias("n_columns")
    )


def first_rows(rows: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` rows in file order, with NaN as null.

    The row ids are found first, so predicate pushdown can skip most of the full-width scan.
    """
    last_id = (
        rows.select(ROW_ID).orderBy(ROW_ID).limit(count).agg(F.max(ROW_ID)).first()[0]
    )
    return _replace_nan_with_null(
        rows.filter(col(ROW_ID) <= last_id).orderBy(ROW_ID).limit(count)
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and missing count, ranking the nonzero counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count_if(isnull(name)).alias("n_missing"),
        )
        for name, dtype in rows.dtypes
    ]
    rank = when(col("n_missing") > 0, rank_by(desc("n_missing"), "column_name"))
    return (
        _replace_nan_with_null(rows)
        .agg(F.count("*").alias("n_rows"), array(*column_stats).alias("facts"))
        .select("n_rows", posexplode("facts").alias("position", "fact"))
        .select(
            "fact.column_name", "position", "fact.data_type", "n_rows", "fact.n_missing"
        )
        .withColumn("missing_rank", rank)
    )


def missing_by_group(
    rows: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = (CITY,)
) -> DataFrame:
    """Return each group's measures that have missing values, ranked by descending missing count."""
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[count_if(isnull(nan_to_null(name))).alias(name) for name in measures],
    )
    return (
        counts.unpivot([*by, "n_rows"], list(measures), "column_name", "n_missing")
        .filter(col("n_missing") > 0)
        .select(
            *by,
            "column_name",
            "n_rows",
            "n_missing",
            (col("n_missing") / col("n_rows")).alias("missing_share"),
            rank_by(desc("n_missing"), "column_name", within=by).alias("rank"),
        )
    )


def cities_by_appearance(rows: DataFrame) -> DataFrame:
    """Return each city's row count, site count and time span, numbered from 1 in file order."""
    sites = rows.groupBy(*SITE).agg(
        F.min(ROW_ID).alias(ROW_ID),
        F.count("*").alias("n_rows"),
        F.min(TIME).alias("first_timestamp"),
        F.max(TIME).alias("last_timestamp"),
    )
    cities = materialize(
        sites.groupBy(CITY).agg(
            F.min(ROW_ID).alias(ROW_ID),
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_sites"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
    )
    return with_position(cities.rows, [ROW_ID], n_rows=cities.n_rows).select(
        CITY,
        (col("position") + 1).alias("appearance"),
        "n_rows",
        "n_sites",
        "first_timestamp",
        "last_timestamp",
    )
