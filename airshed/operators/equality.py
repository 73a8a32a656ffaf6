"""Detect and remove cities with duplicate series, compared row by row in file order.

Neighbouring cities in the same grid cell of a feed receive identical air readings. Unless they
are deduplicated, that cell gets too much weight in the models.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    greatest,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airshed.functions.literals import item_at
from airshed.functions.missing import nan_to_null, null_to_nan
from airshed.operators.joins import join_lookup, join_skewed, union_all
from airshed.operators.ordering import with_position
from airshed.schema import CITY, ROW_ID, TARGET, TIME
from airshed.workspace import Sized, materialize

# The columns that identify a city's air quality series.
AIR_SERIES = (TIME, TARGET, "pm2_5", "o3")


def city_series(
    rows: DataFrame, city: str, columns: Sequence[str] = AIR_SERIES
) -> DataFrame:
    """Return one city's rows, with a zero-based `position` in file order and NaN as null."""
    series = _normalize_for_comparison(rows, columns, missing=nan_to_null).filter(
        col(CITY) == city
    )
    return with_position(series, [ROW_ID]).select(ROW_ID, "position", *columns)


def _normalize_for_comparison(
    rows: DataFrame,
    columns: Sequence[str],
    missing: Callable[[str], Column] = null_to_nan,
) -> DataFrame:
    """Select city, row id and `columns`, normalizing null and NaN to a single representation."""
    dtypes = dict(rows.dtypes)
    values = [
        missing(name).alias(name) if dtypes[name] == "double" else name
        for name in columns
    ]
    return rows.select(CITY, ROW_ID, *values)


def _count_mismatches(
    rows: DataFrame, city_a: str, city_b: str, checks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with both series lengths and the number of mismatched positions per check."""
    columns = sorted({name for names in checks.values() for name in names})
    pair = _normalize_for_comparison(rows, columns).filter(
        col(CITY).isin(city_a, city_b)
    )
    pivot_exprs = [
        first(when(col(CITY) == city, struct(*columns)), ignorenulls=True).alias(side)
        for side, city in (("a", city_a), ("b", city_b))
    ]
    aligned = (
        with_position(pair, [ROW_ID], [CITY]).groupBy("position").agg(*pivot_exprs)
    )
    a, b = col("a"), col("b")

    def is_mismatch(names: Sequence[str]) -> Column:
        return greatest(
            a.isNull(), b.isNull(), *[~a[name].eqNullSafe(b[name]) for name in names]
        )

    return aligned.agg(
        count(a).alias("n_a"),
        count(b).alias("n_b"),
        *[count_if(is_mismatch(names)).alias(check) for check, names in checks.items()],
    )


def compare_series(
    rows: DataFrame, city_a: str, city_b: str, columns: Sequence[str] = AIR_SERIES
) -> DataFrame:
    """Return one row indicating whether two cities match in all `columns` at every position."""
    counts = _count_mismatches(rows, city_a, city_b, {"n_mismatch": columns})
    return counts.withColumn("is_equal", col("n_mismatch") == 0)


def compare_columns(
    rows: DataFrame, city_a: str, city_b: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column indicating whether two cities match at every position."""
    counts = _count_mismatches(rows, city_a, city_b, {name: [name] for name in columns})
    by_column = counts.unpivot([], list(columns), "column_name", "n_mismatch")
    return by_column.withColumn("is_equal", col("n_mismatch") == 0)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate hash of `columns` that is independent of row order."""
    return bit_xor(xxhash64(*columns))


def _group_by_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group cities by row count and fingerprint.

    Return each city with its `n_rows`, and its group's first name (`leader`) and size (`n_alike`).
    """
    agg_exprs = count("*").alias("n_rows"), fingerprint(columns).alias("fingerprint")
    fingerprints = materialize(rows.groupBy(CITY).agg(*agg_exprs)).rows
    groups = fingerprints.groupBy("n_rows", "fingerprint").agg(
        F.min(CITY).alias("leader"), count("*").alias("n_alike")
    )
    return join_skewed(fingerprints, groups, ["n_rows", "fingerprint"]).drop(
        "fingerprint"
    )


def find_duplicate_sets(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each duplicate city to its `leader`, the first city by name with the same set of rows.

    `rows` must have no nulls and no duplicates within a city. Fingerprints only identify a
    candidate leader; each city is then verified against it row by row, and false positives are
    regrouped. The cost therefore scales with the row count, not the number of pairs in a group.
    """
    confirmed = []
    while True:
        leaders = _group_by_fingerprint(rows, columns).select(CITY, "leader")
        candidates = materialize(leaders.filter(col(CITY) != col("leader")))
        leader_rows = rows.select(col(CITY).alias("leader"), *columns)
        candidate_rows = join_lookup(rows, candidates, [CITY])
        unmatched = join_skewed(
            candidate_rows, leader_rows, ["leader", *columns], "left_anti"
        )
        false_positives = materialize(unmatched.select(CITY).distinct())
        if false_positives.n_rows == 0:
            return union_all([*confirmed, candidates.rows])
        confirmed.append(
            join_lookup(candidates.rows, false_positives, [CITY], "left_anti")
        )
        rows = materialize(join_lookup(rows, false_positives, [CITY], "left_semi")).rows


def find_duplicate_cities(
    rows: DataFrame, columns: Sequence[str] = AIR_SERIES
) -> Sized:
    """Group cities with identical series and mark the first by name in each group as kept.

    Return one row per city with `kept_city`, `is_kept`, `group_size` and `n_rows`. An
    order-independent fingerprint rules out most cities, so only the candidates' rows are sorted.
    """
    series = _normalize_for_comparison(rows, columns)
    cities = materialize(_group_by_fingerprint(series, columns))
    candidates = cities.view(lambda df: df.filter(col("n_alike") > 1))
    indexed = materialize(_index_by_position(series, candidates)).rows
    duplicates = find_duplicate_sets(indexed, ["position", *columns])
    counts = duplicates.groupBy(col("leader").alias("kept_city")).agg(
        count("*").alias("n_copies")
    )
    grouped = (
        cities.rows.select(CITY, "n_rows")
        .join(duplicates, CITY, "left")
        .withColumn("kept_city", coalesce("leader", CITY))
    )
    return materialize(
        join_lookup(grouped, materialize(counts), ["kept_city"], "left").select(
            CITY,
            "kept_city",
            (col(CITY) == col("kept_city")).alias("is_kept"),
            (zeroifnull("n_copies") + 1).alias("group_size"),
            "n_rows",
        )
    )


def _index_by_position(series: DataFrame, cities: Sized) -> DataFrame:
    """Filter to `cities`, which must include `n_rows`, and replace the row id with `position`."""
    n_rows = cities.rows.agg(F.sum("n_rows")).first()[0] or 0
    filtered = join_lookup(series, cities, [CITY], "left_semi")
    return with_position(filtered, [ROW_ID], [CITY], n_rows=n_rows).drop(ROW_ID)


def without_copies(rows: DataFrame, duplicates: Sized) -> DataFrame:
    """Return the unchanged rows of the cities that `find_duplicate_cities` keeps."""
    cities_to_drop = duplicates.view(lambda df: df.filter(~col("is_kept")).select(CITY))
    return join_lookup(rows, cities_to_drop, [CITY], "left_anti").select(*rows.columns)


def compare_duplicates(
    rows: DataFrame, duplicates: Sized, measures: Sequence[str]
) -> DataFrame:
    """Compare each duplicate city with its kept city.

    Return the mismatch count and mean absolute difference per city and measure.
    """
    duplicate_groups = duplicates.view(lambda df: df.filter(col("group_size") > 1))
    indexed = _index_by_position(
        _normalize_for_comparison(rows, measures), duplicate_groups
    )
    series = materialize(
        join_lookup(indexed, duplicate_groups, [CITY]).select(
            CITY, "kept_city", "is_kept", "position", array(*measures).alias("values")
        )
    ).rows
    originals = series.filter("is_kept").select(
        "kept_city", "position", col("values").alias("originals")
    )
    value = col("value")
    original = get("originals", "column")
    return (
        join_skewed(
            series.filter(~col("is_kept")), originals, ["kept_city", "position"]
        )
        .select(
            CITY,
            "kept_city",
            "originals",
            posexplode("values").alias("column", "value"),
        )
        .groupBy(CITY, item_at(measures, "column").alias("column_name"), "kept_city")
        .agg(
            count("*").alias("n_rows"),
            count_if(value != original).alias("n_mismatch"),
            avg(nan_to_null(F.abs(value - original))).alias("mean_abs_difference"),
        )
    )
