"""Run the full exploratory data analysis of the merged archive as one job."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from airshed.operators import (
    correlation,
    distributions,
    equality,
    profiling,
    seasonality,
)
from airshed.operators.correlation import SEASONAL_FEATURES
from airshed.operators.joins import union_all
from airshed.plans.job import JobFolder, JobResult
from airshed.schema import (
    CITY,
    MEASURES,
    POLLUTANTS,
    PREDICTORS,
    ROW_ID,
    TABLE_SCHEMAS,
    TARGET,
    WEATHER_MEASURES,
    numeric_columns,
    require_columns,
)
from airshed.workspace import Sized, run_concurrently

TOP_VALUES = 20
TARGET_BINS = 40
POLLUTANT_BINS = 30

Analysis = Callable[[], DataFrame]


def explore(
    observations: DataFrame, neighbours: tuple[str, str], output_dir: str
) -> JobResult:
    """Write all analysis tables and return the key metrics.

    `neighbours` are two cities suspected of having duplicate data. The key metrics are derived
    from the written tables, with one `value` per `section` and `item`.
    """
    require_columns(observations, TABLE_SCHEMAS["observations"].names, "The archive")
    folder = JobFolder.begin(observations.sparkSession, output_dir)

    def write(name: str, analysis: Analysis) -> Sized:
        return folder.write(name, analysis())

    def write_all(analyses: Mapping[str, Analysis]) -> dict[str, Sized]:
        return run_concurrently(
            folder.spark, {n: partial(write, n, a) for n, a in analyses.items()}
        )

    written = write_all(_build_analyses(observations, neighbours))
    written |= write_all(
        _build_correlation_analyses(written["correlations_with_seasons"].rows)
    )
    key_metrics = folder.write(
        "headline", _build_key_metrics({n: table.rows for n, table in written.items()})
    )
    return folder.finish(
        key_metrics.rows, n_rows={n: table.n_rows for n, table in written.items()}
    )


def _build_analyses(
    rows: DataFrame, neighbours: tuple[str, str]
) -> dict[str, Analysis]:
    """Return the independent analyses, slowest first. Each scans only the columns it needs."""
    numeric_cols = numeric_columns(rows)
    data = rows.drop(ROW_ID)
    return {
        "correlations_with_seasons": partial(
            correlation.correlation_matrix,
            correlation.with_seasonal_features(rows),
            [*numeric_cols, *SEASONAL_FEATURES],
        ),
        "numeric_summary": partial(distributions.describe, rows, numeric_cols),
        "aqi_by_city": partial(distributions.describe, rows, [TARGET], [CITY]),
        "autocorrelation": partial(correlation.row_autocorrelation, rows),
        "air_equality": partial(equality.compare_series, rows, *neighbours),
        "weather_equality": partial(
            equality.compare_columns, rows, *neighbours, WEATHER_MEASURES
        ),
        "aqi_histogram": partial(distributions.histograms, rows, [TARGET], TARGET_BINS),
        "pollutant_histograms": partial(
            distributions.histograms, rows, POLLUTANTS, POLLUTANT_BINS
        ),
        "cities": partial(profiling.cities_by_appearance, rows),
        "columns": partial(profiling.column_profile, data),
        "daily_by_city": partial(seasonality.daily_means, rows),
        "city_hourly_profile": partial(seasonality.hourly_means, rows, by=[CITY]),
        "hourly_profile": partial(seasonality.hourly_means, rows),
        "monthly_profile": partial(seasonality.monthly_means, rows),
        "top_aqi_values": partial(distributions.top_values, rows, TARGET, TOP_VALUES),
        "first_rows": partial(profiling.first_rows, rows),
        "shape": partial(profiling.shape, data),
    }


def _build_correlation_analyses(pairs: DataFrame) -> dict[str, Analysis]:
    """Return analyses derived from the correlation matrix of numeric columns, hour and month."""
    numeric_pairs = pairs.filter(
        ~col("col_a").isin(*SEASONAL_FEATURES) & ~col("col_b").isin(*SEASONAL_FEATURES)
    )
    feature_pairs = pairs.filter(col("col_a") != TARGET)

    def select_target_correlations(correlations: DataFrame) -> DataFrame:
        target_pairs = correlations.filter(col("col_b") == TARGET)
        return target_pairs.select(col("col_a").alias("column_name"), "n_pairs", "r")

    return {
        "correlation_matrix": lambda: numeric_pairs,
        "signed_ranking": lambda: correlation.signed_ranking(
            select_target_correlations(numeric_pairs)
        ),
        "absolute_ranking": lambda: correlation.rank_by_abs_correlation(
            select_target_correlations(feature_pairs)
        ),
    }


def _build_key_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    def build_section(
        name: str, rows: DataFrame, item: Column | str, value: Column | str
    ) -> DataFrame:
        metrics = rows.select(lit(name), item, value).toDF("section", "item", "value")
        return metrics.selectExpr(
            "section", "string(item) AS item", "double(value) AS value"
        )

    def get_column_stats(table_name: str, columns: tuple[str, ...]) -> DataFrame:
        return tables[table_name].filter(col("column_name").isin(*columns))

    target_summary = (
        get_column_stats("numeric_summary", (TARGET,))
        .select("n", "mean", "std", "min_value", "p50", "max_value")
        .toDF("count", "mean", "std", "min", "median", "max")
        .unpivot([], None, "item", "value")
    )
    return union_all(
        [
            build_section("shape", tables["shape"], lit("rows"), "n_rows"),
            build_section("shape", tables["cities"], lit("cities"), count("*")),
            build_section(
                "missing",
                get_column_stats("columns", MEASURES),
                "column_name",
                "n_missing",
            ),
            build_section("aqi", target_summary, "item", "value"),
            build_section(
                "correlation",
                get_column_stats("signed_ranking", PREDICTORS),
                "column_name",
                "r",
            ),
            build_section("city", tables["aqi_by_city"], CITY, "mean"),
            build_section("hour", tables["hourly_profile"], "hour", f"mean_{TARGET}"),
            build_section(
                "month", tables["monthly_profile"], "month", f"mean_{TARGET}"
            ),
            build_section("autocorrelation", tables["autocorrelation"], "lag", "r"),
        ]
    )
