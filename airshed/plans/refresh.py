"""Restartable pipeline from raw API responses to the train/test splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, monotonically_increasing_id

from airshed.models.encoding import CITY_CODE
from airshed.operators.equality import fingerprint
from airshed.operators.merging import merge_feeds
from airshed.plans.ingest import decode_feed
from airshed.plans.job import JobFolder, JobResult
from airshed.plans.preprocessing import preprocess, read_splits
from airshed.schema import CITY, FEEDS, FETCHED_AT, ROW_ID, TARGET, dataset_schema
from airshed.sources.tables import read_parquet
from airshed.workspace import run_concurrently


def refresh(log: DataFrame, locations: DataFrame, output_dir: str) -> JobResult:
    """Ingest, merge and preprocess both feeds, and return a summary per city.

    Each stage writes to its own subdirectory. A rerun on the same directory skips stages that
    completed with the same inputs, and recomputes the rest along with their downstream stages.
    """
    spark = log.sparkSession
    folder = JobFolder.begin(spark, output_dir)
    stages = {
        name: JobFolder(spark, folder / name)
        for name in (*FEEDS, "merge", "preprocess")
    }

    fingerprints = _compute_input_fingerprints(log, locations)
    stale_feeds = [
        feed
        for feed in FEEDS
        if (stages[feed].report() or {}).get("inputs") != fingerprints[feed]
    ]
    # Invalidate each stage before its input changes, so an interrupted run cannot leave it stale.
    if stale_feeds:
        JobFolder.begin(spark, folder / "merge")
        ingest = partial(_ingest, log, locations)
        run_concurrently(
            spark,
            {f: partial(ingest, f, fingerprints[f], folder / f) for f in stale_feeds},
        )
    if stages["merge"].report() is None:
        JobFolder.begin(spark, folder / "preprocess")
        _merge(spark, folder / "air/rows", folder / "weather/rows", folder / "merge")
    if stages["preprocess"].report() is None:
        preprocess(spark, folder / "merge/rows", folder / "preprocess")

    reports = {name: stage.report() for name, stage in stages.items()}
    return folder.finish(_summarize_by_city(spark, folder / "preprocess"), **reports)


def _compute_input_fingerprints(
    log: DataFrame, locations: DataFrame
) -> dict[str, list[int | None]]:
    """Compute per-feed fingerprints that change when a response is logged or a location edited."""
    locations_fingerprint = locations.agg(fingerprint(locations.columns)).first()[0]
    responses_by_feed = log.filter(col("feed").isin(*FEEDS)).groupBy("feed")
    feed_fingerprints = dict(
        responses_by_feed.agg(fingerprint(["response_id", FETCHED_AT])).collect()
    )
    return {
        feed: [locations_fingerprint, feed_fingerprints.get(feed)] for feed in FEEDS
    }


def _ingest(
    log: DataFrame,
    locations: DataFrame,
    feed: str,
    inputs: list[int | None],
    output_dir: str,
) -> JobResult:
    folder = JobFolder.begin(log.sparkSession, output_dir)
    readings, n_rejected = decode_feed(log, locations, feed, folder)
    written = folder.write("rows", readings.select(*dataset_schema(feed).names))
    return folder.finish(
        written.rows, n_rows=written.n_rows, n_rejected=n_rejected, inputs=inputs
    )


def _merge(
    spark: SparkSession, air_path: str, weather_path: str, output_dir: str
) -> JobResult:
    folder = JobFolder.begin(spark, output_dir)
    merged_df = merge_feeds(
        read_parquet(spark, air_path, dataset_schema("air")),
        read_parquet(spark, weather_path, dataset_schema("weather")),
    )
    # Row IDs are only tie-breakers within a city and hour, and are stable once written.
    written = folder.write(
        "rows", merged_df.withColumn(ROW_ID, monotonically_increasing_id())
    )
    return folder.finish(written.rows, n_rows=written.n_rows)


def _summarize_by_city(spark: SparkSession, sets_dir: str) -> DataFrame:
    splits_df, city_codes = read_splits(spark, sets_dir)
    stats_df = splits_df.groupBy(col("features")[CITY_CODE].alias(CITY_CODE)).agg(
        count_if(col("split") == "train").alias("n_train"),
        count_if(col("split") == "test").alias("n_test"),
        avg(TARGET).alias(f"mean_{TARGET}"),
    )
    return city_codes.rows.join(stats_df, CITY_CODE).select(CITY, *stats_df.columns)
