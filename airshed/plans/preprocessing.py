"""Write the train/test splits and city codes used for model training."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from airshed.models.encoding import CITY_CODE, assign_city_codes, read_city_codes
from airshed.models.features import CALENDAR_FEATURES, FEATURES, Holdout, with_features
from airshed.models.splitting import (
    CHRONOLOGICAL_ORDER,
    IS_TRAIN,
    TRAIN_FRACTION,
    train_size,
)
from airshed.operators.ordering import with_position
from airshed.plans.job import JobFolder, JobResult, collect_records
from airshed.schema import CITY, ROW_ID, TABLE_SCHEMAS, TARGET, TIME, build_schema
from airshed.sources.tables import read_parquet
from airshed.workspace import Sized, claim_output_path, materialize

_INTEGER_FEATURES = (CITY_CODE, *CALENDAR_FEATURES)

# Features are nested in a struct so the target and timestamp cannot be mistaken for features.
SPLITS_SCHEMA = build_schema(
    row_id=LongType(),
    position=LongType(),
    timestamp_utc=TimestampType(),
    features=build_schema(
        **{
            name: IntegerType() if name in _INTEGER_FEATURES else DoubleType()
            for name in FEATURES
        }
    ),
    us_aqi=DoubleType(),
    split=StringType(),
)


def preprocess(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> JobResult:
    """Index the observations chronologically, add features and split at `train_fraction`.

    Writes `sets/split=train`, `sets/split=test` and `city_codes`. No rows are dropped, and no
    values are imputed or scaled.
    """
    observations = read_parquet(spark, input_path, TABLE_SCHEMAS["observations"])
    folder = JobFolder.begin(spark, output_dir)
    city_counts = materialize(observations.groupBy(CITY).count())
    city_codes = folder.write("city_codes", assign_city_codes(city_counts).rows)
    n_rows = city_counts.rows.agg(F.sum("count")).first()[0] or 0
    n_train = train_size(n_rows, train_fraction)

    indexed_df = with_position(observations, CHRONOLOGICAL_ORDER, n_rows=n_rows)
    splits_df = with_features(indexed_df, city_codes).select(
        ROW_ID,
        "position",
        TIME,
        struct(*FEATURES).alias("features"),
        TARGET,
        when(col("position") < n_train, "train").otherwise("test").alias("split"),
    )
    writer = splits_df.write.option("partitionOverwriteMode", "static").partitionBy(
        "split"
    )
    writer.parquet(claim_output_path(spark, folder / "sets"), mode="overwrite")
    written_df = _read_splits_table(folder)
    first_rows = collect_records(written_df.filter(col("position") < min(n_train, 5)))
    first_rows.sort(key=lambda row: row["position"])
    return folder.finish(
        written_df, n_train=n_train, n_test=n_rows - n_train, first_rows=first_rows
    )


def read_splits(spark: SparkSession, output_dir: str) -> tuple[DataFrame, Sized]:
    """Read both splits, labelled by `split`, and the city codes of a completed `preprocess` run."""
    folder = JobFolder(spark, output_dir)
    folder.require_finished()
    return _read_splits_table(folder), read_city_codes(spark, folder / "city_codes")


def read_holdout(spark: SparkSession, output_dir: str) -> Holdout:
    """Read the output of `preprocess` as a `Holdout` for the training jobs."""
    splits_df, city_codes = read_splits(spark, output_dir)
    is_train = (col("split") == "train").alias(IS_TRAIN)
    return Holdout(
        splits_df.select(ROW_ID, TIME, "features.*", TARGET, is_train), city_codes
    )


def _read_splits_table(folder: JobFolder) -> DataFrame:
    return folder.spark.read.schema(SPLITS_SCHEMA).parquet(folder / "sets")
