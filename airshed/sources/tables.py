"""Parquet inputs, validated against their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.filesystem import SharedPath
from airshed.schema import TABLE_SCHEMAS, InputError, require_columns

# Limits the size of a micro-batch, and therefore the work repeated after a restart.
BYTES_PER_BATCH = 256 * 2**30


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from Parquet. Missing columns raise instead of becoming null."""
    try:
        source_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"There is no Parquet table at {path}") from error
    require_columns(source_df, schema.names, f"The table at {path}")
    projected_df = source_df.select(*schema.names)
    return (
        projected_df
        if projected_df.schema == schema
        else spark.read.schema(schema).parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged `observations` table used by the analyses and models."""
    return read_table(spark, data_dir, "observations")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single file as a streaming file source."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` in `data_dir` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
