"""Read corpus tables and join per-document results back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from airshed.operators.joins import broadcast_if_small, ensure_parallelism
from airshed.schema import require_columns
from airshed.sources.tables import table_path
from airshed.workspace import Sized, materialize

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}

# `version` is a 64-bit hash of the text. It distinguishes texts with a duplicate or null id and
# spreads them across partitions to avoid join skew.
DOC_KEY = ("doc_id", "version")

ARROW_BATCH_BYTES = 8 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table and validate that the required ones are present."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, REQUIRED_COLUMNS[name], f"The table {name}")
    return df


def doc_key_columns() -> list[Column]:
    """Build the `DOC_KEY` columns from `doc_id` and `text`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns, with all original columns nested in a `row` struct."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and `text`, partitioned for heavy processing. Null text becomes empty.

    Also lowers the session's Arrow batch byte limit unless it is already set, because the JVM and
    each Python worker hold several off-heap copies of a batch.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        *doc_key_columns(), coalesce("text", lit("")).alias("text")
    )


def join_on_doc_key(df: DataFrame, lookup: Sized, how: str = "inner") -> DataFrame:
    """Join `df` to `lookup` on `DOC_KEY` (null-safe). `lookup` must be unique on that key."""
    lookup_df = broadcast_if_small(lookup).withColumnsRenamed(
        {key: f"of_{key}" for key in DOC_KEY}
    )
    join_conditions = [col(key).eqNullSafe(col(f"of_{key}")) for key in DOC_KEY]
    return df.join(lookup_df, join_conditions, how).drop(
        *[f"of_{key}" for key in DOC_KEY]
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected_df` on `DOC_KEY`, preserving the original columns."""
    rejected_keys = materialize(rejected_df.select(*DOC_KEY).distinct())
    return join_on_doc_key(with_doc_key(docs), rejected_keys, "left_anti").select(
        "row.*"
    )


def estimate_bucket_count(
    spark: SparkSession, total_size: int, bucket_size: int
) -> int:
    """Return the hash bucket count for a target `bucket_size`, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // bucket_size))
