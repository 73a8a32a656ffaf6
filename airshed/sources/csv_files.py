"""The CSV exchange format: a header, UTC timestamps with offsets and empty fields for nulls.

`write_csv` and `read_csv` handle this library's own files. External files are read as text
and passed to `parse_lines`, which validates every line instead of coercing malformed values.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    every,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    some,
    split,
    transform,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from airshed.filesystem import SharedPath
from airshed.functions import text
from airshed.functions.missing import nan_to_null_columns
from airshed.operators.joins import join_lookup, union_all
from airshed.operators.ordering import with_position
from airshed.operators.reshape import with_computed_once
from airshed.schema import (
    CITY,
    COORDINATES,
    DATASET_MEASURES,
    KEY,
    TIME,
    InputError,
    dataset_schema,
)
from airshed.workspace import claim_output_path, materialize

GOOD = "good"
SKIPPED = "skipped"

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}
# Quoted names may contain line breaks, so files are not splittable and must stay small.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str, dataset: str) -> int:
    """Overwrite the CSV directory at `path` with the dataset's columns and return the row count."""
    write_metrics = Observation()
    (
        rows.select(*KEY, *nan_to_null_columns(DATASET_MEASURES[dataset]))
        .observe(write_metrics, count("*").alias("n_rows"))
        .write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
        .csv(claim_output_path(rows.sparkSession, path), mode="overwrite")
    )
    return write_metrics.get["n_rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the committed output of `write_csv`. A row that doesn't match `schema` fails the job."""
    if not SharedPath(spark, f"{path}/_SUCCESS").exists():
        raise InputError(f"There is no finished CSV folder at {path}")
    reader = spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
    # Spark reads empty strings as null, but the city column must never be null.
    return reader.csv(path, schema).fillna({CITY: ""})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into one row per line, with `file_name` and `line_text`."""
    return _select_line_columns(spark.read.text(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding a `line_id` ordered by file path and line position."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_line": monotonically_increasing_id(),
    }
    lines = materialize(_select_line_columns(spark.read.text(path), **sort_keys))
    return with_position(
        lines.rows, list(sort_keys), name="line_id", n_rows=lines.n_rows
    ).drop(*sort_keys)


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 10_000,
    in_parts: bool = False,
) -> DataFrame:
    """Stream lines from the files that land in `folder`, with the same columns as `read_lines`.

    With `in_parts`, each logical file is a `file_name=NAME` partition directory of part files.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if in_parts:
        partitioned_df = reader.schema("value string, file_name string").text(
            folder, lineSep="\n"
        )
        return _select_line_columns(
            partitioned_df, file_name=coalesce("file_name", lit(""))
        )
    return _select_line_columns(reader.text(folder))


def _select_line_columns(text_df: DataFrame, **extra: Column) -> DataFrame:
    # Spark percent-encodes file names but leaves plus signs literal, so escape them before decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    columns = {"file_name": file_name, "line_text": col("value"), **extra}
    return text_df.select(*[column.alias(name) for name, column in columns.items()])


def parse_lines(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate each `line_text`, adding the dataset's typed columns and a `verdict`.

    `verdict` is 'good', 'skipped' (an empty line or a header) or the first validation error:
    'bad_quoting', 'field_count', 'empty_key', 'bad_time', 'bad_coordinate' or 'bad_measure'.
    """
    columns = dataset_schema(dataset).names
    line = col("line_text")
    fields = col("_fields")
    numbers = col("_numbers")
    numeric_names = [name for name in columns if name not in (TIME, CITY)]
    parsed_numbers = transform(
        F.slice(fields, -len(numeric_names), len(numeric_names)), text.to_number
    )
    typed_columns = {
        TIME: text.parse_offset_timestamp(get(fields, 0)),
        CITY: get(fields, 1),
    }
    typed_columns |= {
        name: get(numbers, index) for index, name in enumerate(numeric_names)
    }

    n_measures = len(DATASET_MEASURES[dataset])
    n_blank = array_size(
        F.filter(F.slice(fields, -n_measures, n_measures), text.is_blank)
    )
    validation_status = (
        when(line.isin("", ",".join(columns)), SKIPPED)
        .when(fields.isNull(), "bad_quoting")
        .when(array_size(fields) != len(columns), "field_count")
        .when(array_contains(F.slice(fields, 1, len(KEY)), ""), "empty_key")
        .when(isnull(TIME), "bad_time")
        .when(
            _count_finite(F.slice(numbers, 1, len(COORDINATES))) < len(COORDINATES),
            "bad_coordinate",
        )
        .when(_count_finite(numbers) + n_blank < len(numeric_names), "bad_measure")
        .otherwise(GOOD)
    )
    return (
        lines_df.transform(with_computed_once, "_fields", text.parse_csv_fields(line))
        .transform(with_computed_once, "_numbers", parsed_numbers)
        .withColumns(typed_columns)
        .withColumn("verdict", validation_status)
        .drop("_fields", "_numbers")
    )


def _count_finite(numbers: Column) -> Column:
    return array_size(F.filter(numbers, lambda number: F.abs(number) < math.inf))


def is_valid_line() -> Column:
    return col("verdict") == GOOD


def is_invalid_line() -> Column:
    return ~col("verdict").isin(GOOD, SKIPPED)


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set `line_text` to null for valid and skipped lines before they are stored or cached."""
    return parsed_df.withColumn("line_text", when(is_invalid_line(), col("line_text")))


def select_valid_rows(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Return the file name and typed values of each valid line."""
    return parsed_df.filter(is_valid_line()).select(
        "file_name", *dataset_schema(dataset).names
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, raw text and rejection `reason` of each invalid line."""
    return parsed_df.filter(is_invalid_line()).select(
        "file_name", "line_text", col("verdict").alias("reason")
    )


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Profile the lines by `file_name` and `dataset`.

    Reports the column count, the valid, invalid and skipped line counts, and the time range.
    """
    validated_df = union_all(
        parse_lines(lines_df.filter(col("dataset") == dataset), dataset).select(
            "file_name",
            "dataset",
            lit(len(KEY + measures)).alias("n_columns"),
            "verdict",
            TIME,
        )
        for dataset, measures in DATASET_MEASURES.items()
    )
    valid_timestamp = when(is_valid_line(), col(TIME))
    return validated_df.groupBy("file_name", "dataset", "n_columns").agg(
        count_if(is_valid_line()).alias("n_rows"),
        count_if(is_invalid_line()).alias("n_bad"),
        count_if(col("verdict") == SKIPPED).alias("n_skipped"),
        F.min(valid_timestamp).alias("first_timestamp"),
        F.max(valid_timestamp).alias("last_timestamp"),
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column names and types and count missing values, without sampling.

    The header is the file's first non-empty line by `line_id`. A column is 'bigint' if it has
    only integers and no missing values, 'double' if all its values are numeric, and otherwise
    'string'.
    """
    line = col("line_text")
    header = col("header")
    field = col("field")
    lines_df = lines_df.filter(line != "")
    headers = materialize(
        lines_df.groupBy("file_name")
        .agg(min_by(line, "line_id").alias("header"))
        .withColumn(
            "names", coalesce(text.parse_csv_fields(header), split(header, ","))
        )
    )
    column_stats_df = (
        join_lookup(lines_df, headers, ["file_name"])
        .filter(line != header)
        .transform(with_computed_once, "_fields", text.parse_csv_fields(line))
        .filter(array_size("_fields") == array_size("names"))
        .select("file_name", posexplode("_fields").alias("position", "field"))
        .groupBy("file_name", "position")
        .agg(
            count_if(text.is_blank(field)).alias("n_missing"),
            every(text.is_integer(field)).alias("whole"),
            some(~text.is_blank(field) & ~text.is_decimal(field)).alias("textual"),
        )
    )
    data_type = when(col("whole"), "bigint").when(col("textual"), "string")
    return (
        headers.rows.select(
            "file_name", posexplode("names").alias("position", "column_name")
        )
        .join(column_stats_df, ["file_name", "position"], "left")
        .select(
            "file_name",
            "position",
            "column_name",
            data_type.otherwise("double").alias("data_type"),
            zeroifnull("n_missing").alias("n_missing"),
        )
    )
