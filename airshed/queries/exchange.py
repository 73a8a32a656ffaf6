"""Profile, load, merge and export the CSV files exchanged between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from airshed.operators.joins import ensure_parallelism
from airshed.plans import ingest
from airshed.queries.shared_sql import (
    ARCHIVE_SQL,
    DECIMAL_PATTERN,
    KEY_SQL,
    NUMERIC_COLUMNS,
    PARSED_LINES_SQL,
    format_sql_list,
)
from airshed.schema import MEASURES, TIME, dataset_schema, build_schema
from airshed.sources import csv_files
from airshed.sources.tables import read_table
from airshed.workspace import new_output_dir


def csv_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw CSV file: column count, valid/invalid/skipped line counts and time range."""
    return csv_files.profile_files(read_table(spark, data_dir, "csv_lines"))


CSV_FILE_SHAPES_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, dataset, n_columns,
       count(*) FILTER (verdict = 'good') AS n_rows,
       count(*) FILTER (verdict = 'bad') AS n_bad,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       min(instant) FILTER (verdict = 'good') AS first_timestamp,
       max(instant) FILTER (verdict = 'good') AS last_timestamp
FROM judged_lines GROUP BY ALL
"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema. Numeric columns with malformed values show up as strings."""
    return csv_files.infer_schemas(read_table(spark, data_dir, "csv_lines"))


INFER_CSV_SCHEMAS_SQL = f"""
WITH {PARSED_LINES_SQL},
headers AS (
    SELECT DISTINCT ON (file_name) file_name, line_text AS header, fields AS names
    FROM split_lines WHERE line_text <> '' ORDER BY line_id
),
named AS (
    SELECT file_name, unnest(range(len(names)))::INT AS position, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, unnest(range(len(fields)))::INT AS position, unnest(fields) AS cell
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN bool_or(NOT regexp_full_match(cell, '|NaN|{DECIMAL_PATTERN}')) THEN 'string'
            ELSE 'double' END AS data_type,
       count(*) FILTER (cell IN ('', 'NaN')) AS n_missing
FROM named LEFT JOIN cells USING (file_name, position) GROUP BY ALL
"""


def scan_combined_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the combined CSV files into a typed table, quarantining invalid lines."""
    lines = _read_dataset_lines(spark, data_dir, "combined")
    return ingest.load_csv(
        lines, "combined", output_dir or new_output_dir(spark, "load-csv")
    ).rows


SCAN_COMBINED_CSV_SQL = f"WITH {PARSED_LINES_SQL} SELECT * FROM combined_lines"


def import_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the combined CSV files as an observations table for analysis and modelling."""
    lines = _read_dataset_lines(spark, data_dir, "combined", "line_id")
    return ingest.import_archive(
        lines, output_dir or new_output_dir(spark, "archive")
    ).rows


IMPORT_ARCHIVE_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id,
       instant AS timestamp_utc, fields[2] AS city,
       {format_sql_list(f"numbers[{index}] AS {name}" for index, name in enumerate(NUMERIC_COLUMNS, 1))}
FROM judged_lines WHERE dataset = 'combined' AND verdict = 'good'
"""


def merge_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the air and weather CSV files into a combined CSV directory and read it back."""
    air, weather = (
        _read_dataset_lines(spark, data_dir, dataset) for dataset in ("air", "weather")
    )
    return ingest.merge_csv(
        air, weather, output_dir or new_output_dir(spark, "merge-csv")
    ).rows


MERGE_CSV_FILES_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT {KEY_SQL}, {format_sql_list(MEASURES)} FROM air_lines JOIN weather_lines USING ({KEY_SQL})
"""


def export_observations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations to CSV and read them back with timestamps as raw strings."""
    output_dir = output_dir or new_output_dir(spark, "export")
    observations = ensure_parallelism(read_table(spark, data_dir, "observations"))
    ingest.export_dataset(observations, "combined", output_dir)
    csv_schema = build_schema(
        build_schema(timestamp_utc=StringType()), dataset_schema("combined")[1:]
    )
    exported_df = csv_files.read_csv(spark, f"{output_dir}/csv", csv_schema)
    return exported_df.withColumnRenamed(TIME, "timestamp_text")


EXPORT_OBSERVATIONS_CSV_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT strftime(timestamp_utc, '%Y-%m-%d %H:%M:%S+00:00') AS timestamp_text,
       * EXCLUDE (row_id, timestamp_utc)
FROM archive
"""


def _read_dataset_lines(
    spark: SparkSession, data_dir: str, dataset: str, *extra: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines").filter(col("dataset") == dataset)
    return lines.select("file_name", "line_text", *extra)
