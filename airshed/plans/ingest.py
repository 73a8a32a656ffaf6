"""Ingest stored API responses and external CSV files into typed hourly datasets."""

from pyspark.sql import DataFrame

from airshed.operators.merging import merge_feeds
from airshed.operators.ordering import with_position
from airshed.plans.job import JobFolder, JobResult, collect_records
from airshed.schema import ROW_ID, SITE, TABLE_SCHEMAS, TIME, dataset_schema
from airshed.sources import csv_files, responses
from airshed.sources.tables import table_path
from airshed.workspace import (
    claim_output_path,
    materialize,
    measure_size,
    run_concurrently,
    overwrite_table,
)


def decode_feed(
    response_log: DataFrame, locations: DataFrame, feed: str, folder: JobFolder
) -> tuple[DataFrame, int]:
    """Return a feed's hourly readings and the number of responses quarantined in `rejected`."""
    decoded = materialize(
        responses.decode(response_log, measure_size(locations), feed)
    ).rows
    rejected = folder.write("rejected", responses.rejected(decoded))
    return responses.explode_hourly_readings(decoded, feed), rejected.n_rows


def ingest_history(
    response_log: DataFrame, locations: DataFrame, feed: str, output_dir: str
) -> JobResult:
    """Write the hourly readings from all of a feed's usable responses to the `csv` folder."""
    folder = JobFolder.begin(response_log.sparkSession, output_dir)
    readings, n_rejected = decode_feed(response_log, locations, feed, folder)
    written, summary = _write_dataset(readings, feed, folder)
    return folder.finish(written, n_rejected=n_rejected, **summary)


def export_dataset(rows: DataFrame, dataset: str, output_dir: str) -> JobResult:
    """Export the rows losslessly to the `csv` folder. Row order is not preserved."""
    folder = JobFolder.begin(rows.sparkSession, output_dir)
    n_rows = csv_files.write_csv(rows, folder / "csv", dataset)
    written = csv_files.read_csv(folder.spark, folder / "csv", dataset_schema(dataset))
    return folder.finish(written, **_get_dataset_shape(n_rows, dataset))


def load_csv(lines: DataFrame, dataset: str, output_dir: str) -> JobResult:
    """Write valid CSV lines to the typed `rows` table and invalid ones to `rejected`."""
    folder = JobFolder.begin(lines.sparkSession, output_dir)
    valid_lines, n_rejected = _parse_and_quarantine_lines(lines, dataset, folder)
    written = folder.write("rows", csv_files.select_valid_rows(valid_lines, dataset))
    return folder.finish(
        written.rows,
        n_rejected=n_rejected,
        **_get_dataset_shape(written.n_rows, dataset),
    )


def import_archive(
    lines: DataFrame, output_dir: str, by_site: bool = False
) -> JobResult:
    """Import numbered lines from combined CSV files into a data folder's `observations` table.

    Valid lines get sequential row ids from 0, ordered by file name and `line_id`. With `by_site`
    they are ordered by site and time instead, which keeps row-based lags and comparisons meaningful
    when the files are unsorted. Only a table written by a previous import is overwritten.
    """
    path = claim_output_path(lines.sparkSession, table_path(output_dir, "observations"))
    folder = JobFolder.begin(lines.sparkSession, output_dir)
    valid_lines, n_rejected = _parse_and_quarantine_lines(lines, "combined", folder)
    sort_keys = [*SITE, TIME] if by_site else []
    numbered = with_position(
        valid_lines, [*sort_keys, "file_name", "line_id"], name=ROW_ID
    )
    archive = numbered.select(*TABLE_SCHEMAS["observations"].names)
    written = overwrite_table(archive, path)
    return folder.finish(
        written.rows,
        n_rejected=n_rejected,
        **_get_dataset_shape(written.n_rows, "combined"),
    )


def merge_csv(
    air_lines: DataFrame, weather_lines: DataFrame, output_dir: str
) -> JobResult:
    """Join the air and weather CSV data and write the hours present in both to the `csv` folder."""
    folder = JobFolder.begin(air_lines.sparkSession, output_dir)

    def load_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, dict]:
        valid_lines, n_rejected = _parse_and_quarantine_lines(
            lines, feed, folder, f"rejected_{feed}"
        )
        return valid_lines, _get_dataset_shape(valid_lines.count(), feed) | {
            "n_rejected": n_rejected
        }

    loaded = run_concurrently(
        folder.spark,
        {
            "air": lambda: load_feed(air_lines, "air"),
            "weather": lambda: load_feed(weather_lines, "weather"),
        },
    )
    (air, air_summary), (weather, weather_summary) = loaded["air"], loaded["weather"]
    written, summary = _write_dataset(merge_feeds(air, weather), "combined", folder)
    return folder.finish(
        written, air=air_summary, weather=weather_summary, combined=summary
    )


def _parse_and_quarantine_lines(
    lines: DataFrame,
    dataset: str,
    folder: JobFolder,
    quarantine_table: str = "rejected",
) -> tuple[DataFrame, int]:
    """Return the parsed valid lines and the count of invalid ones written to `quarantine_table`."""
    parsed = materialize(
        csv_files.clear_valid_line_text(csv_files.parse_lines(lines, dataset))
    ).rows
    rejected = folder.write(quarantine_table, csv_files.select_invalid_lines(parsed))
    return parsed.filter(csv_files.is_valid_line()), rejected.n_rows


def _write_dataset(
    rows: DataFrame, dataset: str, folder: JobFolder
) -> tuple[DataFrame, dict]:
    n_rows = csv_files.write_csv(rows, folder / "csv", dataset)
    written = csv_files.read_csv(folder.spark, folder / "csv", dataset_schema(dataset))
    return written, _get_dataset_shape(n_rows, dataset) | {
        "first_rows": collect_records(written.limit(5))
    }


def _get_dataset_shape(n_rows: int, dataset: str) -> dict[str, int]:
    return {"n_rows": n_rows, "n_columns": len(dataset_schema(dataset))}
