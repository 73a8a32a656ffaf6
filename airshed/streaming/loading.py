"""Append incoming responses, CSV lines and predictions to tables with exactly-once semantics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from airshed.models.base import PREDICTION
from airshed.models.deployment import Scorer
from airshed.operators.joins import ensure_parallelism, union_all
from airshed.schema import ROW_ID
from airshed.sources import csv_files, responses
from airshed.sources.snapshots import SnapshotTable
from airshed.streaming.job import StreamJob, cached
from airshed.workspace import measure_size, run_concurrently


def ingest_responses(
    log: DataFrame, locations: DataFrame, output_dir: str
) -> StreamJob:
    """Decode responses into the `air` and `weather` tables, routing invalid ones to `rejected`."""
    sized_locations = measure_size(locations)

    def build_outputs(air: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
        return {
            "air": responses.explode_hourly_readings(air, "air"),
            "weather": responses.explode_hourly_readings(weather, "weather"),
            "rejected": union_all(map(responses.rejected, (air, weather))),
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = ensure_parallelism(batch)
        with (
            cached(responses.decode(batch, sized_locations, "air")) as air,
            cached(responses.decode(batch, sized_locations, "weather")) as weather,
        ):
            _append_all(tables, build_outputs(air, weather), batch_id)

    decoded = (
        responses.decode(log, sized_locations, feed) for feed in ("air", "weather")
    )
    tables = _open_output_tables(build_outputs(*decoded), output_dir)
    return StreamJob(log, process_batch, tables, output_dir)


def load_csv_lines(lines: DataFrame, dataset: str, output_dir: str) -> StreamJob:
    """Append valid lines to the typed `rows` table and invalid lines to `rejected`.

    To watch a folder, pass `csv_files.stream_lines(spark, folder)`.
    """

    def build_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
        return {
            "rows": csv_files.select_valid_rows(parsed, dataset),
            "rejected": csv_files.select_invalid_lines(parsed),
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            _append_all(tables, build_outputs(batch), batch_id)

    stream = csv_files.clear_valid_line_text(csv_files.parse_lines(lines, dataset))
    tables = _open_output_tables(build_outputs(stream), output_dir)
    return StreamJob(stream, process_batch, tables, output_dir)


def score_observations(
    observations: DataFrame, model_dir: str, output_dir: str
) -> StreamJob:
    """Score incoming observations with a saved model and append the results to `predictions`."""
    scorer = Scorer.load(observations.sparkSession, model_dir)

    def build_outputs(df: DataFrame) -> dict[str, DataFrame]:
        return {"predictions": scorer.score(df).select(ROW_ID, "status", PREDICTION)}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _append_all(tables, build_outputs(batch), batch_id)

    tables = _open_output_tables(build_outputs(observations), output_dir)
    return StreamJob(observations, process_batch, tables, output_dir)


def _open_output_tables(
    outputs: Mapping[str, DataFrame], output_dir: str
) -> dict[str, SnapshotTable]:
    return {
        name: SnapshotTable.like(df, f"{output_dir}/{name}")
        for name, df in outputs.items()
    }


def _append_all(
    tables: Mapping[str, SnapshotTable], outputs: Mapping[str, DataFrame], batch_id: int
) -> None:
    appends = {
        name: partial(tables[name].append, df, batch_id) for name, df in outputs.items()
    }
    run_concurrently(next(iter(outputs.values())).sparkSession, appends)
