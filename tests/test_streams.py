"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from airshed.queries import streams
from airshed.queries.shared_sql import PARSED_LINES_SQL
from airshed.schema import TABLE_SCHEMAS
from airshed.sources import csv_files
from airshed.sources.snapshots import SnapshotTable
from airshed.sources.tables import read_table, stream_parquet, table_path
from airshed.streaming import loading
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows

TABLES = awkward.tables()
STREAMED_TABLES = ("api_responses", "air_readings", "weather_readings", "observations")
N_INPUT_BATCHES = 3


def write_input_batch(data_dir, batch_index: int) -> None:
    """Write a random third of each streamed table to the data directory."""
    for name in STREAMED_TABLES:
        rows = random.Random(name).sample(TABLES[name], len(TABLES[name]))
        path = data_dir / f"{name}.parquet" / f"delivery-{batch_index}.parquet"
        awkward.write_table(path, name, rows[batch_index::N_INPUT_BATCHES])


def run_until_crash(run, after_commits: int) -> None:
    """Run a job and fail it after `after_commits` table commits, before it checkpoints the batch."""
    original_commit = SnapshotTable._commit
    commit_counter = count(1)

    def commit_with_failure(*args):
        commit_number = next(commit_counter)
        if commit_number <= after_commits:
            original_commit(*args)
        if commit_number >= after_commits:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SnapshotTable, "_commit", commit_with_failure)
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            run()


@pytest.mark.parametrize(
    ("name", "crashes_after"),
    [
        ("stream_ingest_responses", (1, 3)),
        ("stream_merge_air_weather", (1, 2)),
        ("stream_daily_aqi", (1, 2)),
        ("stream_upsert_weather", (0, 1)),
        ("stream_city_hourly_profile", (0, 1)),
        ("stream_fetch_status", (1, 0)),
    ],
)
def test_restarts_preserve_exactly_once_semantics(spark, tmp_path, name, crashes_after):
    data_dir = awkward.write_tables(
        tmp_path / "data", {"locations": TABLES["locations"]}
    )
    sql = getattr(streams, f"{name.upper()}_SQL")

    def run():
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "out"))

    for batch_index, after_commits in enumerate((None, *crashes_after)):
        write_input_batch(tmp_path / "data", batch_index)
        if after_commits is not None:
            run_until_crash(run, after_commits)
        assert_matches_sql(run(), sql, data_dir)


@pytest.mark.parametrize("name", ["stream_upsert_weather", "stream_daily_aqi"])
def test_redelivered_rows_write_no_data_files(spark, tmp_path, name):
    data_dir = awkward.write_tables(tmp_path / "data", TABLES)

    def run_and_list_files() -> set:
        getattr(streams, name)(spark, data_dir, str(tmp_path / "out"))
        return set((tmp_path / "out").glob("*/data/**/*.parquet"))

    files_before = run_and_list_files()
    write_input_batch(tmp_path / "data", 0)
    assert files_before and run_and_list_files() == files_before


def test_scoring_reuses_saved_model_after_restart(spark, tmp_path):
    data_dir = awkward.write_tables(tmp_path / "data", {})

    def run():
        return dict(
            streams.stream_score_aqi(spark, data_dir, str(tmp_path / "out")).collect()
        )

    write_input_batch(tmp_path / "data", 0)
    initial_predictions = run()
    saved_model = (tmp_path / "out/model/model.json").read_text()
    for batch_index in (1, 2):
        write_input_batch(tmp_path / "data", batch_index)
    run_until_crash(run, after_commits=1)

    scored_rows = streams.stream_score_aqi(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    row_ids = sorted(row["row_id"] for row in TABLES["observations"])
    assert sorted(row.row_id for row in scored_rows) == row_ids
    assert initial_predictions.items() <= dict(scored_rows).items()
    assert (tmp_path / "out/model/model.json").read_text() == saved_model


def test_invalid_responses_are_quarantined_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    path = table_path(awkward_dir, "api_responses")
    schema = TABLE_SCHEMAS["api_responses"]
    responses_df = stream_parquet(spark, path, schema, bytes_per_batch=1)
    locations_df = read_table(spark, awkward_dir, "locations")

    job = loading.ingest_responses(responses_df, locations_df, str(tmp_path)).catch_up()

    verdicts = [verdict for _, verdict in awkward.make_response_body_cases("air")] + [
        "unknown_location"
    ]
    expected = [
        (feed, v) for feed in ("air", "weather") for v in verdicts if v != "usable"
    ]
    assert_same_rows(job.read("rejected").select("feed", "reason"), expected)
    assert (tmp_path / "checkpoint/commits/2").exists()


def test_csv_files_are_loaded_exactly_once_on_arrival(spark, awkward_dir, tmp_path):
    files = awkward.make_csv_files("air")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run():
        lines_df = csv_files.stream_lines(spark, str(landing_dir), files_per_batch=1)
        return loading.load_csv_lines(lines_df, "air", str(tmp_path / "out")).catch_up()

    for index, (name, text) in enumerate(files.items()):
        (landing_dir / name).write_text(text)
        if index < 2:
            run_until_crash(run, after_commits=1)
            run()

    job = run()
    expected_sql = f"WITH {PARSED_LINES_SQL} SELECT * FROM air_lines"
    assert_matches_sql(job.read("rows"), expected_sql, awkward_dir)
    invalid_cases = [
        case
        for case in awkward.make_csv_line_cases("air")
        if case[1] not in ("good", "skipped")
    ]
    assert_same_rows(
        job.read("rejected"), [("air 1+1%.csv", *case) for case in invalid_cases]
    )
