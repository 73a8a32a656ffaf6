"""Tests for batch job outputs, reports, failure recovery and idempotency."""

import json
from datetime import date

import pandas as pd
import pytest

from airshed.filesystem import SharedPath
from airshed.models.features import FEATURES, Holdout
from airshed.plans import refresh
from airshed.plans.exploration import explore
from airshed.plans.preprocessing import read_holdout
from airshed.queries import duplicates, exchange, ingest, preparation, profiles
from airshed.queries.correlations import (
    AQI_CORRELATION_ABSOLUTE_SQL,
    AQI_CORRELATION_SIGNED_SQL,
)
from airshed.schema import InputError
from airshed.sources import csv_files
from airshed.sources.tables import read_observations
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def read_report(output_dir) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def get_file_mtimes(directory) -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def run_until(target, step: str, job) -> None:
    """Run `job` with a failure injected at the `step` attribute of `target`."""

    def raise_failure(*args):
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, step, raise_failure)
        with pytest.raises(RuntimeError, match="simulated stop"):
            job()


def test_ingest_overwrites_output_and_accounts_for_every_response(
    spark, small_sample_dir, awkward_dir, tmp_path
):
    ingest.ingest_air_history(spark, small_sample_dir, str(tmp_path))

    def run():
        return ingest.ingest_air_history(spark, awkward_dir, str(tmp_path))

    run_until(csv_files, "write_csv", run)
    assert (tmp_path / "report.json").read_text() == ""
    written_df = run()

    assert_matches_sql(written_df, ingest.INGEST_AIR_HISTORY_SQL, awkward_dir)
    reasons = [
        verdict
        for _, verdict in awkward.make_response_body_cases("air")
        if verdict != "usable"
    ]
    rejected_pdf = pd.read_parquet(tmp_path / "rejected")
    assert sorted(rejected_pdf["reason"]) == sorted([*reasons, "unknown_location"])
    assert rejected_pdf["response_id"].is_unique and set(
        rejected_pdf["location_id"]
    ) == {130, -1}
    report = read_report(tmp_path)
    assert (report["n_rows"], report["n_columns"]) == (written_df.count(), 11)
    assert (report["n_rejected"], len(report["first_rows"])) == (len(rejected_pdf), 5)


def test_merge_csv_files_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    combined_df = exchange.merge_csv_files(spark, awkward_dir, str(tmp_path))

    report = read_report(tmp_path)
    assert (report["combined"]["n_rows"], report["combined"]["n_columns"]) == (
        combined_df.count(),
        18,
    )
    for feed in ("air", "weather"):
        invalid_cases = [
            case
            for case in awkward.make_csv_line_cases(feed)
            if case[1] not in ("good", "skipped")
        ]
        rejected_df = spark.read.parquet(str(tmp_path / f"rejected_{feed}"))
        assert_same_rows(
            rejected_df, [(f"{feed} 1+1%.csv", *case) for case in invalid_cases]
        )
        assert report[feed] == {
            "n_rows": 18,
            "n_columns": 11,
            "n_rejected": len(invalid_cases),
        }


@pytest.mark.parametrize("name", ["upsert_air_history", "roll_trailing_window"])
def test_history_update_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run():
        return getattr(ingest, name)(spark, awkward_dir, str(tmp_path))

    original_rename = SharedPath.rename
    rename_targets = []

    def fail_before_second_snapshot(source, target):
        rename_targets.append(target)
        if len(rename_targets) == 2:
            raise RuntimeError("simulated stop")
        original_rename(source, target)

    monkeypatch.setattr(SharedPath, "rename", fail_before_second_snapshot)
    with pytest.raises(RuntimeError, match="simulated stop"):
        run()
    for _ in range(2):
        assert_matches_sql(run(), getattr(ingest, f"{name.upper()}_SQL"), awkward_dir)


def test_roll_window_is_idempotent_and_expires_rows_when_advanced(
    spark, awkward_dir, tmp_path
):
    ingest.roll_trailing_window(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    ingest.roll_trailing_window(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before

    advanced_df = ingest.roll_trailing_window(
        spark, awkward_dir, str(tmp_path), date(2030, 1, 1)
    )
    assert set(advanced_df.select("n_kept", "first_kept").collect()) == {(0, None)}


def test_roll_window_deletes_expired_files(spark, awkward_dir, tmp_path):
    city_stats = ingest.roll_trailing_window(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    n_rows_on_disk = sum(
        len(pd.read_parquet(file)) for file in tmp_path.rglob("*.parquet")
    )
    assert (
        n_rows_on_disk == city_stats["n_kept"].sum() and city_stats["n_removed"].any()
    )


def test_refresh_skips_completed_stages_until_inputs_change(spark, tmp_path):
    data_dir = awkward.write_tables(tmp_path / "data", awkward.tables())
    output_dir = tmp_path / "out"

    def run():
        return preparation.refresh_end_to_end(spark, data_dir, str(output_dir))

    run_until(refresh, "merge_feeds", run)
    ingest_mtimes = {
        feed: get_file_mtimes(output_dir / feed) for feed in ("air", "weather")
    }
    assert_matches_sql(run(), preparation.REFRESH_END_TO_END_SQL, data_dir)
    assert {
        feed: get_file_mtimes(output_dir / feed) for feed in ingest_mtimes
    } == ingest_mtimes
    n_merged = read_report(output_dir)["merge"]["n_rows"]
    split_stats = read_report(output_dir)["preprocess"]
    assert split_stats["n_train"] + split_stats["n_test"] == n_merged

    new_response = awkward.api_responses()[0] | {"response_id": 10_000}
    new_file = tmp_path / "data/api_responses.parquet/new.parquet"
    awkward.write_table(new_file, "api_responses", [new_response])
    run_until(refresh, "merge_feeds", run)
    assert_matches_sql(run(), preparation.REFRESH_END_TO_END_SQL, data_dir)
    assert get_file_mtimes(output_dir / "weather") == ingest_mtimes["weather"]
    assert read_report(output_dir)["merge"]["n_rows"] > n_merged


def test_written_train_test_split_matches_model_holdout(spark, awkward_dir, tmp_path):
    with pytest.raises(InputError, match="has not finished"):
        read_holdout(spark, str(tmp_path))

    preparation.preprocess_observations(spark, awkward_dir, str(tmp_path))

    train_df = spark.read.parquet(str(tmp_path / "sets/split=train"))
    assert tuple(train_df.schema["features"].dataType.names) == FEATURES
    assert train_df.count() == read_report(tmp_path)["n_train"]
    written_df = read_holdout(spark, str(tmp_path)).rows
    expected_df = Holdout.of(read_observations(spark, awkward_dir)).rows
    assert_same_rows(written_df, expected_df.select(*written_df.columns))


def test_exploration_writes_all_tables(spark, awkward_dir, tmp_path):
    profiles.explore_observations(spark, awkward_dir, str(tmp_path))

    row_counts = read_report(tmp_path)["n_rows"]
    assert row_counts == {
        name: len(pd.read_parquet(tmp_path / name)) for name in row_counts
    }
    expected_counts = {
        "shape": 1,
        "columns": 18,
        "first_rows": 5,
        "numeric_summary": 16,
        "top_aqi_values": 20,
        "aqi_histogram": 40,
        "pollutant_histograms": 180,
        "correlation_matrix": 256,
        "hourly_profile": 24,
        "air_equality": 1,
        "weather_equality": 7,
        "autocorrelation": 5,
    }
    assert expected_counts.items() <= row_counts.items()
    sql_by_ranking = {
        "signed_ranking": AQI_CORRELATION_SIGNED_SQL,
        "absolute_ranking": AQI_CORRELATION_ABSOLUTE_SQL,
    }
    for name, sql in sql_by_ranking.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, awkward_dir)


def test_deduplication_writes_retained_cities_unchanged(spark, awkward_dir, tmp_path):
    duplicates.drop_duplicate_cities(spark, awkward_dir, str(tmp_path))

    input_rows = collect_rows(read_observations(spark, awkward_dir))
    expected = [row for row in input_rows if row[2] not in ("Ildrava", "Ruskandel")]
    written_rows = collect_rows(spark.read.parquet(str(tmp_path / "observations")))
    assert sorted(map(repr, written_rows)) == sorted(map(repr, expected))


def test_exploration_reports_missing_columns_before_writing(
    spark, awkward_dir, tmp_path
):
    incomplete_df = read_observations(spark, awkward_dir).drop("o3", "city")
    with pytest.raises(InputError, match="lacks the column.* city, o3"):
        explore(incomplete_df, duplicates.NEIGHBOURS, str(tmp_path))
    assert not get_file_mtimes(tmp_path)
