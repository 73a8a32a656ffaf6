"""End-to-end CLI tests, from download to model inputs, using a fake HTTP service."""

import json
from functools import partial

import pandas as pd
import pytest

from airshed import cli
from airshed.sources.services import HttpService
from tests import awkward

HOURS = [f"2024-12-{day}T{hour:02d}:00" for day in (30, 31) for hour in range(24)]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert cli.main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_download_to_analysis(run, tmp_path, monkeypatch):
    bodies = {feed: awkward.body(feed, HOURS) for feed in ("air", "weather")}

    def fake_get(url, timeout):
        return 200, bodies["air" if "pm10" in url else "weather"]

    monkeypatch.setattr(cli, "HttpService", partial(HttpService, get=fake_get))
    sites_dir = tmp_path / "sites"
    data_dir = tmp_path / "data"
    awkward.write_table(
        sites_dir / "locations.parquet", "locations", awkward.locations()[1:4]
    )

    run(
        "fetch",
        sites_dir,
        tmp_path / "raw",
        "--run-date",
        "2025-01-01",
        "--connections",
        2,
    )
    for feed in bodies:
        run("decode", feed, sites_dir, tmp_path / "raw", tmp_path / feed)
    run("merge", tmp_path / "air/csv", tmp_path / "weather/csv", tmp_path / "combined")
    report = json.loads(
        run("archive", tmp_path / "combined/csv", data_dir, "--by-site")
    )
    assert (report["n_rows"], report["n_rejected"]) == (3 * len(HOURS), 0)

    city_pair = awkward.EDGE_CASE_NAMES[1], awkward.EDGE_CASE_NAMES[3]
    run(
        "city_pair_air_equal",
        data_dir,
        "--neighbours",
        *city_pair,
        "--save",
        tmp_path / "verdict",
    )
    assert pd.read_parquet(tmp_path / "verdict").values.tolist() == [[48, 48, 0, True]]
    assert run("top_aqi_values", data_dir, "--top", 2).count("|\n") == 1 + 2


def test_watch_once_ingests_landing_directory(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        awkward.make_csv_files("air")["air_clean.csv"]
    )
    run("watch", "air", tmp_path / "landing", tmp_path / "out", "--once")
    assert len(pd.read_parquet(tmp_path / "out/rows/data")) == 2


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["explore_observations", str(tmp_path)], spark) == 1
    assert "no Parquet table" in capsys.readouterr().err


def test_archive_overwrites_only_its_own_output(spark, run, tmp_path, capsys):
    source_path = tmp_path / "combined.csv"
    source_path.write_text(awkward.make_csv_files("combined")["combined_clean.csv"])
    for _ in range(2):
        run("archive", source_path, tmp_path / "data")
        assert pd.read_parquet(tmp_path / "data/observations.parquet")[
            "row_id"
        ].tolist() == [0, 1]

    unrelated_path = tmp_path / "foreign/observations.parquet"
    awkward.write_table(unrelated_path, "observations", awkward.make_observations()[:3])
    assert (
        cli.main(["archive", str(source_path), str(unrelated_path.parent)], spark) == 1
    )
    assert "not the output of an earlier run" in capsys.readouterr().err
    assert len(pd.read_parquet(unrelated_path)) == 3
