"""Offline tests for fetching, using fake services and synthetic responses."""

import io
import json
from datetime import date, datetime
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, udf, unix_seconds

from airshed.functions.text import to_utc_minute
from airshed.operators.requests import DateRange, plan_requests
from airshed.plans import fetching
from airshed.plans.fetching import REQUESTS_PER_WAVE, fetch
from airshed.plans.history import open_readings_table
from airshed.plans.ingest import ingest_history
from airshed.queries import ingest
from airshed.queries.ingest import FETCH_RESPONSES_SQL, request_plan
from airshed.schema import TABLE_SCHEMAS
from airshed.sources import services
from airshed.sources.services import (
    DATED_REQUEST_KEY,
    HttpService,
    AttemptReplayService,
    DateRangeReplayService,
    LatestReplayService,
    get_default_feeds,
)
from airshed.sources.snapshots import SnapshotTable
from airshed.sources.tables import read_table
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows


class FailingService:
    """Service wrapper that raises on call number `fatal` and counts the requests it serves."""

    def __init__(self, service, fatal: int):
        self._service = service
        self._calls_left = fatal
        self.n_answered = 0

    def __call__(self, batch_df):
        self._calls_left -= 1
        if self._calls_left == 0:
            raise RuntimeError("simulated stop")
        assert {"url", "latitude", "longitude", "hourly", "time_zone"} < set(
            batch_df.columns
        )
        self.n_answered += batch_df.count()
        return self._service(batch_df)


def make_response_record(
    response_id: int, location_id: int, body: str | None, days=(1, 1)
) -> dict:
    return {
        "response_id": response_id,
        "location_id": location_id,
        "feed": "air",
        "start_date": date(2023, 1, days[0]),
        "end_date": date(2023, 1, days[1]),
        "fetched_at": awkward.at(2025, 4, 1),
        "http_status": 200,
        "body": body,
    }


def make_request_plan(spark, n_sites: int):
    sites_df = spark.range(n_sites).selectExpr(
        "id AS location_id", "string(id) AS city", "0D AS latitude", "0D AS longitude"
    )
    return plan_requests(
        sites_df, get_default_feeds(spark), DateRange.trailing(date(2025, 1, 1))
    )


def test_trailing_range_spans_731_days_ending_yesterday():
    assert DateRange.trailing(date(2024, 3, 1)) == DateRange(
        date(2022, 3, 1), date(2024, 2, 29)
    )


def test_plans_requests_for_any_number_of_feeds(spark, awkward_dir):
    feeds_df = get_default_feeds(spark).join(spark.range(600)).drop("id")
    locations_df = read_table(spark, awkward_dir, "locations")
    plan_df = plan_requests(
        locations_df, feeds_df, DateRange.trailing(date(2025, 1, 1))
    )
    assert plan_df.count() == 16 * 1200


def test_request_urls_include_coordinates_dates_fields_and_timezone(spark, awkward_dir):
    site_df = read_table(spark, awkward_dir, "locations").where("location_id = 0")
    plan_df = plan_requests(
        site_df, get_default_feeds(spark), DateRange.trailing(date(2025, 1, 1))
    )

    responses_df = HttpService(1, get=lambda url, timeout: (200, url))(plan_df)

    query_params = {
        row.feed: parse_qs(urlsplit(row.body).query) for row in responses_df.collect()
    }
    assert query_params["air"] == {
        "latitude": ["31.5204"],
        "longitude": ["-0.1"],
        "start_date": ["2023-01-01"],
        "end_date": ["2024-12-31"],
        "hourly": [
            "pm2_5,pm10,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone,us_aqi,european_aqi"
        ],
        "timezone": ["UTC"],
    }
    assert query_params["weather"]["timezone"] == ["GMT"]


def test_retries_failures_without_aborting_other_requests(spark, awkward_dir, tmp_path):
    requested_urls = []

    def flaky_get(url, timeout):
        requested_urls.append(url)
        if "weather" in url:
            raise TimeoutError
        return (503, "busy") if requested_urls.count(url) == 1 else (200, "{}")

    service = HttpService(connections=2, backoff_seconds=0, get=flaky_get)
    report = fetch(request_plan(spark, awkward_dir), service, str(tmp_path)).report

    assert sorted(report["outcomes"], key=str) == [
        {"feed": "air", "http_status": 200, "n_requests": 16},
        {"feed": "weather", "http_status": None, "n_requests": 16},
    ]


def test_http_error_preserves_response_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 400, "Bad Request", None, io.BytesIO(b'{"error":true}'))

    monkeypatch.setattr(services, "urlopen", raise_http_error)
    assert services.http_get("https://air.example/", 1) == (400, '{"error":true}')


def test_resumed_fetch_sends_only_pending_requests(spark, awkward_dir, tmp_path):
    plan_df = request_plan(spark, awkward_dir)
    replay_service = LatestReplayService(
        read_table(spark, awkward_dir, "api_responses")
    )
    batches = []

    def fail_third_batch(batch_df):
        batches.append(batch_df)
        if len(batches) == 3:
            raise RuntimeError("simulated stop")
        return replay_service(batch_df)

    with pytest.raises(RuntimeError, match="simulated stop"):
        fetch(plan_df, fail_third_batch, str(tmp_path), requests_per_wave=10)
    assert (tmp_path / "report.json").read_text() == ""
    assert (
        fetch(plan_df, fail_third_batch, str(tmp_path), requests_per_wave=10).report[
            "n_sent"
        ]
        == 12
    )
    stored_df = fetch(plan_df, fail_third_batch, str(tmp_path)).rows

    assert json.loads((tmp_path / "report.json").read_text())["n_sent"] == 0
    assert [batch_df.count() for batch_df in batches] == [10, 10, 10, 10, 2]
    assert sorted(row.response_id for row in stored_df.collect()) == list(range(32))
    responses_df = stored_df.select(
        "location_id", "feed", "city", "http_status", "body"
    )
    assert_matches_sql(responses_df, FETCH_RESPONSES_SQL, awkward_dir)


def test_interrupted_fetch_keeps_completed_batches_by_default(
    spark, sample_dir, tmp_path
):
    service = FailingService(
        LatestReplayService(read_table(spark, sample_dir, "api_responses")), fatal=2
    )
    with pytest.raises(RuntimeError, match="simulated stop"):
        ingest.fetch_responses(spark, sample_dir, str(tmp_path), service=service)
    assert service.n_answered == REQUESTS_PER_WAVE

    stored_df = ingest.fetch_responses(
        spark, sample_dir, str(tmp_path), service=service
    )
    assert (
        service.n_answered
        == stored_df.count()
        == request_plan(spark, sample_dir).count()
    )


def test_batch_size_adapts_to_service_latency(spark, tmp_path, monkeypatch):
    plan_df = make_request_plan(spark, n_sites=1000)
    clock = [0]
    batch_sizes = []
    monkeypatch.setattr(fetching, "monotonic", lambda: clock[0])

    def delay_second_batch(batch_df):
        batch_sizes.append(batch_df.count())
        clock[0] += 2 * fetching.SECONDS_PER_WAVE if len(batch_sizes) == 2 else 1
        return batch_df.selectExpr("*", "200 AS http_status", "'{}' AS body")

    stored_df = fetch(plan_df, delay_second_batch, str(tmp_path)).rows

    assert batch_sizes == [256, 1024, 512, 208]
    assert sorted(row.response_id for row in stored_df.collect()) == list(range(2000))


def test_retries_only_failed_requests_across_restarts(spark, tmp_path):
    valid_body = awkward.body("air")
    bodies = {
        0: [valid_body, "<html>"],
        10: [None, valid_body[:-1], valid_body],
        20: ["{}"] * 3 + [valid_body],
        30: ["[]"],
    }
    calls = [
        (location_id, body)
        for location_id, attempts in bodies.items()
        for body in attempts
    ]
    records = [make_response_record(i, *call) for i, call in enumerate(calls)]
    tables = awkward.tables() | {"api_responses": records}
    data_dir = awkward.write_tables(tmp_path / "data", tables)
    output_dir = tmp_path / "out"
    service = FailingService(
        AttemptReplayService(read_table(spark, data_dir, "api_responses")), fatal=3
    )

    with pytest.raises(RuntimeError, match="simulated stop"):
        ingest.refetch_failed_responses(
            spark, data_dir, str(output_dir), service=service
        )
    responses_df = ingest.refetch_failed_responses(
        spark, data_dir, str(output_dir), service=service
    )

    assert_same_rows(
        responses_df.select("location_id", "n_attempts", "outcome", "body"),
        [
            (0, 1, "ok", valid_body),
            (10, 3, "recovered", valid_body),
            (20, 3, "failed", "{}"),
            (30, 3, "failed", None),
        ],
    )
    assert service.n_answered == 1 + 3 + 3 + 3
    assert sorted(pd.read_parquet(output_dir / "rejected")["location_id"]) == [20, 30]
    final_df = spark.read.parquet(str(output_dir / "answers"))
    locations_df = read_table(spark, data_dir, "locations")
    assert (
        ingest_history(final_df, locations_df, "air", str(tmp_path / "air")).report[
            "n_rows"
        ]
        == 4
    )


def test_batch_size_grows_within_each_attempt(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetching, "monotonic", lambda: 0)
    batch_sizes = []

    def respond_unavailable(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df.selectExpr("*", "503 AS http_status", "'busy' AS body")

    result = fetching.fetch_with_retries(
        make_request_plan(spark, n_sites=500), respond_unavailable, str(tmp_path), 2
    )

    assert batch_sizes == [256, 744] * 2
    assert result.rows.groupBy("outcome", "n_attempts").count().collect() == [
        ("failed", 2, 1000)
    ]


@pytest.mark.parametrize(
    ("recorded", "turn"), [(LatestReplayService, 2), (AttemptReplayService, 1)]
)
def test_later_batches_do_not_rescan_response_log(spark, recorded, turn):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        rows_read.add(1)
        return body

    records = [make_response_record(i, i % 4, f"turn {i // 4}") for i in range(12)]
    log_df = spark.createDataFrame(records, TABLE_SCHEMAS["api_responses"])
    requests_df = log_df.select(*DATED_REQUEST_KEY, lit(2).alias("attempt")).distinct()
    service = recorded(log_df.withColumn("body", count_reads("body")))
    read_counts = []

    for location_id in range(3):
        responses_df = service(requests_df.where(col("location_id") == location_id))
        assert responses_df.select("location_id", "body").collect() == [
            (location_id, f"turn {turn}")
        ]
        read_counts.append(rows_read.value)

    assert read_counts == [read_counts[0]] * 3


def test_replays_any_attempt_of_heavily_retried_request(spark, as_if_large):
    records = [make_response_record(i, 0, f"call {i}") for i in range(1, 31)]
    log_df = spark.createDataFrame(records, TABLE_SCHEMAS["api_responses"])
    request_df = log_df.select(*DATED_REQUEST_KEY).distinct()
    service = AttemptReplayService(log_df)

    for attempt, body in [(8, "call 8"), (30, "call 30"), (31, None)]:
        responses_df = service(request_df.withColumn("attempt", lit(attempt)))
        assert responses_df.select("body").collect() == [(body,)]
    assert LatestReplayService(log_df)(request_df).select("body").collect() == [
        ("call 30",)
    ]


def test_response_timestamps_parse_as_utc_regardless_of_year_or_dst(spark):
    valid = [
        "0001-01-01T00:00",
        "1582-10-10T12:00",
        "1969-12-31T23:59",
        "9999-12-31T23:59",
    ]
    valid += ["2023-03-12T02:30", "2023-11-05T01:30", "2024-02-29T05:00"]
    invalid = [
        "2023-02-29T05:00",
        "2023-01-01T24:00",
        "2023-01-01T05:60",
        "2023-01-01",
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    epoch_seconds = dict(
        texts_df.select("text", unix_seconds(to_utc_minute(col("text")))).collect()
    )
    expected = {text: datetime.fromisoformat(f"{text}Z").timestamp() for text in valid}
    assert epoch_seconds == expected | dict.fromkeys(invalid)


def test_batch_size_grows_during_backfill(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetching, "monotonic", lambda: 0)
    sites = [
        awkward.locations()[0] | {"location_id": n, "city": str(n)} for n in range(500)
    ]
    records = [
        make_response_record(
            0, 499, awkward.body("air", ["2022-12-31T23:00", "2023-01-01T00:00"])
        )
    ]
    tables = dict(feeds=awkward.make_feeds(), locations=sites, api_responses=records)
    data_dir = awkward.write_tables(tmp_path / "data", tables)
    batch_sizes = []
    replay_dfs = [
        read_table(spark, data_dir, name) for name in ("api_responses", "locations")
    ]

    def count_and_replay(batch_df):
        batch_sizes.append(batch_df.count())
        return DateRangeReplayService(*replay_dfs)(batch_df)

    added_df = ingest.backfill_history(
        spark, data_dir, str(tmp_path / "out"), service=count_and_replay
    )

    assert batch_sizes == [256, 744]
    assert_same_rows(
        added_df.select("city", "timestamp_utc"), [("499", awkward.at(2023, 1, 1))]
    )


def test_resumed_backfill_inserts_each_missing_hour_once(spark, tmp_path, monkeypatch):
    sites = awkward.locations()[-3:-1]
    template = awkward.make_readings("air")[0]
    day_hours = [(2, hour) for hour in range(24)] + [(1, 0)]
    existing_rows = [
        template | sites[0] | {"timestamp_utc": awkward.at(2023, 1, *day_hour)}
        for day_hour in day_hours
    ]
    timestamps = [
        f"2023-01-{suffix}"
        for suffix in ("01T00:00", "01T01:00", "01T01:30", "01T01:00", "03T05:00")
    ]
    records = [
        make_response_record(0, 130, "outdated"),
        make_response_record(1, 140, awkward.body("air", timestamps), days=(1, 2)),
    ]
    tables = dict(
        feeds=awkward.make_feeds(),
        locations=sites,
        air_readings=existing_rows,
        api_responses=records,
    )
    data_dir = awkward.write_tables(tmp_path / "data", tables)
    output_dir = tmp_path / "out"
    replay_dfs = [
        read_table(spark, data_dir, name) for name in ("api_responses", "locations")
    ]
    service = FailingService(DateRangeReplayService(*replay_dfs), fatal=0)
    original_append = SnapshotTable.append

    def fail_after_backfill_append(table, df):
        original_append(table, df)
        if service.n_answered and table.path == f"{output_dir}/air":
            monkeypatch.undo()
            raise RuntimeError("simulated stop")

    monkeypatch.setattr(SnapshotTable, "append", fail_after_backfill_append)
    with pytest.raises(RuntimeError, match="simulated stop"):
        ingest.backfill_history(spark, data_dir, str(output_dir), service=service)
    added_df = ingest.backfill_history(
        spark, data_dir, str(output_dir), service=service
    )

    expected = [("air", awkward.at(2023, 1, 1, 1), 0.75, awkward.at(2025, 4, 1))]
    assert_same_rows(
        added_df.select("feed", "timestamp_utc", "pm2_5", "fetched_at"), expected
    )
    assert (
        open_readings_table(spark, f"{output_dir}/air", "air").read().count()
        == len(existing_rows) + 1
    )
    assert service.n_answered == 3
    report = json.loads((output_dir / "2025-01-01/report.json").read_text())
    expected_air_stats = dict(
        feed="air", n_requests=2, n_added_hours=1, n_still_absent_hours=731 * 24 - 26
    )
    assert expected_air_stats in report["feeds"]
    assert (
        pd.read_parquet(output_dir / "2025-01-01/rejected")["reason"].tolist()
        == ["no_answer"] * 2
    )
