"""Services that fetch or replay responses for planned requests.

A service maps a DataFrame of requests to the same rows with `http_status` and `body` added.
Both are null if no response was received. A service may also add `fetched_at` when the fetch time
is not the current time.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from http.client import HTTPException
from math import ceil
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct
from pyspark.sql.types import IntegerType, StringType

from airshed.operators.joins import (
    HEAVY_TASK_BYTES,
    KEY_HASH,
    broadcast_if_small,
    repartition_by_key,
    reduce_hot_keys,
)
from airshed.operators.reshape import create_small_dataframe
from airshed.schema import (
    FETCHED_AT,
    RESPONSE_FIELDS,
    SITE,
    TABLE_SCHEMAS,
    build_schema,
)
from airshed.workspace import materialize, measure_size

Service = Callable[[DataFrame], DataFrame]

REQUEST_KEY = ("location_id", "feed")
DATES = ("start_date", "end_date")
DATED_REQUEST_KEY = (*REQUEST_KEY, *DATES)
CONNECTIONS = 16
# Per feed: public endpoint URL, request time zone, and fields that are requested but not stored.
PUBLIC_FEEDS = {
    "air": (
        "https://air-quality-api.open-meteo.com/v1/air-quality",
        "UTC",
        ["european_aqi"],
    ),
    "weather": ("https://archive-api.open-meteo.com/v1/archive", "GMT", []),
}

_WORTH_RETRYING = (None, 429, 500, 502, 503, 504)
_RECENCY = (FETCHED_AT, "response_id")
# One scan of the log ranks responses for this many attempts; later attempts need another scan.
_ATTEMPTS_PER_PASS = 8
_LOCATION_RANGE = ("min(location_id)", "max(location_id)")


def get_default_feeds(spark: SparkSession) -> DataFrame:
    """Return the public feeds to use when a data directory has no `feeds` table."""
    rows = [
        (feed, url, time_zone, [*RESPONSE_FIELDS[feed].values(), *extra_fields])
        for feed, (url, time_zone, extra_fields) in PUBLIC_FEEDS.items()
    ]
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["feeds"].toDDL())


def build_request_url(request: Mapping[str, object]) -> str:
    """Build the URL that requests one site's hourly data from a feed."""
    param_names = ("latitude", "longitude", "start_date", "end_date", "hourly")
    query = {name: request[name] for name in param_names} | {
        "timezone": request["time_zone"]
    }
    return f"{request['url']}{'&' if '?' in request['url'] else '?'}{urlencode(query)}"


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP errors."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Sends requests from the executors, using at most `connections` concurrent connections."""

    connections: int = CONNECTIONS
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = build_schema(
            requests.schema, http_status=IntegerType(), body=StringType()
        )
        return requests.repartition(self.connections).mapInArrow(self._send, schema)

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield one response at a time: a batch of megabyte-sized bodies would not fit in memory.
        for batch in batches:
            for index, request in enumerate(batch.to_pylist()):
                status, body = self._ask(build_request_url(request))
                yield (
                    batch.slice(index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    def _ask(self, url: str) -> tuple[int | None, str | None]:
        status = body = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError):
                status = body = None
            if status not in _WORTH_RETRYING:
                break
        return status, body


@dataclass(frozen=True)
class LatestReplayService:
    """Replays the latest logged response for each request's location and feed."""

    log: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        min_id, max_id = requests.selectExpr(*_LOCATION_RANGE).first()
        candidates = self._newest.filter(col("location_id").between(min_id, max_id))
        return _join_responses(requests, candidates, REQUEST_KEY)

    @cached_property
    def _newest(self) -> DataFrame:
        return _rank_logged_responses(
            self.log, REQUEST_KEY, [desc(name) for name in _RECENCY], 1
        )


@dataclass(frozen=True)
class AttemptReplayService:
    """Replays a request's k-th logged response for its k-th `attempt`."""

    log: DataFrame
    _earliest: dict[int, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    def __call__(self, requests: DataFrame) -> DataFrame:
        bounds = requests.selectExpr(*_LOCATION_RANGE, "min(attempt)", "max(attempt)")
        min_id, max_id, min_attempt, max_attempt = bounds.first()
        limit = _ATTEMPTS_PER_PASS * ceil((max_attempt or 1) / _ATTEMPTS_PER_PASS)
        if limit not in self._earliest:
            self._earliest[limit] = _rank_logged_responses(
                self.log, DATED_REQUEST_KEY, _RECENCY, limit
            )
        candidates = self._earliest[limit].filter(
            col("location_id").between(min_id, max_id)
        )
        responses = candidates.filter(col("attempt").between(min_attempt, max_attempt))
        return _join_responses(requests, responses, (*DATED_REQUEST_KEY, "attempt"))


@dataclass(frozen=True)
class DateRangeReplayService:
    """Replays the latest logged response with the same site and feed and overlapping dates."""

    log: DataFrame
    locations: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        site_requests = requests.select(
            *SITE, "feed", struct(*DATED_REQUEST_KEY).alias("request")
        )
        location_requests = site_requests.join(self.locations, list(SITE)).select(
            *REQUEST_KEY, "request"
        )
        response = struct("http_status", "body", FETCHED_AT)
        latest = (
            self.log.join(
                broadcast_if_small(measure_size(location_requests)), list(REQUEST_KEY)
            )
            .filter("start_date <= request.end_date AND end_date >= request.start_date")
            .groupBy("request")
            .agg(max_by(response, struct(*_RECENCY)).alias("answer"))
        )
        return _join_responses(
            requests, latest.select("request.*", "answer"), DATED_REQUEST_KEY
        )


def _rank_logged_responses(
    log: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` responses per key, ranked by `order_by`.

    The `attempt` column holds the 1-based rank and `answer` holds the response.

    A batch of requests covers a range of locations, but any log file can span all locations. The
    result is materialized with one range per file, so each batch reads only the files it needs.
    """

    def top_n_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn("attempt", row_number).filter(col("attempt") <= limit)

    records = log.select(*key, *_RECENCY, "http_status", "body")
    reduced = reduce_hot_keys(
        records, key, lambda df: top_n_per_group(df, *key).select(*records.columns)
    )
    ranked = top_n_per_group(
        repartition_by_key(reduced, key, ["location_id"], HEAVY_TASK_BYTES),
        *key,
        KEY_HASH,
    )
    response = struct("http_status", "body").alias("answer")
    return materialize(ranked.select(*key, "attempt", response)).rows


def _join_responses(
    requests: DataFrame, responses: DataFrame, key: Sequence[str]
) -> DataFrame:
    joined = requests.join(responses.select(*key, "answer"), list(key), "left")
    return joined.select(*requests.columns, "answer.*")
