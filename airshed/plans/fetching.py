"""Send planned requests and persist the raw responses before decoding."""

from collections.abc import Iterator
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, when
from pyspark.sql.types import IntegerType, StringType

from airshed.operators.joins import ensure_parallelism, union_all
from airshed.operators.ordering import with_position
from airshed.plans.job import JobFolder, JobResult, collect_records
from airshed.schema import FEEDS, FETCHED_AT, SITE, TABLE_SCHEMAS, build_schema
from airshed.sources import responses
from airshed.sources.services import DATED_REQUEST_KEY, DATES, Service
from airshed.sources.snapshots import SnapshotTable
from airshed.workspace import materialize

# Initial and minimum size of an adaptive request batch (a "wave").
REQUESTS_PER_WAVE = 256
# Target batch duration. An interruption loses about this much work, regardless of plan size.
SECONDS_PER_WAVE = 30
# Cap the growth factor between batches, since a few fast responses say little about throughput.
MAX_WAVE_GROWTH = 4
MAX_ATTEMPTS = 3


def open_response_log(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Open the response log written by `fetch`, in the format that the ingest jobs read."""
    schema = build_schema(
        TABLE_SCHEMAS["api_responses"], city=StringType(), attempt=IntegerType()
    )
    return SnapshotTable(spark, f"{output_dir}/responses", schema)


def fetch(
    plan: DataFrame,
    service: Service,
    output_dir: str,
    requests_per_wave: int | None = None,
) -> JobResult:
    """Send each request in `plan` that isn't logged yet and log its outcome, including failures.

    Requests are sent in batches, each persisted as soon as it completes. After an interruption,
    only the unfinished batch and later ones are sent. Unless `requests_per_wave` fixes the batch
    size, it adapts so that each batch takes about `SECONDS_PER_WAVE`.
    """
    folder = JobFolder.begin(plan.sparkSession, output_dir)
    response_log = open_response_log(plan.sparkSession, folder.path)
    n_sent = _send_attempt(
        _cast_date_columns(plan), 1, service, response_log, requests_per_wave
    )
    stored = response_log.read()
    status_counts = stored.groupBy("feed", "http_status").agg(
        count("*").alias("n_requests")
    )
    return folder.finish(stored, n_sent=n_sent, outcomes=collect_records(status_counts))


def fetch_with_retries(
    plan: DataFrame,
    service: Service,
    output_dir: str,
    max_attempts: int = MAX_ATTEMPTS,
    requests_per_wave: int | None = None,
) -> JobResult:
    """Send each request until its response can be decoded, up to `max_attempts` times in total.

    Attempts already logged in the folder, by this job or by `fetch`, count towards the limit and
    aren't resent. The `answers` table holds each request's last response with its `n_attempts` and
    `outcome`: 'ok', 'recovered' or 'failed'. Failed requests are also written to `rejected`.
    """
    if max_attempts < 1:
        raise ValueError("A request needs at least one attempt")
    folder = JobFolder.begin(plan.sparkSession, output_dir)
    response_log = open_response_log(plan.sparkSession, folder.path)
    pending = materialize(_cast_date_columns(plan)).rows
    sites = materialize(pending.select("location_id", *SITE).distinct())

    def validate_responses(attempt: int) -> DataFrame:
        raw_responses = ensure_parallelism(
            response_log.read().filter(col("attempt") == attempt)
        )
        decoded_feeds = (
            responses.decode(raw_responses, sites, feed, keep=DATES) for feed in FEEDS
        )
        return union_all(
            df.select(*DATED_REQUEST_KEY, "response_id", "verdict")
            for df in decoded_feeds
        )

    is_usable = col("verdict") == responses.USABLE
    final_outcomes = []
    n_sent = 0
    for attempt in range(1, max_attempts + 1):
        n_sent += _send_attempt(
            pending, attempt, service, response_log, requests_per_wave
        )
        outcomes = materialize(
            pending.join(validate_responses(attempt), list(DATED_REQUEST_KEY))
        ).rows
        final_outcomes.append(
            outcomes if attempt == max_attempts else outcomes.filter(is_usable)
        )
        pending = outcomes.filter(~is_usable).drop("response_id", "verdict")

    outcome = (
        when(~is_usable, "failed")
        .when(col("attempt") == 1, "ok")
        .otherwise("recovered")
    )
    latest = response_log.read().join(
        union_all(final_outcomes).select("response_id", "verdict"), "response_id"
    )
    final_responses = folder.write(
        "answers",
        latest.withColumn("outcome", outcome).withColumnRenamed(
            "attempt", "n_attempts"
        ),
    ).rows
    rejected = final_responses.filter(~is_usable).select(
        *DATED_REQUEST_KEY, col("verdict").alias("reason")
    )
    folder.write("rejected", rejected)
    counts = final_responses.groupBy("feed", "outcome").agg(
        count("*").alias("n_requests")
    )
    return folder.finish(
        final_responses, n_sent=n_sent, outcomes=collect_records(counts)
    )


def _cast_date_columns(plan: DataFrame) -> DataFrame:
    return plan.withColumns({name: col(name).cast("date") for name in DATES})


def _send_attempt(
    requests: DataFrame,
    attempt: int,
    service: Service,
    response_log: SnapshotTable,
    batch_size: int | None,
) -> int:
    """Send and log the requests not yet logged for this attempt, and return the number sent."""
    stored = response_log.read()
    n_stored = stored.count()
    already_sent = stored.filter(col("attempt") == attempt)
    pending = materialize(
        requests.join(already_sent, list(DATED_REQUEST_KEY), "left_anti")
    )
    numbered = with_position(pending.rows, DATED_REQUEST_KEY, n_rows=pending.n_rows)
    numbered = materialize(numbered.withColumn("attempt", lit(attempt))).rows
    for first, last in _iter_batch_ranges(pending.n_rows, batch_size):
        response_log.tidy()
        raw_responses = service(numbered.filter(col("position").between(first, last)))
        if FETCHED_AT not in raw_responses.columns:
            raw_responses = raw_responses.withColumn(FETCHED_AT, current_timestamp())
        response_log.append(
            raw_responses.withColumn("response_id", col("position") + n_stored)
        )
    return pending.n_rows


def _iter_batch_ranges(
    n_requests: int, fixed_size: int | None
) -> Iterator[tuple[int, int]]:
    """Yield each batch's first and last position, sized by the previous batch's processing time.

    Persisting a batch takes several Spark jobs regardless of its size, so small batches would
    bottleneck a fast service. Setting `fixed_size` disables adaptive sizing.
    """
    if fixed_size is not None and fixed_size < 1:
        raise ValueError("A wave needs at least one request")
    first, size = 0, fixed_size or REQUESTS_PER_WAVE
    while first < n_requests:
        start_time = monotonic()
        yield first, first + size - 1
        first += size
        if fixed_size is None:
            seconds = max(monotonic() - start_time, SECONDS_PER_WAVE / MAX_WAVE_GROWTH)
            size = max(int(size * SECONDS_PER_WAVE / seconds), REQUESTS_PER_WAVE)
