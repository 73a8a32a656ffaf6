"""Simulate shuffle file loss from a worker failure in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

JOBS_PER_FAILURE = 3


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Invalidate all shuffle output every few jobs within this context, forcing recomputation."""
    sc, stop_event = spark.sparkContext, Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        n_failures = next_failure_job_id = 0
        while not stop_event.wait(0.05):
            active_job_id = max(sc.statusTracker().getActiveJobsIds(), default=-1)
            if active_job_id >= next_failure_job_id:
                scheduler.workerRemoved("local", host, "a loss made up for a test")
                n_failures = n_failures + 1
                next_failure_job_id = active_job_id + JOBS_PER_FAILURE
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
