"""Manage a job's output folder and the report that serves as its completion marker."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.filesystem import SharedPath
from airshed.schema import InputError
from airshed.workspace import Sized, claim_output_path, overwrite_table

log = logging.getLogger(__name__)

_REPORT_FILENAME = "report.json"


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, read back from storage, and its report."""

    rows: DataFrame
    report: dict


@dataclass(frozen=True)
class JobFolder:
    """A job's output folder.

    `report.json` is truncated first and written last, so an interrupted run never looks complete.
    """

    spark: SparkSession
    path: str

    @classmethod
    def begin(cls, spark: SparkSession, path: str) -> "JobFolder":
        folder = cls(spark, str(path))
        claim_output_path(spark, folder / _REPORT_FILENAME)
        folder._report_file().write_text("")
        return folder

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, rows: DataFrame) -> Sized:
        """Write the job's Parquet table `name`, overwriting any previous run's output."""
        return overwrite_table(rows, self / name)

    def finish(self, rows: DataFrame, **report: object) -> JobResult:
        self._report_file().write_text(json.dumps(report, indent=2, default=str))
        log.info("Finished %s: %s", self.path, report)
        return JobResult(rows, report)

    def report(self) -> dict | None:
        """Return the last run's report, or None if that run didn't finish."""
        return self._report_file().read_json()

    def require_finished(self) -> None:
        if self.report() is None:
            raise InputError(f"The job that writes {self.path} has not finished")

    def _report_file(self) -> SharedPath:
        return SharedPath(self.spark, self / _REPORT_FILENAME)


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect a small DataFrame as JSON-compatible dicts for a report, with timestamps in UTC."""
    as_json = rows.selectExpr(
        "to_json(struct(*), map('timeZone', 'UTC', 'ignoreNullFields', 'false'))"
    )
    return [json.loads(text) for (text,) in as_json.collect()]
