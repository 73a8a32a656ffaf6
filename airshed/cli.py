"""Command-line interface. Run with `python -m airshed COMMAND ...` or through spark-submit."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.filesystem import SharedPath
from airshed.operators.merging import merge_latest
from airshed.operators.requests import DateRange, plan_requests
from airshed.plans import fetching, ingest, training
from airshed.plans.job import JobFolder, JobResult
from airshed.plans.preprocessing import read_holdout
from airshed.queries.catalog import QUERIES
from airshed.queries.inputs import read_feed_readings
from airshed.schema import DATASET_MEASURES, FEEDS, InputError
from airshed.session import build_session
from airshed.sources import csv_files
from airshed.sources.services import CONNECTIONS, HttpService, get_default_feeds
from airshed.sources.tables import read_table, table_path
from airshed.streaming.loading import load_csv_lines


def fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    connections: int,
    max_attempts: int,
    requests_per_wave: int | None,
) -> JobResult:
    """Download the trailing two years for every listed location. Resumes after a stop."""
    has_feeds = SharedPath(spark, table_path(data_dir, "feeds")).exists()
    feeds = (
        read_table(spark, data_dir, "feeds") if has_feeds else get_default_feeds(spark)
    )
    locations = read_table(spark, data_dir, "locations")
    plan = plan_requests(locations, feeds, DateRange.trailing(run_date))
    service = HttpService(connections)
    return fetching.fetch_with_retries(
        plan, service, output_dir, max_attempts, requests_per_wave
    )


def decode(
    spark: SparkSession, feed: str, data_dir: str, fetch_dir: str, output_dir: str
) -> JobResult:
    """Turn one feed's downloaded responses into an hourly CSV folder."""
    JobFolder(spark, fetch_dir).require_finished()
    log_df = fetching.open_response_log(spark, fetch_dir).read()
    return ingest.ingest_history(
        log_df, read_table(spark, data_dir, "locations"), feed, output_dir
    )


def merge(
    spark: SparkSession, air_csv: str, weather_csv: str, output_dir: str
) -> JobResult:
    """Merge air and weather CSV files into a combined CSV folder."""
    air_df, weather_df = (
        csv_files.read_lines(spark, path) for path in (air_csv, weather_csv)
    )
    return ingest.merge_csv(air_df, weather_df, output_dir)


def archive(
    spark: SparkSession, combined_csv: str, output_dir: str, by_site: bool
) -> JobResult:
    """Make a data folder for the analyses and models from combined CSV files."""
    lines = csv_files.read_numbered_lines(spark, combined_csv)
    return ingest.import_archive(lines, output_dir, by_site)


def train(spark: SparkSession, sets_dir: str, output_dir: str) -> JobResult:
    """Train, save and rank the five standard models on preprocessed sets."""
    return training.compare_models(read_holdout(spark, sets_dir), output_dir)


def score(
    spark: SparkSession, model_dir: str, data_dir: str, output_dir: str
) -> JobResult:
    """Apply a saved model to the newest merged readings of a data folder."""
    readings = merge_latest(**read_feed_readings(spark, data_dir))
    return training.score_readings(readings, model_dir, output_dir)


def watch(
    spark: SparkSession, dataset: str, folder: str, output_dir: str, once: bool
) -> None:
    """Append CSV files to a typed table as they land in a folder."""
    job = load_csv_lines(csv_files.stream_lines(spark, folder), dataset, output_dir)
    if once:
        job.catch_up()
    else:
        job.start().awaitTermination()


def run_query(
    query: Callable[..., DataFrame], spark: SparkSession, save: str, **arguments
) -> None:
    result = query(spark, **arguments)
    if save:
        result.write.parquet(save)
    else:
        result.show(50, truncate=40)


_JOBS = (fetch, decode, merge, archive, train, score, watch)

# Job parameters become positional path arguments unless they are listed below.
_CHOICES = {"feed": FEEDS, "dataset": tuple(DATASET_MEASURES)}
_JOB_OPTIONS = {
    "run_date": {"type": date.fromisoformat, "required": True, "help": "yyyy-mm-dd"},
    "connections": {"type": int, "default": CONNECTIONS},
    "max_attempts": {
        "type": int,
        "default": fetching.MAX_ATTEMPTS,
        "help": "per request, earlier runs included; raise it to try failed downloads again",
    },
    "requests_per_wave": {
        "type": int,
        "help": "store answers at this count, not by time",
    },
    "by_site": {
        "action": "store_true",
        "help": "order the rows by site and time, not by file",
    },
    "once": {"action": "store_true", "help": "load what has landed, then stop"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airshed", description=sys.modules["airshed"].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(function: Callable, handler: Callable) -> argparse.ArgumentParser:
        summary = inspect.getdoc(function).splitlines()[0]
        command = subparsers.add_parser(
            function.__name__, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    for job in _JOBS:
        command = add_command(job, job)
        for name in list(inspect.signature(job).parameters)[1:]:
            if name in _JOB_OPTIONS:
                command.add_argument(_to_cli_flag(name), **_JOB_OPTIONS[name])
            else:
                command.add_argument(name, choices=_CHOICES.get(name))
    for query in QUERIES.values():
        command = add_command(query, partial(run_query, query))
        command.add_argument("data_dir")
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
            if name == "requests_per_wave":
                command.add_argument(_to_cli_flag(name), **_JOB_OPTIONS[name])
            elif parameter.default is not None or name == "output_dir":
                command.add_argument(
                    _to_cli_flag(name), **_infer_argument_options(parameter.default)
                )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _infer_argument_options(default: object) -> dict:
    """Infer `add_argument` options from the type of a parameter's default value."""
    match default:
        case None:
            return {}
        case date():
            options = {"type": date.fromisoformat}
        case tuple():
            options = {"nargs": len(default)}
        case _:
            options = {"type": type(default)}
    return options | {"default": default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        result = arguments.pop("run")(spark or build_session(), **arguments)
    except InputError as error:
        print(f"airshed: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result.report, indent=2))
    return 0
