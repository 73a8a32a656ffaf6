"""Tests that each query matches its reference SQL statement, where one is defined."""

import inspect
from functools import partial

import pytest

from airshed.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.side_by_side import get_cached_result

STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def check(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(request, spark, sample_dir, name):
    get_cached_result(request, partial(check, spark, sample_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_data_code_paths_match_sql_on_edge_cases(
    request, spark, awkward_dir, as_if_large, name
):
    get_cached_result(request, partial(check, spark, awkward_dir))
