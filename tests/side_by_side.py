"""Run a test's parametrized cases concurrently, since small queries mostly wait on Spark."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_result_futures: dict[Callable, dict[str, Future]] = {}


def get_cached_result(request: pytest.FixtureRequest, compute: Callable[[str], object]):
    """Return `compute(name)` for a test parametrized by `name`.

    The first case to run computes and caches the results for all of the test's cases.
    """
    test_func = request.function
    if test_func not in _result_futures:
        cases = [item for item in request.session.items if item.function is test_func]
        with ThreadPoolExecutor(4) as pool:
            names = (case.callspec.params["name"] for case in cases)
            _result_futures[test_func] = {
                name: pool.submit(compute, name) for name in names
            }
    return _result_futures[test_func][request.node.callspec.params["name"]].result()
