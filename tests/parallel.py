"""Helpers for running test cases concurrently, since a small Spark job uses only one core."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_test_cases(
    request: pytest.FixtureRequest, fn: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `fn` with the parameters of each selected test that uses the calling fixture.

    Yields a dict of futures keyed by test node ID.
    """
    # PySpark sets up `foreachBatch` on first use. That is not thread-safe, so trigger it up front.
    spark = request.getfixturevalue("spark")
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.nodeid: pool.submit(fn, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
