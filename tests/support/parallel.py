"""Run small Spark jobs concurrently, since sequential runs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, job: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `job` with the parameters of every selected test that uses the requesting fixture."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = {tuple(sorted(item.callspec.params.items())) for item in selected_tests}
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            tuple(dict(case).values()): pool.submit(job, **dict(case))
            for case in sorted(cases)
        }
    finally:
        pool.shutdown(cancel_futures=True)
