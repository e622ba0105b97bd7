"""Run parametrized test cases concurrently, because a single small query leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` for each selected case using the calling fixture; yield a function that waits for one case."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
