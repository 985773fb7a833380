"""Run independent Spark actions at the same time.

Spark schedules jobs submitted from several driver threads concurrently, so independent
branches of a flow (a side output and the model fit, or two classifiers) share the cluster
instead of queueing behind each other's stragglers and fixed job latencies.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def in_parallel(*tasks: Callable[[], Any]) -> list[Any]:
    """Call each task in its own thread; return their results in order, re-raising the first error."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
