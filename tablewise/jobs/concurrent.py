"""Running independent Spark jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(*steps: Callable[[], object], max_workers: int = 4) -> list:
    """Run independent steps (each one or more Spark actions) from parallel threads.

    Spark schedules jobs submitted from different threads side by side, so small
    outputs do not wait for each other and the cluster stays busy between the
    stages of one job.  Returns the steps' results in order; the first failure is
    raised after all steps finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]
