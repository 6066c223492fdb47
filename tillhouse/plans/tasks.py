"""Run a job's tasks concurrently within one Spark application."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """An idempotent job step. ``needs`` lists the names of its upstream tasks."""

    name: str
    run: Callable[[], object]
    needs: tuple[str, ...] = ()
    retries: int = 0


def run_tasks(
    spark: SparkSession, tasks: Sequence[Task], retry_wait: float = 0
) -> dict:
    """Run each task after its dependencies succeed, and return the results by task name.

    Dependencies must be listed before the tasks that need them. A task that exhausts its retries
    blocks only its downstream tasks. All other tasks finish before the error is raised.
    """

    def run_with_retries(task: Task, dependencies: Sequence[Future]) -> object:
        for dependency in dependencies:
            dependency.result()
        for _ in range(task.retries):
            try:
                return _run_timed(task)
            except Exception:
                log.warning(
                    "%s failed and will be tried again", task.name, exc_info=True
                )
                time.sleep(retry_wait)
        return _run_timed(task)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for task in tasks:
            dependencies = [futures[name] for name in task.needs]
            thread_target = inheritable_thread_target(spark)(run_with_retries)
            futures[task.name] = pool.submit(thread_target, task, dependencies)
    return {name: future.result() for name, future in futures.items()}


def _run_timed(task: Task) -> object:
    start_time = time.monotonic()
    result = task.run()
    log.info("%s succeeded in %.1f s", task.name, time.monotonic() - start_time)
    return result
