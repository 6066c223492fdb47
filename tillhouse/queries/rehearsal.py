"""Scratch environment for replaying archived deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.tasks import Task, run_tasks
from tillhouse.sources.scratch import temporary_folder

# Default date at which incremental jobs split the archive into two batches.
DEFAULT_CUTOFF_DATE = date(2025, 1, 1)


@contextmanager
def rehearsal(spark: SparkSession) -> Iterator[Lakehouse]:
    """Yield a scratch lakehouse. On exit, the replayed files are deleted but the tables remain."""
    with temporary_folder(spark) as landing_root:
        folders = {feed: f"{landing_root}/{feed}" for feed in FEEDS}
        yield replace(Lakehouse.scratch(spark), landing_folders=folders)


def land_feeds(
    archive: Archive, lakehouse: Lakehouse, feeds: Iterable[str] = FEEDS
) -> dict[str, int]:
    """Replay the feeds into the lakehouse's landing folders and return the file count per feed."""
    replay_tasks = [
        Task(feed, partial(archive.replay, feed, lakehouse.landing_folder(feed)))
        for feed in feeds
    ]
    return run_tasks(archive.spark, replay_tasks)
