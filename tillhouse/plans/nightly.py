"""The nightly job: load landing files into Bronze, Silver and Gold, then run quality checks.

Each step determines its remaining work from storage, so the job or any of its tasks can be safely
rerun at any time, including after a failure.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame

from tillhouse.operators.checks import FAIL
from tillhouse.plans import gold, quality
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.gold import CUSTOMER_MART, SALES_MART
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.live import start_bronze_stream, update_silver
from tillhouse.plans.running_sales import rebuild_sales_mart
from tillhouse.plans.sql_functions import register_functions
from tillhouse.plans.tasks import Task, run_tasks
from tillhouse.sources.storage import make_folder
from tillhouse.streaming.ingest import MAX_FILES_PER_BATCH

SETUP, CHECKS = "setup", "quality_checks"


def run_nightly(
    lakehouse: Lakehouse,
    *,
    only: Sequence[str] = (),
    run_time: datetime | None = None,
    retry_wait: float = 60,
) -> None:
    """Run the full job, or just the tasks named in ``only``.

    Failed quality checks raise ``ChecksFailedError`` at the end of the run, after Gold is
    published and the results are logged. They do not block the next run.
    """
    tasks = nightly_tasks(lakehouse, run_time)
    if unknown_tasks := set(only) - {task.name for task in tasks}:
        known_tasks = ", ".join(task.name for task in tasks)
        raise ValueError(
            f"Unknown tasks {sorted(unknown_tasks)}; the job has: {known_tasks}"
        )
    if only:
        tasks = [
            replace(task, needs=tuple(name for name in task.needs if name in only))
            for task in tasks
            if task.name in only
        ]
    results = run_tasks(lakehouse.spark, tasks, retry_wait)
    if CHECKS in results:
        quality.raise_on_failed_checks(results[CHECKS])


def nightly_tasks(lakehouse: Lakehouse, run_time: datetime | None = None) -> list[Task]:
    """Build the sixteen tasks of one run in dependency order."""

    def make_task(
        name: str, func, *args, needs: Sequence[str] = (), retries: int = 1
    ) -> Task:
        return Task(name, partial(func, lakehouse, *args), tuple(needs), retries)

    tasks = [make_task(SETUP, create_tables)]
    for feed in FEEDS:
        bronze_task = make_task(
            f"bronze_{feed}", load_bronze, feed, needs=[SETUP], retries=2
        )
        silver_task = make_task(
            f"silver_{feed}", update_silver, feed, needs=[bronze_task.name], retries=2
        )
        tasks += [bronze_task, silver_task]
    customer_mart_deps = ["silver_customers", "silver_addresses"]
    tasks.append(
        make_task(
            f"gold_{CUSTOMER_MART}", publish_customer_mart, needs=customer_mart_deps
        )
    )
    tasks.append(
        make_task(f"gold_{SALES_MART}", rebuild_sales_mart, needs=["silver_orders"])
    )
    run_id = time.time_ns()
    upstream_names = [task.name for task in tasks]
    return [
        *tasks,
        make_task(CHECKS, log_checks, run_time, run_id, needs=upstream_names),
    ]


def create_tables(lakehouse: Lakehouse) -> None:
    """Create the schemas, SQL functions, landing folders and Bronze tables."""
    lakehouse.create_schemas()
    register_functions(lakehouse.spark, lakehouse.schema_name("silver"))
    for name, feed in FEEDS.items():
        make_folder(lakehouse.spark, lakehouse.landing_folder(name))
        lakehouse.bronze_table(name).create(feed.file_format.declared_schema())


def load_bronze(
    lakehouse: Lakehouse, feed: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> None:
    """Append the feed's newly landed files to its Bronze table."""
    start_bronze_stream(lakehouse, feed, files_per_batch).awaitTermination()


def publish_customer_mart(lakehouse: Lakehouse) -> None:
    """Rebuild the customer mart from the Silver tables."""
    mart_df = gold.customer_mart(
        lakehouse.silver("customers"), lakehouse.silver("addresses")
    )
    lakehouse.gold_table(CUSTOMER_MART).replace(mart_df)


def log_checks(
    lakehouse: Lakehouse, run_time: datetime | None, run_id: int
) -> DataFrame:
    """Run quality checks on the Silver tables and log the results once per ``run_id``."""
    results_df = quality.check_silver(lakehouse)
    return quality.log_results(lakehouse.audit_table(), results_df, run_time, run_id)


def build_table_report(lakehouse: Lakehouse) -> DataFrame:
    """Report row count, revenue and failed checks per nightly table, queried via the catalog."""
    revenue_exprs = {
        ("silver", "orders"): "price * quantity",
        ("gold", SALES_MART): "total_amount",
    }

    def build_summary_query(layer: str, name: str) -> str:
        revenue_expr = revenue_exprs.get((layer, name), "bigint(NULL)")
        failed_checks_expr = (
            f"count_if(status = '{FAIL}')" if layer == "audit" else "bigint(NULL)"
        )
        return (
            f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count, "
            f"sum({revenue_expr}) AS revenue, {failed_checks_expr} AS failed_checks "
            f"FROM {lakehouse.table_name(layer, name)}"
        )

    return lakehouse.spark.sql(
        " UNION ALL ".join(starmap(build_summary_query, lakehouse.nightly_tables()))
    )
