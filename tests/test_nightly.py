"""End-to-end tests for the nightly job: task orchestration, reruns and the CLI."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.odd_archive import SPRING, with_file_metadata, write_archive
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    item,
    make_order_line,
    write_landing_file,
    collect_rows,
)
from tillhouse import cli
from tillhouse.operators.checks import RESULT_COLUMNS
from tillhouse.plans.archive import Archive
from tillhouse.plans.nightly import nightly_tasks, run_nightly
from tillhouse.plans.quality import ChecksFailedError
from tillhouse.plans.tasks import Task, run_tasks
from tillhouse.queries.expected import expected_sql
from tillhouse.queries.nightly import nightly_run_incremental
from tillhouse.queries.quality import dq_audit_history, dq_gate


def test_failed_task_is_retried_and_blocks_only_downstream_tasks(spark):
    calls = []

    def make_task(name, failures=0, **options):
        def run():
            calls.append(name)
            if calls.count(name) <= failures:
                raise OSError(name)

        return Task(name, run, **options)

    tasks = [
        make_task("flaky", failures=2, retries=2),
        make_task("after flaky", needs=("flaky",)),
        make_task("broken", failures=9, retries=1),
        make_task("after broken", needs=("broken",)),
    ]
    with pytest.raises(OSError, match="broken"):
        run_tasks(spark, tasks)
    assert [name for name in calls if "flaky" in name] == ["flaky"] * 3 + [
        "after flaky"
    ]
    assert [name for name in calls if "broken" in name] == ["broken"] * 2


def test_bronze_and_silver_tasks_retry_twice_and_quality_checks_run_last(lakehouse):
    *upstream_tasks, quality_task = tasks = nightly_tasks(lakehouse)
    assert len(tasks) == 16
    assert set(quality_task.needs) == {upstream.name for upstream in upstream_tasks}
    for task in tasks:
        assert task.retries == (2 if task.name.startswith(("bronze", "silver")) else 1)
    with pytest.raises(ValueError, match="Unknown tasks"):
        run_nightly(lakehouse, only=["platinum"])


def test_each_incremental_run_matches_full_load(spark, odd_archive):
    expected = []
    for run_number, cutoff_date in enumerate([date(2025, 1, 1), None, None], start=1):
        report = connect_duckdb(odd_archive, cutoff_date).sql(
            expected_sql("nightly_lakehouse_run")
        )
        for layer, table_name, row_count, revenue, _ in report.fetchall():
            expected.append(
                (
                    run_number,
                    layer,
                    table_name,
                    16 * run_number if layer == "audit" else row_count,
                    revenue,
                )
            )
    assert_rows(nightly_run_incremental(spark, odd_archive), expected)


def test_audit_history_tracks_each_check_across_runs(spark, odd_archive):
    history_df = dq_audit_history(spark, odd_archive)
    last_results = {}
    for run_date in (date(2024, 7, 1), date(2025, 1, 1), date(2025, 9, 1)):
        run_df = history_df.filter(col("run_timestamp") == f"{run_date} 03:00:00Z")
        connection = connect_duckdb(odd_archive, run_date)
        assert_matches_sql(
            run_df.select(*RESULT_COLUMNS), connection, expected_sql("dq_suite")
        )
        for *check_key, status, count, _, previous_status, delta in collect_rows(
            run_df
        ):
            previous = (previous_status, None if delta is None else count - delta)
            assert previous == last_results.get(tuple(check_key), (None, None))
            last_results[tuple(check_key)] = (status, count)
    assert history_df.count() == 48


def test_strict_quality_gate_raises_with_failed_check_names(spark, odd_archive):
    with pytest.raises(
        ChecksFailedError, match="silver.refunds not_null:refund_source"
    ):
        dq_gate(spark, odd_archive, strict=True)


def test_replay_rejects_already_landed_files(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    assert archive.replay("refunds", str(tmp_path)) == 2
    with pytest.raises(Exception, match="has landed already"):
        archive.replay("refunds", str(tmp_path))


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        return cli.main(["--root", f"{tmp_path}/lake", "--namespace", "cli", *args])

    lines = with_file_metadata(
        "orders.json", SPRING, make_order_line(1, item(1, 617, 2))
    )
    assert run_cli("replay", write_archive(tmp_path, {"raw_orders": lines})) == 0
    assert run_cli("run", "--run-time", "2024-03-12T03:00:00", "--retry-wait", "0") == 0
    status_df = spark.newSession().sql("SELECT cli_silver.get_payment_status(1)")
    assert_rows(status_df, [("Success",)])
    revenue_query = "SELECT total_amount FROM cli_gold.order_summary_monthly"
    month_args = ("--set", "months", '["2024-03", "2024-03"]')
    for command in (("report", "kpi_cards", *month_args), ("sql", revenue_query)):
        assert run_cli(*command) == 0
        assert "|1234 " in capsys.readouterr().out

    write_landing_file(
        tmp_path, "lake/landing/refunds/r.csv", "refund_id,refund_reason\n1,no source\n"
    )
    assert run_cli("stream", "bronze-refunds") == 0
    task_args = ("--only", "bronze_refunds", "silver_refunds", "quality_checks")
    timing_args = ("--run-time", "2024-03-13T05:00+02:00", "--retry-wait", "0")
    assert run_cli("run", *timing_args, *task_args) == cli.EXIT_CHECKS_FAILED
    results_by_run = spark.table("cli_audit.dq_results").groupBy("run_timestamp")
    assert_rows(
        results_by_run.agg(F.count("*"), count_if(col("status") == "FAIL")),
        [(datetime(2024, 3, 12, 3), 16, 0), (datetime(2024, 3, 13, 3), 16, 1)],
    )
    assert run_cli("unused-folders") == 0
