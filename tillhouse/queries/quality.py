"""Data quality checks and reconciliations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checks import RESULT_COLUMNS
from tillhouse.plans import quality
from tillhouse.plans.archive import Archive
from tillhouse.plans.gold import SALE_COLUMNS
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.layers import Layers
from tillhouse.queries.source import Source, resolve_lakehouse, resolve_layers
from tillhouse.reports import losses, reconciliation
from tillhouse.reports.restatements import compute_restatements
from tillhouse.reports.settlement import reconcile_order_payments

log = logging.getLogger(__name__)

_AUDIT_TIMES = (
    datetime(2024, 7, 1, 3, tzinfo=timezone.utc),
    datetime(2025, 1, 1, 3, tzinfo=timezone.utc),
    datetime(2025, 9, 1, 3, tzinfo=timezone.utc),
)


def dq_suite(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Run and log the 16 Silver checks. On failure, raise if ``strict`` and warn otherwise."""
    results = _run_and_log_checks(spark, source, quality.check_silver)
    try:
        quality.raise_on_failed_checks(results)
    except quality.ChecksFailedError as error:
        if strict:
            raise
        log.warning("%s", error)
    return results


def dq_bronze_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run and log the key and code checks on the raw feeds."""
    return _run_and_log_checks(spark, source, quality.check_bronze)


def dq_gold_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run and log the key and row count checks on both marts."""
    return _run_and_log_checks(spark, source, quality.check_gold)


def dq_gate(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Run and log the Silver checks, then report failures per table and the overall run status."""
    return quality.build_gate_report(dq_suite(spark, source, strict))


def dq_audit_history(
    spark: SparkSession, archive_dir: str, run_times: Sequence[datetime] = _AUDIT_TIMES
) -> DataFrame:
    """Run and log the Silver checks as of each run time, and return each check's history.

    Each run reads only deliveries landed before its date, except the last, which reads all.
    """
    audit_table = Lakehouse.scratch(spark).audit_table()
    for run_time in run_times:
        cutoff_date = None if run_time == run_times[-1] else run_time.date()
        results = quality.check_silver(Archive(spark, archive_dir, before=cutoff_date))
        quality.log_results(audit_table, results, run_time)
    return quality.get_check_history(audit_table.read())


def dq_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys in Silver that have no matching customer or payment."""
    return quality.find_orphan_keys(resolve_layers(spark, source))


def dq_conversion_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Count source dates, times, codes and numbers that become null on conversion to Silver."""
    return losses.count_conversion_losses(resolve_layers(spark, source))


def address_blends(spark: SparkSession, source: Source) -> DataFrame:
    """Find Silver addresses that combine fields from several rows and match no source row."""
    return reconciliation.find_blended_addresses(
        resolve_layers(spark, source).bronze("addresses")
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly revenue across Silver, Gold and the dashboard's customer join."""
    layers = resolve_layers(spark, source)
    return reconciliation.revenue_by_layer(
        layers.silver("orders", SALE_COLUMNS),
        layers.sales_mart(),
        layers.customer_mart(),
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose stated total does not match the sum of their line items."""
    columns = ["order_id", "total_amount", "price", "quantity"]
    return reconciliation.find_mismatched_totals(
        resolve_layers(spark, source).silver("orders", columns)
    )


def order_payment_reconciliation(
    spark: SparkSession, source: Source, within_seconds: int = 3600
) -> DataFrame:
    """Find unpaid and double-paid sales, and charges with no matching sale or order."""
    return reconcile_order_payments(resolve_layers(spark, source), within_seconds)


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each order delivery restated monthly revenue, which the mart does not retain."""
    return compute_restatements(resolve_layers(spark, source).bronze("orders"))


def late_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Report the arrival delay of the rows in each order, payment and refund delivery."""
    return reconciliation.delivery_delays(
        reconciliation.event_times(resolve_layers(spark, source))
    )


def _run_and_log_checks(
    spark: SparkSession, source: Source, check: Callable[[Layers], DataFrame]
) -> DataFrame:
    audit_table = resolve_lakehouse(spark, source).audit_table()
    return quality.log_results(
        audit_table, check(resolve_layers(spark, source))
    ).select(*RESULT_COLUMNS)
