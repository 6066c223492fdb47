"""Data quality checks for each layer, their audit log, and the quality gate that fails a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    sort_array,
    when,
)

from tillhouse.operators.checks import (
    FAIL,
    PASS,
    Check,
    checked_columns,
    evaluate_checks,
    no_duplicates,
    not_null,
    reconciles_with,
    valid_values,
)
from tillhouse.operators.joins import find_unmatched_keys
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.gold import CUSTOMER_MART, SALE_COLUMNS, SALES_KEY, SALES_MART
from tillhouse.plans.layers import Layers
from tillhouse.plans.orders import ITEM_KEY, ORDER_STATUSES, parse_lines
from tillhouse.plans.silver import ADDRESS_TYPES, PAYMENT_STATUSES
from tillhouse.sources.tables import AppendTable


class ChecksFailedError(Exception):
    """Raised when quality checks fail, after all of the run's results are in the audit log."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("Failed quality checks: " + "; ".join(failures))
        self.failures = list(failures)


def check_bronze(layers: Layers) -> DataFrame:
    """Validate raw keys and codes. Silver nulls out invalid codes, so they are only visible here."""
    order_statuses_df = parse_lines(
        layers.bronze("orders"), "order_status string"
    ).select("order.*")
    checks = {
        "customers": _key_checks("customer_id"),
        "addresses": [
            *_key_checks("customer_id", "address_type"),
            valid_values("address_type", ADDRESS_TYPES),
        ],
        "payments": [
            *_key_checks("payment_id"),
            valid_values("payment_status", list(PAYMENT_STATUSES)),
        ],
        "refunds": _key_checks("refund_id"),
    }
    tables = {feed: (layers.bronze(feed), checks[feed]) for feed in checks}
    tables["orders"] = (
        order_statuses_df,
        [valid_values("order_status", ORDER_STATUSES)],
    )
    return _evaluate_layer("bronze", tables)


def check_silver(layers: Layers) -> DataFrame:
    """Run the sixteen nightly Silver checks: keys, required fields, statuses and row counts."""
    customers_with_id_df = layers.bronze("customers").filter(
        col("customer_id").isNotNull()
    )
    checks = {
        "customers": [
            *_key_checks("customer_id"),
            reconciles_with(customers_with_id_df),
        ],
        "addresses": _key_checks("customer_id"),
        "orders": [*_key_checks(*ITEM_KEY), not_null("order_status")],
        "payments": [
            *_key_checks("payment_id"),
            valid_values("payment_status", list(PAYMENT_STATUSES.values())),
            reconciles_with(layers.bronze("payments")),
        ],
        "refunds": [
            *_key_checks("refund_id"),
            not_null("refund_source"),
            reconciles_with(layers.bronze("refunds")),
        ],
    }
    tables = {
        feed: layers.silver(feed, checked_columns(checks[feed])) for feed in checks
    }
    return _evaluate_layer(
        "silver", {feed: (tables[feed], checks[feed]) for feed in checks}
    )


def check_gold(layers: Layers) -> DataFrame:
    """Validate both marts' keys and check that neither has more rows than its Silver source."""
    customers_df = layers.silver("customers", ["customer_id"])
    customer_checks = [*_key_checks("customer_id"), reconciles_with(customers_df)]
    sales_checks = [
        *_key_checks(*SALES_KEY),
        not_null("transaction_month"),
        reconciles_with(layers.silver("orders", SALE_COLUMNS)),
    ]
    tables = {
        CUSTOMER_MART: (layers.customer_mart(), customer_checks),
        SALES_MART: (layers.sales_mart(), sales_checks),
    }
    return _evaluate_layer("gold", tables)


def _key_checks(*key_columns: str) -> list[Check]:
    """Build checks that the key is unique and its first column is not null."""
    return [not_null(key_columns[0]), no_duplicates(*key_columns)]


def _evaluate_layer(
    layer: str, tables: Mapping[str, tuple[DataFrame, Sequence[Check]]]
) -> DataFrame:
    return union_by_name(
        evaluate_checks(df, checks, layer=layer, table_name=name)
        for name, (df, checks) in tables.items()
    )


def log_results(
    audit_table: AppendTable,
    results_df: DataFrame,
    run_time: datetime | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Append results to the audit log with a single ``run_timestamp`` and return this run's rows.

    ``run_time`` defaults to now; a naive datetime is treated as UTC. ``run_id`` must increase with
    each run, and retrying with the same ID appends nothing.
    """
    run_time = run_time or datetime.now(timezone.utc)
    run_timestamp = lit(
        run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
    )
    # A run produces only one row per check, so write a single file.
    timestamped_df = results_df.withColumn("run_timestamp", run_timestamp).repartition(
        1
    )
    return audit_table.append(timestamped_df, {"run": run_id} if run_id else None)


def raise_on_failed_checks(results_df: DataFrame) -> None:
    """Raise ``ChecksFailedError`` listing the failed checks, if there are any."""
    failed_df = results_df.filter(col("status") == FAIL)
    labels_df = failed_df.select(
        concat_ws(" ", concat_ws(".", "layer", "table_name"), _check_label())
    )
    if failures := sorted(row[0] for row in labels_df.collect()):
        raise ChecksFailedError(failures)


def build_gate_report(results_df: DataFrame) -> DataFrame:
    """Summarize one run per table: check counts, failed checks and the overall run status."""
    is_failed = col("status") == FAIL
    failed_labels = sort_array(collect_list(when(is_failed, _check_label())))
    summary_df = results_df.groupBy("table_name").agg(
        count("*").alias("checks_run"),
        count_if(is_failed).alias("checks_failed"),
        array_join(failed_labels, ";").alias("failed_checks"),
    )
    run_failed = F.sum("checks_failed").over(Window.partitionBy()) > 0
    return summary_df.withColumn("run_status", when(run_failed, FAIL).otherwise(PASS))


def _check_label() -> Column:
    return concat_ws(":", "check_name", "column_name")


def get_check_history(audit_log_df: DataFrame) -> DataFrame:
    """Add each check's ``previous_status`` and ``count_change`` to the audit log rows."""
    check_key = ("layer", "table_name", "check_name", "column_name")
    history_window = Window.partitionBy(*check_key).orderBy("run_timestamp")
    return audit_log_df.select(
        "*",
        lag("status").over(history_window).alias("previous_status"),
        (col("row_count") - lag("row_count").over(history_window)).alias(
            "count_change"
        ),
    )


def find_orphan_keys(layers: Layers) -> DataFrame:
    """Return Silver foreign keys with no matching customer or payment, and their row counts."""

    def find_orphans(
        key: str, parent_feed: str, child_feeds: Sequence[str]
    ) -> DataFrame:
        foreign_keys_df = union_by_name(
            layers.silver(feed, [key]).select(
                lit(feed).alias("table_name"), col(key).try_cast("bigint").alias(key)
            )
            for feed in child_feeds
        )
        unmatched_df = find_unmatched_keys(
            foreign_keys_df, layers.silver(parent_feed, [key]), key, by=["table_name"]
        )
        return unmatched_df.select(
            "table_name", col(key).alias("missing_id"), "row_count"
        )

    customer_child_feeds = ("orders", "payments", "addresses", "memberships")
    return find_orphans("customer_id", "customers", customer_child_feeds).unionByName(
        find_orphans("payment_id", "payments", ["refunds"])
    )
