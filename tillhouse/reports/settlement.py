"""Reconciliation of orders with billing system payments, which have no order ID or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    unix_micros,
    when,
)

from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.gold import is_sale
from tillhouse.plans.layers import Layers
from tillhouse.plans.orders import line_items
from tillhouse.sources.scratch import materialize

_PAYER_KEY = ("customer_id", "payment_method")
# Order attributes, listed in the Silver layer's tie-breaking order.
_ORDER_COLUMNS = (
    "order_status",
    "payment_method",
    "total_amount",
    "transaction_timestamp",
    "customer_id",
)


def reconcile_order_payments(layers: Layers, tolerance_seconds: int) -> DataFrame:
    """Return a reconciliation ``finding`` for each order and each unmatched payment.

    A payment is matched to the latest order with the same customer and payment method that was
    placed at most ``tolerance_seconds`` before it.
    """
    versions_df = line_items(layers.bronze("orders")).select(
        "order_id", *_ORDER_COLUMNS, "landed_on"
    )
    latest_df = latest_per_key(
        versions_df.filter("order_id IS NOT NULL"), ["order_id"], ["landed_on"]
    )
    order_time = unix_micros("transaction_timestamp").alias("time")
    orders_df = materialize(
        latest_df.select(
            "order_id", *_PAYER_KEY, order_time, is_sale().alias("is_sale")
        )
    )

    payment_ts = concat_ws(" ", "payment_date", "payment_time", lit("Z")).try_cast(
        "timestamp"
    )
    payments_df = layers.silver("payments").filter("payment_id IS NOT NULL")
    timestamped_df = payments_df.withColumn("time", unix_micros(payment_ts))
    joined_df = join_as_of(
        timestamped_df, orders_df, _PAYER_KEY, "time", tolerance_seconds * 1_000_000
    ).select(
        "order_id",
        when(col("order_id").isNull(), col("payment_id")).alias("payment_id"),
        "customer_id",
        col("payment_status").eqNullSafe("Success").alias("succeeded"),
    )
    success_count = count_if("succeeded")
    has_sale = bool_or("is_sale")
    finding = (
        when(col("order_id").isNull(), "no_order")
        .when((success_count > 0) & ~has_sale, "charged_without_sale")
        .when(success_count > 1, "paid_twice")
        .when((success_count == 0) & has_sale, "unpaid")
        .otherwise("ok")
    )
    grouped = union_by_name([orders_df, joined_df]).groupBy(
        "order_id", "payment_id", "customer_id"
    )
    return grouped.agg(
        count("succeeded").alias("attempts"),
        success_count.alias("successes"),
        finding.alias("finding"),
    )
