"""Reconciliation and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    trunc,
    when,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.temporal import parse_instant, utc_day
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.gold import is_sale, item_amount, transaction_month
from tillhouse.plans.layers import Layers
from tillhouse.plans.orders import parse_lines
from tillhouse.plans.silver import ADDRESS_PARTS, ADDRESS_TYPES


def revenue_by_layer(
    order_items: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue between Silver and Gold.

    Also report the amount excluded from Gold and the amount attributed to dashboard customers.
    """
    silver_amounts = order_items.select(
        transaction_month(),
        item_amount().alias("silver_amount"),
        when(~is_sale(), item_amount()).alias("excluded_amount"),
    )
    known_customers = customers.select("customer_id", lit(True).alias("listed"))
    amount = col("total_amount")
    gold_amounts = sales.join(known_customers, "customer_id", "left").select(
        "transaction_month",
        amount.alias("gold_amount"),
        when(col("listed"), amount).alias("attributed_amount"),
        when(col("listed").isNull(), amount).alias("unattributed_amount"),
    )
    combined_df = union_by_name([silver_amounts, gold_amounts])
    totals = combined_df.groupBy("transaction_month").agg(
        *(sum_or_zero(name).alias(name) for name in combined_df.columns[1:])
    )
    is_reconciled = col("silver_amount") == col("excluded_amount") + col("gold_amount")
    return totals.withColumn("reconciled", is_reconciled)


def find_mismatched_totals(order_items: DataFrame) -> DataFrame:
    """Return orders whose stated total is null or differs from the sum of their item amounts."""
    orders = (
        order_items.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("total_amount").alias("stated_total"),
            sum_or_zero(item_amount()).alias("items_total"),
            count_if(item_amount().isNull()).alias("unpriced_items"),
        )
        .withColumn("difference", col("stated_total") - col("items_total"))
    )
    return orders.filter(~col("difference").eqNullSafe(0))


def find_blended_addresses(raw_addresses: DataFrame) -> DataFrame:
    """Return Silver addresses that combine fields from several rows and match no source row.

    A row holding the maximum of every field would also be the maximum struct. Comparing the
    per-field maximums with that struct therefore avoids a join back to the source rows.
    """
    key_cols = ("customer_id", "address_type")
    is_valid = col("customer_id").isNotNull() & col("address_type").isin(*ADDRESS_TYPES)
    distinct_addresses = (
        raw_addresses.filter(is_valid).select(*key_cols, *ADDRESS_PARTS).distinct()
    )
    merged_df = distinct_addresses.groupBy(*key_cols).agg(
        *(F.max(part).alias(part) for part in ADDRESS_PARTS),
        count("*").alias("source_addresses"),
        F.max(struct(*ADDRESS_PARTS)).alias("greatest_row"),
    )
    return merged_df.filter(struct(*ADDRESS_PARTS) != col("greatest_row")).drop(
        "greatest_row"
    )


def event_times(layers: Layers) -> DataFrame:
    """Return ``feed``, ``landed_on`` and ``event_time`` for each raw order, payment and refund."""
    orders = parse_lines(layers.bronze("orders"), "transaction_timestamp string")
    sources = {
        "orders": (orders, parse_instant(col("order.transaction_timestamp"))),
        "payments": (layers.bronze("payments"), col("payment_date")),
        "refunds": (layers.bronze("refunds"), col("refund_timestamp")),
    }
    return union_by_name(
        df.select(lit(feed).alias("feed"), "landed_on", event_time.alias("event_time"))
        for feed, (df, event_time) in sources.items()
    )


def delivery_delays(events: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Count undated and late-arriving rows per feed and delivery, with the maximum delay."""
    event_date = utc_day(col("event_time")).alias("day")
    daily_counts = events.groupBy("feed", "landed_on", event_date).agg(
        count("*").alias("rows")
    )
    delay_days = datediff("landed_on", "day")
    row_count = col("rows")
    return daily_counts.groupBy("feed", "landed_on").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(delay_days.isNull(), row_count)).alias("undated_rows"),
        sum_or_zero(when(delay_days > allowed_days, row_count)).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
        count_distinct(trunc("day", "month")).alias("months_touched"),
    )
