"""Gold layer: the customer mart and the sales mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tillhouse.functions.temporal import format_month, utc_day

CUSTOMER_MART = "customer_address"
SALES_MART = "order_summary_monthly"
SALES_KEY = ("customer_id", "transaction_month")
# Silver order columns required to compute revenue.
SALE_COLUMNS = (
    "order_id",
    "order_status",
    "transaction_timestamp",
    "customer_id",
    "price",
    "quantity",
)

# Order statuses excluded from revenue. Matching is exact; any other string counts as a sale.
NON_SALE_STATUSES = ("Cancelled", "Pending")


def is_sale() -> Column:
    """Return whether a Silver order item counts as sold; false if its status is null."""
    status = col("order_status")
    return status.isNotNull() & ~status.isin(*NON_SALE_STATUSES)


def item_amount() -> Column:
    """Return price times quantity for a Silver order item; null if either is null."""
    return col("price") * col("quantity")


def transaction_month() -> Column:
    """Return the UTC transaction month of a Silver order item."""
    return format_month(utc_day(col("transaction_timestamp"))).alias(
        "transaction_month"
    )


def sold_items(order_items_df: DataFrame) -> DataFrame:
    """Filter to sold items and add ``transaction_month`` and ``amount``."""
    sold_df = order_items_df.filter(is_sale())
    return sold_df.select("*", transaction_month(), item_amount().alias("amount"))


def customer_mart(customers_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Join each customer profile to both its addresses, dropping customers with no address row."""
    return customers_df.drop("member_since", "created_timestamp").join(
        addresses_df, "customer_id"
    )


def sales_mart(order_items_df: DataFrame) -> DataFrame:
    """Aggregate orders, items and revenue by customer and month; null keys form their own groups.

    Items are pre-aggregated per order. This avoids skew from large accounts and lets the order
    total use a plain count instead of a distinct count.
    """
    month_start = trunc(utc_day(col("transaction_timestamp")), "month")
    order_totals_df = (
        sold_items(order_items_df)
        .groupBy("customer_id", month_start.alias("transaction_month"), "order_id")
        .agg(F.sum("quantity").alias("items"), F.sum("amount").alias("amount"))
    )
    monthly_totals_df = order_totals_df.groupBy(*SALES_KEY).agg(
        count("order_id").alias("total_orders"),
        F.sum("items").alias("total_items"),
        F.sum("amount").alias("total_amount"),
    )
    return monthly_totals_df.withColumn(
        "transaction_month", format_month(col("transaction_month"))
    )
