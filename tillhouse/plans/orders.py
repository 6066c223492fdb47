"""Parsing for the order export: one order per line, valid JSON except for an unquoted date."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tillhouse.functions.columns import any_null, evaluate_once, quote_name
from tillhouse.functions.json_text import parse_object, quote_bare_date
from tillhouse.functions.temporal import parse_instant
from tillhouse.operators.reshape import as_schema

# Order and item schemas. Amounts are in whole currency units, and ``price`` is the unit price.
_ITEM_TYPE = (
    "struct<item_id bigint, name string, price bigint, quantity bigint, category string, "
    "details struct<brand string, color string>>"
)
_PLAIN_ITEM_FIELDS = ("item_id", "name", "price", "quantity", "category")
ORDER_FIELDS = (
    "order_id bigint, customer_id bigint, total_amount bigint, order_date string, "
    "order_status string, payment_method string, transaction_timestamp string, "
    f"items array<{_ITEM_TYPE}>"
)
ORDER_STATUSES = ("Delivered", "Shipped", "Returned", "Cancelled", "Pending")
ITEM_KEY = ("order_id", "item_id")


def repair_order_line() -> Column:
    """Return the raw line in the ``value`` column with its order date quoted."""
    return quote_bare_date(col("value"), "order_date")


def parse_lines(lines: DataFrame, fields: str = ORDER_FIELDS) -> DataFrame:
    """Parse each line into a typed ``order`` struct column, which is null for malformed lines."""
    return lines.withColumn("order", _parse_order(fields))


@cache
def _parse_order(fields: str) -> Column:
    return evaluate_once(parse_object(repair_order_line(), as_schema(fields)))


def line_items(lines: DataFrame) -> DataFrame:
    """Explode order lines into one row per item, passing through the other input columns.

    Identical items within a line are deduplicated. The order's ``total_amount`` is repeated on
    every item row, so it must not be summed.
    """
    return (
        parse_lines(lines)
        .withColumn(
            "transaction_timestamp", parse_instant(col("order.transaction_timestamp"))
        )
        .withColumn("item", explode(_deduplicate_items(col("order.items"))))
        .selectExpr(
            "order.order_id",
            "order.order_status",
            "order.payment_method",
            "order.total_amount",
            "transaction_timestamp",
            "order.customer_id",
            *(f"item.{name}" for name in _PLAIN_ITEM_FIELDS),
            "item.details.*",
            *(quote_name(name) for name in lines.columns if name != "value"),
        )
    )


def _deduplicate_items(items: Column) -> Column:
    """Remove duplicates from an array of items.

    Comparing whole structs takes quadratic time, so it is only done when an item ID repeats.
    Items are compared field by field, so a null ``details`` struct equals an empty one.
    """
    details = arrays_zip(items["details"]["brand"], items["details"]["color"])
    normalized_items = arrays_zip(
        *(items[name] for name in _PLAIN_ITEM_FIELDS), details
    )
    item_count = size(items)
    has_unique_ids = (item_count < 2) | (
        size(array_distinct(items["item_id"])) == item_count
    )
    distinct_items = array_distinct(normalized_items).cast(f"array<{_ITEM_TYPE}>")
    return when(has_unique_ids, items).otherwise(distinct_items)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return raw lines that yield no items, with a ``reason``: blank, unreadable or no_items."""
    reason = (
        when(trim("value") == "", "blank")
        .when(col("order").isNull(), "unreadable")
        .when(coalesce(array_size("order.items"), lit(0)) == 0, "no_items")
    )
    parsed_df = parse_lines(lines, "items array<struct<item_id string>>")
    return parsed_df.select(*lines.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def nest_items(order_items_df: DataFrame) -> DataFrame:
    """Aggregate each order into an ``items`` array sorted by ID and a ``prices`` map keyed by ID.

    The input is unique per order and item, so array size is bounded by the product catalog.
    """
    sorted_items = sort_array(collect_list(struct("item_id", "name", "price")))
    nested_df = (
        order_items_df.filter(~any_null(ITEM_KEY))
        .groupBy("order_id")
        .agg(sorted_items.alias("items"))
    )
    return nested_df.withColumn(
        "prices", map_from_arrays("items.item_id", "items.price")
    )
