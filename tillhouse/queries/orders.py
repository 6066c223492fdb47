"""Queries that parse, flatten and re-nest the raw order export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    get,
    map_entries,
    map_filter,
    transform,
    when,
)

from tillhouse.functions import json_text
from tillhouse.functions.columns import evaluate_once
from tillhouse.plans import orders
from tillhouse.queries.source import Source, resolve_lakehouse, resolve_layers


def orders_parsed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each line into a typed order, summarizing its items by count and first item."""
    first_item = get("order.items", 0)
    return (
        orders.parse_lines(_read_order_lines(spark, source))
        .select(
            col("order").isNotNull().alias("readable"),
            "order.*",
            array_size("order.items").alias("item_count"),
            first_item["details"]["brand"].alias("first_item_brand"),
            first_item["price"].alias("first_item_price"),
        )
        .drop("items")
    )


def order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order item version with its source file, before Silver deduplication."""
    return orders.line_items(_read_order_lines(spark, source))


def orders_rejected(spark: SparkSession, source: Source) -> DataFrame:
    """Write lines that produce no items to the quarantine table, with the rejection reason."""
    quarantine = resolve_lakehouse(spark, source).quarantine_table()
    quarantine.replace(orders.get_rejected_lines(_read_order_lines(spark, source)))
    return quarantine.read()


def json_order_fields(
    spark: SparkSession,
    source: Source,
    names: Sequence[str] = ("order_id", "order_status", "gift_note"),
) -> DataFrame:
    """Extract the named top-level JSON fields as strings, including fields not in any schema."""
    fields = evaluate_once(
        json_text.parse_string_fields(orders.repair_order_line(), names)
    ).alias("fields")
    lines = _read_order_lines(spark, source)
    return lines.select("source_file", fields).select("source_file", "fields.*")


def json_item_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Extract array elements and nested values from each line by JSON path, without a schema.

    Each step parses only the fragment extracted by the previous step, not the whole line again.
    """
    line = col("line")
    fields = col("fields")
    items = col("all_items")
    return (
        _read_order_lines(spark, source)
        .select(orders.repair_order_line().alias("line"))
        .withColumn("fields", json_text.parse_string_fields(line, ["order_id"]))
        .withColumn(
            "all_items",
            when(fields.isNotNull(), json_text.get_json_at(line, "$.items")),
        )
        .select(
            "fields.order_id",
            json_text.get_json_at(items, "$[0]").alias("item_1"),
            json_text.get_json_at(items, "$[1]").alias("item_2"),
            items,
        )
        .select(
            "*",
            json_text.get_value_at(col("item_1"), "$.item_id", "int").alias(
                "item_1_item_id"
            ),
            json_text.get_value_at(col("item_2"), "$.item_id", "int").alias(
                "item_2_item_id"
            ),
            json_text.get_text_at(col("item_1"), "$.details.brand").alias(
                "item_1_brand"
            ),
        )
    )


def nest_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Nest each Silver order's items into an array and a price map, both formatted as strings."""
    non_null_prices = map_entries(
        map_filter("prices", lambda _, price: price.isNotNull())
    )
    entries = transform(
        non_null_prices, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    items = resolve_layers(spark, source).silver(
        "orders", ["order_id", "item_id", "name", "price"]
    )
    return orders.nest_items(items).select(
        "order_id",
        array_size("items").alias("item_count"),
        array_join("items.name", "|").alias("item_names"),
        array_join(entries, "|").alias("item_prices"),
    )


def _read_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    return resolve_layers(spark, source).bronze("orders").drop("file_path")
