"""Queries on telephone orders, whose items are nested in baskets. None requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, explode, posexplode

from tillhouse.functions import nested
from tillhouse.plans.archive import Archive


def basket_upper_names(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each basket's uppercased item names and item count."""
    names = array_join(nested.upper_elements(col("items.name")), "|").alias(
        "upper_names"
    )
    return _select_from_baskets(
        spark, archive_dir, names, array_size("items").alias("item_count")
    )


def basket_smart_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the names and count of each basket's items whose name contains "smart"."""
    smart_items = nested.filter_containing(col("items.name"), "smart")
    names = array_join(smart_items, "|").alias("smart_items")
    return _select_from_baskets(
        spark, archive_dir, names, array_size(smart_items).alias("smart_count")
    )


def basket_has_monitor(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Flag whether each basket has an item whose name contains "monitor"."""
    has_monitor = nested.any_contains(col("items.name"), "monitor")
    return _select_from_baskets(spark, archive_dir, has_monitor.alias("has_monitor"))


def basket_items_with_tax(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Explode baskets into one row per item, with an uppercased name and tax-inclusive price."""
    items = posexplode(nested.add_tax_to_items(col("items"))).alias("index", "item")
    return _select_from_baskets(spark, archive_dir, items).select(
        "order_id", (col("index") + 1).alias("item_position"), "item.*"
    )


def basket_total(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sum each basket's item prices. The total is null if any price is null."""
    total = nested.total(col("items.price"))
    return _select_from_baskets(spark, archive_dir, total.alias("order_total"))


def price_map_upper_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Explode each basket's price map, with item names uppercased."""
    entries = explode(nested.upper_keys(_price_map()))
    return _select_from_baskets(spark, archive_dir, entries.alias("item_name", "price"))


def price_map_with_tax(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Explode each basket's price map, with tax added to the prices."""
    entries = explode(nested.add_tax_to_values(_price_map()))
    return _select_from_baskets(
        spark, archive_dir, entries.alias("item_name", "price_with_tax")
    )


def price_map_premium(
    spark: SparkSession, archive_dir: str, threshold: int = 500
) -> DataFrame:
    """Explode each basket's price map, keeping only entries priced above ``threshold``."""
    entries = explode(nested.filter_priced_above(_price_map(), threshold))
    return _select_from_baskets(spark, archive_dir, entries.alias("item_name", "price"))


def _price_map() -> Column:
    return nested.highest_price_map(col("items.name"), col("items.price"))


def _select_from_baskets(
    spark: SparkSession, archive_dir: str, *columns: Column
) -> DataFrame:
    return Archive(spark, archive_dir).baskets().select("order_id", *columns)
