"""Higher-order functions for item arrays and price maps, with no explode or shuffle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exists,
    get,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    zip_with,
)

from tillhouse.functions.columns import let
from tillhouse.functions.text import upper

# 10% sales tax, stored as a Decimal to avoid floating-point rounding errors.
TAX_FACTOR = Decimal("1.10")


def with_tax(price: Column, factor: Decimal = TAX_FACTOR) -> Column:
    """Multiply the price by the tax factor and round to two decimal places."""
    return (price * lit(factor)).cast("decimal(14,2)")


def upper_elements(names: Column) -> Column:
    """Convert every name in the array to uppercase."""
    return transform(names, upper)


def filter_containing(names: Column, substring: str) -> Column:
    """Return the names that contain ``substring``, preserving array order."""
    return F.filter(names, lambda name: name.contains(substring))


def any_contains(names: Column, substring: str) -> Column:
    """Return whether any name contains ``substring``; null if none matches and any is null."""
    return exists(names, lambda name: name.contains(substring))


def add_tax_to_items(items: Column, factor: Decimal = TAX_FACTOR) -> Column:
    """Map ``(name, price)`` structs to structs of uppercase ``name`` and ``price_with_tax``."""
    return transform(
        items,
        lambda item: struct(
            upper(item["name"]).alias("name"),
            with_tax(item["price"], factor).alias("price_with_tax"),
        ),
    )


def total(prices: Column) -> Column:
    """Sum an array of integer prices as a bigint; null if any price is null."""
    return aggregate(prices, lit(0).cast("bigint"), lambda acc, price: acc + price)


def highest_price_map(names: Column, prices: Column) -> Column:
    """Build a map from each distinct non-null name to its highest price.

    Sorting puts each name's highest price first, so deduplication is O(n log n), not O(n^2).
    """
    entries = zip_with(
        names,
        prices,
        lambda name, price: struct(name.alias("name"), price.alias("price")),
    )
    valid_entries = F.filter(entries, lambda entry: entry["name"].isNotNull())

    def deduplicate_by_name(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                get(sorted_entries, i - 1)["name"]
            ),
        )

    return map_from_entries(
        let(sort_array(valid_entries, asc=False), deduplicate_by_name)
    )


def upper_keys(prices: Column) -> Column:
    """Convert the price map's keys to uppercase, keeping the highest price when keys collide."""
    return let(
        prices,
        lambda price_map: highest_price_map(
            upper_elements(map_keys(price_map)), map_values(price_map)
        ),
    )


def add_tax_to_values(prices: Column, factor: Decimal = TAX_FACTOR) -> Column:
    """Add tax to every value in the price map."""
    return transform_values(prices, lambda _, price: with_tax(price, factor))


def filter_priced_above(prices: Column, threshold: int) -> Column:
    """Return the map entries whose price is greater than ``threshold``."""
    return map_filter(prices, lambda _, price: price > threshold)
