"""Report source values that become null in Silver because type conversion fails.

A null check cannot distinguish these from values missing at the source, but they affect results:
a fractional price drops revenue from the sales mart, and an unparseable timestamp leaves a sale
without a month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    inline,
    lit,
    nvl2,
    struct,
    when,
    zip_with,
)

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.json_text import parse_object
from tillhouse.functions.temporal import parse_day, parse_instant
from tillhouse.functions.text import decode
from tillhouse.operators.reshape import as_schema, union_by_name
from tillhouse.plans.layers import Layers
from tillhouse.plans.orders import parse_lines, repair_order_line
from tillhouse.plans.silver import PAYMENT_STATUSES

_NUMERIC_ITEM_FIELDS = ("price", "quantity")


def count_conversion_losses(layers: Layers) -> DataFrame:
    """Count raw values and failed conversions per column over all versions, with one example."""
    profiles = layers.bronze("customers").filter(col("customer_id").isNotNull())
    date_conversions = {
        name: parse_day(col(name)) for name in ("date_of_birth", "member_since")
    }
    timestamp_conversion = {
        "created_timestamp": parse_instant(col("created_timestamp"))
    }
    status_conversion = {
        "payment_status": decode(col("payment_status"), PAYMENT_STATUSES)
    }
    unpivoted_dfs = [
        _unpivot_conversions(
            profiles, "customers", date_conversions | timestamp_conversion
        ),
        _unpivot_conversions(layers.bronze("payments"), "payments", status_conversion),
        _unpivot_order_conversions(layers.bronze("orders")),
    ]
    # Valid values collapse into one group per column, which keeps the shuffle small.
    return (
        union_by_name(unpivoted_dfs)
        .filter(col("sent").isNotNull())
        .groupBy(
            "table_name", "column_name", when(col("lost"), col("sent")).alias("loss")
        )
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("sent_values"),
            F.sum(nvl2("loss", "count", lit(0))).alias("lost_values"),
            F.min("loss").alias("example"),
        )
    )


def _conversion_struct(
    table: str, column: str, raw: Column, converted: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        raw.alias("sent"),
        converted.isNull().alias("lost"),
    )


def _unpivot_conversions(
    df: DataFrame, table: str, conversions: Mapping[str, Column]
) -> DataFrame:
    structs = (
        _conversion_struct(table, name, col(name), value)
        for name, value in conversions.items()
    )
    return df.select(inline(array(*structs)))


def _unpivot_order_conversions(order_lines: DataFrame) -> DataFrame:
    """Unpivot order conversions, parsing as in Silver.

    Only lines with a null price or quantity are reparsed as strings to recover the raw values.
    """

    def items_ddl(number_type: str) -> str:
        return f"items array<struct<{', '.join(f'{n} {number_type}' for n in _NUMERIC_ITEM_FIELDS)}>>"

    def build_item_structs(name: str) -> Column:
        structs = zip_with(
            f"as_sent.{name}",
            f"order.items.{name}",
            lambda raw, converted: _conversion_struct("orders", name, raw, converted),
        )
        return coalesce(structs, array())

    typed_items = col("order.items")
    string_schema = as_schema(items_ddl("string"))
    needs_reparse = exists(
        typed_items, lambda item: item.price.isNull() | item.quantity.isNull()
    )
    reparsed_items = parse_object(repair_order_line(), string_schema)["items"]
    raw_items = when(needs_reparse, reparsed_items).otherwise(
        typed_items.cast(string_schema["items"].dataType)
    )
    parsed_df = parse_lines(
        order_lines, f"transaction_timestamp string, {items_ddl('bigint')}"
    )
    with_raw_df = parsed_df.withColumn("as_sent", evaluate_once(raw_items))
    raw_ts = col("order.transaction_timestamp")
    ts_struct = _conversion_struct(
        "orders", "transaction_timestamp", raw_ts, parse_instant(raw_ts)
    )
    return with_raw_df.select(
        inline(concat(array(ts_struct), *map(build_item_structs, _NUMERIC_ITEM_FIELDS)))
    )
