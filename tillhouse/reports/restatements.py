"""Revenue restatements: how each order delivery changed previously reported monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import any_null
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans import gold
from tillhouse.plans.orders import ITEM_KEY, line_items


def compute_restatements(order_lines: DataFrame) -> DataFrame:
    """Return the previous and restated revenue for each delivery and each month it changed.

    To avoid rebuilding the mart per delivery, each daily version of an item adds its amount and
    retracts the previous version's. The running sum of these deltas gives the revenue.
    """
    items = line_items(order_lines.select("value", "landed_on")).drop(
        "category", "brand", "color"
    )
    daily_versions = latest_per_key(items, [*ITEM_KEY, "landed_on"], [])
    sale = struct(
        gold.transaction_month(),
        when(gold.is_sale(), gold.item_amount()).alias("amount"),
    )
    # Items now have one row per day. Null-key rows supersede nothing and are salted to avoid skew.
    has_null_key = any_null(ITEM_KEY)
    salted_df = daily_versions.withColumns(
        {"sale": sale, "lane": when(has_null_key, spark_partition_id())}
    )
    previous_sale = lag("sale").over(
        Window.partitionBy(*ITEM_KEY, "lane").orderBy("landed_on")
    )
    retraction = col("earlier").withField("amount", -col("earlier.amount"))
    deltas = (
        salted_df.withColumn("earlier", when(~has_null_key, previous_sale))
        .select("landed_on", inline(array("sale", retraction)))
        .groupBy("landed_on", "transaction_month")
        .agg(F.sum("amount").alias("revenue_change"))
        .filter(col("revenue_change") != 0)
    )
    month_window = Window.partitionBy("transaction_month").orderBy("landed_on")
    running_revenue = F.sum("revenue_change").over(month_window)
    return deltas.select(
        "landed_on",
        "transaction_month",
        (running_revenue - col("revenue_change")).alias("previous_revenue"),
        running_revenue.alias("revenue"),
        "revenue_change",
    )
