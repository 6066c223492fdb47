"""Sales reports: product sales, active customers, retention, order values and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from tillhouse.functions.columns import any_null, sum_or_zero
from tillhouse.functions.temporal import format_month_index, month_index
from tillhouse.plans.gold import SALES_KEY, sold_items
from tillhouse.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6% in 32 KB per month.
_HLL_LG_CONFIG_K = 15
# Bounds the rank error of each quantile to 1/2000 of the month's orders.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def product_sales(order_items: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units sold and revenue by month, category and brand."""
    return (
        sold_items(order_items)
        .groupBy("transaction_month", "category", "brand")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("quantity").alias("total_items"),
            F.sum("amount").alias("total_amount"),
        )
    )


def estimated_active_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per trailing quarter and to date, within about 2%.

    Monthly HyperLogLog sketches are merged over each window frame, so the mart is read once and no
    customer IDs are shuffled.
    """
    monthly_sketches = (
        sales.filter(~any_null(SALES_KEY))
        .groupBy("transaction_month")
        .agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"))
    )
    month_window = Window.orderBy(month_index(col("transaction_month")))
    frame_starts = {
        "active_month": 0,
        "active_3_months": -2,
        "active_to_date": Window.unboundedPreceding,
    }
    merged_sketches = {
        name: hll_union_agg("customers").over(month_window.rangeBetween(start, 0))
        for name, start in frame_starts.items()
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    )
    return monthly_sketches.select("transaction_month", *estimates)


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Window partitions stay small because each customer and cohort has at most one row per month.
    """
    first_month = F.min("transaction_month").over(Window.partitionBy("customer_id"))
    months_since = month_index(col("transaction_month")) - month_index(
        col("cohort_month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.filter(~any_null(SALES_KEY))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
        .withColumn("retention", col("active_customers") / cohort_size)
    )


def order_value_quantiles(order_items: DataFrame) -> DataFrame:
    """Return each month's order count, approximate p50/p90/p99 and maximum order value."""
    order_values = (
        sold_items(order_items)
        .filter(~any_null(["order_id", "transaction_month", "amount"]))
        .groupBy("transaction_month", "order_id")
        .agg(F.sum("amount").alias("value"))
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return order_values.groupBy("transaction_month").agg(
        count("*").alias("order_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        F.max("value").alias("max_value"),
    )


def trend_forecast(model: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly revenue per billing state by extrapolating a least-squares linear trend.

    All states share one month range, and months without sales count as 0. They contribute nothing
    to the two sums used for the fit, so no gap filling is needed.
    """
    month_idx = month_index(col("transaction_month"))
    revenue = col("revenue").cast("decimal(24,0)")
    state_stats = materialize(
        model.filter(col("transaction_month").isNotNull())
        .groupBy("billing_state", "transaction_month")
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .groupBy("billing_state")
        .agg(
            F.sum(revenue).alias("revenue"),
            F.sum(revenue * month_idx).alias("moment"),
            F.min(month_idx).alias("first"),
            F.max(month_idx).alias("last"),
        )
    )
    first_month, last_month = (
        bound or 0 for bound in state_stats.agg(F.min("first"), F.max("last")).first()
    )
    num_months = last_month - first_month + 1
    twice_sxy = (2 * col("moment") - (first_month + last_month) * col("revenue")).cast(
        "double"
    )
    slope = twice_sxy * 6 / (num_months**3 - num_months) if num_months > 1 else lit(0.0)
    target_month = col("target")
    forecast = col("revenue").cast("double") / num_months + slope * (
        target_month - (first_month + last_month) / 2
    )
    forecast_months = explode(
        sequence(lit(last_month + 1), lit(last_month + months_ahead))
    )
    return state_stats.withColumn("target", forecast_months).select(
        "billing_state",
        format_month_index(target_month).alias("forecast_month"),
        slope.alias("monthly_slope"),
        forecast.alias("forecast_revenue"),
    )
