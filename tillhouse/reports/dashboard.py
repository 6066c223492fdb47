"""Data model, measures and per-visual aggregates for the revenue dashboard.

Measures are defined once and can be evaluated at any grain. They are recomputed at each grain
because distinct counts and ratios are non-additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count_distinct,
    desc_nulls_last,
    grouping_id,
    lit,
    month,
    try_divide,
    year,
)

from tillhouse.functions.temporal import format_month, month_start
from tillhouse.operators.ranking import top_n_rows
from tillhouse.operators.reshape import union_by_name

Months = tuple[str, str] | None
States = Sequence[str] | None

MEASURES = (
    "total_revenue",
    "total_orders",
    "items_sold",
    "active_customers",
    "avg_order_value",
    "revenue_per_customer",
)
CARD_MEASURES = ("total_revenue", "total_orders", "avg_order_value", "active_customers")


def _measure_columns(names: Sequence[str]) -> list[Column]:
    revenue = F.sum("total_amount")
    order_count = F.sum("total_orders")
    customer_count = count_distinct("customer_id")
    definitions = {
        "total_revenue": revenue,
        "total_orders": order_count,
        "items_sold": F.sum("total_items"),
        "active_customers": customer_count,
        "avg_order_value": try_divide(revenue, order_count),
        "revenue_per_customer": try_divide(revenue, customer_count),
    }
    return [definitions[name].alias(name) for name in names]


def build_sales_model(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich the sales mart with ``month_date`` and customer attributes.

    The left join keeps sales with no match in the customer mart, so totals equal the sales mart's.
    Each customer has at most one row per month, so the join key is not skewed.
    """
    attributes = customers.select(
        "customer_id", "customer_name", "email", "billing_state"
    )
    dated_sales = sales.withColumn("month_date", month_start(col("transaction_month")))
    return dated_sales.join(attributes, "customer_id", "left")


def apply_slicers(
    sales: DataFrame, months: Months = None, states: States = None
) -> DataFrame:
    """Filter by an inclusive range of ``yyyy-MM`` months and by billing states, if given."""
    if months is not None:
        sales = sales.filter(col("transaction_month").between(*months))
    if states is not None:
        sales = sales.filter(col("billing_state").isin(list(states)))
    return sales


def aggregate_measures(
    sales: DataFrame, names: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the named measures over the mart or model; return one row if ``by`` is empty."""
    return sales.groupBy(*by).agg(*_measure_columns(names))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return the revenue for each calendar month that has sales."""
    dated_sales = sales.filter(col("transaction_month").isNotNull())
    return aggregate_measures(
        dated_sales, ["total_revenue"], by=["transaction_month"]
    ).select(month_start(col("transaction_month")).alias("month_date"), "total_revenue")


def month_over_month(sales: DataFrame, months: Months = None) -> DataFrame:
    """Return the month-over-month revenue change, or null if the previous month has no sales."""
    # The window input is one row per month. Unlike lag, a range frame does not reach across gaps.
    month_idx = year("month_date") * 12 + month("month_date")
    previous_revenue = F.max("total_revenue").over(
        Window.orderBy(month_idx).rangeBetween(-1, -1)
    )
    growth_rate = try_divide(
        col("total_revenue") - col("previous_revenue"), "previous_revenue"
    )
    monthly_df = monthly_revenue(sales).withColumn("previous_revenue", previous_revenue)
    if months is not None:
        monthly_df = monthly_df.filter(format_month(col("month_date")).between(*months))
    return monthly_df.withColumn("revenue_mom", growth_rate)


def best_customers(
    model: DataFrame, count: int = 10, names: Sequence[str] = ("total_revenue",)
) -> DataFrame:
    """Return the top customers by revenue, grouped by name (not ID) to match the chart's axis."""
    customer_totals = aggregate_measures(model, names, by=["customer_name"])
    sort_order = [desc_nulls_last("total_revenue"), asc_nulls_first("customer_name")]
    return top_n_rows(customer_totals, count, sort_order, "revenue_rank")


def aggregate_visuals(model: DataFrame, months: Months = None) -> DataFrame:
    """Compute all measures at the grain of each ``visual``: cards, month, state, top and detail."""
    filtered_df = apply_slicers(model, months)
    trend = month_over_month(model, months).select("month_date", "revenue_mom")
    visuals = {
        "cards": aggregate_measures(filtered_df),
        "month": aggregate_measures(filtered_df, by=["month_date"]).join(
            trend, "month_date", "left"
        ),
        "state": aggregate_measures(filtered_df, by=["billing_state"]),
        "top": best_customers(filtered_df, names=MEASURES),
        "detail": aggregate_measures(filtered_df, by=["customer_name", "email"]),
    }
    combined_df = union_by_name(
        df.withColumn("visual", lit(name)) for name, df in visuals.items()
    )
    dimensions = ("month_date", "billing_state", "customer_name", "email")
    return combined_df.select(
        "visual", *dimensions, *MEASURES, "revenue_rank", "revenue_mom"
    )


def month_state_cube(model: DataFrame) -> DataFrame:
    """Cube all measures by month and billing state; ``grain`` labels each grouping set."""
    grain = lit(["month_state", "month", "state", "all"])[grouping_id().cast("int")]
    dimensions = ("transaction_month", "billing_state")
    # Cubing empty input yields no grand total, so add a placeholder row that affects no measure.
    placeholder_df = model.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("is_sale")
    )
    padded_df = model.withColumn("is_sale", lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    cube_df = padded_df.cube(*dimensions).agg(
        grain.alias("grain"),
        bool_or("is_sale").alias("occurs"),
        *_measure_columns(MEASURES),
    )
    has_sales_or_is_total = col("occurs") | (col("grain") == "all")
    return cube_df.filter(has_sales_or_is_total).select("grain", *dimensions, *MEASURES)
