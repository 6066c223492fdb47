"""Queries for each visual on the revenue dashboard.

Every visual accepts two slicers: ``months``, an inclusive ``yyyy-MM`` range, and billing
``states``. A slicer set to None applies no filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.gold import CUSTOMER_MART
from tillhouse.queries.source import Source, resolve_lakehouse, resolve_layers
from tillhouse.reports import dashboard
from tillhouse.reports.dashboard import Months, States

_DEFAULT_MONTHS = ("2024-10", "2025-03")
_DEFAULT_STATES = ("Valdrenn", "Osmerra", "Tirhollow")


def dashboard_sales_model(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Return monthly sales with a date column and the customer's name, email and billing state."""
    layers = resolve_layers(spark, source)
    model = dashboard.build_sales_model(layers.sales_mart(), layers.customer_mart())
    return dashboard.apply_slicers(model, months, states)


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    months: Months = _DEFAULT_MONTHS,
    states: States = _DEFAULT_STATES,
) -> DataFrame:
    """Compute all visuals from the two stored marts, writing them first for an archive source."""
    layers = resolve_layers(spark, source)
    lakehouse = resolve_lakehouse(spark, source)
    if lakehouse is not layers:
        lakehouse.gold_table(CUSTOMER_MART).replace(layers.customer_mart())
        lakehouse.sales_table().replace(layers.sales_mart())
    return dashboard.aggregate_visuals(
        dashboard_sales_model(spark, lakehouse, states=states), months
    )


def kpi_totals(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Compute the six base measures."""
    return dashboard.aggregate_measures(
        _get_filtered_sales(spark, source, months, states)
    )


def kpi_cards(
    spark: SparkSession,
    source: Source,
    months: Months = ("2024-07", "2024-12"),
    states: States = None,
) -> DataFrame:
    """Compute the measures for the four KPI cards."""
    return dashboard.aggregate_measures(
        _get_filtered_sales(spark, source, months, states), dashboard.CARD_MEASURES
    )


def kpi_sliced(
    spark: SparkSession,
    source: Source,
    months: Months = _DEFAULT_MONTHS,
    states: States = _DEFAULT_STATES,
) -> DataFrame:
    """Compute the six base measures with both slicers applied by default."""
    return kpi_totals(spark, source, months, states)


def kpi_month_state_grid(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Compute the six base measures by month and billing state, with subtotals."""
    return dashboard.month_state_cube(
        dashboard_sales_model(spark, source, months, states)
    )


def revenue_by_month(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Aggregate revenue by calendar month."""
    return dashboard.monthly_revenue(_get_filtered_sales(spark, source, months, states))


def kpi_revenue_mom(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Compute month-over-month revenue change, even if the prior month is outside ``months``."""
    return dashboard.month_over_month(
        _get_filtered_sales(spark, source, None, states), months
    )


def revenue_by_state(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Aggregate revenue by billing state. Sales without a state are grouped under null."""
    model = dashboard_sales_model(spark, source, months, states)
    return dashboard.aggregate_measures(model, ["total_revenue"], by=["billing_state"])


def top_customers(
    spark: SparkSession,
    source: Source,
    count: int = 10,
    months: Months = None,
    states: States = None,
) -> DataFrame:
    """Return the top ``count`` customer names by revenue."""
    return dashboard.best_customers(
        dashboard_sales_model(spark, source, months, states), count
    )


def customer_detail(
    spark: SparkSession, source: Source, months: Months = None, states: States = None
) -> DataFrame:
    """Aggregate orders and revenue by customer name and email for the drill-down table."""
    return dashboard.aggregate_measures(
        dashboard_sales_model(spark, source, months, states),
        ["total_orders", "total_revenue", "revenue_per_customer"],
        by=["customer_name", "email"],
    )


def _get_filtered_sales(
    spark: SparkSession, source: Source, months: Months, states: States
) -> DataFrame:
    """Apply the slicers to sales, joining customers only when filtering by state."""
    if states is None:
        return dashboard.apply_slicers(
            resolve_layers(spark, source).sales_mart(), months
        )
    return dashboard_sales_model(spark, source, months, states)
