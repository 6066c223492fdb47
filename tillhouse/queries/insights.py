"""Analytical reports and models that are not part of the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.gold import SALE_COLUMNS
from tillhouse.queries.dashboard import dashboard_sales_model
from tillhouse.queries.source import Source, resolve_layers
from tillhouse.reports import billing, customers, history, sales
from tillhouse.reports.repeat_purchase import score_repeat_purchase
from tillhouse.reports.segments import segment_customers


def customer_360(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with billing state, membership, spend, payments and refunds."""
    return customers.customer_overview(resolve_layers(spark, source))


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or telephone numbers."""
    return customers.identity_clusters(
        resolve_layers(spark, source).bronze("customers")
    )


def customer_profile_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer profile version with its validity period (SCD Type 2)."""
    return history.build_profile_history(
        resolve_layers(spark, source).bronze("customers")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention rate and revenue by month for each monthly cohort of new customers."""
    return sales.retention_by_cohort(resolve_layers(spark, source).sales_mart())


def order_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize status changes in redelivered orders, showing how long revenue can be restated."""
    return history.summarize_status_changes(
        resolve_layers(spark, source).bronze("orders")
    )


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(resolve_layers(spark, source).sales_mart(), segments)


def repeat_purchase_scores(
    spark: SparkSession, source: Source, history_until: str = "2025-03"
) -> DataFrame:
    """Predict each customer's purchase probability for the quarter after ``history_until``."""
    return score_repeat_purchase(
        resolve_layers(spark, source).sales_mart(), history_until
    )


def net_revenue_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue net of refunds per customer and month."""
    layers = resolve_layers(spark, source)
    payments = layers.silver("payments", ["payment_id", "customer_id"])
    return billing.net_revenue(layers.sales_mart(), payments, layers.silver("refunds"))


def refund_reasons_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate refund counts and amounts by month, reason and responsible party."""
    return billing.summarize_refund_reasons(
        resolve_layers(spark, source).silver("refunds")
    )


def payment_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize successful, pending, failed and refunded payments by month and method."""
    layers = resolve_layers(spark, source)
    refunds = layers.silver("refunds", ["payment_id", "refund_amount"])
    return billing.summarize_payment_outcomes(layers.silver("payments"), refunds)


def product_sales_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales and customer counts by month, category and brand."""
    return sales.product_sales(resolve_layers(spark, source).silver("orders"))


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active customer counts per month, per trailing quarter and to date."""
    return sales.estimated_active_customers(resolve_layers(spark, source).sales_mart())


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly median and upper quantiles of order value, which the mean does not show."""
    return sales.order_value_quantiles(
        resolve_layers(spark, source).silver("orders", SALE_COLUMNS)
    )


def revenue_trend_forecast(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Forecast each billing state's revenue trend for the next ``months`` months."""
    return sales.trend_forecast(dashboard_sales_model(spark, source), months)
