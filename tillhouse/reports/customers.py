"""Customer reports: an overview across all feeds, and identity resolution across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    regexp_replace,
    trim,
    when,
)

from tillhouse.functions.text import lower
from tillhouse.operators.components import connected_components, edges_by_shared_value
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.layers import Layers
from tillhouse.reports.billing import MONEY_TYPE, refunds_per_payment


def customer_overview(layers: Layers) -> DataFrame:
    """Return each Silver customer with billing state, membership, spend, payments and refunds.

    Every source is reduced to one row per customer before joining. This avoids double counting and
    skew from large accounts, and lets all joins share the same partitioning.
    """
    billing_states = layers.silver("addresses", ["customer_id", "billing_state"])
    members = (
        layers.silver("memberships", ["customer_id"])
        .groupBy(col("customer_id").try_cast("bigint").alias("customer_id"))
        .agg(lit(True).alias("has_membership"))
    )
    sales_totals = (
        layers.sales_mart()
        .groupBy("customer_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.max("transaction_month").alias("last_order_month"),
        )
    )
    refund_totals = refunds_per_payment(
        layers.silver("refunds", ["payment_id", "refund_amount"])
    )
    payments = layers.silver(
        "payments", ["payment_id", "customer_id", "payment_status"]
    )
    payment_totals = (
        lookup_join(payments, refund_totals, ["payment_id"])
        .groupBy("customer_id")
        .agg(
            count_if(col("payment_status") == "Success").alias("successful_payments"),
            F.sum("refunded_amount").cast(MONEY_TYPE).alias("refunded_amount"),
        )
    )
    overview = layers.silver("customers", ["customer_id", "customer_name"])
    for df in (billing_states, members, sales_totals, payment_totals):
        overview = overview.join(df, "customer_id", "left")
    metric_cols = [
        "total_orders",
        "total_revenue",
        "successful_payments",
        "refunded_amount",
    ]
    return overview.fillna(0, metric_cols).fillna(False, ["has_membership"])


def identity_clusters(profiles: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or phone numbers.

    Historical profile versions are included. ``cluster_id`` is the cluster's lowest customer ID.
    """
    valid_profiles = profiles.filter(col("customer_id").isNotNull())
    email = lower(trim("email"))
    phone_digits = regexp_replace("telephone", "[^0-9]+", "")
    # Ignore placeholder values. Only emails contain "@", so they cannot collide with phone numbers.
    contact_values = array(
        when(col("email").contains("@"), email),
        when(col("telephone").rlike("[1-9]"), phone_digits),
    )
    contacts = valid_profiles.select(
        "customer_id", explode(contact_values).alias("contact")
    )
    edges = edges_by_shared_value(contacts, "customer_id", "contact")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    accounts = valid_profiles.select("customer_id").distinct()
    return accounts.join(components, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
