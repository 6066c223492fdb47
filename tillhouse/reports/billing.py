"""Payment and refund reports.

A refund references a payment but not a customer. Refunds are aggregated per payment before the
join to payments, which avoids double counting and skew from payments with many refunds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.temporal import format_month
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name

MONEY_TYPE = "decimal(20,2)"

# Maps each payment status to its business outcome.
_OUTCOMES_SQL = """
    VALUES ('paid', array('Success')),
           ('open', array('Pending')),
           ('lost', array('Cancelled', 'Failed')) AS outcomes(outcome, statuses)
"""


def summarize_refund_reasons(refunds: DataFrame) -> DataFrame:
    """Aggregate refunds, refunded payments and amount by month, reason and responsible party."""
    month = format_month(col("refund_date")).alias("refund_month")
    return refunds.groupBy(month, "refund_reason", "refund_source").agg(
        count("*").alias("refund_count"),
        count_distinct("payment_id").alias("refunded_payments"),
        F.sum("refund_amount").alias("refunded_amount"),
    )


def refunds_per_payment(refunds: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate ``refund_count`` and ``refunded_amount`` by payment and any ``group_cols``."""
    return refunds.groupBy("payment_id", *group_cols).agg(
        count("*").alias("refund_count"),
        F.sum("refund_amount").alias("refunded_amount"),
    )


def net_revenue(sales: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return revenue minus refunds per customer and month. Refunds count in the month issued."""
    month = format_month(col("refund_date")).alias("activity_month")
    customer_lookup = payments.select("payment_id", "customer_id")
    monthly_refunds = lookup_join(
        refunds_per_payment(refunds, month), customer_lookup, ["payment_id"]
    )
    monthly_sales = sales.withColumnRenamed("transaction_month", "activity_month")
    totals = (
        union_by_name([monthly_sales, monthly_refunds])
        .groupBy("customer_id", "activity_month")
        .agg(
            sum_or_zero("total_amount").alias("gross_revenue"),
            sum_or_zero("refund_count").alias("refund_count"),
            sum_or_zero("refunded_amount").cast(MONEY_TYPE).alias("refunded_amount"),
        )
    )
    net_amount = col("gross_revenue") - col("refunded_amount")
    return totals.withColumn("net_revenue", net_amount.cast("decimal(24,2)"))


def summarize_payment_outcomes(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Count all and refunded payments by month, method and outcome (paid, open, lost, unknown)."""
    group_cols = ("payment_month", "payment_method")
    status_counts = (
        lookup_join(payments, refunds_per_payment(refunds), ["payment_id"])
        .withColumn("payment_month", format_month(col("payment_date")))
        .groupBy(*group_cols, "payment_status")
        .agg(count("*").alias("payments"), count("refund_count").alias("refunded"))
    )
    outcome_counts = (
        status_counts.join(
            broadcast(_outcome_lookup(payments.sparkSession)), "payment_status", "left"
        )
        .groupBy(*group_cols, coalesce("outcome", lit("unknown")).alias("outcome"))
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum("refunded").alias("refunded_payments"),
        )
    )
    share = col("payment_count") / F.sum("payment_count").over(
        Window.partitionBy(*group_cols)
    )
    return outcome_counts.withColumn("outcome_share", share)


def _outcome_lookup(spark: SparkSession) -> DataFrame:
    return spark.sql(_OUTCOMES_SQL).select(
        explode("statuses").alias("payment_status"), "outcome"
    )
