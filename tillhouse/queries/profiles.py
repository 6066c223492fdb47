"""Exploratory queries on the raw feeds: previews, data profiling and SQL UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    get,
    lit,
    split,
    trim,
)

from tillhouse.operators import profile
from tillhouse.operators.ranking import top_n_rows
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.sql_functions import FULL_NAME, PAYMENT_STATUS
from tillhouse.queries.source import Source, resolve_layers


def preview_customers(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the first ``count`` customer records, sorted by all columns for determinism."""
    records = resolve_layers(spark, source).fields("customers")
    sort_order = [asc_nulls_last(name) for name in records.columns]
    return top_n_rows(records, count, sort_order, "row_position")


def profile_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for each customer column and the refund amount."""
    layers = resolve_layers(spark, source)
    tables = (
        layers.fields("customers"),
        layers.fields("refunds").select("refund_amount"),
    )
    return union_by_name(map(profile.summary_statistics, tables))


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each customer and address column: type, nulls, distinct values, range and mode."""
    layers = resolve_layers(spark, source)
    return union_by_name(
        profile.column_profiles(layers.fields(feed)).select(
            lit(f"raw_{feed}").alias("table_name"), "*"
        )
        for feed in ("customers", "addresses")
    )


def profile_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count null IDs, emails and telephone numbers in the customer records."""
    aliases = {name: f"null_{name}s" for name in ("customer_id", "email", "telephone")}
    return profile.null_counts(
        resolve_layers(spark, source).fields("customers"), aliases
    )


def profile_key_uniqueness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the customer row count with the distinct ID count to measure duplication."""
    counts = profile.key_uniqueness(
        resolve_layers(spark, source).fields("customers"), "customer_id"
    )
    return counts.withColumnRenamed("unique_keys", "unique_customer_ids")


def udf_full_name(spark: SparkSession, source: Source) -> DataFrame:
    """Split each customer name on the first space and apply the ``get_full_name`` UDF."""
    name_parts = split(trim("customer_name"), " ", 2)
    full_name = call_function(
        FULL_NAME.register(spark), get(name_parts, 0), get(name_parts, 1)
    )
    records = resolve_layers(spark, source).fields("customers")
    return records.select("customer_id", "customer_name", full_name.alias("full_name"))


def udf_payment_status(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each raw payment status to an integer and apply the ``get_payment_status`` UDF."""
    status_code = col("payment_status").try_cast("int")
    status = call_function(PAYMENT_STATUS.register(spark), status_code)
    payments = resolve_layers(spark, source).fields("payments")
    return payments.select("payment_id", "customer_id", status.alias("payment_status"))
