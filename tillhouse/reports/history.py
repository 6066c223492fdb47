"""Profile and order change history, built from Bronze as Silver keeps only the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    unix_micros,
)

from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.periods import with_period_end
from tillhouse.plans.orders import parse_lines
from tillhouse.plans.silver import SILVER_RULES


def build_profile_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 profile history, with each version valid until the next was created.

    Versions with equal or unparseable timestamps are deduplicated with the same tie-break as
    Silver, so the rows with a null ``valid_to`` match the Silver table.
    """
    valid_from_micros = coalesce(unix_micros("valid_from"), lit(-(2**63)))
    versions = SILVER_RULES["customers"].candidates(raw_customers)
    dated_versions = versions.withColumnRenamed("created_timestamp", "valid_from")
    deduped_df = latest_per_key(
        dated_versions.withColumn("moment", valid_from_micros),
        ["customer_id", "moment"],
        [],
    )
    return with_period_end(
        deduped_df.drop("moment"), ["customer_id"], "valid_from", "valid_to"
    )


def summarize_status_changes(order_lines: DataFrame) -> DataFrame:
    """Count order status transitions between deliveries, with the mean and max days elapsed.

    Each order is reduced to one status per delivery (the maximum, as in Silver), so a window
    partition holds at most one row per day.
    """
    order_window = Window.partitionBy("order_id").orderBy("landed_on")
    return (
        parse_lines(order_lines, "order_id bigint, order_status string")
        .filter(col("order.order_id").isNotNull())
        .groupBy("order.order_id", "landed_on")
        .agg(F.max("order.order_status").alias("to_status"))
        .withColumn("from_status", lag("to_status").over(order_window))
        .withColumn("days", datediff("landed_on", lag("landed_on").over(order_window)))
        .filter(
            col("days").isNotNull() & ~col("from_status").eqNullSafe(col("to_status"))
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("change_count"),
            avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )
