"""Jobs that publish the Gold customer and sales marts from the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.joins import diff_rows
from tillhouse.plans.archive import Archive
from tillhouse.plans.gold import CUSTOMER_MART, SALES_KEY
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.running_sales import apply_orders
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE


def gold_customer_address(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Overwrite the customer mart (profiles with addresses) and return the stored table."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    lakehouse.gold_table(CUSTOMER_MART).replace(
        Archive(spark, archive_dir).customer_mart()
    )
    return lakehouse.customer_mart()


def gold_order_summary_monthly(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Overwrite the sales mart (totals per customer and month) and return the stored table."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    lakehouse.sales_table().replace(Archive(spark, archive_dir).sales_mart())
    return lakehouse.sales_mart()


def gold_incremental_refresh(
    spark: SparkSession, archive_dir: str, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Refresh the sales mart with orders landed on or after ``since``, and return the diff."""
    lakehouse = Lakehouse.scratch(spark)
    snapshots = []
    for batch in Archive(spark, archive_dir).split_at(since):
        apply_orders(lakehouse, batch.bronze("orders"))
        snapshots.append(lakehouse.sales_mart())
    totals = (
        col(f"{side}.total_{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("orders", "items", "amount")
    )
    return diff_rows(*snapshots, SALES_KEY).select(*SALES_KEY, "change_type", *totals)
