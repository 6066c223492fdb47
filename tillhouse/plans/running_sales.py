"""Incremental maintenance of the sales mart, for when a full rebuild per batch is too expensive.

The customer-month groups that a batch's items belong to, before and after the update, are
recomputed from Silver. Parquet statistics allow skipping rows outside the affected month range,
and only the affected month partitions of the mart are rewritten. The mart tracks which Silver
batch it reflects. If it has missed one, e.g. after a crash between the Silver and mart writes, it
is rebuilt first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_from_unix_date,
    lit,
    unix_date,
)

from tillhouse.functions.temporal import month_start, utc_midnight
from tillhouse.operators.joins import split_by_keys
from tillhouse.plans import gold
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import Progress

# Above this many items per batch, re-aggregating whole months is cheaper than customer lookups.
_FEW_ITEMS = 500_000


def rebuild_sales_mart(lakehouse: Lakehouse) -> None:
    """Fully rebuild the sales mart from the Silver orders table."""
    silver_progress = {"silver": lakehouse.silver_table("orders").marker().batch}
    lakehouse.sales_table().replace(
        gold.sales_mart(lakehouse.silver("orders")), silver_progress
    )


def sync_sales_mart(lakehouse: Lakehouse) -> None:
    """Create Silver orders and the mart if missing, and rebuild the mart if it is out of sync."""
    silver_table = lakehouse.declare_silver("orders")
    if lakehouse.sales_table().progress("silver") != silver_table.marker().batch:
        rebuild_sales_mart(lakehouse)


def items_of_groups(order_items: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter items to the given month or customer-month groups, pushing down a time predicate."""
    month = month_start(col("transaction_month"))
    bound_exprs = unix_date(F.min(month)), unix_date(add_months(F.max(month), 1))
    group_count, non_null_count, *epoch_days = groups.agg(
        count("*"), count(month), *bound_exprs
    ).first()
    start, end = (
        utc_midnight(date_from_unix_date(lit(day).cast("int"))) for day in epoch_days
    )
    ts = col("transaction_timestamp")
    pruned_df = order_items.filter(
        (ts >= start) & (ts < end) | ts.isNull() & lit(non_null_count < group_count)
    )
    with_month_df = pruned_df.select("*", gold.transaction_month())
    return split_by_keys(with_month_df, groups, groups.columns, group_count)[0]


def apply_orders(
    lakehouse: Lakehouse, lines: DataFrame, progress: Progress | None = None
) -> None:
    """Upsert Bronze order lines into Silver and incrementally update the sales mart."""
    sync_sales_mart(lakehouse)
    rule = SILVER_RULES["orders"]
    silver_table = lakehouse.silver_table("orders")
    if not silver_table.marker().folders:
        # On the initial load every group is new, so skip caching and the affected-group lookup.
        rule.upsert(silver_table, lines, progress)
        totals_df = gold.sales_mart(silver_table.read())
        silver_progress = {"silver": silver_table.marker().batch}
        lakehouse.sales_table().merge(
            totals_df, lambda _existing_df, new_df: new_df, silver_progress
        )
        return

    def recompute_totals(_existing_df: DataFrame, groups_df: DataFrame) -> DataFrame:
        return gold.sales_mart(items_of_groups(lakehouse.silver("orders"), groups_df))

    with cached(rule.candidates(lines)) as updates_df:
        if updates_df.count() <= _FEW_ITEMS:
            merge_keys, previous_df = gold.SALES_KEY, silver_table.rows_matching(
                updates_df
            )
        else:
            merge_keys, previous_df = ("transaction_month",), silver_table.rows_near(
                updates_df
            )
        rule.store(silver_table, updates_df, progress)
        groups_df = (
            gold.sold_items(previous_df.unionByName(updates_df))
            .select(*merge_keys)
            .distinct()
        )
        lakehouse.sales_table(merge_keys).merge(
            groups_df, recompute_totals, {"silver": silver_table.marker().batch}
        )
