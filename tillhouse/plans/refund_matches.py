"""A materialized join of refunds to their payments, maintained incrementally from Silver.

A refund may arrive before its payment, and either may be corrected later, so a refund is rematched
whenever it or its payment arrives. The table tracks which Silver batches it reflects and is
rebuilt if it has missed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import bloom_filter_by_keys
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Progress

_FEEDS = ("payments", "refunds")


def refund_match_table(lakehouse: Lakehouse) -> KeyedTable:
    """Return the refund matches table, keyed and partitioned like Silver refunds."""
    refunds_table = lakehouse.silver_table("refunds")
    return lakehouse.keyed_table(
        "gold", "refund_matches", refunds_table.keys, refunds_table.partitioning
    )


def match_refunds(refunds_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Enrich Silver refunds that have an ID with the payment's customer, status and age in days."""
    payment_lookup_df = payments_df.select(
        "payment_id",
        "customer_id",
        "payment_status",
        "payment_date",
        lit(True).alias("found"),
    )
    refunds_with_id_df = refunds_df.filter(col("refund_id").isNotNull())
    return lookup_join(refunds_with_id_df, payment_lookup_df, ["payment_id"]).select(
        "refund_id",
        "payment_id",
        "refund_amount",
        col("found").isNotNull().alias("matched"),
        "customer_id",
        "payment_status",
        datediff("refund_date", "payment_date").alias("days_to_refund"),
    )


def sync_refund_matches(lakehouse: Lakehouse) -> None:
    """Create any missing tables and rebuild the matches table if it is behind Silver."""
    payments_table, refunds_table = map(lakehouse.declare_silver, _FEEDS)
    matches_table = refund_match_table(lakehouse)
    silver_progress = _get_silver_progress(lakehouse)
    if not matches_table.marker().has_reached(silver_progress):
        matches_table.replace(
            match_refunds(refunds_table.read(), payments_table.read()), silver_progress
        )


def apply_billing(
    lakehouse: Lakehouse, feed: str, bronze: DataFrame, progress: Progress | None = None
) -> None:
    """Upsert Bronze payments or refunds into Silver and rematch the affected refunds."""
    sync_refund_matches(lakehouse)
    payments_table, refunds_table = map(lakehouse.silver_table, _FEEDS)
    SILVER_RULES[feed].upsert(lakehouse.silver_table(feed), bronze, progress)
    if feed == "refunds":
        affected_df = refunds_table.rows_matching(bronze)
    else:
        # Bloom filter false positives are harmless: rematching those refunds yields the same rows.
        affected_df = bloom_filter_by_keys(
            refunds_table.read(), bronze, payments_table.keys
        )

    def recompute_matches(_existing_df: DataFrame, df: DataFrame) -> DataFrame:
        return match_refunds(
            df,
            bloom_filter_by_keys(payments_table.rows_near(df), df, payments_table.keys),
        )

    refund_match_table(lakehouse).merge(
        affected_df, recompute_matches, _get_silver_progress(lakehouse)
    )


def _get_silver_progress(lakehouse: Lakehouse) -> Progress:
    return {feed: lakehouse.silver_table(feed).marker().batch for feed in _FEEDS}
