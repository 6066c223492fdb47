"""Jobs that upsert each feed into Silver, using the archive as the Bronze source.

Each job returns the stored table. If a ``lakehouse`` is given, the job backfills it. The jobs are
idempotent, so they are safe to rerun on the same lakehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from tillhouse.plans.archive import Archive
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.silver import SILVER_RULES


def silver_customers(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return each customer's most recently created profile, with parsed dates and timestamps."""
    return _upsert(Archive(spark, archive_dir), "customers", lakehouse)


def silver_addresses(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return one row per customer, with shipping and billing addresses pivoted into columns."""
    return _upsert(Archive(spark, archive_dir), "addresses", lakehouse)


def silver_memberships(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return the size and SHA-256 of the latest card per customer ID (taken from the file name)."""
    return _upsert(Archive(spark, archive_dir), "memberships", lakehouse).select(
        "customer_id",
        length("membership_card").cast("bigint").alias("byte_count"),
        sha2("membership_card", 256).alias("card_sha256"),
    )


def silver_orders(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return the latest delivered version of each order item."""
    return _upsert(Archive(spark, archive_dir), "orders", lakehouse)


def silver_payments(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return the latest delivered version of each payment, with date, time and decoded status."""
    return _upsert(Archive(spark, archive_dir), "payments", lakehouse)


def silver_refunds(
    spark: SparkSession, archive_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Return the latest delivered version of each refund, with its reason and responsible party."""
    return _upsert(Archive(spark, archive_dir), "refunds", lakehouse)


def _upsert(archive: Archive, feed: str, lakehouse: Lakehouse | None) -> DataFrame:
    lakehouse = lakehouse or Lakehouse.scratch(archive.spark)
    SILVER_RULES[feed].upsert(lakehouse.silver_table(feed), archive.bronze(feed))
    return lakehouse.silver(feed)
