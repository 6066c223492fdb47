"""Jobs that ingest each feed's replayed files into Bronze and return the stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.nightly import load_bronze
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE, rehearsal


def bronze_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest raw customer records from JSON files, with source file and landing date."""
    return _load_in_one_run(Archive(spark, archive_dir), "customers")


def bronze_orders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest unparsed lines from the order export, with source file and landing date."""
    return _load_in_one_run(Archive(spark, archive_dir), "orders")


def bronze_addresses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest raw addresses from TSV files, with source file and landing date."""
    return _load_in_one_run(Archive(spark, archive_dir), "addresses")


def bronze_memberships(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest membership card images and return each image's size and SHA-256 hash."""
    return _load_in_one_run(Archive(spark, archive_dir), "memberships").select(
        "path",
        "landed_on",
        length("content").cast("bigint").alias("byte_count"),
        sha2("content", 256).alias("content_sha256"),
    )


def bronze_payments(
    spark: SparkSession, archive_dir: str, cutoff_date: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Ingest typed payment rows in three incremental runs, loading each CSV file exactly once."""
    return _load_in_three_runs(Archive(spark, archive_dir), "payments", cutoff_date)


def bronze_refunds(
    spark: SparkSession, archive_dir: str, cutoff_date: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Ingest typed refund rows in three incremental runs, loading each CSV file exactly once."""
    return _load_in_three_runs(Archive(spark, archive_dir), "refunds", cutoff_date)


def _load_in_one_run(archive: Archive, feed: str) -> DataFrame:
    with rehearsal(archive.spark) as lakehouse:
        archive.replay(feed, lakehouse.landing_folder(feed))
        load_bronze(lakehouse, feed)
    return lakehouse.bronze(feed).drop("file_path")


def _load_in_three_runs(archive: Archive, feed: str, cutoff_date: date) -> DataFrame:
    """Load the files landed before ``cutoff_date``, then the rest, then rerun with no new files."""
    with rehearsal(archive.spark) as lakehouse:
        for batch in archive.split_at(cutoff_date):
            batch.replay(feed, lakehouse.landing_folder(feed))
            load_bronze(lakehouse, feed)
        load_bronze(lakehouse, feed)
    return lakehouse.bronze(feed).select(*FEEDS[feed].field_names)
