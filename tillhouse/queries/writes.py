"""Jobs for batch upserts, CSV exports and SQL function registration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.plans.sql_functions import register_functions
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE
from tillhouse.sources.export import export_csv, read_export
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.upsert import (
    AmbiguousUpsertError,
    find_ambiguous_keys,
    upsert,
    upsert_by_name,
    upsert_with_outcomes,
)


def upsert_payments_batch(
    spark: SparkSession, archive_dir: str, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Upsert payments landed from ``since`` onward into earlier ones; return each row's outcome."""
    return _upsert_since(Archive(spark, archive_dir), "payments", since)


def upsert_order_items_batch(
    spark: SparkSession, archive_dir: str, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Upsert a batch of order items on ``order_id`` and ``item_id``; return each row's outcome."""
    return _upsert_since(Archive(spark, archive_dir), "orders", since).select(
        "order_id",
        "item_id",
        "customer_id",
        "order_status",
        "price",
        "quantity",
        "outcome",
    )


def upsert_conflicts(
    spark: SparkSession, archive_dir: str, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Try to upsert raw payments without deduplicating, and return any ambiguous keys."""
    initial_df, updates_df = (
        p.fields("payments") for p in Archive(spark, archive_dir).split_at(since)
    )
    table = Lakehouse.scratch(spark).keyed_table(
        "bronze", "payments_by_id", ["payment_id"]
    )
    upsert(table, initial_df)
    try:
        upsert(table, updates_df)
    except AmbiguousUpsertError as error:
        return error.conflicts
    return find_ambiguous_keys(initial_df, updates_df, table.keys).limit(0)


def upsert_existing_table(
    spark: SparkSession, archive_dir: str, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Save earlier addresses as a plain Parquet table, then upsert later ones by table name."""
    splits = Archive(spark, archive_dir).split_at(since)
    initial_df, updates_df = (
        split.rows("addresses").drop("source_file") for split in splits
    )
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.create_schemas()
    table_name = lakehouse.table_name("silver", "address_book")
    initial_df.write.saveAsTable(table_name, "parquet")
    upsert_by_name(
        table_name, updates_df, ["customer_id", "address_type"], newest_by=["landed_on"]
    )
    return spark.table(table_name)


def catalog_sql_functions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Persist two tables and the SQL functions, then count payments in a fresh session."""
    archive = Archive(spark, archive_dir)
    lakehouse = Lakehouse.scratch(spark)
    customers = lakehouse.silver_table("customers")
    payments = lakehouse.bronze_table("payments")
    SILVER_RULES["customers"].upsert(customers, archive.bronze("customers"))
    payments.append(archive.rows("payments"))
    register_functions(spark, schema := lakehouse.schema_name("silver"))
    return spark.newSession().sql(f"""
        WITH counted AS (
            SELECT customer_id,
                   {schema}.get_payment_status(try_cast(payment_status AS INT)) AS status,
                   count(*) AS payment_rows
            FROM {payments.name}
            GROUP BY 1, 2
        ), named AS (
            SELECT customer_id, split(trim(customer_name), ' ', 2) AS parts FROM {customers.name}
        )
        SELECT customer_id, status AS payment_status,
               {schema}.get_full_name(get(parts, 0), get(parts, 1)) AS full_name, payment_rows
        FROM counted LEFT JOIN named USING (customer_id)
        """)


def export_refunds_csv(
    spark: SparkSession, archive_dir: str, single_file: bool = False
) -> DataFrame:
    """Export refunds to CSV twice, overwriting the first export, and read the result back."""
    refunds = Archive(spark, archive_dir).fields("refunds")
    location = new_scratch_path(spark)
    for _ in range(2):
        export_csv(refunds, location, single_file=single_file)
    return read_export(spark, location, FEEDS["refunds"].fields)


def _upsert_since(archive: Archive, feed: str, since: date) -> DataFrame:
    initial_archive, updates_archive = archive.split_at(since)
    table = Lakehouse.scratch(archive.spark).silver_table(feed)
    upsert(table, initial_archive.silver(feed))
    return upsert_with_outcomes(table, updates_archive.silver(feed))
