"""Streaming jobs run on replayed deliveries. Each returns the data its stream wrote."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, octet_length

from tillhouse.functions.json_text import parse_string_map
from tillhouse.operators.reshape import conform_to_schema
from tillhouse.plans import live
from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.nightly import load_bronze
from tillhouse.plans.refund_matches import refund_match_table
from tillhouse.queries.rehearsal import DEFAULT_CUTOFF_DATE, land_feeds, rehearsal
from tillhouse.streaming.columns import (
    RESCUED_DATA_COLUMN,
    SchemaEvolutionPolicy,
    NewFieldMode,
)
from tillhouse.streaming.formats import JsonLinesFormat
from tillhouse.streaming.ingest import FileSource, wait_until_caught_up, load_new_files


def stream_schema_evolution(
    spark: SparkSession,
    archive_dir: str,
    extra_columns: Sequence[str] = (
        "store_code",
        "loyalty_tier",
        "newsletter",
        "referral_count",
    ),
) -> DataFrame:
    """Load the customer files in two runs, adding new fields as columns via schema evolution."""
    with rehearsal(spark) as lakehouse:
        for deliveries in Archive(spark, archive_dir).split_at(DEFAULT_CUTOFF_DATE):
            deliveries.replay("customers", lakehouse.landing_folder("customers"))
            load_bronze(lakehouse, "customers")
    string_ddl = ", ".join(
        f"{name} string"
        for name in ("created_timestamp", "source_file", *extra_columns)
    )
    return conform_to_schema(
        lakehouse.bronze_table("customers").read(), f"customer_id bigint, {string_ddl}"
    )


def stream_rescued_data(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the customer files with a fixed schema and return the rescued fields."""
    rescue_format = JsonLinesFormat(
        SchemaEvolutionPolicy(FEEDS["customers"].fields, NewFieldMode.RESCUE)
    )
    with rehearsal(spark) as lakehouse:
        folder = lakehouse.landing_folder("customers")
        table = lakehouse.bronze_table("customers")
        Archive(spark, archive_dir).replay("customers", folder)
        load_new_files(
            FileSource(folder, rescue_format),
            table,
            lakehouse.checkpoint("bronze_customers"),
        )
    fields = explode(parse_string_map(col(RESCUED_DATA_COLUMN))).alias(
        "field_name", "field_value"
    )
    rescued_df = table.read().select("customer_id", "source_file", fields)
    return rescued_df.filter(col("field_value").isNotNull())


def stream_continuous_ingest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest two sets of order files with one long-running stream and return per-file counts."""
    with rehearsal(spark) as lakehouse:
        stream = live.start_bronze_stream(
            lakehouse, "orders", poll_every="250 milliseconds"
        )
        try:
            for deliveries in Archive(spark, archive_dir).split_at(DEFAULT_CUTOFF_DATE):
                deliveries.replay("orders", lakehouse.landing_folder("orders"))
                wait_until_caught_up(stream)
        finally:
            stream.stop()
    file_key = ("source_file", "landed_on")
    bronze_df = lakehouse.bronze("orders")
    line_counts = bronze_df.groupBy(*file_key, "value").agg(count("*").alias("copies"))
    return line_counts.groupBy(*file_key).agg(
        F.sum("copies").alias("line_count"),
        count("*").alias("distinct_lines"),
        F.sum(col("copies") * octet_length("value")).alias("byte_count"),
    )


def stream_silver_customers(
    spark: SparkSession, archive_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally update Silver customers from a stream of out-of-order profile versions."""
    with rehearsal(spark) as lakehouse:
        file_counts = land_feeds(Archive(spark, archive_dir), lakehouse, ["customers"])
        live.start_customer_stream(
            lakehouse, _files_per_batch(file_counts, batches)
        ).awaitTermination()
    return lakehouse.silver("customers")


def stream_order_summary_monthly(
    spark: SparkSession, archive_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally update the sales mart from a stream of order lines, including corrections."""
    with rehearsal(spark) as lakehouse:
        file_counts = land_feeds(Archive(spark, archive_dir), lakehouse, ["orders"])
        live.start_sales_stream(
            lakehouse, _files_per_batch(file_counts, batches)
        ).awaitTermination()
    return lakehouse.sales_mart()


def stream_refund_payment_match(
    spark: SparkSession, archive_dir: str, batches: int = 3
) -> DataFrame:
    """Match a stream of refunds to a stream of payments, regardless of arrival order."""
    with rehearsal(spark) as lakehouse:
        file_counts = land_feeds(
            Archive(spark, archive_dir), lakehouse, ["payments", "refunds"]
        )
        live.start_refund_match_stream(
            lakehouse, _files_per_batch(file_counts, batches)
        ).awaitTermination()
    return refund_match_table(lakehouse).read()


def _files_per_batch(file_counts: dict[str, int], batches: int) -> int:
    """Return the per-feed file limit that splits the input into up to ``batches`` micro-batches."""
    return max(1, math.ceil(max(file_counts.values()) / batches))
