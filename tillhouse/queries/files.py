"""Query the replayed customer files in place, before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillhouse.operators.profile import json_field_types
from tillhouse.operators.reshape import conform_to_schema, union_by_name
from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.sources import files
from tillhouse.sources.scratch import new_scratch_path


def scan_files_in_place(
    spark: SparkSession,
    archive_dir: str,
    file_name: str = "customers_2024_10.json",
    name_pattern: str = "customers_2024_*.json",
) -> DataFrame:
    """Query records by path with SQL, from a single file, a glob pattern and the whole folder."""
    folder = _land_customer_files(spark, archive_dir)
    paths = {
        "file": f"{folder}/*/*/{file_name}",
        "glob": f"{folder}/*/*/{name_pattern}",
        "folder": folder,
    }
    output_schema = "customer_id bigint, customer_name string, email string, created_timestamp string"
    return union_by_name(
        conform_to_schema(files.query_files(spark, path), output_schema).select(
            lit(scope).alias("scope"), "*"
        )
        for scope, path in paths.items()
    )


def scan_json_inferred(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer the files' field names and types without a declared schema."""
    records = files.read_json_untyped(spark, _land_customer_files(spark, archive_dir))
    return json_field_types(records, "record")


def scan_file_metadata(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each file's row count, null ID count and size, summed over its part files."""
    folder = _land_customer_files(spark, archive_dir)
    part_file_stats = (
        files.read_json(spark, folder, FEEDS["customers"].fields)
        .groupBy("source_file", "landed_on", "file_path", "file_bytes")
        .agg(
            count("*").alias("row_count"),
            count_if(col("customer_id").isNull()).alias("null_id_rows"),
        )
    )
    totals = (
        F.sum(name).alias(name) for name in ("row_count", "null_id_rows", "file_bytes")
    )
    return part_file_stats.groupBy("source_file", "landed_on").agg(*totals)


def lineage_views(
    spark: SparkSession, archive_dir: str, name: str = "landed_customers"
) -> DataFrame:
    """Register the files as session and global temp views, and count the records in each."""
    folder = _land_customer_files(spark, archive_dir)
    records = files.read_json(spark, folder, FEEDS["customers"].fields)
    views = {
        "session": files.publish_view(records, name),
        "global": files.publish_view(records, name, shared=True),
    }
    other_session = spark.newSession()
    return union_by_name(
        spark.table(view)
        .groupBy(lit(scope).alias("view_scope"), "source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("distinct_customers"),
            lit(other_session.catalog.tableExists(view)).alias("seen_by_other_session"),
        )
        for scope, view in views.items()
    )


def _land_customer_files(spark: SparkSession, archive_dir: str) -> str:
    folder = new_scratch_path(spark)
    Archive(spark, archive_dir).replay("customers", folder)
    return folder
