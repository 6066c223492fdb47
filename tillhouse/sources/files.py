"""Helpers for querying landing files in place, without loading them into a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quote_name
from tillhouse.operators.reshape import empty_dataframe
from tillhouse.sources.lineage import lineage_columns


def query_files(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Query a file, glob or folder with SQL. Return no rows or columns if no files match."""
    try:
        return spark.sql(f"SELECT * FROM {quote_name(file_format)}.{quote_name(path)}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty_dataframe(spark, StructType())


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON recursively, adding lineage columns and each file's size and modification time.

    If no schema is given, Spark infers one with an extra pass over the files.
    """
    df = spark.read.json(path, schema=schema, recursiveFileLookup=True)
    return df.withColumns(
        {
            **lineage_columns(),
            "file_bytes": col("_metadata.file_size"),
            "file_modified_at": col("_metadata.file_modification_time"),
        }
    )


def read_json_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON recursively into a single variant column, ``record``, without a schema."""
    return spark.read.option("singleVariantColumn", "record").json(
        path, recursiveFileLookup=True
    )


def publish_view(df: DataFrame, name: str, *, shared: bool = False) -> str:
    """Create or replace a temporary view and return the name to query it by. No data is copied.

    A ``shared`` view is global to all sessions in the application; otherwise it is session-scoped.
    """
    if not shared:
        df.createOrReplaceTempView(name)
        return name
    df.createOrReplaceGlobalTempView(name)
    return f"{df.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"
