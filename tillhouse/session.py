"""SparkSession configuration. The library also works with an externally created session."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One nightly run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, Spark reads at most 32 small files per task and runs one listing task per folder.
    "spark.sql.files.openCostInBytes": "256k",
    _LISTING_PARALLELISM_KEY: "32",
    # The default timestamp type (INT96) has no statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_LOCAL_DEFAULTS = {
    # In local mode, listing a few hundred folders on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``spark-submit`` supplies other settings."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULTS, **(config or {})}).getOrCreate()
    if spark.sparkContext.master.partition("[")[0] == "local":
        for key, value in _LOCAL_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid one task per path, unless it is already configured."""
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        spark.conf.get(_LISTING_PARALLELISM_KEY, _DEFAULTS[_LISTING_PARALLELISM_KEY]),
    )


def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a session copy with ``defaults`` for unset keys, or ``spark`` if none are given."""
    if not defaults:
        return spark
    new_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - new_session.conf.getAll.items():
        # The session conf can include application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
