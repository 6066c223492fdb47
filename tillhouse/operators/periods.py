"""Derive validity periods from timestamped record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, floor, lead, unix_seconds, when

from tillhouse.functions.columns import named


def with_period_end(
    versions_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``end_col`` as the start time of the key's next version, or null for its latest version.

    Start times must be unique per key, and a null start sorts first. Partitioning by key alone
    would send every version of a hot key to one task. Instead, the next version is first looked up
    within the same hour, and only the last version of each hour is resolved across hours.
    """
    hour_bucket = floor(unix_seconds(named(start_col)) / 3600)
    hourly_window = Window.partitionBy(*keys, "_hour").orderBy(start_col)
    hourly_df = versions_df.withColumn("_hour", hour_bucket).withColumns(
        {
            end_col: lead(start_col).over(hourly_window),
            "_first": first(start_col).over(hourly_window),
        }
    )
    hour_if_resolved = when(named(end_col).isNotNull(), col("_hour"))
    cross_hour_window = Window.partitionBy(*keys, hour_if_resolved).orderBy(start_col)
    period_end = coalesce(end_col, lead("_first").over(cross_hour_window))
    return hourly_df.withColumn(end_col, period_end).drop("_hour", "_first")
