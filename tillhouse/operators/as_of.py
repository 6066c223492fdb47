"""As-of join: match each row to the latest prior row of another table, which Spark joins cannot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    last,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import any_null, named
from tillhouse.operators.reshape import union_by_name


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Left-join each ``left_df`` row to the latest prior ``right_df`` row with the same keys.

    ``time_col`` is an integer column on both sides, and a match must be 0 to ``tolerance`` earlier.
    Ties are broken by the greatest values, and null keys or times never match. Instead of
    generating candidate pairs, both sides are unioned and sorted within time buckets, so even a
    heavily skewed key is distributed across the cluster.
    """
    if tolerance < 0:
        raise ValueError("The tolerance cannot be negative")
    value_cols = [name for name in right_df.columns if name not in (*keys, time_col)]
    event_time = named(time_col)
    has_nulls = any_null([*keys, time_col])
    bucket_width = tolerance + 1
    bucket = event_time - pmod(event_time, lit(bucket_width))
    right_bucketed = right_df.filter(~has_nulls).select(
        *map(named, keys),
        event_time,
        struct(event_time, *map(named, value_cols)).alias("_offer"),
        explode(array(bucket, bucket + bucket_width)).alias("_slot"),
    )
    left_bucketed = left_df.withColumn(
        "_slot", when(has_nulls, spark_partition_id()).otherwise(bucket)
    )
    window = (
        Window.partitionBy(*map(named, keys), "_slot")
        .orderBy(event_time, asc_nulls_last("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    union_df = union_by_name([left_bucketed, right_bucketed]).withColumn(
        "_latest", last("_offer", True).over(window)
    )
    match = when(event_time - col("_latest")[time_col] <= tolerance, col("_latest"))
    return union_df.filter(col("_offer").isNull()).select(
        *map(named, left_df.columns), *(match[name].alias(name) for name in value_cols)
    )
