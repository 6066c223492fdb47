"""Joins that handle data skew caused by hot keys or null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import any_null, named

_MAX_HOT_KEYS = 1024
_ROWS_PER_SALT = 200
_MAX_SALT_BUCKETS = 4096
# This many keys take about 50 MB in a hash table. Larger key sets use a shuffle join.
_BROADCAST_KEYS = 500_000


def lookup_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has at most one row per non-null key.

    A salt is added to the join key. Rows with a null key are salted with their input partition ID
    so they do not all land in one task. The salt also forces a dedicated shuffle on each side,
    which adaptive query execution (AQE) needs to split a skewed partition. The dimension is
    broadcast only if Spark finds it below the session's broadcast threshold.
    """
    salt = when(any_null(keys), spark_partition_id()).otherwise(-1)
    salted_dim = dimension.filter(~any_null(keys)).withColumn("_lane", salt)
    return (
        rows.withColumn("_lane", salt)
        .join(salted_dim, [*keys, "_lane"], how)
        .drop("_lane")
    )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` with few rows per key, handling skew without relying on AQE.

    The 1,024 most frequent keys are broadcast. Their rows are salted by the hash of ``salt_col``,
    and their dimension rows are replicated to each salt bucket. Any other key has less than 0.1%
    of the rows. Rows with a null key never match and are spread over all buckets. ``rows`` is
    scanned twice, so it should be materialized.
    """
    bucket_count = least(ceil(count("*") / _ROWS_PER_SALT), lit(_MAX_SALT_BUCKETS))
    key_counts = rows.groupBy(*keys).agg(
        count("*").alias("_rows"), bucket_count.alias("_lanes")
    )
    top_keys = (
        key_counts.filter("_lanes > 1")
        .orderBy(desc("_rows"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(top_keys.drop("_rows"))
    num_salts = coalesce("_lanes", lit(1))
    salt = pmod(
        xxhash64(named(salt_col)),
        when(any_null(keys), _MAX_SALT_BUCKETS).otherwise(num_salts),
    )
    salted_df = rows.join(hot_keys, list(keys), "left").withColumn("_lane", salt)
    replicated_dim = dimension.join(hot_keys, list(keys), "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_dim.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def split_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys are in ``batch`` (null-safe) and the rest.

    If ``batch_size`` is small, the batch keys are broadcast to avoid shuffling ``rows``.
    """
    key = struct(
        *(named(name).cast(rows.schema[name].dataType).alias(name) for name in keys)
    )
    batch_keys = batch.select(key.alias("_key")).distinct()
    if batch_size <= _BROADCAST_KEYS:
        batch_keys = broadcast(batch_keys)
    keyed_df = rows.withColumn("_key", key)
    return tuple(
        lookup_join(keyed_df, batch_keys, ["_key"], how).drop("_key")
        for how in ("semi", "anti")
    )


def find_unmatched_keys(
    rows: DataFrame, reference_df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null ``key`` values missing from ``reference_df``, each with its ``row_count``."""
    key_counts = (
        rows.filter(named(key).isNotNull())
        .groupBy(*by, key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(reference_df.select(key).distinct(), key, "left_anti")


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots of a table with unique keys, using null-safe equality.

    Returns the keys of rows that differ, their ``change_type`` (added, removed or changed) and the
    non-key columns as ``old`` and ``new`` structs, which are null where the row is missing.
    """

    def pack_row(rows: DataFrame, side: str) -> DataFrame:
        value_cols = [named(name) for name in old_df.columns if name not in keys]
        return rows.select(struct(*keys).alias("_key"), struct(*value_cols).alias(side))

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        pack_row(old_df, "old")
        .join(pack_row(new_df, "new"), "_key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("_key.*", change_type.alias("change_type"), "old", "new")
    )
