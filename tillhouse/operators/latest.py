"""Deduplicate rows to the latest version of each key.

Both operators are aggregations, so partial aggregation runs before the shuffle: even a key with a
third of all rows shuffles only one row per task. Both can also be reapplied to their own output
plus new rows, so a table's contents do not depend on how its input is batched or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.columns import quote_name


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str], spread: bool = True
) -> DataFrame:
    """Return the row with the greatest ``newest_by`` for each key, with nulls ranked lowest.

    Ties are broken by the greatest values in column order, so the result is deterministic.
    Rows with a null in any key column are all retained, including duplicates. ``spread`` salts
    them by input partition to avoid skew when many are identical. This blocks predicate pushdown,
    so disable it when a delivery date column already distributes them.
    """
    columns = rows.columns
    order_cols = [
        *newest_by,
        *(name for name in columns if name not in (*keys, *newest_by)),
    ]
    key_cols = [quote_name(name) for name in keys]
    values_sql = f"struct({', '.join(map(quote_name, order_cols))})"
    null_key_sql = " OR ".join(f"{name} IS NULL" for name in key_cols)
    salt_sql = "spark_partition_id()" if spread else "0"
    return (
        rows.selectExpr(
            *key_cols,
            f"IF({null_key_sql}, NULL, {values_sql}) AS _version",
            f"IF({null_key_sql}, {values_sql}, NULL) AS _keyless",
            f"IF({null_key_sql}, {salt_sql}, NULL) AS _lane",
        )
        .groupBy(*key_cols, "_lane", "_keyless")
        .agg(F.max("_version").alias("_version"), count("_lane").alias("_copies"))
        .selectExpr(
            *key_cols,
            "coalesce(_version, _keyless) AS _row",
            "explode(array_repeat(true, greatest(int(_copies), 1))) AS _copy",
        )
        .selectExpr(
            *(("" if name in keys else "_row.") + quote_name(name) for name in columns)
        )
    )


def max_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, including null keys, with each column's independent maximum."""
    max_exprs = [
        F.max(quote_name(name)).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*max_exprs) if max_exprs else rows.distinct()
