"""Upserts with SQL ``MERGE`` semantics.

Matched target rows are updated with all values from their source row, unmatched source rows are
inserted, and unmatched target rows are unchanged. A key containing a null never matches. If
multiple source rows match one target key, nothing is written and ``AmbiguousUpsertError`` is
raised. To avoid this, pass ordering columns as ``newest_by`` to keep the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    element_at,
    explode,
    lit,
    sequence,
)

from tillhouse.functions.columns import any_null, named
from tillhouse.operators.joins import lookup_join, split_by_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.catalog import rewrite_table
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import cached, materialize
from tillhouse.sources.tables import Progress


class AmbiguousUpsertError(ValueError):
    """Raised when multiple source rows match one target row. ``conflicts`` lists all such keys."""

    def __init__(self, table: str, example: dict, conflicts: DataFrame):
        super().__init__(
            f"Several incoming rows match one row of {table}, such as {example}"
        )
        self.conflicts = conflicts


def upsert(
    table: KeyedTable,
    source_df: DataFrame,
    *,
    newest_by: Sequence[str] | None = None,
    progress: Progress | None = None,
) -> None:
    """Merge ``source_df`` into the table on its keys, creating the table from the first batch.

    Without ``progress``, replaying a batch inserts its null-key rows again.
    """
    if newest_by is not None:
        source_df = latest_per_key(source_df, table.keys, newest_by)
    if table.marker().folders:
        table.merge(
            source_df,
            lambda *dfs: _merge_matched_rows(table.name, *dfs, table.keys),
            progress,
        )
    else:
        table.replace(source_df, progress)


def upsert_with_outcomes(table: KeyedTable, source_df: DataFrame) -> DataFrame:
    """Upsert into an existing table and return its rows with an ``outcome`` column.

    The outcome is ``updated``, ``inserted`` or ``kept``, and is not persisted.
    """
    keys, before_df, source_df = table.keys, table.read(), materialize(source_df)
    upsert(table, source_df)
    after_df = table.read()
    has_null_key = any_null(keys)
    tagged_df = union_by_name(
        df.withColumn("_side", lit(bit)) for bit, df in ((1, before_df), (2, source_df))
    )
    flags_df = (
        tagged_df.filter(~has_null_key)
        .groupBy(*keys)
        .agg(bit_or("_side").alias("_side"))
    )
    result_df = union_by_name(
        [
            lookup_join(after_df.filter(~has_null_key), flags_df, keys),
            tagged_df.filter(has_null_key),
        ]
    )
    outcome = element_at(lit(["kept", "inserted", "updated"]), col("_side"))
    return result_df.select(*map(named, after_df.columns), outcome.alias("outcome"))


def upsert_by_name(
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    newest_by: Sequence[str] | None = None,
) -> None:
    """Upsert into any file-based catalog table, creating it from the first batch if needed.

    The table keeps its schema, format and partitioning, and ``source_df`` must have all its
    columns. There is no mapping from keys to files, so the table is rewritten in full; use a
    ``KeyedTable`` for frequent small batches.
    """
    if not keys:
        raise ValueError(f"{name} needs at least one key column to be merged into")
    if newest_by is not None:
        source_df = latest_per_key(source_df, keys, newest_by)
    if not source_df.sparkSession.catalog.tableExists(name):
        source_df.write.saveAsTable(name, "parquet")
        return
    target_df = source_df.sparkSession.table(name)
    with cached(
        source_df.select(*map(named, target_df.columns)).to(target_df.schema)
    ) as aligned_df:
        matched_df, unmatched_df = split_by_keys(
            target_df, aligned_df, keys, aligned_df.count()
        )
        rewrite_table(
            name,
            unmatched_df.unionByName(
                _merge_matched_rows(name, matched_df, aligned_df, keys)
            ),
        )


def find_ambiguous_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return target keys that match multiple source rows.

    ``batch_rows`` counts the source rows for each key, and ``distinct_versions`` the distinct ones.
    """
    versions = source_df.filter(~any_null(keys)).groupBy(*map(named, source_df.columns))
    return (
        versions.agg(count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(F.sum("_rows").alias("batch_rows"), count("*").alias("distinct_versions"))
        .filter(col("batch_rows") > 1)
        .join(target_df.select(*keys).distinct(), list(keys), "left_semi")
    )


def _merge_matched_rows(
    name: str, matched_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that replace the target rows whose keys, including nulls, are in the source.

    A single aggregation over the key columns finds matched keys with duplicates on either side.
    Usually there are none, and the source rows need no join.
    """
    has_null_key = any_null(keys)
    sides = {"_stored": matched_df, "_incoming": source_df}
    key_dfs = (
        df.filter(~has_null_key).select(*keys, lit(1).alias(s))
        for s, df in sides.items()
    )
    counts_df = (
        union_by_name(key_dfs)
        .groupBy(*keys)
        .agg(*(count(side).alias(side) for side in sides))
    )
    duplicates_df = counts_df.filter(
        "least(_stored, _incoming) > 0 AND greatest(_stored, _incoming) > 1"
    )
    top_duplicate = duplicates_df.orderBy(desc("_incoming")).first()
    result_dfs = [matched_df.filter(has_null_key), source_df]
    if top_duplicate is None:
        return union_by_name(result_dfs)
    if top_duplicate["_incoming"] > 1:
        example = dict(zip(keys, top_duplicate))
        raise AmbiguousUpsertError(
            name, example, find_ambiguous_keys(matched_df, source_df, keys)
        )
    multi_match_df = lookup_join(source_df, duplicates_df, keys, "inner")
    extra_copies_df = multi_match_df.withColumn(
        "_stored", explode(sequence(lit(2), "_stored"))
    )
    return union_by_name([*result_dfs, extra_copies_df.drop(*sides)])
