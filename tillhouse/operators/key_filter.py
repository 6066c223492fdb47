"""Filter rows by a key set of any size without shuffling the rows.

The keys are aggregated into a bounded-size Bloom filter, which is broadcast. It has no false
negatives, but its false positive rate grows as it fills, so it must be followed by an exact match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.functions.columns import named
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.scratch import materialize

# Filter size in 64-bit words. The false positive rate is about 10% at 7 million keys.
_WORDS = 2**19
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df`` (null-safe), plus possible false positives."""
    key_hash = _key_hash(rows, keys)
    return _split(rows, key_hash, _build_bloom_filter(keys_df.select(key_hash)))[0]


def split_key_conflicts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return possibly conflicting existing rows, possibly conflicting incoming rows, and the rest.

    Rows conflict if they share a key (null-safe) and at least one is incoming. Rows with the same
    key are either all conflict candidates or all conflict-free. Only hashes are shuffled, and the
    candidates are materialized under ``scratch_dir``.
    """
    sides = list(enumerate((existing_df, incoming_df)))
    union_df = union_by_name(
        rows.withColumn("_new", lit(is_new)) for is_new, rows in sides
    )
    key_hash = _key_hash(union_df, keys)
    has_conflict = ((count("*") > 1) & (F.max("_new") > 0)).alias("_contested")
    bloom_filter = _build_bloom_filter(
        union_df.groupBy(key_hash).agg(has_conflict).filter("_contested")
    )
    candidates_df, conflict_free_df = _split(
        union_df, key_hash, materialize(bloom_filter, scratch_dir)
    )
    candidates_df = materialize(candidates_df, scratch_dir)
    side_dfs = (
        candidates_df.filter(f"_new = {is_new}").select(*map(named, rows.columns))
        for is_new, rows in sides
    )
    return *side_dfs, conflict_free_df.drop("_new")


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(
        *(named(key).cast(reference_df.schema[key].dataType) for key in keys)
    ).alias("_hash")


def _word() -> Column:
    return pmod("_hash", lit(_WORDS))


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(_word().alias("_word")).agg(
        bit_or(expr(_BLOOM_MASK_SQL)).alias("_bits")
    )


def _split(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    probed_df = rows.select("*", key_hash).join(
        broadcast(bloom_filter), _word() == col("_word"), "left"
    )
    might_match = expr(f"(({_BLOOM_MASK_SQL}) & ~nvl(_bits, 0L)) = 0")
    return tuple(
        probed_df.filter(cond).drop("_hash", "_word", "_bits")
        for cond in (might_match, ~might_match)
    )
