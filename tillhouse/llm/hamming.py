"""An exact self-join of 64-bit fingerprints on Hamming distance.

If the bits are split into ``radius + k`` blocks, two fingerprints within the radius agree on at
least ``k`` of them (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
Spark shuffles the fingerprints into buckets keyed by those blocks, and splits oversized buckets the
same way on their remaining bits. Each task splits its larger buckets once more, without a shuffle,
and uses bit slicing to compute 64 distances at a time. The join returns groups rather than pairs,
so the output is no larger than the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    map_from_arrays,
    size,
    xxhash64,
)

from tillhouse.llm.links import union_pairs
from tillhouse.llm.texts import (
    to_list_array,
    split_batches,
    coalesce_batches,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_boundaries,
    chunk_ranges,
    sort_with_indices,
)
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize

_ALL_BITS_MASK = np.uint64(2**64 - 1)
# "bits" comes first so that most sort comparisons are decided by the first column.
_BUCKET_KEYS = ["bits", "mask"]
_MEMBERS_PER_BATCH = 1 << 16
_ROWS_PER_LIST_BATCH = 1 << 19
_BLOCKS_PER_BATCH = 1 << 15
# Up to this bucket size, an all-pairs comparison is faster than splitting the bucket.
_MAX_ALL_PAIRS_SIZE = 128


def find_hamming_groups(
    fingerprints_df: DataFrame,
    radius: int,
    scratch_dir: str,
    key_blocks: int = 2,
    bucket_limit: int = 8192,
    max_splits: int | None = None,
) -> DataFrame:
    """Return ``(cell, root, fingerprint)`` rows where fingerprints within ``radius`` share a cell.

    ``fingerprints_df`` must have distinct values in its ``fingerprint`` column and is scanned
    several times. A cell is a group connected by distances of at most ``radius``, and ``root`` is
    one of its members. Cells may overlap, and cells with the same members have the same ID. If
    ``max_splits`` is set, a bucket that still exceeds ``bucket_limit`` after that many splits
    becomes a single cell without being compared, so the caller must verify the distances.
    """
    if not 0 <= radius <= 16:
        raise ValueError("radius must be from 0 to 16")
    bucket_limit = max(bucket_limit, 2 << radius)
    masks = [
        sum(key)
        for key in combinations(_split_into_masks(-1, radius + key_blocks), key_blocks)
    ]
    keyed_df = fingerprints_df.select(
        "fingerprint", explode(_long_array_literal(masks)).alias("mask")
    )
    cell_dfs = []
    for num_splits in count():
        keyed_df = keyed_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes_df = keyed_df.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("n"), F.min("fingerprint").alias("root")
        )
        hot_keys_df = materialize(
            bucket_sizes_df.filter(col("n") > bucket_limit).drop("n"), scratch_dir
        )
        if hot_keys_df.isEmpty():
            cell_dfs.append(_compare_within_buckets(keyed_df, radius))
            break
        joined_df = materialize(
            salted_join(keyed_df, hot_keys_df, _BUCKET_KEYS, "fingerprint"), scratch_dir
        )
        cell_dfs.append(
            _compare_within_buckets(joined_df.filter("root IS NULL"), radius)
        )
        skewed_df = joined_df.filter("root IS NOT NULL")
        if num_splits == max_splits:
            cell_dfs.append(
                skewed_df.select(
                    xxhash64(*_BUCKET_KEYS).alias("cell"), "root", "fingerprint"
                )
            )
            break
        masks = [row.mask for row in hot_keys_df.select("mask").distinct().collect()]
        child_masks = [
            _long_array_literal(
                [mask | block for block in _split_into_masks(~mask, radius + 1)]
            )
            for mask in masks
        ]
        child_masks_col = map_from_arrays(
            _long_array_literal(masks), array(*child_masks)
        )[col("mask")]
        keyed_df = skewed_df.select(
            "fingerprint", explode(child_masks_col).alias("mask")
        ).distinct()
    return reduce(DataFrame.union, cell_dfs)


def _split_into_masks(free_bits: int, num_masks: int) -> list[int]:
    """Distribute the set bits of ``free_bits`` round-robin across ``num_masks`` masks."""
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    return [sum(bits[offset::num_masks]) for offset in range(num_masks)]


def _long_array_literal(masks: list[int]) -> Column:
    signed = [(mask + 2**63) % 2**64 - 2**63 for mask in masks]
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _compare_within_buckets(rows: DataFrame, radius: int) -> DataFrame:
    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 0, _MEMBERS_PER_BATCH):
            members = chunk.column(0).flatten().to_numpy()
            bucket_sizes = chunk.column(0).value_lengths().to_numpy()
            roots = np.arange(len(members))
            for left, right in find_pairs_in_buckets(members, bucket_sizes, radius):
                roots = union_pairs(roots, left, right)
            cell_ids = np.zeros(len(members), np.int64)
            np.add.at(
                cell_ids, roots, splitmix64(members.view(np.uint64)).view(np.int64)
            )
            has_match = np.bincount(roots)[roots] > 1
            columns = [
                cell_ids[roots[has_match]],
                members[roots[has_match]],
                members[has_match],
            ]
            yield pa.record_batch(columns, ["cell", "root", "fingerprint"])

    schema = "bits long, mask long, members array<long>"
    preaggregated_df = rows.select(*_BUCKET_KEYS, "fingerprint").mapInArrow(
        _preaggregate_by_bucket, schema
    )
    buckets_df = preaggregated_df.groupBy(*_BUCKET_KEYS).agg(
        flatten(collect_list("members")).alias("members")
    )
    candidates_df = buckets_df.filter(size("members") > 1).select("members")
    return candidates_df.mapInArrow(
        find_components, "cell long, root long, fingerprint long"
    )


def _preaggregate_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group a task's fingerprints into per-bucket lists, so Spark has far fewer rows to sort."""
    for batch in coalesce_batches(batches, _ROWS_PER_LIST_BATCH):
        bits, masks, members = (column.to_numpy() for column in batch.columns)
        hashes = splitmix64(splitmix64(bits.view(np.uint64)) ^ masks.view(np.uint64))
        order = sort_with_indices(hashes >> np.uint64(32))[1]
        bounds = run_boundaries(bits[order], masks[order])
        first_rows = order[bounds[:-1]]
        member_lists = to_list_array(members[order], np.diff(bounds))
        yield pa.record_batch(
            [bits[first_rows], masks[first_rows], member_lists],
            [*_BUCKET_KEYS, "members"],
        )


def find_pairs_in_buckets(
    members: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs within ``radius``. Pairs may be duplicated."""
    for indexes, split_sizes in _split_large_buckets(members, bucket_sizes, radius):
        for left, right in close_pairs(
            members[indexes], np.repeat(np.cumsum(split_sizes), split_sizes), radius
        ):
            yield indexes[left], indexes[right]


def _split_large_buckets(
    members: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member indexes grouped by bucket, along with the sizes of those buckets.

    A large bucket is split on the bits in which its members differ. A dense cluster is not split,
    since most of its members would collide again in every split.
    """
    bucket_starts = sizes_to_offsets(bucket_sizes)[:-1]
    unsplit = bucket_sizes <= _MAX_ALL_PAIRS_SIZE
    if len(large_buckets := np.flatnonzero(~unsplit)):
        counts = bucket_sizes[large_buckets].astype(np.int64)
        indexes = concat_ranges(bucket_starts[large_buckets], counts)
        starts = sizes_to_offsets(counts)[:-1]
        fingerprints = members[indexes].view(np.uint64)
        bucket_ids = np.repeat(np.arange(len(large_buckets)), counts)
        varying_bits = np.bitwise_or.reduceat(
            fingerprints, starts
        ) ^ np.bitwise_and.reduceat(fingerprints, starts)
        varying_bits, inverse = np.unique(varying_bits, return_inverse=True)
        block_masks = np.array(
            [_split_into_masks(bits, radius + 1) for bits in varying_bits.tolist()],
            np.uint64,
        )
        splits, pair_counts = [], 0
        for block_mask in block_masks[inverse].T:
            # A hash collision only merges two sub-buckets, so no pairs are missed.
            hashes = (
                splitmix64(fingerprints & np.repeat(block_mask, counts))
                >> np.uint64(32)
            ).view(np.int64)
            keys, order = sort_with_indices(bucket_ids << 32 | hashes)
            bounds = run_boundaries(keys)
            splits.append((indexes[order], bounds[:-1], np.diff(bounds)))
            pair_counts += np.bincount(bucket_ids[bounds[:-1]], np.diff(bounds) ** 2)
        unsplit[large_buckets] = is_dense = 2 * pair_counts >= counts**2
        for sorted_indexes, starts, split_sizes in splits:
            selected = np.flatnonzero((split_sizes > 1) & ~is_dense[bucket_ids[starts]])
            yield sorted_indexes[
                concat_ranges(starts[selected], split_sizes[selected])
            ], split_sizes[selected]
    yield concat_ranges(bucket_starts[unsplit], bucket_sizes[unsplit]), bucket_sizes[
        unsplit
    ]


def close_pairs(
    members: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose members are within ``radius``."""
    planes = _to_bit_planes(members)
    next_indexes = np.arange(1, len(members) + 1)
    block_counts = np.where(
        next_indexes < ends, (ends - 1) // 64 - next_indexes // 64 + 1, 0
    )
    for start, end in chunk_ranges(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(np.arange(start, end), block_counts[start:end])
        blocks = concat_ranges(next_indexes[start:end] // 64, block_counts[start:end])
        skip_low = np.maximum(probes + 1 - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (blocks + 1) - ends[probes], 0).astype(np.uint64)
        lane_masks = (_ALL_BITS_MASK << skip_low) & (_ALL_BITS_MASK >> skip_high)
        matched, lane_masks = _find_lanes_within_radius(
            planes, members[probes], blocks, lane_masks, radius
        )
        row, lane = np.nonzero(_bits(lane_masks))
        yield probes[matched[row]], 64 * blocks[matched[row]] + lane


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(members: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[p, b]`` holds bit p of block b's 64 members, one per lane."""
    columns = np.ascontiguousarray(_bits(np.pad(members, (0, -len(members) % 64))).T)
    return np.packbits(columns, axis=1, bitorder="little").view(np.uint64)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block, returning the matching probes' indexes and lane masks.

    The 64 distance counters are bit-sliced, with one word per binary digit. They are initialized
    to overflow as soon as the distance exceeds the radius, and a comparison is pruned once all of
    its lanes have overflowed.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = (1 << num_digits) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_BITS_MASK * np.uint64(bias >> d & 1))
        for d in range(num_digits)
    ]
    probe_indexes = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p].take(blocks) ^ (probes << (63 - p) >> 63).view(np.uint64)
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds both planes to the lowest digit and produces a single carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks &= ~carry
        if plane % 8 == 6 and not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probe_indexes, probes, blocks, lane_masks, *counter = (
                values[active]
                for values in (probe_indexes, probes, blocks, lane_masks, *counter)
            )
            if not len(active):
                break
    return probe_indexes, lane_masks
