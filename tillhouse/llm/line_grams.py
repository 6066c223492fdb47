"""Candidate generation for near-duplicate lines using character n-gram fingerprints.

A word-level SimHash misses short lines, text without spaces and lines with several changed words.
However, ``k`` edits split a line into ``k + 1`` substrings shared with the other line, and by the
pigeonhole principle one of them is long. Lines of up to 24 characters use n-grams short enough that
similar lines always share one. Longer lines use longer n-grams so that unrelated lines rarely
collide; a similar pair can be missed if its edits are both numerous and spread over the whole line.

A boilerplate phrase would group all long lines that contain it. Lines sharing a frequent n-gram are
therefore subdivided by a second n-gram from a distant part of the line, chosen separately for each
first n-gram.

A line's n-grams take several times the space of its text, so they are shuffled in packed form with
truncated hashes, in passes that each release their disk space before the next. N-grams of different
sizes never match, so the long ones get their own pass and are not hashed twice. Hash collisions
only add candidates, which are verified by edit distance like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.gram_hashes import (
    ANY_POSITION,
    GRAMS_PER_SIZE,
    LONG_GRAM_SIZES,
    SHORT_GRAM_SIZES,
    GramBatch,
    hash_grams,
)
from tillhouse.llm.gram_packs import (
    GRAM_DTYPE,
    KEY_BITS,
    PACKED_GRAMS_SCHEMA,
    TAG_BITS,
    pack_grams,
    unpack_grams,
)
from tillhouse.llm.line_similarity import (
    allowed_edits,
    digests_of,
    normalize_text_lines,
)
from tillhouse.llm.links import union_pairs
from tillhouse.llm.texts import (
    DEFAULT_CHUNK_SIZE,
    split_batches,
    splitmix64,
    run_boundaries,
    sort_with_indices,
)
from tillhouse.sources.scratch import materialize, releasing_shuffles

_HOT_KEY_MIN_COUNT = 9
# Sample one in this many documents. N-grams that are frequent even in the sample are hot keys:
# they are spread across tasks, and all of their lines are kept.
_SAMPLING_INTERVAL = 64
# Maximum number of hot keys to broadcast. Any other key is rare enough to process in one task.
_MAX_HOT_KEYS = 1 << 21
_PAIR_BITS = 16
_BYTES_PER_GRAM = 13
_GRAMS_PER_BUCKET = 1 << 19
_GRAMS_PER_PACK_BATCH = 1 << 20
_SEEN_LINES_CACHE_SIZE = 1 << 18


def build_gram_cells(
    keyed_df: DataFrame,
    lines_df: DataFrame,
    similarity: float,
    pass_bytes: int,
    scratch: str,
) -> DataFrame:
    """Return ``(cell, tag)`` rows that group lines which could be aligned on a shared n-gram.

    ``keyed_df`` has ``document`` and ``text`` columns. ``lines_df`` has each normalised line's
    ``length``, and the text of short lines in ``short``. N-grams estimated to exceed ``pass_bytes``
    are processed in two passes. Lines are identified by ``line_tag``. Cells may overlap, and the
    result may contain duplicate rows.
    """
    spark, cell_dfs = keyed_df.sparkSession, []
    hot_keys_broadcast = spark.sparkContext.broadcast(
        _find_hot_keys(keyed_df, similarity)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = {
        LONG_GRAM_SIZES: keyed_df.select(col("text").cast("binary")),
        SHORT_GRAM_SIZES: lines_df.select("short").dropna(),
    }
    gram_counts = lines_df.agg(
        *(_estimate_gram_count(gram_sizes, similarity) for gram_sizes in sources)
    ).first()

    def build_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams in unpack_grams(batches):
            if grams["spread"][0]:
                yield pa.record_batch(
                    [grams["key"].copy(), grams["tag"].copy()], ["cell", "tag"]
                )
            else:
                yield _build_candidate_cells(grams, similarity)

    def run_pass(
        gram_sizes: tuple, gram_count: int, pass_index: int, num_passes: int
    ) -> DataFrame:
        num_buckets = max(
            gram_count // (num_passes * _GRAMS_PER_BUCKET), 4 * num_partitions
        )

        def hash_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_hot_key = _build_membership_test(hot_keys_broadcast.value)
            gram_batches = _iter_gram_batches(batches, gram_sizes, similarity)
            return _pack_in_batches(
                (_records(g, is_hot_key, pass_index, num_passes) for g in gram_batches),
                num_buckets,
            )

        packed_df = sources[gram_sizes].mapInArrow(hash_and_pack, PACKED_GRAMS_SCHEMA)
        sorted_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
        return materialize(
            sorted_df.mapInArrow(build_partition_cells, "cell long, tag long"), scratch
        )

    with releasing_shuffles(spark):
        for gram_sizes, gram_count in zip(sources, gram_counts):
            num_passes = 1 if gram_count * _BYTES_PER_GRAM <= pass_bytes else 2
            cell_dfs += [
                run_pass(gram_sizes, gram_count, pass_index, num_passes)
                for pass_index in range(num_passes)
            ]
    hot_keys_broadcast.unpersist()
    return reduce(DataFrame.union, cell_dfs)


def line_tag() -> Column:
    """Return the leading bits of a line's ``digest``. Lines with the same tag share their cells."""
    return shiftrightunsigned("digest", 64 - TAG_BITS)


def _estimate_gram_count(gram_sizes: tuple, similarity: float) -> Column:
    """Estimate the total number of n-grams of the given sizes across all lines."""
    length = col("length")
    uses_size = [
        ((length > lower * similarity) & (length <= upper)).cast("long")
        for lower, upper, _ in gram_sizes
    ]
    return coalesce(
        F.sum(sum(uses_size) * least(length + 1, lit(GRAMS_PER_SIZE))), lit(0)
    )


def _find_hot_keys(keyed_df: DataFrame, similarity: float) -> np.ndarray:
    """Return the sorted keys of n-grams and n-gram pairs shared by too many lines for one task."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in _iter_gram_batches(
            batches, SHORT_GRAM_SIZES + LONG_GRAM_SIZES, similarity
        ):
            for keys in (grams.keys, grams.pairs):
                yield pa.record_batch([keys, grams.tags], ["key", "tag"])

    sample_df = keyed_df.filter(xxhash64("document") % _SAMPLING_INTERVAL == 0).select(
        col("text").cast("binary")
    )
    keys_df = sample_df.mapInArrow(extract_keys, "key long, tag long").distinct()
    hot_keys_df = (
        keys_df.groupBy("key").count().filter(col("count") >= _HOT_KEY_MIN_COUNT)
    )
    top_keys_df = hot_keys_df.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS)
    return np.sort(top_keys_df.select("key").toArrow()["key"].to_numpy())


def _iter_gram_batches(
    batches: Iterator[pa.RecordBatch], gram_sizes: tuple, similarity: float
) -> Iterator[GramBatch]:
    """Yield the hashed n-grams of each text's lines, skipping recently seen lines."""
    seen_digests = set()
    for chunk in split_batches(batches, 0, DEFAULT_CHUNK_SIZE):
        lines = normalize_text_lines(chunk.column(0).to_pylist())
        new_lines = {
            digest: line
            for digest, line in zip(digests_of(lines).tolist(), lines)
            if digest not in seen_digests
        }
        if len(seen_digests) > _SEEN_LINES_CACHE_SIZE:
            seen_digests.clear()
        seen_digests.update(new_lines)
        yield from hash_grams(list(new_lines.values()), gram_sizes, similarity)


def _records(
    grams: GramBatch, is_hot_key: Callable, pass_index: int, num_passes: int
) -> np.ndarray:
    """Build the ``GRAM_DTYPE`` records for one pass. Hot n-grams are keyed by their pair hash."""
    records = np.empty(len(grams.keys), GRAM_DTYPE)
    records["key"] = keys = np.where(is_hot_key(grams.keys), grams.pairs, grams.keys)
    records["tag"], records["pair"] = grams.tags, grams.pairs >> KEY_BITS - _PAIR_BITS
    records["length"], records["start"] = grams.lengths, grams.starts
    records["spread"] = is_hot_key(grams.pairs)
    return (
        records
        if num_passes == 1
        else records.compress(keys % num_passes == pass_index)
    )


def _pack_in_batches(
    record_arrays: Iterator[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack records in large batches, buffering them as raw bytes, which NumPy copies much faster."""
    buffer = bytearray()
    for records in record_arrays:
        buffer.extend(records.view(np.uint8))
        if len(buffer) >= _GRAMS_PER_PACK_BATCH * GRAM_DTYPE.itemsize:
            yield pack_grams(np.frombuffer(buffer, GRAM_DTYPE), num_buckets)
            buffer = bytearray()
    if buffer:
        yield pack_grams(np.frombuffer(buffer, GRAM_DTYPE), num_buckets)


def _build_membership_test(
    sorted_keys: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test for ``sorted_keys``. A low-bits bitmap rejects most non-members."""
    bitmap = np.zeros(8 << len(sorted_keys).bit_length(), bool)
    bitmap[sorted_keys & len(bitmap) - 1] = True

    def contains(keys: np.ndarray) -> np.ndarray:
        found = bitmap.take(keys & len(bitmap) - 1)
        candidate_indices = np.flatnonzero(found)
        nearest = sorted_keys.take(
            sorted_keys.searchsorted(keys[candidate_indices]), mode="clip"
        )
        found[candidate_indices] = nearest == keys[candidate_indices]
        return found

    return contains


def _filter_shared_keys(records: np.ndarray) -> np.ndarray:
    """Return records whose key occurs more than once, deduplicated by key and line, in key order."""
    keys = records["key"].copy()
    keys, order = sort_with_indices(keys - keys.min())
    same_key = np.pad(keys[1:] == keys[:-1], 1)
    shared = records.take(order.compress(same_key[1:] | same_key[:-1]))
    hashes = splitmix64(shared["key"].view(np.uint64)).view(np.int64) ^ shared["tag"]
    hashes, order = sort_with_indices(hashes & (1 << 63 - len(hashes).bit_length()) - 1)
    collisions = np.flatnonzero(hashes[1:] == hashes[:-1])
    earlier = shared.take(order[collisions])
    later = shared.take(order[collisions + 1])
    keep_mask = np.ones(len(shared), bool)
    keep_mask[order[collisions + 1]] = (earlier["key"] != later["key"]) | (
        earlier["tag"] != later["tag"]
    )
    return shared.compress(keep_mask)


def _build_candidate_cells(records: np.ndarray, similarity: float) -> pa.RecordBatch:
    """Group lines that share an n-gram into cells, unless aligning on it exceeds the edit limit."""
    shared = _filter_shared_keys(records)
    group_sizes = np.diff(run_boundaries(shared["key"]))
    group_ids = np.repeat(np.arange(len(group_sizes)) << _PAIR_BITS, group_sizes)
    group_ids |= shared["pair"] * np.repeat(
        group_sizes >= _HOT_KEY_MIN_COUNT, group_sizes
    )
    group_ids, rows = sort_with_indices(group_ids)
    group_sizes = np.diff(run_boundaries(group_ids))
    rows, group_sizes = (
        rows.compress(np.repeat(group_sizes > 1, group_sizes)),
        group_sizes[group_sizes > 1],
    )
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    lengths = shared["length"][rows]
    rows = rows[
        sort_with_indices(group_ids * (int(lengths.max(initial=0)) + 1) + lengths)[1]
    ]
    tags, lengths, starts = (shared[name][rows] for name in ("tag", "length", "start"))
    max_edits = allowed_edits(lengths, similarity).astype(np.int32)
    # Each group is sorted by length, so a line's possible matches follow it contiguously.
    roots = np.arange(len(rows))
    left = np.flatnonzero(group_ids[1:] == group_ids[:-1])
    has_next = np.append(group_ids[1:] == group_ids[:-1], False)
    for step in count(1):
        left = left.compress(
            lengths[step:][left] - lengths[left] <= max_edits[step:][left]
        )
        if not len(left):
            break
        right = left + step
        left_starts = starts[left]
        right_starts = starts[right]
        shift = np.where(
            np.minimum(left_starts, right_starts) == ANY_POSITION,
            0,
            right_starts - left_starts,
        )
        can_align = (
            abs(shift) + abs(lengths[right] - lengths[left] - shift) <= max_edits[right]
        )
        roots = union_pairs(roots, left[can_align], right[can_align])
        left = left.compress(has_next[right])
    # Cells with the same members get the same ID, so they are verified only once.
    cell_ids = np.zeros(len(rows), np.int64)
    np.add.at(cell_ids, roots, splitmix64(tags.view(np.uint64)).view(np.int64))
    is_linked = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        [cell_ids[roots[is_linked]], tags[is_linked]], ["cell", "tag"]
    )
