"""Compact n-gram serialization for the shuffle: one compressed row holds many n-grams of a bucket."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from tillhouse.llm.texts import sizes_to_offsets, run_boundaries, sort_with_indices

KEY_BITS, TAG_BITS = 48, 40
# A key's low bits (tail) share a 64-bit word with the tag. Its high bits (head) select the bucket.
_TAIL_BITS = 64 - TAG_BITS
_HEAD_BITS = KEY_BITS - _TAIL_BITS
_TAIL_MASK = (1 << _TAIL_BITS) - 1
# N-grams with equal keys are assigned to the same bucket unless their "spread" flag is set.
GRAM_DTYPE = np.dtype(
    {
        "names": ["key", "tag", "length", "start", "pair", "spread"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<u2", "?"],
    }
)
PACKED_GRAMS_SCHEMA = "bucket long, size long, grams binary"


def pack_grams(grams: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialize n-grams into ``PACKED_GRAMS_SCHEMA`` rows, range-partitioned into buckets by key.

    N-grams flagged ``spread`` go to an arbitrary negative bucket. The high-entropy bits of each
    n-gram take 12 bytes. The remaining fields are small integers and are compressed: the
    delta-encoded key prefix, and the upper bytes of the length and the start offset.
    """
    keys = grams["key"].copy()
    lengths = grams["length"].copy()
    starts = grams["start"] + 1
    prefixes, order = sort_with_indices(
        keys >> _TAIL_BITS | grams["spread"] << _HEAD_BITS
    )
    packed64 = (grams["tag"] << _TAIL_BITS | keys & _TAIL_MASK).take(order)
    packed32 = (grams["pair"] | (lengths & 255) << 16 | starts << 24).take(order)
    bucket_ids = prefixes * num_buckets >> _HEAD_BITS
    bounds = run_boundaries(np.minimum(bucket_ids, num_buckets, out=bucket_ids))
    small_fields = np.empty((3, len(grams)), np.uint32)
    small_fields[0, 1:] = np.diff(prefixes)
    small_fields[0, bounds[:-1]] = 0
    small_fields[1], small_fields[2] = (lengths >> 8).take(order), (starts >> 8).take(
        order
    )
    rows = []
    for lo, hi in pairwise(bounds.tolist()):
        payload = b"".join(
            [
                prefixes[lo : lo + 1],
                packed64[lo:hi],
                packed32[lo:hi],
                _compress_small_fields(small_fields[:, lo:hi]),
            ]
        )
        bucket_id = (
            int(bucket_ids[lo])
            if bucket_ids[lo] < num_buckets
            else -1 - xxh32_intdigest(payload)
        )
        rows.append((bucket_id, hi - lo, payload))
    return pa.record_batch(list(map(list, zip(*rows))), ["bucket", "size", "grams"])


def unpack_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one n-gram array per bucket from ``PACKED_GRAMS_SCHEMA`` rows sorted by bucket."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        _, sizes, payloads = zip(*bucket_rows)
        grams = np.empty(sum(sizes), GRAM_DTYPE)
        for (lo, hi), payload in zip(
            pairwise(sizes_to_offsets(sizes).tolist()), payloads
        ):
            _decompress_small_fields(grams[lo:hi], payload)
        yield grams


def _compress_small_fields(fields: np.ndarray) -> bytes:
    """Return the integer width in bytes, then the fields, compressed separately if large enough."""
    fields = fields.astype(np.min_scalar_type(fields.max()))
    parts = fields if fields.shape[1] >= 256 else [fields.ravel()]
    return b"".join(
        [bytes([fields.itemsize]), *(pa.compress(part, "zstd") for part in parts)]
    )


def _decompress_small_fields(grams: np.ndarray, payload: bytes) -> None:
    num_grams = len(grams)
    raw_end = 8 + 12 * len(grams)
    packed64 = np.frombuffer(payload, "<u8", num_grams, 8)
    packed32 = np.frombuffer(payload, "<u4", num_grams, 8 + packed64.nbytes)
    small_fields = pa.decompress(
        payload[raw_end + 1 :], 3 * num_grams * payload[raw_end], "zstd"
    )
    deltas, lengths, starts = (
        np.frombuffer(small_fields, f"<u{payload[raw_end]}")
        .reshape(3, -1)
        .astype(np.uint32)
    )
    first_prefix = int.from_bytes(payload[:8], "little")
    grams["spread"], deltas[0] = divmod(first_prefix, 1 << _HEAD_BITS)
    grams["key"] = deltas.cumsum(dtype=np.uint64) << _TAIL_BITS | packed64 & _TAIL_MASK
    grams["tag"], grams["pair"] = packed64 >> _TAIL_BITS, packed32
    grams["length"] = lengths << 8 | packed32 >> 16 & 255
    grams["start"] = (starts << 8 | packed32 >> 24) - 1
