"""Bottom-k MinHash sketches of each line's character n-grams, with n chosen by line length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.gram_packs import KEY_BITS, TAG_BITS
from tillhouse.llm.line_similarity import digests_of
from tillhouse.llm.texts import (
    DEFAULT_CHUNK_SIZE,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_boundaries,
    chunk_ranges,
)

# Each entry is (min_length, max_length, gram_size). At a similarity of 0.8 or more, a pair uses
# gram_size if its longer line has min_length < length <= max_length.
SHORT_LINE_THRESHOLD = 128
SHORT_GRAM_SIZES = (
    (0, 24, 4),
    (24, 40, 7),
    (40, 64, 10),
    (64, SHORT_LINE_THRESHOLD, 13),
)
LONG_GRAM_SIZES = ((SHORT_LINE_THRESHOLD, inf, 17),)
GRAMS_PER_SIZE = 48
ANY_POSITION = -1
_LINE_PADDING = b"\n\n"
# Expected number of n-grams below a line's hash cutoff, which is in 128ths of the hash range.
_NUM_RANKED_GRAMS = 68
_NO_CUTOFF = 128
_WINDOWS_PER_BATCH = 1 << 15


class GramBatch(NamedTuple):
    """Per n-gram: key, key combined with a distant n-gram, line tag, line length and start offset."""

    keys: np.ndarray
    pairs: np.ndarray
    tags: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def count_chars(lines: pa.BinaryArray) -> np.ndarray:
    """Return the length of each normalized line in characters."""
    return pc.utf8_length(lines.view(pa.string())).to_numpy()


def hash_grams(
    lines: list[bytes], gram_sizes: tuple, similarity: float
) -> Iterator[GramBatch]:
    """Yield each line's distinct lowest-hash n-grams, in every size a matching line could use."""
    lengths = count_chars(pa.array(lines, pa.binary()))
    scale = 1 if similarity >= 0.8 else similarity / (1 - similarity) / 4
    for min_length, max_length, gram_size in gram_sizes:
        gram_size = max(int(gram_size * scale), 1)
        pending = (lengths > min_length * similarity) & (lengths <= max_length)
        # The few lines with too few distinct n-grams below the cutoff are retried without one.
        for num_ranked in (_NUM_RANKED_GRAMS, inf):
            texts = list(compress(lines, pending.tolist()))
            indexes = np.flatnonzero(pending)
            for batch in _iter_batch_slices(lengths[indexes]):
                grams, done = _select_min_hash_grams(
                    texts[batch],
                    lengths[indexes[batch]],
                    gram_size,
                    num_ranked,
                    min_length > 0,
                )
                pending[indexes[batch]] = ~done
                yield grams


def _iter_batch_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Yield cache-sized slices of lines in which a line index and offset fit in 31 bits together."""
    padded_lengths = lengths + 2 * len(_LINE_PADDING)
    for chunk_start, chunk_end in chunk_ranges(padded_lengths, DEFAULT_CHUNK_SIZE):
        max_lines = (
            1 << 31 - int(padded_lengths[chunk_start:chunk_end].max()).bit_length()
        )
        yield from (
            slice(start, min(start + max_lines, chunk_end))
            for start in range(chunk_start, chunk_end, max_lines)
        )


def _select_min_hash_grams(
    lines: list[bytes],
    lengths: np.ndarray,
    gram_size: int,
    num_ranked: float,
    paired: bool,
) -> tuple[GramBatch, np.ndarray]:
    """Select each line's lowest-hash n-grams from about ``num_ranked`` candidates.

    Returns the n-grams of the lines that had enough candidates, and a mask of those lines.
    """
    text = (_LINE_PADDING + (2 * _LINE_PADDING).join(lines) + _LINE_PADDING).decode()
    hashes = _window_hashes(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), gram_size
    )
    offsets = sizes_to_offsets(lengths + 2 * len(_LINE_PADDING))
    line_starts = offsets[:-1]
    gram_counts = np.diff(offsets) - gram_size + 1
    cutoffs = np.zeros((len(lines), 2), np.uint8)
    spans = np.full((len(lines), 2), gram_size - 1)
    cutoffs[:, 0] = np.minimum(
        np.ceil(_NO_CUTOFF * num_ranked / gram_counts), _NO_CUTOFF
    )
    spans[:, 0] = gram_counts
    hash_prefixes = hashes.view(np.uint8)[7::8].copy() >> 1
    candidates = np.flatnonzero(
        hash_prefixes < np.repeat(cutoffs, spans.ravel())[: len(hashes)]
    )

    # Pack (line, upper 32 hash bits, start offset) into one key so that a single sort suffices.
    position_bits = int(gram_counts.max()).bit_length()
    line_bounds = candidates.searchsorted(offsets)
    sort_keys = (hashes.take(candidates) >> np.uint64(32)).view(np.int64)
    sort_keys <<= position_bits
    sort_keys += candidates
    sort_keys += np.repeat(
        (np.arange(len(lines)) << 32 + position_bits) - line_starts,
        np.diff(line_bounds),
    )
    sort_keys.sort()
    distinct_bounds = run_boundaries(sort_keys >> position_bits)
    line_bounds = distinct_bounds.searchsorted(line_bounds)
    num_selected = np.minimum(np.diff(line_bounds), GRAMS_PER_SIZE)
    done = (num_selected == GRAMS_PER_SIZE) | (cutoffs[:, 0] == _NO_CUTOFF)
    num_selected *= done
    selected = concat_ranges(line_bounds[:-1], num_selected)
    first_occurrences = distinct_bounds.take(selected)
    starts = (sort_keys.take(first_occurrences) & (1 << position_bits) - 1).astype(
        np.int32
    )

    gram_hashes = hashes.take(np.repeat(line_starts, num_selected) + starts)
    keys = splitmix64(gram_hashes)
    lengths = np.repeat(lengths.astype(np.int32), num_selected)
    pair_keys = (
        splitmix64(
            keys
            + gram_hashes[_find_distant_grams(num_selected[done], starts, lengths // 4)]
        )
        if paired
        else keys
    )
    starts[distinct_bounds[1:].take(selected) - first_occurrences > 1] = ANY_POSITION
    tags = np.repeat(_leading_bits(digests_of(lines), TAG_BITS), num_selected)
    return (
        GramBatch(
            _leading_bits(keys, KEY_BITS),
            _leading_bits(pair_keys, KEY_BITS),
            tags,
            lengths,
            starts,
        ),
        done,
    )


def _leading_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - num_bits)).view(np.int64)


def _find_distant_grams(
    gram_counts: np.ndarray, starts: np.ndarray, min_gaps: np.ndarray
) -> np.ndarray:
    """For each n-gram, return the index of the next in its line that starts ``min_gaps`` or more away.

    The search wraps around the line's list and falls back to the n-gram itself.
    """
    offsets = sizes_to_offsets(gram_counts)
    successors = np.arange(1, len(starts) + 1)
    successors[offsets[1:] - 1] = offsets[:-1]
    distant = successors.copy()
    pending = np.flatnonzero(abs(starts.take(successors) - starts) < min_gaps)
    candidates = successors.take(pending)
    while len(pending):
        distant[pending] = candidates = successors.take(candidates)
        too_close = (
            abs(starts.take(candidates) - starts.take(pending)) < min_gaps.take(pending)
        ) & (candidates != pending)
        (too_close,) = too_close.nonzero()
        pending = pending.take(too_close)
        candidates = candidates.take(too_close)
    return distant


def _window_hashes(code_points: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window by repeatedly doubling the window width."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    window_hashes = np.empty(len(code_points) - window_size + 1, np.uint64)
    buffers = np.empty((2, _WINDOWS_PER_BATCH + window_size), np.uint64)
    for start in range(0, len(window_hashes), _WINDOWS_PER_BATCH):
        chunk = code_points[start : start + _WINDOWS_PER_BATCH + window_size - 1]
        (hashes, scratch), width = buffers[:, : len(chunk)], 1
        hashes[:] = chunk
        hashes *= multiplier
        while width < window_size:
            step = min(width, window_size - width)
            combined = np.right_shift(
                hashes[:-step], np.uint64(29), out=scratch[: len(hashes) - step]
            )
            combined ^= hashes[:-step]
            combined *= multiplier
            combined += hashes[step:]
            hashes, scratch, width = combined, hashes, width + step
        window_hashes[start : start + len(hashes)] = hashes
    return window_hashes
