"""Vectorized check of whether text pairs are within a maximum edit distance.

An alignment with ``k`` edits stays within a band of ``k + 1`` diagonals of the distance matrix. The
bands of all pairs are packed into one bit vector and advance one character per step (Hyyrö,
"A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).

The banded algorithm is quadratic in the text length, so most near-duplicates are resolved first by
a linear-time greedy alignment that skips from one matching substring to the next.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.texts import sizes_to_offsets

# Padding codes: leading padding matches nothing, and trailing padding matches only itself.
_BEFORE, _AFTER = 0, 1
_BITS_PER_BATCH = 1 << 17
# Matches accumulate in a one-byte counter per pair, which is flushed after this many steps.
_STEPS_PER_BATCH = 32
# Lookahead in either text, in characters, when searching for the next matching substring.
_BAND_RADIUS = 24
_PAIRS_PER_BATCH = 4096


class EncodedTexts:
    """Concatenated texts, with characters dictionary-encoded in the smallest integer type."""

    def __init__(self, texts: list[str]):
        self.lengths = np.array(list(map(len, texts)), np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        is_used = np.zeros(code_points.max(initial=0) + 1, bool)
        is_used[code_points] = True
        codes = np.cumsum(is_used) + _AFTER
        padding = 2 * self.lengths.max(initial=0) + 2 * _STEPS_PER_BATCH
        self._letters = np.pad(
            codes.astype(np.min_scalar_type(codes[-1]))[code_points], padding
        )
        self._starts = sizes_to_offsets(self.lengths) + padding

    def within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose Levenshtein distance is at most ``max_edits``."""
        swapped = self.lengths[left] < self.lengths[right]
        longer = np.where(swapped, right, left)
        shorter = np.where(swapped, left, right)
        lengths = self.lengths[longer]
        is_match = np.zeros(len(left), bool)
        max_edits = np.minimum(max_edits, lengths).astype(np.int64)
        candidates = np.flatnonzero(lengths - self.lengths[shorter] <= max_edits)
        candidates = candidates[np.argsort(lengths[candidates])]
        wide_band = candidates[max_edits[candidates] >= _BAND_RADIUS]
        for pairs in np.split(
            wide_band, range(_PAIRS_PER_BATCH, len(wide_band), _PAIRS_PER_BATCH)
        ):
            is_match[pairs] = self._by_jumps(
                longer[pairs], shorter[pairs], max_edits[pairs]
            )
        candidates = candidates[~is_match[candidates]]
        length_buckets = (2 * np.log2(lengths[candidates] + _STEPS_PER_BATCH)).astype(
            int
        )
        for bucket_id in np.unique(length_buckets):
            bucket = candidates[length_buckets == bucket_id]
            bits_per_pair = (
                max(max_edits[bucket].max(), lengths[bucket].max() // 8) + 16
            )
            batch_size = _BITS_PER_BATCH // bits_per_pair + 1
            for pairs in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                is_match[
                    pairs[
                        self._in_band(longer[pairs], shorter[pairs], max_edits[pairs])
                    ]
                ] = True
        return is_match

    def _by_jumps(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Greedily align each pair and check whether ``max_edits`` covers the unmatched gaps."""
        itemsize = self._letters.itemsize
        is_match = np.zeros(len(left), bool)
        # View the eight bytes starting at each character as a single integer.
        anchors = np.ndarray(
            len(self._letters) - 7, np.uint64, self._letters, strides=itemsize
        )
        anchors = sliding_window_view(anchors, _BAND_RADIUS)
        windows = sliding_window_view(self._letters, _STEPS_PER_BATCH)
        text_ids, active, budget = (
            np.array([left, right]),
            np.arange(len(left)),
            max_edits.copy(),
        )
        positions, ends = self._starts[text_ids], self._starts[text_ids + 1]
        while len(active):
            mismatches = np.not_equal(*windows[positions])
            mismatches[:, -1] = True
            prefix_lengths = mismatches.argmax(axis=1)
            positions += np.minimum(prefix_lengths, (ends - positions).min(axis=0))
            diverged = np.flatnonzero(prefix_lengths < _STEPS_PER_BATCH - 1)
            left_anchors, right_anchors = anchors[positions[:, diverged]]
            hits = (left_anchors[:, :, None] == right_anchors[:, None]).reshape(
                -1, _BAND_RADIUS**2
            )
            hits[:, 0], hits[:, -1] = False, True
            skips = np.minimum(
                np.divmod(hits.argmax(axis=1), _BAND_RADIUS),
                (ends - positions)[:, diverged],
            )
            positions[:, diverged] += skips
            budget[diverged] -= skips.max(axis=0)
            remaining = ends - positions
            is_match[active] = within_budget = remaining.max(axis=0) <= budget
            pending = np.flatnonzero(
                ~within_budget & (abs(remaining[0] - remaining[1]) <= budget)
            )
            active, budget, positions, ends = (
                x.take(pending, -1) for x in (active, budget, positions, ends)
            )
        return is_match

    def _in_band(
        self, longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return the indexes of pairs within ``max_edits``, pruning those that exceed it early."""
        length_diff = self.lengths[longer] - self.lengths[shorter]
        budget = max_edits - length_diff
        # The diagonal that ends in the final distance is aligned to the start of this band byte.
        target_byte = (length_diff + budget // 2 + 7) // 8
        left_pad = 8 * target_byte - length_diff
        width = 8 * int((target_byte + (budget // 2 + 1) // 8).max() + 1)
        num_steps = int(self.lengths[shorter].max())
        positions = np.arange(width)
        rows = self._padded(longer, left_pad, num_steps + width)
        columns = self._padded(shorter, 0 * left_pad, num_steps + 1)
        # The last bit of each band stays zero so that carries cannot spill into the next band.
        in_band = np.tile(positions < width - 1, (len(rows), 1))
        is_padding = positions < left_pad[:, None]
        flags = [
            in_band,
            positions == 8 * target_byte[:, None],
            in_band & ~is_padding,
            is_padding,
        ]
        state, active = list(map(as_bits, flags)), np.arange(len(rows))
        for start in range(0, num_steps, _STEPS_PER_BATCH):
            (band_mask, diagonal_mask, vp, vn), matches = state, 0
            for step in (
                batch_steps := range(start, min(start + _STEPS_PER_BATCH, num_steps))
            ):
                # Hyyro's notation: d0 marks zero diagonal deltas, vp/vn mark +1/-1 vertical
                # deltas, and hp marks +1 horizontal deltas.
                eq = as_bits(rows[:, step : step + width] == columns[:, step, None])
                d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
                hp = vn | (band_mask ^ (d0 | vp))
                d0_shifted = (d0 >> 1) & band_mask
                vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
                vn = d0_shifted & hp
                matches += d0 & diagonal_mask
            state, shape = [band_mask, diagonal_mask, vp, vn], (len(rows), width // 8)
            budget = (
                budget
                - len(batch_steps)
                + _to_byte_matrix(matches, shape)[np.arange(len(rows)), target_byte]
            )
            if not (within_budget := budget >= 0).any():
                break
            if within_budget.mean() < 0.9:
                state = [
                    int.from_bytes(
                        _to_byte_matrix(bits, shape)[within_budget], "little"
                    )
                    for bits in state
                ]
                active, rows, columns, target_byte, budget = (
                    values[within_budget]
                    for values in (active, rows, columns, target_byte, budget)
                )
        return active[budget >= 0]

    def _padded(
        self, texts: np.ndarray, left_pad: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one row of character codes per text, shifted by ``left_pad`` and padded to ``width``."""
        chars = sliding_window_view(self._letters, width)[
            self._starts[texts] - left_pad
        ]
        positions = np.arange(width)
        chars[positions < left_pad[:, None]] = _BEFORE
        chars[positions >= (left_pad + self.lengths[texts])[:, None]] = _AFTER
        return chars


def as_bits(flags: np.ndarray) -> int:
    """Pack boolean flags into an integer, with the first flag as the least significant bit."""
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _to_byte_matrix(bits: int, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(
        bits.to_bytes(shape[0] * shape[1], "little"), np.uint8
    ).reshape(shape)
