"""A hidden Markov model over integer symbols, trained with distributed Baum-Welch.

Sequences are serialized as arrays of 16-bit symbols. The scaled forward-backward recursions of
Rabiner (1989) are vectorized across all sequences in a chunk, one time step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from tillhouse.llm.texts import split_batches, sizes_to_offsets, concat_ranges

_PRIOR_COUNT = 0.05
_SEGMENT_LENGTH = 1024
_TRAINING_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: P(initial state), P(next state | state) by row, P(symbol | state) by column."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> HiddenMarkovModel:
        """Build a model by smoothing and normalizing a count matrix with one column per state.

        The first row holds initial-state counts, followed by transition rows and emission rows.
        """
        counts, num_states = counts + _PRIOR_COUNT, counts.shape[1]
        initial = counts[0]
        transitions = counts[1 : num_states + 1]
        emissions = counts[num_states + 1 :]
        return HiddenMarkovModel(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1)[:, None],
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, sequences: list[bytes]) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, summed over all state paths."""
        symbols, starts, lengths = _unpack_sequences(sequences)
        steps, sequence_ids, symbols = _reorder_by_position(symbols, starts, lengths)
        scales = np.empty(len(symbols))
        state_probs = self.initial[None]
        for step in steps:
            joint = (
                state_probs[: step.stop - step.start] * self.emissions[symbols[step]]
            )
            scales[step] = joint.sum(axis=1)
            state_probs = joint @ self.transitions / scales[step, None]
        return np.bincount(sequence_ids, np.log10(scales), len(sequences))

    def expected_counts(self, sequences: list[bytes]) -> np.ndarray:
        """Compute the expected counts under this model (E-step), in the ``from_counts`` layout.

        Long sequences are split into segments of 1,024 symbols. Every segment after the first
        starts from a uniform state distribution.
        """
        symbols, starts, lengths = _unpack_sequences(sequences)
        segment_counts = -(-lengths // _SEGMENT_LENGTH)
        segment_offsets = _SEGMENT_LENGTH * concat_ranges(
            np.zeros_like(lengths), segment_counts
        )
        lengths = np.minimum(
            np.repeat(lengths, segment_counts) - segment_offsets, _SEGMENT_LENGTH
        )
        steps, segment_ids, symbols = _reorder_by_position(
            symbols, np.repeat(starts, segment_counts) + segment_offsets, lengths
        )
        is_first_segment = segment_offsets[segment_ids[steps[0]]] == 0

        transitions = self.transitions.astype(np.float32)
        evidence = self.emissions.astype(np.float32).take(symbols, axis=0)
        forward = np.empty_like(evidence)
        ones = np.ones((len(transitions), 1), np.float32)
        state_probs = np.where(
            is_first_segment[:, None], self.initial, 1 / len(transitions)
        ).astype(np.float32)
        for step in steps:
            state_probs = state_probs[: step.stop - step.start]
            evidence[step] /= (state_probs * evidence[step]) @ ones
            forward[step] = state_probs * evidence[step]
            state_probs = forward[step] @ transitions

        # The backward pass scales both arrays in place, turning `forward` into the posteriors.
        transition_weights = np.zeros(transitions.shape)
        for step, prev_step in zip(steps[:0:-1], steps[-2::-1]):
            continuing = slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            transition_weights += forward[continuing].T @ evidence[step]
            backward = evidence[step] @ transitions.T
            forward[continuing] *= backward
            evidence[continuing] *= backward
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emissions))
            for posterior in forward.T
        ]
        initial_counts = forward[steps[0]][is_first_segment].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * transitions,
                np.transpose(emission_counts),
            ]
        )


def baum_welch(
    sequences_df: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    num_iterations: int,
    warm_up_folds: int,
) -> HiddenMarkovModel:
    """Train an HMM on the ``symbols`` column of a materialized table, given its symbol frequencies.

    A warm-up pass updates the model after each of ``warm_up_folds`` folds, which converges as much
    as several full passes would (stepwise EM; Liang and Klein, 2009). It is followed by
    ``num_iterations`` full passes. Only model-sized aggregates leave the executors.
    """
    noise = np.random.default_rng(0).lognormal(
        size=(1 + num_states + len(frequencies), num_states)
    )
    # Bias most states toward self-transitions, to model languages and topics, and a quarter toward
    # alternating in pairs, to model syntactic roles. From a uniform initialization, either pattern
    # would take many passes to emerge.
    preferred_next = np.arange(num_states)
    preferred_next[: 2 * ((num_states + 6) // 8)] ^= 1
    transition_counts = 1 + num_states * np.eye(num_states)[preferred_next]
    model = HiddenMarkovModel.from_counts(
        noise
        * np.vstack(
            [
                np.ones(num_states),
                transition_counts,
                np.outer(frequencies, np.ones(num_states)),
            ]
        )
    )
    counts = np.zeros_like(noise)
    for fold in range(warm_up_folds):
        fold_df = sequences_df.filter(crc32("symbols") % warm_up_folds == fold)
        counts = counts / 3 + _aggregate_expected_counts(fold_df, model)
        if counts.any():
            model = HiddenMarkovModel.from_counts(counts)
    for _ in range(num_iterations):
        model = HiddenMarkovModel.from_counts(
            _aggregate_expected_counts(sequences_df, model)
        )
    return model


def _aggregate_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    num_symbols, num_states = model.emissions.shape
    state_cols = [f"state_{state}" for state in range(num_states)]
    shape = (1 + num_states + num_symbols, num_states)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in split_batches(batches, 0, _TRAINING_BYTES_PER_BATCH):
            counts += model.expected_counts(chunk.column(0).to_pylist())
        row_indexes = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indexes, *counts[row_indexes].T], ["row", *state_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    totals_df = (
        sequences_df.select("symbols")
        .mapInArrow(compute_partition_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
    )
    row_indexes, *columns = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    totals = np.zeros(shape)
    totals[row_indexes] = np.transpose(columns)
    return totals


def _unpack_sequences(
    sequences: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(sequence) // 2 for sequence in sequences])
    return (
        np.frombuffer(b"".join(sequences), "<u2"),
        sizes_to_offsets(lengths)[:-1],
        lengths,
    )


def _reorder_by_position(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[list[slice], np.ndarray, np.ndarray]:
    """Reorder the symbols into time-major order, longest sequence first.

    Returns a slice per time step, the sequence index of each symbol, and the reordered symbols.
    Within each slice, the sequences that continue to the next step come first.
    """
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    positions = np.repeat(np.arange(len(active_counts)), active_counts)
    offsets = sizes_to_offsets(active_counts).tolist()
    return (
        list(map(slice, offsets, offsets[1:])),
        sequence_ids,
        symbols[starts[sequence_ids] + positions],
    )
