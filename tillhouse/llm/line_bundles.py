"""Similarity verification for bundles: sets of candidate cells that have the same first line.

Near-duplicate lines share most of their n-grams, so they co-occur in dozens of cells. A bundle
stores each line once with the list of its cells, so a pair is compared once regardless of how many
cells it shares.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.line_similarity import (
    allowed_edits,
    group_cells,
    normalize_lines,
    make_pair_matcher,
)
from tillhouse.llm.links import union_pairs
from tillhouse.llm.texts import to_list_array, sizes_to_offsets

# Line roles. NEW lines are all compared with each other. After a bundle's slices are verified, a
# line is SETTLED if it is connected to the bundle's first line and STRAY otherwise. Each STRAY line
# is replicated to the other slices as a VISITOR.
NEW, SETTLED, STRAY, VISITOR = range(4)
# Whether to compare a pair, indexed by the roles of the earlier and the later line. Two STRAY lines
# are each replicated to the other's slice, so only one direction needs to be compared.
_COMPARABLE_ROLES = np.zeros((4, 4), bool)
_COMPARABLE_ROLES[NEW, NEW] = _COMPARABLE_ROLES[SETTLED, VISITOR] = _COMPARABLE_ROLES[
    VISITOR, SETTLED
] = _COMPARABLE_ROLES[STRAY, VISITOR] = True
_SMALL_BUNDLE_THRESHOLD = 256
_PAIRS_PER_BATCH = 1 << 19


def group_bundles(
    lines: pa.ListArray, cells: pa.ListArray, roles: pa.ListArray, similarity: float
) -> pa.ListArray:
    """Return, for each line of each bundle, the index of the first line in its connected component.

    Two lines are linked if they share one of their ``cells`` and are similar. Links between lines
    whose ``roles`` do not require a comparison may be omitted.
    """
    sizes = lines.value_lengths().to_numpy()
    texts = lines.flatten()
    cells = cells.flatten()
    offsets = sizes_to_offsets(sizes)
    roles = roles.flatten().to_numpy()
    bundle_starts = np.repeat(offsets[:-1], sizes)
    roots = np.arange(len(texts))
    small_rows = np.flatnonzero(np.repeat(sizes <= _SMALL_BUNDLE_THRESHOLD, sizes))
    if len(small_rows):
        roots[small_rows] = small_rows[
            _group_small_bundles(
                texts.take(small_rows),
                cells.take(small_rows),
                bundle_starts[small_rows],
                similarity,
            )
        ]
    for bundle in np.flatnonzero(sizes > _SMALL_BUNDLE_THRESHOLD):
        span = slice(offsets[bundle], offsets[bundle + 1])
        roots[span] = span.start + _group_large_bundle(
            texts[span], cells[span], roles[span], similarity
        )
    return to_list_array(roots - bundle_starts, sizes)


def _group_small_bundles(
    lines: pa.Array, cells: pa.ListArray, bundle_ids: np.ndarray, similarity: float
) -> np.ndarray:
    """Cluster the cells of many small bundles in one batch and merge clusters that share a line."""
    line_indices, cell_ids = _flatten_cell_memberships(cells)
    order = np.lexsort((cell_ids, bundle_ids[line_indices]))
    line_indices, cell_ids, texts = (
        line_indices[order],
        cell_ids[order],
        lines.to_pylist(),
    )
    is_boundary = (cell_ids[1:] != cell_ids[:-1]) | (
        np.diff(bundle_ids[line_indices]) != 0
    )
    offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    member_texts = [texts[index] for index in line_indices.tolist()]
    groups = group_cells(
        [member_texts[start:end] for start, end in pairwise(offsets.tolist())],
        similarity,
    )
    root_positions = np.repeat(offsets[:-1], np.diff(offsets)) + np.fromiter(
        chain(*groups), int
    )
    return union_pairs(
        np.arange(len(texts)), line_indices, line_indices[root_positions]
    )


def _group_large_bundle(
    lines: pa.Array, cells: pa.ListArray, roles: np.ndarray, similarity: float
) -> np.ndarray:
    """Cluster one bundle by comparing each line with later lines it is not yet connected to.

    Batches start small because, in a bundle of near-duplicates, the first few lines connect most
    of the others and eliminate most of the remaining comparisons.
    """
    texts = normalize_lines(lines.to_pylist())
    is_similar = make_pair_matcher(texts, similarity)
    lengths = np.array(list(map(len, texts)))
    min_lengths = lengths - allowed_edits(lengths, similarity).astype(int)
    line_indices, cell_ids = _flatten_cell_memberships(cells)
    cell_ids, cell_indices = np.unique(cell_ids, return_inverse=True)
    membership = np.zeros((len(texts), len(cell_ids)), np.float32)
    membership[line_indices, cell_indices] = 1
    roots = np.where(
        roles == SETTLED, np.argmax(roles == SETTLED), np.arange(len(texts))
    )
    start = 0
    while start < len(texts):
        end = start + min(3 * start, _PAIRS_PER_BATCH // len(texts)) + 1
        batch = np.s_[start:end, None]
        remaining = np.s_[start:]
        is_candidate = (membership[start:end] @ membership[remaining].T > 0) & (
            roots[batch] != roots[remaining]
        )
        is_candidate &= (lengths[batch] >= min_lengths[remaining]) & (
            lengths[remaining] >= min_lengths[batch]
        )
        left, right = start + np.argwhere(np.triu(is_candidate, 1)).T
        is_comparable = _COMPARABLE_ROLES[roles[left], roles[right]]
        left = left[is_comparable]
        right = right[is_comparable]
        # One link is enough to merge two components, so try one pair per component pair first.
        is_first_pair = np.zeros(len(left), bool)
        is_first_pair[
            np.unique(roots[left] * len(texts) + roots[right], return_index=True)[1]
        ] = True
        for pair_mask in (is_first_pair, ~is_first_pair):
            unconnected = np.flatnonzero(pair_mask & (roots[left] != roots[right]))
            matches = unconnected[is_similar(left[unconnected], right[unconnected])]
            roots = union_pairs(roots, left[matches], right[matches])
        start = end
    return roots


def _flatten_cell_memberships(cells: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-line cell lists into parallel arrays of line indices and cell IDs."""
    line_indices = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    return line_indices, cells.flatten().to_numpy()
