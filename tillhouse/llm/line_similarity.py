"""Line similarity primitives: text normalization, SimHash and edit distance.

Each SimHash bit is the sign of the sum of the words' random weights. The weights are heavy-tailed
(Li, "Sign stable random projections for large-scale learning", 2015), so changing a word flips
bits in proportion to its share of the line. With equal-magnitude weights, flips would scale with
the square root of that share, putting most variants of a short line outside the search radius.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from itertools import chain, pairwise, product
from math import inf
from operator import iadd, imul
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.edit_bands import EncodedTexts, as_bits
from tillhouse.llm.links import union_pairs
from tillhouse.llm.texts import (
    to_list_array,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_boundaries,
    chunk_ranges,
    sort_with_indices,
    substring_hashes,
)

_ASCII_NORMALIZATION_TABLE = re.sub(
    rb"[^\n0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
# Non-ASCII whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    "[\x85\xa0¡«·»¿\u2000-\u206f\u3000-\u3002！，：；？]"
)
# Numbers of words to skip in each line when trying to realign the two after a mismatch.
_ALIGNMENT_SKIPS = sorted(product(range(4), repeat=2), key=sum)[1:]
_WORDS_PER_BATCH = 512
_TERMS_PER_SUM = 8
_LINES_PER_BATCH = 64
# Longer lines are compared pair by pair and larger cells one at a time, where pruning pays off.
_LONG_LINE_THRESHOLD = 4096
_SMALL_CELL_THRESHOLD = 256
_PAIRS_PER_BATCH = 1 << 19
_BYTES_PER_BATCH = 8 << 20

# A word's 64 weights are the product of four of these rows, one per byte of its hash. Signs are
# random, and magnitudes are log-uniform over 24 powers of two.
_RANDOM_DRAWS = (
    splitmix64(np.arange(4 * 256 * 64, dtype=np.uint64))
    .view(np.int64)
    .reshape(4, 256, 64)
    / 2**63
)
_SIMHASH_WEIGHTS = (
    np.sign(_RANDOM_DRAWS) * 2 ** (24 * np.abs(_RANDOM_DRAWS) - 12)
).astype(np.float32)


def normal_form(line: bytes) -> str:
    """Return the line's case-folded words, without punctuation, joined by single spaces."""
    return b" ".join(_fold_text(line).split()).decode()


def normalize_text_lines(texts: Iterable[bytes]) -> list[bytes]:
    """Return every line of the texts, normalized, as UTF-8. Lines without words become empty."""
    data = _fold_text_vectorized(b"\n".join([b"", *texts, b""]))
    data = data[(data != ord(" ")) | (np.roll(data, 1) > ord(" "))]
    newlines = np.flatnonzero(data == ord("\n"))
    text = data.tobytes()
    ends = newlines[1:] - (data[newlines[1:] - 1] == ord(" "))
    return [
        text[start:end] for start, end in zip((newlines + 1).tolist(), ends.tolist())
    ]


def normalize_lines(lines: Iterable[bytes]) -> list[str]:
    """Return the ``normal_form`` of each line, computed in one vectorized batch."""
    return list(map(bytes.decode, normalize_text_lines(lines)))


def digests_of(lines: list[bytes]) -> np.ndarray:
    """Return a 64-bit digest of each normalized line."""
    return np.fromiter(map(xxh3_64_intdigest, lines), np.uint64).view(np.int64)


def hash_lines(texts: list[bytes], *feature_fns: Callable) -> list[pa.ListArray]:
    """Return, per text, the line numbers, SimHashes and digests of the lines that contain words.

    Equal digests mean equal normalized lines. The SimHash counts each distinct word once;
    otherwise frequent words would give all long lines of a language nearly the same hash. Each
    function in ``feature_fns`` maps the normalized lines to the values of one extra list array.
    """
    lines = normalize_text_lines(texts)
    nonempty_indices, lines = np.flatnonzero(list(map(len, lines))), list(
        filter(None, lines)
    )
    line_offsets = sizes_to_offsets([text.count(b"\n") + 1 for text in texts])
    lines_per_text = np.diff(np.searchsorted(nonempty_indices, line_offsets))
    line_numbers = nonempty_indices - np.repeat(line_offsets[:-1], lines_per_text)
    features = (fn(lines) for fn in (_compute_simhashes, digests_of, *feature_fns))
    return [
        to_list_array(values, lines_per_text) for values in (line_numbers, *features)
    ]


def _fold_text(text: bytes) -> bytes:
    if text.isascii():
        return text.translate(_ASCII_NORMALIZATION_TABLE)
    folded = _UNICODE_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").casefold()
    )
    return folded.encode().translate(_ASCII_NORMALIZATION_TABLE)


def _fold_text_vectorized(text: bytes) -> np.ndarray:
    """Apply ``_fold_text`` in place where byte lengths allow. The number of spaces may differ."""
    data = np.frombuffer(
        bytearray(text).translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    if text.isascii():
        return data
    if _is_utf8(text):
        starts = np.flatnonzero(data >= 0xC0)
        starts = starts[
            _build_foldable_prefix_table()[
                data[starts].astype(np.uint16) << 8 | data[starts + 1]
            ]
        ]
        sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
        codes = sum(
            data.take(starts + n, mode="clip") * ((n < sizes) << 8 * n)
            for n in range(4)
        )
        codes, order = sort_with_indices(codes)
        bounds, starts, sizes = run_boundaries(codes), starts[order], sizes[order]
        folded = np.fromiter(
            map(_fold_char_code, codes[bounds[:-1]].tolist()), np.int64
        )
        if folded.all():
            folded = np.repeat(folded, np.diff(bounds))
            for n in range(4):
                data[starts[n < sizes] + n] = folded[n < sizes] >> 8 * n
            return data
    return np.frombuffer(b"\n".join(map(_fold_text, text.split(b"\n"))), np.uint8)


def _is_utf8(text: bytes) -> bool:
    try:
        pa.array([text], pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


@cache
def _build_foldable_prefix_table() -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 prefixes whose characters folding may change."""
    is_foldable = np.arange(1 << 16) >= 0xF000
    for char in map(chr, range(0x80, 1 << 16)):
        if char.casefold() != char or _UNICODE_PUNCTUATION_PATTERN.match(char):
            is_foldable[int.from_bytes(char.encode()[:2], "big")] = True
    return is_foldable


@cache
def _fold_char_code(code: int) -> int:
    """Fold a UTF-8 character packed into an integer. Return 0 if its byte length would change."""
    char_bytes = code.to_bytes(4, "little").rstrip(b"\0")
    folded = _fold_text(char_bytes).replace(b" ", b" " * len(char_bytes))
    return int.from_bytes(folded, "little") if len(folded) == len(char_bytes) else 0


def _compute_simhashes(lines: list[bytes]) -> np.ndarray:
    """Return the SimHash of each normalized line, computing each word's weights once per call."""
    if not lines:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b"\n".join([b"", *lines, b""]), np.uint8)
    separators = np.flatnonzero(data <= ord(" "))
    keys = (
        substring_hashes(data, separators[:-1] + 1, separators[1:]) >> np.uint64(32)
    ).view(np.int64)
    line_keys = np.arange(len(lines) + 1) << 32
    keys |= np.repeat(
        line_keys[:-1], np.diff(np.flatnonzero(data[separators] == ord("\n")))
    )
    keys.sort()
    keys = keys[run_boundaries(keys)[:-1]]
    word_hashes, order = sort_with_indices(keys.astype(np.uint32))
    bounds = run_boundaries(word_hashes)
    rows = np.empty_like(order)
    rows[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hash_bytes = (
        word_hashes[bounds[:-1]]
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:4]
        .astype(np.intp, order="C")
    )
    weights = _reduce_table_rows(imul, _SIMHASH_WEIGHTS, hash_bytes)
    return np.packbits(
        _sum_row_segments(weights, rows, np.diff(keys.searchsorted(line_keys))) > 0
    ).view(np.int64)


def _sum_row_segments(
    table: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum ``table[rows]`` in consecutive segments of the given sizes, using a tree reduction.

    The last row of ``table`` must be zero, because it is used as padding.
    """
    chunk_counts = -(-sizes // _TERMS_PER_SUM)
    offsets = sizes_to_offsets(chunk_counts)[:-1]
    pending = np.flatnonzero(chunk_counts > 1)
    terms = np.full((chunk_counts.sum(), _TERMS_PER_SUM), len(table) - 1)
    terms.ravel()[concat_ranges(_TERMS_PER_SUM * offsets, sizes)] = rows
    table = _reduce_table_rows(iadd, [table] * _TERMS_PER_SUM, terms.T)
    sums = table[offsets]
    chunk_counts = chunk_counts[pending]
    if len(pending):
        sums[pending] = _sum_row_segments(
            table, concat_ranges(offsets[pending], chunk_counts), chunk_counts
        )
    return sums


def _reduce_table_rows(
    combine: Callable, tables: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """For each column ``j``, reduce ``tables[i][rows[i, j]]`` over ``i``. Append a zero row."""
    results = np.empty((rows.shape[1] + 1, 64), np.float32)
    results[-1] = 0
    for start in range(0, rows.shape[1], _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        operands = (
            table.take(row, axis=0) for table, row in zip(tables, rows[:, batch])
        )
        results[:-1][batch] = reduce(combine, operands)
    return results


def group_cells(cells: list[list[bytes]], similarity: float) -> list[list[int]]:
    """Return the ``group_similar`` result for each cell, processing small cells in batches."""
    small_cells = [lines for lines in cells if len(lines) <= _SMALL_CELL_THRESHOLD]
    batch_ranges = chunk_ranges(
        np.array([sum(map(len, lines)) for lines in small_cells], int), _BYTES_PER_BATCH
    )
    batched_groups = chain.from_iterable(
        _group_cells_batched(small_cells[a:b], similarity) for a, b in batch_ranges
    )
    return [
        (
            next(batched_groups)
            if len(lines) <= _SMALL_CELL_THRESHOLD
            else group_similar(lines, similarity).tolist()
        )
        for lines in cells
    ]


def _group_cells_batched(
    cells: list[list[bytes]], similarity: float
) -> list[list[int]]:
    """Compare each line with the later lines in its cell that it is not yet connected to.

    The first lines of each cell are processed first. In a cell of near-duplicates they connect
    most lines, so few comparisons remain.
    """
    line_to_id = {}
    line_ids = np.array(
        [line_to_id.setdefault(x, len(line_to_id)) for cell in cells for x in cell], int
    )
    match_pairs = make_pair_matcher(normalize_lines(line_to_id), similarity)
    sizes = list(map(len, cells))
    roots = np.arange(len(line_ids))
    bounds = sizes_to_offsets(sizes)
    cell_starts = np.repeat(bounds[:-1], sizes)
    ranks = roots - cell_starts
    pair_counts = np.repeat(bounds[1:], sizes) - roots - 1
    for rank_start, rank_end in pairwise((0, 1, 4, _SMALL_CELL_THRESHOLD)):
        round_indices = np.flatnonzero((ranks >= rank_start) & (ranks < rank_end))
        for start, end in chunk_ranges(pair_counts[round_indices], _PAIRS_PER_BATCH):
            probes = round_indices[start:end]
            left = np.repeat(probes, pair_counts[probes])
            right = concat_ranges(probes + 1, pair_counts[probes])
            unconnected = np.flatnonzero(roots[left] != roots[right])
            matched = unconnected[
                match_pairs(line_ids[left[unconnected]], line_ids[right[unconnected]])
            ]
            roots = union_pairs(roots, left[matched], right[matched])
    local_roots = (roots - cell_starts).tolist()
    return [local_roots[start:end] for start, end in pairwise(bounds.tolist())]


def make_pair_matcher(texts: list[str], similarity: float) -> Callable[..., np.ndarray]:
    """Return a vectorized ``are_similar`` that takes two arrays of indices into ``texts``.

    Pairs are deduplicated within a call, and results are cached from the last non-empty call.
    """
    encoded, cached_pairs, cached_results = (
        EncodedTexts(texts),
        np.array([-1]),
        np.array([False]),
    )

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        nonlocal cached_pairs, cached_results
        pairs, inverse = np.unique(left * len(texts) + right, return_inverse=True)
        left, right = np.divmod(pairs, len(texts))
        cache_indices = np.minimum(
            cached_pairs.searchsorted(pairs), len(cached_pairs) - 1
        )
        results, is_uncached = (
            cached_results[cache_indices],
            cached_pairs[cache_indices] != pairs,
        )
        lengths = np.maximum(encoded.lengths[left], encoded.lengths[right])
        batch_mask = is_uncached & (lengths <= _LONG_LINE_THRESHOLD)
        max_edits = allowed_edits(lengths[batch_mask], similarity)
        results[batch_mask] = encoded.within(
            left[batch_mask], right[batch_mask], max_edits
        )
        for pair in np.flatnonzero(is_uncached & ~batch_mask):
            results[pair] = are_similar(
                texts[left[pair]], texts[right[pair]], similarity
            )
        if len(pairs):
            cached_pairs, cached_results = pairs, results
        return results[inverse]

    return match_pairs


def group_similar(lines: list[bytes], similarity: float) -> np.ndarray:
    """Return, for each raw line, the smallest index in its connected component of similar lines."""
    texts = list(map(normal_form, lines))
    if len(texts) == 2:
        return np.array([0, not are_similar(*texts, similarity)], np.int32)
    order = np.argsort(list(map(len, texts)), kind="stable").astype(np.int32)
    texts, roots = [texts[line] for line in order], order.copy()
    lengths = np.array(list(map(len, texts)))
    min_lcs = lengths - allowed_edits(lengths, similarity)

    @cache
    def get_batch_scorer(batch_index: int) -> Callable[[str], np.ndarray]:
        return _make_lcs_scorer(
            texts[batch_index * _LINES_PER_BATCH : (batch_index + 1) * _LINES_PER_BATCH]
        )

    def union(line: int, other: int) -> None:
        min_root, max_root = sorted((roots[line], roots[other]))
        roots[roots == max_root] = min_root

    for line, start in enumerate(np.searchsorted(lengths, min_lcs).tolist()):
        if start >= line:
            continue
        # Fast path: in a cluster of near-duplicates, matching the previous line connects them all.
        in_cluster = line == 1 or roots[line - 1] == roots[line - 2]
        if in_cluster and are_similar(texts[line], texts[line - 1], similarity):
            union(line, line - 1)
        remaining = start + np.flatnonzero(roots[start:line] != roots[line])
        while len(remaining):
            batch_index = remaining[0] // _LINES_PER_BATCH
            candidates, remaining = np.split(
                remaining,
                [remaining.searchsorted((batch_index + 1) * _LINES_PER_BATCH)],
            )
            candidates = candidates[
                get_batch_scorer(batch_index)(texts[line])[
                    candidates % _LINES_PER_BATCH
                ]
                >= min_lcs[line]
            ]
            for other in candidates:
                unconnected = roots[other] != roots[line]
                if unconnected and are_similar(texts[line], texts[other], similarity):
                    union(line, other)
            remaining = remaining[roots[remaining] != roots[line]]
    return roots[np.argsort(order)]


def _make_lcs_scorer(texts: list[str]) -> Callable[[str], np.ndarray]:
    """Return a function computing a line's longest common subsequence (LCS) length with each text.

    Every character outside the LCS costs an edit, so filtering on it never rejects a similar line.
    The texts are packed into one bit vector (Crochemore et al., 2001), padded to stop carries.
    """
    sizes = [len(text) // 8 + 1 for text in texts]
    joined = "".join(text.ljust(8 * size, "\n") for text, size in zip(texts, sizes))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets(sizes)
    text_mask = as_bits(code_points != ord("\n"))
    char_masks = {}

    def compute_lcs_lengths(line: str) -> np.ndarray:
        char_masks.update(
            {
                c: as_bits(code_points == ord(c))
                for c in set(line).difference(char_masks)
            }
        )
        unmatched = text_mask
        for char in line:
            matched = unmatched & char_masks[char]
            unmatched = ((unmatched + matched) | (unmatched ^ matched)) & text_mask
        bits = np.frombuffer(
            (text_mask ^ unmatched).to_bytes(offsets[-1], "little"), np.uint8
        )
        return np.add.reduceat(np.bitwise_count(bits), offsets[:-1], dtype=np.int64)

    return compute_lcs_lengths


def allowed_edits(length: int | np.ndarray, similarity: float) -> float | np.ndarray:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return np.floor((1 - similarity) * length + 1e-9)


def are_similar(a: str, b: str, similarity: float) -> bool:
    """Return whether ``1 - edit distance / max length`` is at least ``similarity``."""
    max_edits = int(allowed_edits(max(len(a), len(b)), similarity))
    if abs(len(a) - len(b)) > max_edits:
        return False
    return (
        _edit_distance_upper_bound(a, b, max_edits) <= max_edits
        or edit_distance(a, b, max_edits) <= max_edits
    )


def _edit_distance_upper_bound(a: str, b: str, limit: int) -> int:
    """Compute a fast upper bound by greedily aligning equal words and counting the rest as edits."""
    left, right = a.split(" "), b.split(" ")
    edits = i = j = 0
    while i < len(left) and j < len(right) and edits <= limit:
        left_step = right_step = 1
        if left[i] != right[j]:
            remaining_diff = len(left) - i - len(right) + j
            for skip in (
                *_ALIGNMENT_SKIPS,
                (max(remaining_diff, 0), max(-remaining_diff, 0)),
            ):
                if (
                    left[i + skip[0] : i + skip[0] + 2]
                    == right[j + skip[1] : j + skip[1] + 2]
                ):
                    left_step, right_step = skip
                    break
            edits += max(
                _letters(left[i : i + left_step]), _letters(right[j : j + right_step])
            )
        i, j = i + left_step, j + right_step
    return edits + _letters(left[i:] + right[j:])


def _letters(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)


def edit_distance(a: str, b: str, limit: float = inf) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm (1999).

    If the distance exceeds ``limit``, this may exit early with a lower bound that also exceeds it.
    """
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([a, b]))
        a, b = a[prefix_length:][::-1], b[prefix_length:][::-1]
    b, a = sorted((a, b), key=len)
    code_points = np.frombuffer(a.encode("utf-32-le"), np.uint32)
    char_masks = {char: as_bits(code_points == ord(char)) for char in set(a) & set(b)}
    column_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = column_mask, 0
    for i, char in enumerate(b):
        if i % 32 == 0:
            # Values never decrease along the diagonal that ends in the result.
            prefix_mask = (1 << i + len(a) - len(b)) - 1
            if (
                lower_bound := i
                + (vert_pos & prefix_mask).bit_count()
                - (vert_neg & prefix_mask).bit_count()
            ) > limit:
                return lower_bound
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = diag_zero & horiz_pos & column_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()
