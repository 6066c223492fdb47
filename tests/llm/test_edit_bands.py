"""Tests that batched edit-distance checks match comparing each pair of lines individually."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import prose
from tillhouse.llm import line_similarity
from tillhouse.llm.edit_bands import EncodedTexts
from tillhouse.llm.line_similarity import edit_distance, group_cells, group_similar

ALPHABETS = {
    "two": "ab",
    "few": "abcdefgh é😀",
    "many": "".join(map(chr, range(19968, 20400))),
}


@pytest.mark.parametrize("letters", ALPHABETS.values(), ids=ALPHABETS)
def test_within_is_exact_at_edit_distance_boundary(letters):
    # The texts and their edits are synthetic.
    rng, texts = random.Random(3), []
    for size in [*range(150), 300, 700, 1500] * 3:
        text, edit_rate = rng.choices(letters, k=size), rng.random() ** 2
        replacements = ("".join(rng.choices(letters, k=rng.randrange(3))) for _ in text)
        edited = [
            replacement if rng.random() < edit_rate else c
            for c, replacement in zip(text, replacements)
        ]
        rotation = rng.choice([0, 0, size // 10])
        texts += ["".join(text), "".join(edited[rotation:] + edited[:rotation])]
    left, right = np.arange(len(texts)).reshape(-1, 2).T
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    encoded = EncodedTexts(texts)
    assert encoded.within(left, right, distances).all()
    assert not encoded.within(left, right, distances - 1).any()
    max_edits = np.array([rng.randrange(2 * distance + 1) for distance in distances])
    assert (encoded.within(right, left, max_edits) == (distances <= max_edits)).all()


def test_overlapping_cells_reuse_comparisons(monkeypatch):
    lines = [f"{prose('template', 60)} {prose(i, 2)}".encode() for i in range(20)]
    lines.append(prose("stray", 62).encode())
    cells = [lines[:omitted] + lines[omitted + 1 :] for omitted in range(1, 20)]
    expected = [group_similar(cell, 0.8).tolist() for cell in cells]
    comparisons = []
    original_within = EncodedTexts.within

    def spy_within(texts, left, right, edits):
        comparisons.extend(zip(left, right))
        return original_within(texts, left, right, edits)

    monkeypatch.setattr(EncodedTexts, "within", spy_within)
    monkeypatch.delattr(line_similarity, "are_similar")
    assert group_cells(cells, 0.8) == expected == [[0] * 19 + [19]] * 19
    assert len(comparisons) == len(set(comparisons)) < 2 * len(lines)


def test_long_near_duplicates_match_without_distance_matrix(monkeypatch):
    # The texts and their edits are synthetic.
    rng, texts = random.Random(6), []
    for size in range(60, 600, 20):
        words = prose(size, size).split()
        texts.append(" ".join(words))
        for pos in rng.sample(range(size), size // 30):
            words[pos] = rng.choice(["", "other", f"{words[pos]} more"])
        texts.append(" ".join(words))
    encoded, (left, right) = EncodedTexts(texts), np.arange(len(texts)).reshape(-1, 2).T
    monkeypatch.delattr(EncodedTexts, "_in_band")
    assert encoded.within(left, right, encoded.lengths[left] // 5).all()
