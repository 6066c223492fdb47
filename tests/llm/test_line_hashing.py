"""Tests that batched line hashing matches per-line hashing and avoids redundant scans."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, prose
from tests.support import assert_rows, collect_rows
from tillhouse.llm import gram_hashes, line_dedup, line_similarity
from tillhouse.llm.gram_hashes import (
    ANY_POSITION,
    LONG_GRAM_SIZES,
    SHORT_GRAM_SIZES,
    hash_grams,
)
from tillhouse.llm.line_grams import build_gram_cells
from tillhouse.llm.line_similarity import (
    digests_of,
    hash_lines,
    normal_form,
    normalize_lines,
)
from tillhouse.llm.texts import document_key, splitmix64, substring_hashes

EDGE_CASE_CHARS = "aZ .\n\r\0Éß«—字！😀𐐀"


def make_near_duplicate_pairs(count):
    """Return ``count`` lines that form near-duplicate pairs of increasing length."""
    return [f"{prose(i // 2, 4 + i // 2 * 3)} {i}" for i in range(count)]


def test_corpus_is_scanned_once_each_for_lines_sample_grams_and_candidates(spark):
    docs = documents(spark, enumerate(make_near_duplicate_pairs(40))).select(
        "doc_id", "text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    duplicates_df = line_dedup.duplicate_lines(docs.mapInArrow(count_rows, docs.schema))
    assert_rows(
        duplicates_df.select("document.doc_id"),
        [(doc_id,) for doc_id in range(1, 40, 2)],
    )
    assert rows_read.value == 4 * 40


def test_gram_cells_are_identical_in_one_or_two_passes(spark, tmp_path):
    docs = documents(spark, enumerate(make_near_duplicate_pairs(40)))
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines_df = line_dedup._explode_hashed_lines(keyed_df)
    one_pass, two_pass = (
        sorted(
            collect_rows(build_gram_cells(keyed_df, lines_df, 0.8, size, str(tmp_path)))
        )
        for size in (1 << 30, 0)
    )
    assert one_pass == two_pass and len({tag for _, tag in one_pass}) == 40


def reference_min_hash_grams(line, size, paired):
    """Yield the min-hash n-grams of one line by sorting all of its n-gram hashes."""
    code_points = np.frombuffer(f"\n\n{line}\n\n".encode("utf-32-le"), np.uint32)
    hashes = gram_hashes._window_hashes(code_points, size)
    _, starts, counts = np.unique(
        hashes >> np.uint64(32), return_index=True, return_counts=True
    )
    starts = starts[:48].tolist()
    tag = int(digests_of([line.encode()])[0]) % 2**64 >> 24
    for rank, start in enumerate(starts):
        other_starts = starts[rank + 1 :] + starts[:rank]
        pair_start = next(
            (other for other in other_starts if abs(other - start) >= len(line) // 4),
            start,
        )
        key = splitmix64(hashes[[start]])
        pair_key = splitmix64(key + hashes[[pair_start]]) if paired else key
        position = start if counts[rank] == 1 else ANY_POSITION
        yield int(key[0]) >> 16, int(pair_key[0]) >> 16, tag, len(line), position


def test_min_hash_grams_match_full_sort_including_repetitive_lines():
    rng = random.Random(4)
    lines = [prose(size, 300)[:size] for size in range(1, 1200, 3)]
    lines += [prose(i, 1 + i) * 40 for i in range(30)]
    lines += ["字" * 500, "".join(rng.choices("aé字😀", k=900)), prose("long", 400_000)]
    expected = [
        gram
        for lower_bound, upper_bound, size in SHORT_GRAM_SIZES + LONG_GRAM_SIZES
        for line in lines
        if 0.8 * lower_bound < len(line) <= upper_bound
        for gram in reference_min_hash_grams(line, size, lower_bound > 0)
    ]
    batches = hash_grams(
        [line.encode() for line in lines], SHORT_GRAM_SIZES + LONG_GRAM_SIZES, 0.8
    )
    rows = (
        row for grams in batches for row in zip(*(column.tolist() for column in grams))
    )
    assert sorted(rows) == sorted(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists((st.text(EDGE_CASE_CHARS) | st.text()).map(str.encode) | st.binary()))
def test_batch_normalization_matches_per_line_normalization(texts):
    expected = [normal_form(line) for text in texts for line in text.split(b"\n")]
    assert normalize_lines(texts) == expected


def test_batch_normalization_matches_per_line_and_is_idempotent_across_code_points():
    for start in (*range(0x20, 0xD800, 16), *range(0xE000, 0x20000, 16)):
        lines = [
            f"A{chr(code_point)}b{chr(code_point)}".encode()
            for code_point in range(start, start + 16)
        ]
        expected = list(map(normal_form, lines))
        assert (
            normalize_lines(lines)
            == expected
            == normalize_lines(map(str.encode, expected))
        )


@pytest.mark.parametrize("size", [1, 8, 9, 64, 65, 3000])
def test_fingerprint_bits_are_signs_of_summed_word_weights(size):
    words = [f"w{i}".encode() for i in range(size)]
    weight_sums = np.zeros(64)
    for word in words:
        word_hash = substring_hashes(np.frombuffer(word, np.uint8), [0], [len(word)])
        weight_sums += line_similarity._SIMHASH_WEIGHTS[
            range(4), word_hash.view(np.uint8)[4:]
        ].prod(axis=0)
    text = b"w0 other\n" + b" ".join(words + words[:3]) + b"\nlast w1"
    assert (
        hash_lines([text])[1][0][1].as_py()
        == np.packbits(weight_sums > 0).view(np.int64)[0]
    )
