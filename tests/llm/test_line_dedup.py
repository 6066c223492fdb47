"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from functools import cache
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, brute_force_components, prose
from tests.support import assert_rows, collect_rows
from tillhouse.llm import line_dedup, line_similarity
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.line_similarity import (
    are_similar,
    edit_distance,
    hash_lines,
    normal_form,
)
from tillhouse.llm.queries import deduplicated_lines


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalize_each_line(text):
    return list(map(normal_form, text.encode().split(b"\n")))


@cache
def fingerprint(line):
    return hash_lines([line.encode()])[1][0][0].as_py() % 2**64


@settings(deadline=None, database=None)
@given(*(st.text("ab 😀", max_size=size) for size in (70, 9, 70)))
def test_edit_similarity_matches_reference_levenshtein(start, middle, end):
    for a, b in ((start, end), (start + middle + end, start + end + middle)):
        assert edit_distance(a, b) == levenshtein(a, b)
        assert are_similar(a, b, 0.9) == (10 * levenshtein(a, b) <= max(len(a), len(b)))


def test_fingerprint_depends_on_distinct_words_and_digest_on_word_order():
    lines = [
        "a a b",
        "A, b a",
        "",
        "a b a!",
        *(" ".join(map(str, range(n))) for n in (255, 900)),
    ]
    texts = [b"", b"first", "\n".join(lines).encode()]
    line_numbers, fingerprints, digests = (
        column[2].as_py() for column in hash_lines(texts)
    )
    assert line_numbers == [0, 1, 3, 4, 5] and digests[0] != digests[1] == digests[2]
    for line_number, simhash in zip(line_numbers, fingerprints):
        words = set(normal_form(lines[line_number].encode()).split())
        assert simhash % 2**64 == fingerprint(" ".join(words))
    assert hash_lines([b"", b"-"])[0].to_pylist() == [[], []]


@pytest.mark.parametrize(("words", "found"), [(10, 0.2), (20, 0.7), (50, 0.95)])
def test_hamming_radius_recalls_typos_and_excludes_unrelated_lines(words, found):
    lines = [prose(i, words) for i in range(300)]
    typo_distances = [
        (fingerprint(line) ^ fingerprint(f"{line}x")).bit_count() for line in lines
    ]
    assert sum(distance <= 4 for distance in typo_distances) > found * len(lines)
    assert (
        min(
            (fingerprint(a) ^ fingerprint(b)).bit_count()
            for a, b in combinations(lines, 2)
        )
        > 9
    )


@pytest.mark.parametrize("slice_bytes", [2 << 20, 6 << 10])
def test_many_near_duplicates_match_brute_force_groups(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(line_dedup, "_MAX_BROADCAST_KEYS", slice_bytes >> 10)
    rng = random.Random(2)
    lines = [prose("template", 60)]
    while len(lines) < 90:
        line, pos = rng.choice(lines), rng.randrange(200)
        lines.append(
            line[:pos] + rng.choice(["x", "yy", "z q", "wxyz"]) + line[pos + 1 :]
        )
    normalized = [normal_form(line.encode()) for line in lines]

    def is_simhash_match(a, b):
        return (
            fingerprint(normalized[a]) ^ fingerprint(normalized[b])
        ).bit_count() <= 4

    def is_edit_match(a, b):
        distance = edit_distance(normalized[a], normalized[b])
        return 100 * distance <= max(len(normalized[a]), len(normalized[b]))

    roots = brute_force_components(range(90), is_edit_match)
    assert (
        roots != brute_force_components(range(90), is_simhash_match)
        and 5 < len(set(roots.values())) < 85
    )
    docs = documents(
        spark, [(n, "\n".join(lines[3 * n : 3 * n + 3])) for n in range(30)]
    )
    result = dedup_lines(docs, similarity=0.99, slice_bytes=slice_bytes)
    expected = [
        (n, [k for k in range(3) if roots[3 * n + k] != 3 * n + k]) for n in range(30)
    ]
    assert_rows(result.select("doc_id", "removed_lines"), expected)


def assert_matches_brute_force_groups(spark, lines):
    roots = brute_force_components(
        range(len(lines)), lambda a, b: are_similar(lines[a], lines[b], 0.8)
    )
    assert 1 < len(set(roots.values())) < 0.7 * len(lines)
    result = dedup_lines(documents(spark, enumerate(lines))).select(
        "doc_id", "removed_lines"
    )
    assert_rows(result, [(n, [] if root == n else [0]) for n, root in roots.items()])


def test_short_unsegmented_and_heavily_edited_lines_match_brute_force_groups(spark):
    # The lines and their edits are synthetic.
    rng, lines = random.Random(5), []
    for seed, size in enumerate([1, 2, 3, 5, 10, 15, 20, 50] * 8):
        words = prose(seed, size).split()
        lines.append(" ".join(words))
        for pos in rng.sample(range(size), max(size // 5, 1)):
            words[pos] = prose((seed, pos), 1) if size > 3 else f"{words[pos]}x"
        lines.append(" ".join(words))
    for size in [5, 10, 15, 20, 24, 25, 40, 41, 64, 65, 128, 129, 300] * 3:
        chars = [chr(0x4E00 + rng.randrange(500)) for _ in range(size)]
        lines.append("".join(chars))
        for pos in rng.sample(range(size), size // (5 if size < 25 else 10)):
            chars[pos] = rng.choice(["", "x"])
        lines.append("".join(chars))
    assert_matches_brute_force_groups(spark, lines)


def test_skewed_gram_does_not_cause_missed_matches(spark):
    lines = [f"page number {number:04d} of many" for number in range(2500)]
    assert_matches_brute_force_groups(
        spark, [*lines, "page number none", "one of many"]
    )


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    long_line = dict(EDGE_CASE_ROWS)[9006]
    rows = [
        (1, "All rights reserved.\n\n---\nÜber uns\n---\nall rights reserved"),
        (2, "«ÜBER  UNS»\r\n\nOwn words\n"),
        (3, "ALL RIGHTS – RESERVED!"),
        (9999, f"typo {long_line[:150_000]}x{long_line[150_000:]} typo\nrest"),
    ]
    expected = [
        (1, "All rights reserved.\n\n---\nÜber uns\n---", [5]),
        (2, "\nOwn words\n", [0]),
        (3, "", [0]),
        (9999, "rest", [0]),
        *((*row, []) for row in set(EDGE_CASE_ROWS)),
    ]
    result = dedup_lines(documents(spark, rows + EDGE_CASE_ROWS))
    assert_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_report_has_no_duplicate_lines_and_removes_only_listed_lines(
    spark, sample, sample_rows
):
    original_texts = dict(sample_rows("documents", "doc_id", "text"))
    remaining = []
    report = collect_rows(deduplicated_lines(spark, sample))
    for doc_id, text, removed_count, removed_csv in report:
        removed = {int(number) for number in removed_csv.split(",") if number}
        lines = enumerate(original_texts[doc_id].split("\n"))
        assert text == "\n".join(
            line for number, line in lines if number not in removed
        )
        assert removed_count == len(removed)
        remaining += filter(None, normalize_each_line(text))
    distinct = {
        line for text in original_texts.values() for line in normalize_each_line(text)
    }
    assert len(report) == len(original_texts)
    assert 0.9 * len(distinct) < len(remaining) == len(set(remaining)) < len(distinct)


def test_multi_pass_verification_matches_brute_force_groups(spark, monkeypatch):
    lines = [f"{prose(i // 3, 30)} {prose(i, 2)}" for i in range(60)]
    fetch_counts = []
    original_links = line_dedup._links
    original_shares = line_dedup._shares

    def split_into_two_passes(candidates, _pass_bytes):
        sizes = [
            size + line_dedup._MEMBER_BYTES
            for (size,) in collect_rows(candidates, "size")
        ]
        return original_shares(candidates, sum(sizes) // 2 + 1)

    def spy_links(members, *args):
        fetch_counts.append(members.count())
        return original_links(members, *args)

    monkeypatch.setattr(line_dedup, "_shares", split_into_two_passes)
    monkeypatch.setattr(line_dedup, "_links", spy_links)
    assert_matches_brute_force_groups(spark, lines)
    assert len(fetch_counts) == 2 and max(fetch_counts) < 0.75 * sum(fetch_counts)


def test_dissimilar_short_lines_are_pruned_in_batch_without_missed_matches(monkeypatch):
    # The lines and their edits are synthetic.
    rng, cells = random.Random(7), []
    for size in [*range(1, 140)] * 4:
        line = rng.choices("abcdeé字", k=size)
        edited = [c if rng.random() < 0.85 else rng.choice(["", "x"]) for c in line]
        cells.append(
            ["".join(text).encode() for text in (line, edited, line[::-1]) if any(text)]
        )
    expected = [line_similarity.group_similar(lines, 0.8).tolist() for lines in cells]
    assert line_similarity.group_cells(cells, 0.8) == expected
    assert [0, 0, 2] in expected and [0, 1, 2] in expected
    monkeypatch.delattr(line_similarity, "group_similar")
    dissimilar_cells = [
        [prose((n, k), 30)[:n].encode() for k in range(3)] for n in range(30, 128)
    ]
    assert line_similarity.group_cells(dissimilar_cells, 0.8) == [[0, 1, 2]] * len(
        dissimilar_cells
    )
