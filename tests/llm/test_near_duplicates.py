"""Tests for SimHash grouping and Hamming search, checked against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, documents, brute_force_components, prose
from tests.support import assert_rows, create_dataframe, collect_rows, settings
from tillhouse.llm import hamming
from tillhouse.llm.hamming import (
    find_hamming_groups,
    close_pairs,
    find_pairs_in_buckets,
)
from tillhouse.llm.links import find_linked_components
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import simhash_components


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_groups(rows):
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(
        {bits for _, bits in hashed_rows}, lambda a, b: hamming_distance(a, b) <= 2
    )
    group_ids = {}
    for doc_id, bits in sorted(row for row in hashed_rows if row[0] is not None):
        group_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, bits, group_ids.get(components[bits])) for doc_id, bits in hashed_rows
    ]


def make_clustered_fingerprints(count):
    """Return distinct signed fingerprints clustered around three centres."""
    rng, fingerprints = random.Random(1), set()
    centres = [0, rng.getrandbits(64), 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5))
        )
        fingerprints.add((rng.choice(centres) ^ flip_mask) - 2**63)
    return list(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_close_pairs_matches_brute_force(radius):
    fingerprints = (
        make_clustered_fingerprints(399) + make_clustered_fingerprints(399)[-1:]
    )
    sizes = [1, 63, 64, 2, 270]
    ends = np.repeat(np.cumsum(sizes), sizes)
    pairs = [
        pair
        for batch in close_pairs(np.array(fingerprints), ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(range(400), 2)
        if j < ends[i] and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("sizes", [[3000], [3000, 40, 1100, 1]])
@pytest.mark.parametrize("radius", [2, 4])
def test_splits_large_buckets_within_task_without_missing_pairs(
    monkeypatch, sizes, radius
):
    def spy_close_pairs(members, ends, radius):
        comparison_counts.append((ends - np.arange(len(ends)) - 1).sum())
        return close_pairs(members, ends, radius)

    rng, comparison_counts = random.Random(radius), []
    monkeypatch.setattr(hamming, "close_pairs", spy_close_pairs)
    originals = [rng.getrandbits(51) - 2**63 for _ in range(1500)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(51), 1 + n % 6)) for n in range(1500)
    ]
    near_duplicates = [bits ^ mask for bits, mask in zip(originals, flip_masks)]
    fingerprints = np.array(
        originals + near_duplicates + make_clustered_fingerprints(sum(sizes) - 3000)
    )
    batches = find_pairs_in_buckets(fingerprints, np.array(sizes), radius)
    pairs = {tuple(sorted(pair)) for batch in batches for pair in zip(*batch)}

    bits = fingerprints.view(np.uint64)
    bucket_ids = np.repeat(range(len(sizes)), sizes)
    is_close = (np.bitwise_count(bits ^ bits[:, None]) <= radius) & (
        bucket_ids == bucket_ids[:, None]
    )
    assert pairs == set(zip(*np.triu(is_close, 1).nonzero()))
    assert comparison_counts[0] < 3000**2 / 100


@pytest.mark.parametrize("max_splits", [None, 0])
def test_finds_all_pairs_in_skewed_buckets(spark, tmp_path, max_splits):
    fingerprints = make_clustered_fingerprints(600)
    fingerprints_df = create_dataframe(spark, "fingerprint long", zip(fingerprints))
    groups_df = find_hamming_groups(
        fingerprints_df, 2, str(tmp_path), bucket_limit=25, max_splits=max_splits
    )
    group_ids = {member: set() for member in fingerprints}
    for group_id, _, member in collect_rows(groups_df):
        group_ids[member].add(group_id)
    assert all(
        group_ids[a] & group_ids[b]
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= 2
    )
    if max_splits is None:
        expected = brute_force_components(
            fingerprints, lambda a, b: hamming_distance(a, b) <= 2
        )
        assert (
            brute_force_components(
                fingerprints, lambda a, b: group_ids[a] & group_ids[b]
            )
            == expected
        )


def test_finds_connected_components_larger_than_task_limit(spark):
    edges_df = (
        spark.range(1200, numPartitions=4)
        .filter("id % 400 > 0")
        .selectExpr("id a", "id - 1 b")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        components_df = find_linked_components(edges_df, links_per_task=300)
    assert_rows(components_df, [(node, node // 400 * 400, 400) for node in range(1200)])


def test_report_matches_brute_force(spark, tmp_path, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    rows += [
        (-3 * doc_id - n, text + " more" * n)
        for doc_id, text in rows[:60]
        for n in (1, 2, 3)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = simhash_components(spark, str(tmp_path))
    expected = reference_groups(rows)
    assert len({bits for _, bits, _ in expected}) > len(
        {group_id for _, _, group_id in expected}
    )
    assert_rows(
        report_df,
        [(doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected],
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = prose("original", 3000)
    rows = [
        (3, text),
        (1, text.upper()),
        (2, f"{text} more"),
        (4, "two words"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    expected = reference_groups(rows)
    expected_signed = [
        (doc_id, (bits + 2**63) % 2**64 - 2**63, group_id)
        for doc_id, bits, group_id in expected
    ]
    assert_rows(find_near_duplicate_groups(docs_df), expected_signed)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        zip([1, 4, 9000, 9003, 9004, 9005, 9005, None, 9006, 9007]),
    )
