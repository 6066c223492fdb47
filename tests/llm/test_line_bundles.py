"""Tests that lines sharing many cells are fetched and compared once, without missing a match."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, brute_force_components, prose
from tests.support import assert_rows, collect_rows
from tillhouse.llm import line_dedup
from tillhouse.llm.edit_bands import EncodedTexts
from tillhouse.llm.line_bundles import NEW, group_bundles
from tillhouse.llm.line_similarity import are_similar


def drifting_lines(count):
    """Return randomly mutated lines, their cells, and their brute-force component roots."""
    # The lines and their edits are synthetic.
    rng = random.Random(count)
    lines = ["abcdefghijklmno"]
    while len(lines) < count:
        line, pos = rng.choice(lines), rng.randrange(13)
        lines.append(
            line[:pos] + "".join(rng.choices("pqrstuvwxyz", k=3)) + line[pos + 3 :]
        )
    cells = [rng.sample(range(5), 2) for _ in lines]

    def has_edge(a, b):
        return bool({*cells[a]} & {*cells[b]}) and are_similar(lines[a], lines[b], 0.8)

    roots = brute_force_components(range(count), has_edge)
    return [line.encode() for line in lines], cells, [roots[n] for n in range(count)]


def group_bundle_lines(lines, cells):
    roles = [[NEW] * len(bundle) for bundle in lines]
    return group_bundles(*map(pa.array, (lines, cells, roles)), 0.8).to_pylist()


def test_small_and_large_bundles_group_similar_lines_sharing_a_cell():
    lines, cells, expected = zip(*map(drifting_lines, (1, 40, 300, 2, 60)))
    assert 10 < len(set(expected[2])) < 200
    assert group_bundle_lines(lines, cells) == list(expected)


def test_large_cluster_in_many_cells_needs_one_comparison_per_line(monkeypatch):
    lines = [f"{prose('template', 60)} {i}".encode() for i in range(1000)]
    comparisons = []
    original_within = EncodedTexts.within

    def spy_within(texts, left, right, edits):
        comparisons.extend(left)
        return original_within(texts, left, right, edits)

    monkeypatch.setattr(EncodedTexts, "within", spy_within)
    assert group_bundle_lines([lines], [[list(range(48))] * 1000]) == [[0] * 1000]
    assert len(comparisons) == 999


@pytest.mark.parametrize("slice_bytes", [40 << 10, 250 << 10])
def test_sliced_bundle_matches_brute_force_groups(spark, tmp_path, slice_bytes):
    lines, cells, expected = drifting_lines(600)
    rows = [(0, position, *member) for position, member in enumerate(zip(cells, lines))]
    members = spark.createDataFrame(
        rows, "pivot long, place long, cells array<long>, line binary"
    )
    edges_df = line_dedup._links(members, 0.8, slice_bytes, str(tmp_path))
    edges = set(map(frozenset, collect_rows(edges_df)))
    roots = brute_force_components(range(600), lambda a, b: {a, b} in edges)
    assert [roots[n] for n in range(600)] == expected


def test_line_text_is_fetched_once_per_bundle_not_per_cell(spark, monkeypatch):
    template = prose("template", 60).split()
    fetch_counts = []
    original_links = line_dedup._links
    lines = [
        template,
        *([*template[:n], "changed", *template[n + 1 :]] for n in range(60)),
    ]
    candidates = []
    original_bundled = line_dedup._bundled

    def spy_bundled(cells):
        candidates.extend(collect_rows(cells.select("cell", "place.document.doc_id")))
        return original_bundled(cells)

    def spy_links(members, *args):
        fetch_counts.append(members.count())
        return original_links(members, *args)

    monkeypatch.setattr(line_dedup, "_bundled", spy_bundled)
    monkeypatch.setattr(line_dedup, "_links", spy_links)
    result = line_dedup.dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert_rows(result.filter("text != ''").select("doc_id"), [(0,)])
    pivots = dict(sorted(candidates, reverse=True))
    assert fetch_counts == [
        len({(pivots[cell], doc_id) for cell, doc_id in candidates})
    ]
    assert 3 * sum(fetch_counts) < len(candidates)
