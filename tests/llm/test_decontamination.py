"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_executed_plan,
    create_dataframe,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import decontaminate, find_contamination
from tillhouse.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

PASSAGE = prose("passage", 14)
ITEMS = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, f"{PASSAGE} and more"),
    (2, "Zwölf Äpfel?"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
]
DOCS = [
    (1, f"Before: {PASSAGE.upper().replace(' ', ', ')}. After"),
    (2, " ".join(PASSAGE.split()[:9])),
    (3, "ZWöLF_Äpfel zwölf äpfel"),
    (4, "a nameless item"),
    (5, "ends in nameless"),
    (6, "item begins"),
    *EDGE_CASE_ROWS,
]


def reference_contamination(docs, items):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram[words[start : start + 10]].add(item_id)
    widths = set(map(len, ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids_by_ngram[words[start : start + width]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.fixture
def items(spark):
    return create_dataframe(spark, "item_id long, text string", ITEMS)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 60])
def test_hits_match_brute_force_with_one_or_many_shards(
    spark, items, max_broadcast_bytes
):
    docs = documents(spark, DOCS)
    result = find_contamination(docs, items, 10, max_broadcast_bytes, keep=docs.columns)
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_contamination(DOCS, ITEMS),
    )


def test_report_matches_brute_force_without_shuffle(spark, sample, sample_rows):
    docs = sample_rows("documents", "doc_id", "text")
    benchmark_args = ("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(
            docs, sample_rows(*benchmark_args)
        )
    ]
    report = benchmark_contamination(spark, sample)
    assert any(row[-1] for row in expected)
    assert_rows(report, expected)
    assert "Exchange" not in get_executed_plan(report)


def test_report_matches_sql_on_sample_and_edge_cases(spark, sample, items, tmp_path):
    for name, df in (("documents", documents(spark, DOCS)), ("benchmark", items)):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    for data_dir in (sample, str(tmp_path)):
        report = benchmark_contamination(spark, data_dir)
        assert_matches_sql(
            report, connect_duckdb(data_dir), BENCHMARK_CONTAMINATION_SQL
        )


def test_removes_only_contaminated_spans_or_documents(spark, items):
    docs = documents(spark, DOCS)
    clean_rows = [row for row in DOCS if row[0] not in (1, 3, 4)]
    redacted_rows = [(1, "Before: . After"), (3, " zwölf äpfel"), (4, "a ")]
    for mode, expected in (
        ("documents", clean_rows),
        ("spans", clean_rows + redacted_rows),
    ):
        result = decontaminate(docs, items, mode)
        assert result.columns == docs.columns
        assert_rows(result.select("doc_id", "text"), expected)


def test_handles_empty_documents_or_benchmark(spark, items):
    assert decontaminate(documents(spark, []), items).count() == 0
    assert decontaminate(documents(spark, DOCS), items.limit(0)).count() == len(DOCS)


def test_hash_collision_is_not_a_match(monkeypatch):
    def constant_hashes(codes, width, seed):
        return np.zeros(len(codes) - width + 1, np.uint64)

    monkeypatch.setattr(decontamination, "_window_hashes", constant_hashes)
    _, _, tables = decontamination._build_index([Row(item_id="1", text=b"a b")], 10)
    positions, _ = decontamination._find_window_matches(
        np.array([2, 1, 2, 0], np.uint32), 2, tables[2]
    )
    assert positions.tolist() == [1]
