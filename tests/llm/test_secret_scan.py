"""Tests for secret scanning. All credentials are fake."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql.functions import inline

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, get_executed_plan, collect_rows
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secret_scan import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    "😀 PassWord' : 'abc.def' token=short ApiKey=12345678 ſecret=abcdefgh",
    "token=token: abcdefgh and token=token=abcdefg",
    f"AKIA{'B' * 15} AKIAAKIA{'7' * 12} xAKIA{'Q' * 30}y",
    f"{'a' * 23} {'b' * 24} é{'0123456789abcdef' * 3}G secret = {'c0' * 20}",
    "f" * 100_000,
    "token=abcdefg " * 5_000,
]


def digest(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *map(serialized.count, REFERENCE_PATTERNS),
        sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_base_spans_match_reference_patterns(spark, tmp_path, sample_rows):
    rows = [
        *sample_rows("documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS, 5000),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = secret_findings(spark, str(tmp_path))
    assert_rows(
        report_df.select(report_df.columns[:6]),
        [(doc_id, *digest(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_q7Zr2Lm9Xv4Tn8Bw1Kd6"
    live_token = "ghp_Hs3Yp8Cj5Rf0Ug7Ne2Va"
    rows = [
        *((n, f"use {example_token}", f"owner {n % 3}") for n in range(900)),
        *[(1000, f"{live_token} twice {live_token}", "alone")] * 2,
        (1001, live_token, "alone"),
        (1002, "password = changeme1, or ghp_xxxxxxxxxxxxxxxxxxx1", None),
        (1003, "db://admin:k8Vq2xLp0Zr7@host", None),
        *((2000 + n, "token=J4nB7sQ1wE9t", f"owner {n}") for n in range(3)),
    ]
    findings_df = scan_secrets(documents(spark, rows, "source string"))
    exploded_df = findings_df.select("doc_id", inline("findings"))
    assert findings_df.count() == len(rows)
    assert set(
        collect_rows(
            exploded_df, "doc_id", "kind", "n_repositories", "n_owners", "verdict"
        )
    ) == {
        *((n, "provider", 900, 3, "example") for n in range(900)),
        (1000, "provider", 2, 1, "live"),
        (1001, "provider", 2, 1, "live"),
        (1002, "assign", 1, 1, "weak"),
        (1003, "url", 1, 1, "live"),
        *((2000 + n, "assign", 3, 3, "example") for n in range(3)),
    }


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
