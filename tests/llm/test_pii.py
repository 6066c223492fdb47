"""Tests for PII detection and redaction. All names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, get_executed_plan, create_dataframe, collect_rows
from tillhouse.llm import pii
from tillhouse.llm.boosting import fit_trees
from tillhouse.llm.pii_examples import generate_example_sentences
from tillhouse.llm.queries import personal_data


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_base_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_example_sentences(spark))


def test_base_spans_match_reference_patterns(spark, tmp_path, sample_rows):
    rng = random.Random(3)
    fragments = [
        *"a_@.. -+()😀",
        "1",
        "1.2",
        "0255.256",
        "b@c.d",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    rows = [
        *sample_rows("documents", "doc_id", "text"),
        *enumerate(fuzz_texts, 5000),
        *EDGE_CASE_ROWS,
    ]
    rows = list(
        enumerate([*(text for _, text in rows), "1 " * 50_000, "a@b.c " * 5_000])
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_rows = sorted(collect_rows(personal_data(spark, str(tmp_path))))
    for (_, text), (_, *counts, digest, spans) in zip(rows, report_rows, strict=True):
        base_spans = reference_base_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(","))


def test_redaction_depends_on_context(spark, model):
    cases = {
        "😀 ann@example.org, +1 (202) 555-0143.": "😀 [EMAIL], [PHONE].",
        "You can call 2025550143 after six": "You can call [PHONE] after six",
        "Your order 2025550143 has shipped": "Your order 2025550143 has shipped",
        "Kim was born 1984-03-12 in Leeds": "Kim was born [BIRTHDATE] in Leeds",
        "It opened on 1984-03-12 at 10:30:15": "It opened on 1984-03-12 at 10:30:15",
        "try kim [at] example [dot] org or (202) 555-0143": "try [EMAIL] or [PHONE]",
        "SSN 219-09-9999 from 2001:db8::8a2e:370:7334": "SSN [SSN] from [IP]",
        "+1.2.3.4.5.6.7.8@host.net!": "[EMAIL]!",
    }
    docs_df = documents(
        spark, [*enumerate(cases), *EDGE_CASE_ROWS, (9998, "a" * 200_000 + "@")]
    )
    redacted_df = pii.redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *enumerate(cases.values()),
        *EDGE_CASE_ROWS,
        (9998, "a" * 200_000 + "@"),
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert pii.find_personal_data(docs_df.limit(0), model).collect() == []


def test_detects_pii_in_holdout_without_python_udfs_or_shuffle(spark, model):
    holdout_df = generate_example_sentences(
        spark, 1500, first=10**6
    ).withColumnRenamed("spans", "truth")
    detected_df = pii.find_personal_data(holdout_df, model, keep=["truth"])
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(detected_df))
    rows = [
        row for row in detected_df.collect() if not any(span.base for span in row.spans)
    ]
    n_correct = sum(
        [span[:3] for span in row.spans] == list(map(tuple, row.truth)) for row in rows
    )
    assert n_correct > 0.98 * len(rows) and sum(bool(row.truth) for row in rows) > 500


def test_calibrates_rare_pii_kind_beyond_training_sample(spark):
    def make_labelled_df(kind, prefix, values):
        rows = [
            (prefix + value, [(kind, len(prefix), len(prefix + value))])
            for value in values
        ]
        schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
        return spark.createDataFrame(rows, schema)

    common_df = make_labelled_df("phone", "call ", [f"555-{n:04d}" for n in range(400)])
    rare_df = make_labelled_df(
        "email", "write ", [f"kim{n} [at] example [dot] org" for n in range(80)]
    )
    rare_df = rare_df.where("xxhash64(text) > 0")
    span_model = pii.fit_span_model(common_df.union(rare_df), max_candidates=50)
    assert set(collect_rows(pii.redact_personal_data(rare_df, span_model), "text")) == {
        ("write [EMAIL]",)
    }


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).normal(size=(1200, 3))
    labels = (features[:, 0] > 0) != (features[:, 1] > 0.5)
    trees = fit_trees(
        features[:1000], labels[:1000], trees=20, depth=3, feature_share=1
    )
    scores = trees.log_odds(features[1000:])
    assert ((scores > 0) == labels[1000:]).mean() > 0.95
    features_df = create_dataframe(
        spark, "v array<double>", zip(features[1000:].tolist())
    )
    assert_rows(features_df.selectExpr(trees.sql("v")), zip(scores.tolist()))
