"""Tests for quality rule counts and cutoff guarantees. The low-quality text is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, get_executed_plan, create_dataframe, collect_rows
from tillhouse.llm.quality_rules import (
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    keep_good,
)
from tillhouse.llm.queries import quality_verdicts

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def tail(successes, trials, p):
    outcomes = range(successes + 1)
    return sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in outcomes)


def test_applies_only_base_rule_without_labels(spark):
    rng = random.Random(4)
    fragments = ["a ", "b\t", "a\n", "#<😀 ", "\n", " \r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    cutoffs_df = calibrate_cutoffs(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, [(1, None), (None, 1)])
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert_rows(evaluate_quality(docs_df, cutoffs_df).drop("failed_rules"), expected)
    filtered_df = keep_good(docs_df, cutoffs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if not reference_counts(row[1])[-1]],
    )
    assert get_executed_plan(filtered_df).count("regexp_extract_all") == 1


def test_report_matches_reference_counts_and_rejects_low_quality(
    spark, sample, sample_rows
):
    report_df = quality_verdicts(spark, sample)
    rows = sample_rows("documents", "doc_id", "text")
    label_args = ("labels", "doc_id", "quality")
    assert_rows(
        report_df.select(report_df.columns[:7]),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    quality_by_id = dict(sample_rows(*label_args))
    rejected_rows = collect_rows(
        report_df.where("NOT kept AND NOT base_failed"), "doc_id"
    )
    rejected_counts = Counter(quality_by_id.get(doc_id) for (doc_id,) in rejected_rows)
    assert rejected_counts[0] >= 15 and rejected_counts[1] <= 1
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))


def test_cutoffs_are_validated_on_holdout_per_stratum(spark):
    rng, rows, labels = random.Random(5), [], []
    strata = {
        "prose": (400, (0, 1), (30, 60)),
        "code": (400, (20, 45), (80, 120)),
        None: (900, (0, 30), (20, 60)),
        "rare": (20, (0, 1), (30, 60)),
    }
    for stratum, (count, good_range, bad_range) in strata.items():
        for quality in [1] * count + [0] * (
            count * (20 if stratum is None else 1) // 2
        ):
            symbols = "#" * rng.randint(*(good_range if quality else bad_range))
            labels.append((len(rows), quality))
            rows.append((len(rows), f"{prose(len(rows), 40)} {symbols}", stratum))
    docs_df = documents(spark, rows, "lang string")
    labels_df = create_dataframe(spark, LABELS_SCHEMA, labels)
    cutoffs_df = calibrate_cutoffs(docs_df, labels_df)
    holdout_stats = collect_rows(
        cutoffs_df, "stratum.value", "n_rejected", "n_holdout", "p_value"
    )
    assert {stratum for stratum, *_ in holdout_stats} == {"prose", "code", None}
    for _, n_rejected, n_holdout, p_value in holdout_stats:
        assert (
            p_value == pytest.approx(tail(n_rejected, n_holdout, 0.05))
            and p_value <= 0.05 / 4
        )

    verdicts_df = evaluate_quality(docs_df, cutoffs_df, keep=["doc_id", "lang"]).join(
        labels_df, "doc_id"
    )
    rates_df = verdicts_df.groupBy("lang", "quality").agg(
        avg((~col("kept")).cast("int"))
    )
    rejection_rates = {
        (stratum, quality): rate for stratum, quality, rate in collect_rows(rates_df)
    }
    assert all(rejection_rates[stratum, 1] <= 0.05 for stratum in strata)
    assert rejection_rates["prose", 0] == rejection_rates["code", 0] == 1
    assert rejection_rates[None, 0] > 0.6 and rejection_rates["rare", 0] == 0


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases_df = create_dataframe(
        spark, "k long, n long", [(0, 60), (7, 300), (9, 9), (5_000, 100_000)]
    )
    actual = [
        p
        for (p,) in collect_rows(
            cases_df.select(binomial_cdf(cases_df.k, cases_df.n, 0.05))
        )
    ]
    assert actual[:3] == pytest.approx([0.95**60, tail(7, 300, 0.05), 1])
    assert actual[3] == pytest.approx(0.5038, abs=1e-3)
