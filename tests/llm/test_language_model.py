"""Tests for the HMM against state path enumeration, and for scoring against a unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, create_dataframe, collect_rows
from tillhouse.llm import language_model
from tillhouse.llm.hidden_markov import HiddenMarkovModel, baum_welch
from tillhouse.llm.queries import language_model_scores


def pack_sequences(sequences):
    return [np.array(sequence, "<u2").tobytes() for sequence in sequences]


def enumerate_state_paths(model, sequence):
    for path in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        yield path, model.initial[path[0]] * transition_prob * model.emissions[
            sequence, path
        ].prod()


def unigram_scores(rows, is_held_out):
    tokenized = [
        (id_, [*(text or "").encode().lower().split(), None]) for id_, text in rows
    ]
    counts = Counter(
        token for id_, tokens in tokenized if not is_held_out(id_) for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for id_, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield id_, is_held_out(id_), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_likelihoods_and_expected_counts_match_path_enumeration():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3))
    )
    sequences = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 1, 1]]
    likelihoods, counts = [], np.zeros((8, 3))
    for sequence in sequences:
        likelihoods.append(
            sum(prob for _, prob in enumerate_state_paths(model, sequence))
        )
        for path, prob in enumerate_state_paths(model, sequence):
            transitions = [(1 + a, b) for a, b in pairwise(path)]
            for index in [(0, path[0]), *transitions, *zip(np.add(sequence, 4), path)]:
                counts[index] += prob / likelihoods[-1]
    assert model.log10_likelihoods(pack_sequences(sequences)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(pack_sequences(sequences)) == pytest.approx(
        counts, rel=1e-4
    )


def test_training_learns_hidden_states_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = pack_sequences(
        rng.integers(2, size=(120, 40)) + 2 * (np.arange(40) % 2)
    )
    df = create_dataframe(spark, "symbols binary", zip(sequences))
    serial_model, parallel_model = (
        baum_welch(df.repartition(n), np.full(4, 1200), 3, 2, 8) for n in (1, 3)
    )
    assert serial_model.emissions == pytest.approx(parallel_model.emissions, abs=1e-3)
    assert (
        parallel_model.log10_likelihoods(sequences).mean() / 40
        > math.log10(1 / 2) - 0.02
    )


def test_report_includes_unigram_baseline_and_beats_it_on_held_out_docs(
    spark, sample, sample_rows
):
    report = language_model_scores(spark, sample)
    rows = sample_rows("documents", "doc_id", "text")
    expected = unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_rows(report.drop("score"), expected)
    base_score, model_score = (
        report.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < 1.05 * model_score < 0


@pytest.mark.parametrize("trained_below", [9005, 0])
def test_scores_edge_case_rows_and_long_tail_words(spark, trained_below):
    rows = [*((n, prose(n, 50)) for n in range(20)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    held_out = coalesce("doc_id", lit(1)) >= trained_below
    scores = language_model.score_corpus(
        docs, held_out, 2, 1, 1, emitted_words=5, head_words=40
    )
    expected = unigram_scores(rows, lambda doc_id: (doc_id or 1) >= trained_below)
    assert_rows(scores.drop("score"), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scores, "score"))


def test_word_probabilities_sum_to_class_probability(spark):
    train_df = documents(spark, [(1, "top top top top aXb aXb aXb aYb aYb aZb")])
    vocabulary = language_model.count_words(train_df, emitted_words=1, head_words=2)
    num_symbols = len(vocabulary.symbol_tokens)
    uniform_model = HiddenMarkovModel.from_counts(np.ones((1 + 2 + num_symbols, 2)))
    docs = documents(spark, enumerate(["aXb", "aYb", "aZb", "aUNSEENb"]))
    scores = language_model.score(
        language_model.encode(docs, vocabulary), vocabulary, uniform_model
    )
    assert sum(
        10**score for (score,) in collect_rows(scores, "score")
    ) == pytest.approx(num_symbols**-2)


def test_empty_input_returns_no_scores(spark):
    assert (
        language_model.score_corpus(documents(spark, []), lit(False), 2, 1, 1).collect()
        == []
    )
