"""Tests for toxicity scoring on held-out documents. The insults are made-up words."""

from __future__ import annotations

import random
import zlib

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import get_archive_dir, create_dataframe, collect_rows
from tillhouse.llm import toxicity
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id):
    """Return an eight-sentence text and its toxic sentences (one for every third ID, else none)."""
    rng = random.Random(doc_id)
    sentences = [f"É {prose((doc_id, k), 8)}" for k in range(8)]
    toxic_index = rng.randrange(8)
    if doc_id % 3 == 0:
        sentences[toxic_index] += rng.choice([" Zwurg", " quöxl", " yecch"])
    return ". 😀 ".join(sentences), [sentences[toxic_index]] * (doc_id % 3 == 0)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, make_document_text(n)[0]) for n in range(900)), *EDGE_CASE_ROWS]
    )
    labels = [
        *((n, int(n % 3 == 0)) for n in range(900)),
        (9000, 1),
        (9002, 1),
        (9003, None),
    ]
    return fit_toxicity(
        docs_df,
        create_dataframe(spark, LABELS_SCHEMA, labels),
        max_training_bytes=300_000,
    )


def test_learns_to_locate_toxic_sentences_from_document_labels(spark, model):
    holdout_df = documents(
        spark, [(n, make_document_text(n)[0]) for n in range(1000, 1200)]
    )
    for doc_id, score, toxic_spans in collect_rows(score_toxicity(holdout_df, model)):
        text, toxic_sentences = make_document_text(doc_id)
        assert [
            text[span["start"] : span["end"]] for span in toxic_spans
        ] == toxic_sentences
        assert (score >= 0.5) == bool(toxic_sentences)


@pytest.mark.parametrize(
    "bound", [{"max_training_bytes": 100}, {"max_training_documents": 10}]
)
def test_training_sample_limit_is_split_evenly_between_labels(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        toxicity, "_train", lambda _, labels, weights: sorted(zip(labels, weights))
    )
    docs_df = documents(spark, [(n, f"{n:010d}") for n in range(40)])
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 10)) for n in range(40)]
    )
    assert fit_toxicity(docs_df, labels_df, **bound) == [(0, 6)] * 5 + [(1, 2)] * 5


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, enumerate(["bal dor", "ZWURG", "bal dor! ZWURG"]))
    scores = dict(collect_rows(score_toxicity(docs_df, model), "doc_id", "score"))
    assert 1 - scores[2] == pytest.approx((1 - scores[0]) * (1 - scores[1]))


def test_handles_edge_case_rows_and_missing_labels(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = collect_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (9000, 9001, 9002)] == [0, 0, 0]
    assert collect_rows(score_toxicity(docs_df.filter("text IS NULL"), model)) == [
        (9000, 0, [])
    ]
    untrained_model = fit_toxicity(
        docs_df.limit(0), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert set(collect_rows(score_toxicity(docs_df, untrained_model), "score")) == {
        (0,)
    }
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_report_is_accurate_on_holdout_labels(spark):
    archive_dir = get_archive_dir("sf0.1")
    labelled_df = toxicity_scores(spark, archive_dir).join(
        read_table(spark, archive_dir, "labels"), "doc_id"
    )
    rows = collect_rows(labelled_df, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (predicted, toxic) for _, held_out, predicted, toxic in rows if held_out
    ]
    assert outcomes.count((1, 1)) > 4 * outcomes.count((0, 1))
    assert outcomes.count((0, 0)) > 100 * outcomes.count((1, 0))
