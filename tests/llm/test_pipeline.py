"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import get_executed_plan, create_dataframe, collect_rows, settings
from tillhouse.sources.scratch import materialize


def write_corpus(spark, corpus_dir, docs_df, benchmark_rows):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_dataframe(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    create_dataframe(spark, "doc_id long, quality int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_receives_same_schema(spark, tmp_path):
    text = prose("text", 400)
    question = prose("question", 12)
    rows = [
        (0, f"{prose(0, 30)}\nAll rights reserved."),
        (1, text),
        (2, f"{prose(2, 30)}\nAll rights reserved!"),
        (3, text),
        (4, "\n".join(" ".join(text.split()[i : i + 40]) for i in range(0, 400, 40))),
        (5, f"{prose(5, 30)} {question}"),
        (6, "buy now " * 40),
    ]
    docs_df = original_df = documents(spark, rows + EDGE_CASE_ROWS)
    corpus_dir = write_corpus(spark, tmp_path, docs_df, [(1, question)])
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        ids_before, ids_after = (
            {doc_id for (doc_id,) in collect_rows(df, "doc_id")}
            for df in (previous_df, docs_df)
        )
        dropped_ids.append(ids_before - ids_after)
    assert dropped_ids == [{6, 9000, 9001, 9002, 9003, 9007}, {3}, {4}, {5}, set()]
    line_deduped_rows = collect_rows(docs_df.filter("doc_id = 2"), "text", "n_chars")
    assert line_deduped_rows == [(prose(2, 30), len(prose(2, 30)))]
    assert (
        docs_df.filter(
            "round_trip AND n_pieces = size(piece_ids) AND n_pieces > 0"
        ).count()
        == 8
    )


@pytest.mark.parametrize("stage", ["line_dedup", "simhash_near_dedup"])
def test_deduplication_shuffles_text_once(spark, stage):
    docs_df = materialize(documents(spark, [(n, prose(n % 3, 20)) for n in range(9)]))
    deduped_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(deduped_df)
    document_shuffles = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?document", plan
    )
    assert len(document_shuffles) == 2, "one for each side of the join"


def test_retains_only_latest_checkpoint(spark, tmp_path, monkeypatch):
    def count_checkpoints():
        return len(list(tmp_path.glob("shared/**/_SUCCESS")))

    def spy_stage(spark, df, corpus_dir):
        checkpoint_counts.append(count_checkpoints())
        return df.filter(f"doc_id != {len(checkpoint_counts)}")

    docs_df = documents(spark, [(n, "text") for n in range(6)])
    checkpoint_counts = []
    corpus_dir = write_corpus(spark, tmp_path, docs_df, [])
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("stage", spy_stage)] * 4)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/shared"}):
            result_df = corpus_pipeline.run(spark, corpus_dir)
    assert checkpoint_counts == [0, 1, 1, 1] and count_checkpoints() == 1
    assert sorted(collect_rows(result_df, "doc_id")) == [(0,), (5,)]
    assert spark.read.parquet(f"{corpus_dir}/documents.parquet").count() == 6


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []), [])
    )
    assert result_df.collect() == [] and "piece_ids" in result_df.columns
