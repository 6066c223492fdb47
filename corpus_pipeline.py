"""Five-stage pipeline that turns raw documents into the token ids of a training corpus.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most part of one stage. A
checkpoint is deleted once the next stage is written, so at most two are stored at a time.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import quality_rules, sentence_pieces
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize, temporary_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs calibrated on the labels table."""
    cutoffs = quality_rules.calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, cutoffs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that lose all their lines."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash (Hamming distance <= 2), keeping the lowest id per group."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids and a flag for whether they round-trip to its text."""
    return sentence_pieces.encode(docs, sentence_pieces.read_model(), keep=docs.columns)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as checkpoints:
        for stage in intermediate_stages:
            with checkpoints.pop_all():
                checkpoint_dir = checkpoints.enter_context(temporary_folder(spark))
                docs = materialize(stage(spark, docs, sf_dir), checkpoint_dir)
        return materialize(final_stage(spark, docs, sf_dir))
