"""Predefined report queries, each applying one operator to a full table in a corpus folder.

The folder contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm import pii, quality_rules, sentence_pieces
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language_model import score_corpus
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.pii_examples import default_span_model
from tillhouse.llm.secret_scan import BASE_DETECTORS, scan_secrets
from tillhouse.llm.spans import listed
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.sources.storage import escape_glob

# Reference implementation of ``benchmark_contamination`` in DuckDB SQL.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)
), passages AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM (SELECT text_id, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), hit_words AS (
    SELECT doc.text_id, item.item_id,
           unnest(range(doc.place, doc.place + least(item.n_words, 10))) AS place
    FROM passages AS doc
    JOIN passages AS item ON doc.word = item.word AND starts_with(doc.passage, item.passage)
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.n_words - 9, 1)
), hits AS (
    SELECT text_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY text_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_id) WHERE NOT is_item
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, without menus, ads, comments and other boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base-detector findings and live secrets.

    Each document is treated as a repository whose owner is its ``source``.
    """
    findings = col("findings")
    reported = F.filter(
        findings, lambda finding: finding.base | (finding.verdict == "live")
    )
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *_summarize_spans(reported, [detector.kind for detector in BASE_DETECTORS]),
        _count_spans(findings, "verdict", "live"),
        _count_spans(findings, "verdict", "example"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and locate offending sentences, holding out 20% of labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(~_is_held_out(5)))
    sentence_spans = transform(
        "offending", lambda span: concat_ws(":", span.start, span.end)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("offending_sentences"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    docs = read_table(spark, folder, "documents")
    return sentence_pieces.encode(docs, sentence_pieces.read_model())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = read_table(spark, folder, "documents")
    pii_spans = pii.find_personal_data(docs, default_span_model(spark))
    kinds = [generator.kind for generator in pii.BASE_GENERATORS]
    return pii_spans.select("doc_id", *_summarize_spans(col("spans"), kinds))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the corpus."""
    return score_corpus(read_table(spark, folder, "documents"), _is_held_out(10))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    verdicts = quality_rules.evaluate_quality(
        docs, quality_rules.calibrate_cutoffs(docs, labels)
    )
    return verdicts.withColumn("failed_rules", array_join("failed_rules", ","))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines."""
    return dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        concat_ws(",", col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def _is_held_out(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def _count_spans(spans: Column, field: str, value: str) -> Column:
    matching_spans = F.filter(spans, lambda span: span[field] == value)
    return size(matching_spans).cast("long").alias(f"n_{value}")


def _summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return columns for base span counts by kind, the base spans' hash, and the full span list."""
    base_spans = F.filter(spans, lambda span: span.base)
    return [
        *(_count_spans(base_spans, "kind", kind) for kind in kinds),
        sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
