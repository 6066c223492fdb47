"""Toxicity classification using multiple-instance learning.

A logistic model scores each sentence from its words and their prefixes. A document is toxic if any
sentence is, so its score is the noisy-OR ``1 - prod(1 - p)``. Labels are document-level, but
training through the noisy-OR attributes toxicity to individual sentences, so they can be located.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from tillhouse.llm.texts import (
    DEFAULT_CHUNK_SIZE,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    chunk_ranges,
    substring_hashes,
    text_or_empty,
)
from tillhouse.sources.scratch import materialize, temporary_folder

_FEATURE_BITS = 22
_STEM_LENGTH = 4
_INITIAL_BIAS = -6.0
_EPOCHS = 12
_NUM_BATCHES = 16
_LEARNING_RATE = 1.0
_SPARSITY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model: log-odds are ``bias`` plus the ``weights`` of the hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass
class _Sentences:
    """Tokenized sentences for a batch of texts. ``features`` has one column per word."""

    texts: int
    text: np.ndarray
    first_word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    def hazards(
        self, weights: np.ndarray, bias: float, leak: bool
    ) -> tuple[np.ndarray, ...]:
        """Return ``-log(1 - p)`` per sentence and per text; in this form the noisy-OR is a sum.

        ``leak`` includes the baseline hazard of a sentence with no evidence. Training needs it for
        labels that no word explains, but in scoring it would flag any sufficiently long text.
        """
        evidence = np.add.reduceat(
            weights[self.features].sum(axis=0), self.first_word, dtype=float
        )
        sentence_hazards = np.logaddexp(0, bias + evidence) - (
            0 if leak else np.logaddexp(0, bias)
        )
        return sentence_hazards, np.bincount(
            self.text, sentence_hazards, self.texts
        ).astype(float)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_bytes: int = 32 << 20,
    max_training_documents: int = 100_000,
) -> ToxicityModel:
    """Train a model on the documents that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Collects a hash-based sample of whole texts to the driver and reweights it to the true class
    distribution. Each class gets at most half of ``max_training_bytes`` and of
    ``max_training_documents``. Texts that are empty or exceed an eighth of ``max_training_bytes``
    are excluded. Null labels are ignored, a document is toxic if any of its labels is, and texts
    are deduplicated. With no toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    hashed_df = texts.withColumn("hash", xxhash64("text"))
    labelled_df = (
        hashed_df.select("doc_id", "hash", length("text").alias("size"))
        .filter(col("size").between(1, max_training_bytes // 8))
        .join(doc_labels, "doc_id")
        .groupBy("hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    with temporary_folder(docs.sparkSession) as scratch_dir:
        labelled_df = materialize(labelled_df, scratch_dir)
        class_counts = dict(labelled_df.groupBy("toxic").count().collect())
        clean_df, toxic_df = (
            labelled_df.filter(col("toxic") == label)
            .orderBy("hash")
            .limit(max_training_documents // 2)
            for label in (0, 1)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("hash")
        )
        candidates_df = clean_df.union(toxic_df).withColumn("filled", cumulative_bytes)
        selected_df = broadcast(
            candidates_df.filter(col("filled") <= max_training_bytes // 2)
        )
        sample_df = (
            hashed_df.join(selected_df, ["doc_id", "hash"])
            .select("hash", "text", "toxic")
            .distinct()
        )
        rows = sorted(sample_df.collect())
    targets = [row.toxic for row in rows]
    class_weights = {
        label: class_counts[label] / targets.count(label) for label in set(targets)
    }
    return _train(
        [row.text for row in rows],
        np.array(targets),
        np.array([*map(class_weights.get, targets)]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1 and the ``offending`` sentences per row.

    Each offending sentence has a ``start`` and exclusive ``end`` in code points, and a ``score``.
    All sentences scoring at least 0.5 are included, and a text scoring at least 0.5 always includes
    its highest-scoring sentence. Null texts and texts without words score 0. Duplicate rows are
    preserved.
    """

    def score_batch(texts: pa.Array) -> list:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[model.features] = model.weights
        sentences = _split(texts.to_pylist(), lowercase_map)
        hazards = sentences.hazards(weights, model.bias, leak=False)
        sentence_scores, doc_scores = (np.abs(np.expm1(-hazard)) for hazard in hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        thresholds = np.where(doc_scores >= 0.5, np.minimum(max_scores, 0.5), 0.5)
        flagged = np.flatnonzero(sentence_scores >= thresholds[sentences.text])
        spans = pa.StructArray.from_arrays(
            [
                sentences.start[flagged],
                sentences.end[flagged],
                sentence_scores[flagged],
            ],
            ["start", "end", "score"],
        )
        return [
            doc_scores,
            to_list_array(
                spans, np.bincount(sentences.text[flagged], minlength=len(texts))
            ),
        ]

    lowercase_map = _lowercase_table()
    schema = (
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    return map_texts(docs, score_batch, schema, keep, DEFAULT_CHUNK_SIZE)


def _lowercase_table() -> np.ndarray:
    """Map alphanumeric Basic Multilingual Plane code points to lowercase, and the rest to 0."""
    return np.array(
        [ord(c.lower()[0]) * c.isalnum() for c in map(chr, range(1 << 16))], np.uint16
    )


def _split(texts: list[bytes], lowercase_map: np.ndarray) -> _Sentences:
    """Split texts into sentences and hash their words and word prefixes.

    Sentences end at a newline or terminal punctuation, except a period followed by an alphanumeric.
    """
    decoded = [text.decode(errors="replace") + "\n" for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    lowercased = lowercase_map.take(code_points, mode="clip")
    starts, ends = (
        np.flatnonzero(np.diff(lowercased > 0, prepend=False)).reshape(-1, 2).T
    )
    breaks = np.flatnonzero(
        np.isin(code_points, [ord(char) for char in "\n.!?。"], kind="sort")
    )
    breaks = breaks[
        (code_points[breaks] != ord("."))
        | (lowercased.take(breaks + 1, mode="clip") == 0)
    ]
    boundaries = np.unique(np.searchsorted(starts, np.append(breaks, 0)))
    first_word = boundaries[:-1]
    last_word = boundaries[1:] - 1
    text_offsets = sizes_to_offsets([len(text) for text in decoded])
    text_indices = np.searchsorted(text_offsets, starts[first_word], "right") - 1
    hashes = substring_hashes(
        lowercased, starts, np.stack([ends, np.minimum(ends, starts + _STEM_LENGTH)])
    )
    hashes[1] = ~hashes[1]
    return _Sentences(
        texts=len(texts),
        text=text_indices,
        first_word=first_word,
        start=starts[first_word] - text_offsets[text_indices],
        end=ends[last_word] - text_offsets[text_indices],
        features=(hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32),
    )


def _train(
    texts: list[bytes], labels: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Maximize the likelihood of the labels using adaptive dual averaging (Duchi et al., 2011).

    Weights are non-negative, so benign words cannot offset toxic ones. An L1 penalty keeps most
    weights at exactly 0, so long benign texts do not accumulate a score.
    """
    if not labels.any():
        return ToxicityModel(np.zeros(0, int), np.zeros(0), -np.inf)
    sample_weights = sample_weights / sample_weights.min()
    lowercase_map = _lowercase_table()
    sizes = np.array([len(text) for text in texts])
    batch_ranges = chunk_ranges(sizes, min(sizes.sum() // _NUM_BATCHES + 1, 1 << 20))
    batches = [
        (_split(texts[a:b], lowercase_map), labels[a:b], sample_weights[a:b])
        for a, b in batch_ranges
    ]
    seen = np.zeros(1 << _FEATURE_BITS, bool)
    for sentences, _, _ in batches:
        seen[sentences.features] = True
    features = np.flatnonzero(seen)
    dense_indices = seen.cumsum(dtype=np.int32) - 1
    for sentences, _, _ in batches:
        sentences.features = dense_indices[sentences.features]

    weights = np.zeros(len(features))
    bias = _INITIAL_BIAS
    grad_sum = np.zeros(len(features) + 1)
    squared_grad_sum = np.ones(len(features) + 1)
    for step, (sentences, is_toxic, sample_weight) in enumerate(batches * _EPOCHS, 1):
        sentence_hazards, doc_hazards = sentences.hazards(weights, bias, leak=True)
        doc_grad = sample_weight * np.where(
            is_toxic, 1 / np.expm1(doc_hazards.clip(1e-9, 50)), -1
        )
        sentence_grad = doc_grad[sentences.text] * -np.expm1(-sentence_hazards)
        word_counts = np.diff(sentences.first_word, append=sentences.features.shape[1])
        word_grad = np.repeat(sentence_grad, word_counts)
        grad = sum(
            np.bincount(row, word_grad, len(features)) for row in sentences.features
        )
        grad = np.append(grad, sentence_grad.sum())
        grad_sum += grad
        squared_grad_sum += grad**2
        learning_rates = _LEARNING_RATE / np.sqrt(squared_grad_sum)
        weights = learning_rates[:-1] * np.maximum(
            grad_sum[:-1] - _SPARSITY * step / len(batches), 0
        )
        bias = _INITIAL_BIAS + learning_rates[-1] * grad_sum[-1]
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias))
