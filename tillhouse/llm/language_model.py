"""Text scoring with a hidden Markov language model and a unigram baseline.

The states emit frequent words, an end-of-text symbol, and word classes that cover all other words.
Within a class, a word's probability is proportional to its smoothed count, so every word in the
corpus has its own probability while the model size stays fixed. The word count table grows with
the corpus and stays distributed: only the most frequent words (the head) are broadcast, and the
rest (the tail) are looked up with a join.

Text is tokenized on ASCII whitespace, and only A-Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from tillhouse.llm.hidden_markov import HiddenMarkovModel, baum_welch
from tillhouse.llm.texts import (
    to_list_array,
    split_batches,
    map_chunks,
    map_texts,
    sizes_to_offsets,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_SMOOTHING = 0.1
# Symbol IDs are ordered: word classes, then the end-of-text symbol, then frequent words.
_NUM_WORD_CLASSES = 251
_END_SYMBOL = _NUM_WORD_CLASSES
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Training word ``counts``, the most frequent words (``head``), and per-symbol totals."""

    counts: DataFrame
    head: pa.Table
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    states: int = 16,
    iterations: int = 2,
    warm_up_folds: int = 8,
    **vocab_sizes: int,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then ``score`` every row.

    ``vocab_sizes`` are passed to ``count_words``.
    """
    flagged_df = docs.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    vocabulary = count_words(flagged_df.filter(~col("held_out")), **vocab_sizes)
    encoded_df = encode(flagged_df, vocabulary, ["doc_id", "held_out"])
    training_df = encoded_df.filter(~col("kept.held_out"))
    model = baum_welch(
        training_df, vocabulary.symbol_tokens, states, iterations, warm_up_folds
    )
    return score(encoded_df, vocabulary, model)


def count_words(
    docs: DataFrame, emitted_words: int = 8192, head_words: int = 65_536
) -> Vocabulary:
    """Build a vocabulary by counting the words in all rows, including duplicate rows.

    The ``head_words`` most frequent words of up to 64 bytes are collected to the driver, with ties
    broken by byte order. The first ``emitted_words`` of those each get a dedicated symbol.
    """
    if emitted_words + _END_SYMBOL >= 2**16:
        raise ValueError("Too many emitted words for 16-bit symbols")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 0, 2 * _TEXT_BYTES_PER_BATCH):
            words, frequencies = _tokenize(chunk.column(0))[0].value_counts().flatten()
            yield pa.record_batch(
                [words, _assign_word_classes(words), frequencies], column_names
            )
            yield pa.record_batch([[b""], [_END_SYMBOL], [len(chunk)]], column_names)

    column_names = ["word", "symbol", "n"]
    texts_df = docs.select(text_or_empty().cast("binary"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "word binary, symbol long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "symbol").agg(F.sum("n").alias("n"))
    )
    short_words_df = counts_df.filter(length("word").between(1, 64))
    head = short_words_df.orderBy(desc("n"), "word").limit(head_words).toArrow()

    emitted = head.slice(0, emitted_words)
    symbol_tokens, symbol_words = np.zeros((2, _END_SYMBOL + 1), np.int64)
    for symbol, *totals in (
        counts_df.groupBy("symbol").agg(F.sum("n"), count("*")).collect()
    ):
        symbol_tokens[symbol], symbol_words[symbol] = totals
    np.subtract.at(symbol_tokens, emitted["symbol"].to_numpy(), emitted["n"].to_numpy())
    np.subtract.at(symbol_words, emitted["symbol"].to_numpy(), 1)
    return Vocabulary(
        counts_df,
        head,
        np.concatenate([symbol_tokens, emitted["n"].to_numpy()]),
        np.concatenate([symbol_words, np.ones(len(emitted), np.int64)]),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Materialize each row's ``symbols``, head-word aggregates, and tail words for a later join."""
    smoothed_counts = vocabulary.symbol_tokens + _SMOOTHING * (
        vocabulary.symbol_words + 1
    )
    class_log_counts = np.log10(smoothed_counts[:_NUM_WORD_CLASSES])
    num_emitted = len(smoothed_counts) - _END_SYMBOL - 1
    head_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary.head)

    def encode_batch(texts: pa.Array) -> list:
        words, text_indices = _tokenize(texts)
        ranks = (
            pc.index_in(words, head_broadcast.value["word"]).fill_null(-1).to_numpy()
        )
        in_head = ranks >= 0
        in_class = ~in_head | (ranks >= num_emitted)
        classes = _assign_word_classes(words)
        log_counts = np.append(
            np.log10(head_broadcast.value["n"].to_numpy() + _SMOOTHING), 0
        )[ranks]

        def sum_per_text(
            mask: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_indices[mask], weights, len(texts))

        words_per_text = np.bincount(text_indices, minlength=len(texts))
        symbols = np.where(in_class, classes, _END_SYMBOL + 1 + ranks).astype("<u2")
        terminated = np.insert(
            symbols, sizes_to_offsets(words_per_text)[1:], _END_SYMBOL
        )
        return [
            [
                sequence.tobytes()
                for sequence in np.split(
                    terminated, sizes_to_offsets(words_per_text + 1)[1:-1]
                )
            ],
            sum_per_text(in_head),
            sum_per_text(in_head, log_counts[in_head]),
            sum_per_text(
                in_class, log_counts[in_class] - class_log_counts[classes[in_class]]
            ),
            to_list_array(words.filter(~in_head), sum_per_text(~in_head)),
        ]

    schema = "symbols binary, n_head long, head_log double, class_log double, tail array<binary>"
    texts_df = docs.select(pack_columns(keep), "text")
    encoded_df = map_texts(
        texts_df, encode_batch, schema, ["kept"], _TEXT_BYTES_PER_BATCH
    )
    return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))


def score(
    encoded_df: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Return each encoded row's pass-through columns, token counts, and two log10 probabilities.

    ``score`` comes from the model and ``base_score`` from unigram counts with add-0.1 smoothing.
    ``n_tokens`` counts the words plus the end-of-text token, ``n_known`` counts those seen in
    training, and ``train_tokens`` is the total number of training tokens. A null or empty text has
    only the end-of-text token. Duplicate rows are preserved. With an empty training set, no token
    is known and the scores are still finite.
    """

    def compute_log_likelihoods(sequences: pa.Array) -> list:
        return [model.log10_likelihoods(sequences.to_pylist())]

    tail_words_df = encoded_df.select("row", explode("tail").alias("word"))
    unseen_log = math.log10(_SMOOTHING)
    tail_stats_df = (
        lookup_join(
            tail_words_df, vocabulary.counts.select("word", "n"), ["word"], "inner"
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("n") + _SMOOTHING) - unseen_log).alias("found_log"),
        )
    )
    with_length_df = encoded_df.withColumn(
        "n_tokens", (length("symbols") / 2).cast("long")
    )
    keep_cols = ["row", "kept", "n_tokens", "n_head", "head_log", "class_log"]
    scored_df = map_chunks(
        with_length_df,
        [col("symbols")],
        compute_log_likelihoods,
        "path_log double",
        keep_cols,
        2 << 20,
    )

    end_tokens = int(vocabulary.symbol_tokens[_END_SYMBOL])
    train_tokens = int(vocabulary.symbol_tokens.sum())
    smoothed_total = train_tokens + _SMOOTHING * (
        int(vocabulary.symbol_words.sum()) + 1
    )
    n_tokens = col("n_tokens")
    n_head = col("n_head")
    tail_log = col("found_log") + (n_tokens - 1 - n_head) * unseen_log
    counts_log = col("head_log") + tail_log + math.log10(end_tokens + _SMOOTHING)
    joined_df = scored_df.join(tail_stats_df, "row", "left").fillna(
        0, ["n_found", "found_log"]
    )
    return unpack_columns(
        joined_df,
        "n_tokens",
        (n_head + col("n_found") + int(end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (counts_log - n_tokens * math.log10(smoothed_total)).alias("base_score"),
        (col("path_log") + col("class_log") + tail_log).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, plus the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    """Hash each word to a class by its first and last bytes, a proxy for language and word type."""
    if not len(words):
        return np.zeros(0, np.int64)
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1, 4 * words.offset)
    data = np.frombuffer(data, np.uint8)
    return (
        37 * data[offsets[:-1]].astype(np.int64) + data[offsets[1:] - 1]
    ) % _NUM_WORD_CLASSES
