"""Benchmark decontamination: find and remove passages that overlap with benchmark test items.

The items' word n-grams are hashed into a set and broadcast. Each task hashes every n-gram in its
documents, probes the set and verifies each match word by word, so the corpus is never shuffled
and hash collisions cannot cause false positives. A benchmark that exceeds the broadcast limit is
split into shards, and the corpus is scanned once per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import named
from tillhouse.llm.texts import (
    map_chunks,
    splitmix64,
    sizes_to_offsets,
    pack_columns,
    concat_ranges,
    unpack_columns,
    text_or_empty,
)
from tillhouse.sources.scratch import materialize

_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_FILTER_BITS = 24
_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<first: int, end: int>>, clean_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 8 << 20,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the n-gram overlap between each row of ``docs`` and benchmark items ``(item_id, text)``.

    Each item contributes all its n-grams of ``window`` words, or its full text if it is shorter.
    Returns the ``keep`` columns, ``n_words``, ``n_hit`` (words covered by any matching n-gram),
    ``item_ids`` (sorted distinct strings), ``hit_spans`` (word index ranges, end exclusive) and
    ``clean_text`` (the text with those spans removed; null if there are none).

    Null or empty text in either table has no words. An item with a null ID still matches but is
    omitted from ``item_ids``. Items are deduplicated; duplicate documents each produce a row. A
    shard holds at most ``max_broadcast_bytes`` of item text, excluding its longest item.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    scanned_df = docs.select(
        pack_columns(keep),
        text_or_empty().cast("binary").alias("text"),
        array().cast("array<string>").alias("item_ids"),
        array().cast("array<struct<first: int, end: int>>").alias("hit_spans"),
    )
    *leading_shards, last_shard = _split_into_shards(items, max_broadcast_bytes)
    for shard in leading_shards:
        scanned_df = materialize(
            _scan(scanned_df, shard, window, ["kept", "text"]).drop("clean_text")
        )
    findings_df = _scan(scanned_df, last_shard, window, ["kept"])
    return unpack_columns(findings_df, *findings_df.columns[1:])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **kwargs
) -> DataFrame:
    """Remove contaminated ``"documents"``, or only their matching ``"spans"``, from ``docs``.

    All columns are preserved, and rows with no match are returned unchanged, including those with
    null text. ``kwargs`` are passed to ``find_contamination``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    packed_df = docs.select(struct(*map(named, docs.columns)).alias("row"), "text")
    findings_df = find_contamination(packed_df, benchmark, keep=["row"], **kwargs)
    if remove == "documents":
        return findings_df.filter("n_hit = 0").select("row.*")
    cleaned_row = col("row").withField("text", coalesce("clean_text", "row.text"))
    return findings_df.select(cleaned_row.alias("row")).select("row.*")


def _split_into_shards(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    item_size = length("text") + coalesce(length("item_id"), lit(0))
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        shard_sizes_df = items.groupBy(shard_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("load")
        )
        max_shard_size = shard_sizes_df.agg(F.max("load")).first()[0] or 0
        if max_shard_size <= max_bytes:
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards *= max_shard_size // max_bytes + 1


def _scan(
    rows: DataFrame, items: DataFrame, window: int, keep: Sequence[str]
) -> DataFrame:
    """Match ``rows`` against one benchmark shard and merge the hits with those of earlier shards."""
    broadcast_index = rows.sparkSession.sparkContext.broadcast(
        _build_index(items.collect(), window)
    )

    def scan_batch(
        texts: pa.Array, prior_item_ids: pa.Array, prior_spans: pa.Array
    ) -> list:
        vocabulary, item_ids, tables = broadcast_index.value
        texts = texts.to_pylist()
        words = [text.translate(_NORMALIZATION_TABLE).split() for text in texts]
        codes, offsets = _encode_words(words, vocabulary)
        hit_mask = np.zeros(len(codes), bool)
        matched_ids = [set(ids) for ids in prior_item_ids.to_pylist()]
        for width, table in tables.items():
            positions, ngram_ids = _find_window_matches(codes, width, table)
            for i in range(width):
                hit_mask[positions + i] = True
            for doc_index, item_index in _match_items_to_texts(
                offsets, positions, ngram_ids, table
            ):
                matched_ids[doc_index].add(item_ids[item_index])
        for offset, prior_doc_spans in zip(offsets, prior_spans.to_pylist()):
            for span in prior_doc_spans:
                hit_mask[offset + span["first"] : offset + span["end"]] = True
        spans = _get_hit_spans(hit_mask, offsets)
        return [
            [len(doc_words) for doc_words in words],
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            [sorted(ids - {None}) for ids in matched_ids],
            spans,
            [
                _remove_spans(text, doc_spans) if doc_spans else None
                for text, doc_spans in zip(texts, spans)
            ],
        ]

    input_cols = [col("text"), col("item_ids"), col("hit_spans")]
    return map_chunks(rows, input_cols, scan_batch, _FINDINGS_SCHEMA, keep)


def _build_index(items: Sequence, window: int) -> tuple[dict, list, dict]:
    """Return the benchmark vocabulary, the item IDs and one hash set per n-gram width."""
    words = [bytes(item.text).translate(_NORMALIZATION_TABLE).split() for item in items]
    vocabulary = dict(zip(dict.fromkeys(chain.from_iterable(words)), count(1)))
    codes, offsets = _encode_words(words, vocabulary)
    word_counts = np.diff(offsets) - 1
    widths = np.minimum(word_counts, window)
    tables = {}
    for width in set(widths.tolist()) - {0}:
        item_indices = np.flatnonzero(widths == width)
        ngram_counts = word_counts[item_indices] - width + 1
        positions = concat_ranges(offsets[item_indices], ngram_counts)
        tables[width] = _build_hash_set(
            codes, positions, np.repeat(item_indices, ngram_counts), width
        )
    return vocabulary, [item.item_id for item in items], tables


def _build_hash_set(
    codes: np.ndarray, places: np.ndarray, owners: np.ndarray, width: int
) -> dict:
    """Build a hash set of n-grams using the first seed that produces no collisions.

    ``places`` holds each n-gram's start position in ``codes``, and ``owners`` its item index.
    """
    for seed in count():
        hashes, first_indices, ngram_ids = np.unique(
            _window_hashes(codes, width, seed)[places],
            return_index=True,
            return_inverse=True,
        )
        if _windows_equal(
            codes, places, codes, places[first_indices][ngram_ids], width
        ).all():
            break
    shift = np.uint64(64 - min(_FILTER_BITS, len(hashes).bit_length() + 5))
    occupied = np.zeros(1 << (64 - int(shift)), bool)
    occupied[hashes >> shift] = True
    return {
        "seed": seed,
        "shift": shift,
        "occupied": occupied,
        "hashes": hashes,
        "codes": codes,
        "places": places[first_indices],
        "owners": owners[np.argsort(ngram_ids)].astype(np.int32),
        "owner_offsets": sizes_to_offsets(np.bincount(ngram_ids)),
    }


def _encode_words(
    words: list[list[bytes]], vocabulary: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes and per-text offsets. Code 0 marks unknown words and terminates each text."""
    flat_words = chain.from_iterable(chain(doc_words, [b""]) for doc_words in words)
    offsets = sizes_to_offsets([len(doc_words) + 1 for doc_words in words])
    return (
        np.fromiter(map(vocabulary.get, flat_words, repeat(0)), np.uint32, offsets[-1]),
        offsets,
    )


def _window_hashes(codes: np.ndarray, width: int, seed: int) -> np.ndarray:
    multiplier = splitmix64(np.array([seed], np.uint64))[0] | np.uint64(1)
    hashes = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes += codes[i : i + len(hashes)]
        hashes *= multiplier
    return hashes


def _find_window_matches(
    codes: np.ndarray, width: int, table: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of matching n-grams and their indices in the hash set."""
    hashes = _window_hashes(codes, width, table["seed"])
    positions = np.flatnonzero(table["occupied"][hashes >> table["shift"]])
    ngram_ids = np.searchsorted(table["hashes"], hashes[positions]) % len(
        table["hashes"]
    )
    is_match = _windows_equal(
        codes, positions, table["codes"], table["places"][ngram_ids], width
    )
    return positions[is_match], ngram_ids[is_match]


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    return np.all(
        [left[left_starts + i] == right[right_starts + i] for i in range(width)], axis=0
    )


def _match_items_to_texts(
    offsets: np.ndarray, places: np.ndarray, ngram_ids: np.ndarray, table: dict
):
    """Yield each distinct (document index, item index) pair that shares an n-gram."""
    bounds = np.searchsorted(places, offsets)
    item_offsets = table["owner_offsets"]
    for doc_index in np.flatnonzero(np.diff(bounds)):
        doc_ngrams = np.unique(ngram_ids[bounds[doc_index] : bounds[doc_index + 1]])
        item_indices = table["owners"][
            concat_ranges(
                item_offsets[doc_ngrams],
                item_offsets[doc_ngrams + 1] - item_offsets[doc_ngrams],
            )
        ]
        yield from zip(repeat(doc_index), np.unique(item_indices))


def _get_hit_spans(
    hit_mask: np.ndarray, offsets: np.ndarray
) -> list[list[tuple[int, int]]]:
    runs = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
    spans = [[] for _ in offsets[1:]]
    for doc_index, run in zip(np.searchsorted(offsets, runs[:, 0], "right") - 1, runs):
        spans[doc_index].append(tuple((run - offsets[doc_index]).tolist()))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    in_word = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != ord(" ")
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    bounds = [
        0,
        *chain.from_iterable(
            (word_bounds[a, 0], word_bounds[b - 1, 1]) for a, b in spans
        ),
        len(text),
    ]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode(
        errors="replace"
    )
