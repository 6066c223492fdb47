"""SentencePiece encoding and decoding using a single-pass Viterbi search over an automaton.

An Aho-Corasick automaton over the vocabulary reports, through its output links, every piece ending
at each position, and each match relaxes that position's best score. This is sufficient for unigram
models. BPE scores are merge ranks rather than probabilities, so with BPE a piece may follow another
only if merging their characters reproduces the same two pieces. Exactly one path satisfies this
constraint, and it matches the result of running BPE on the whole text. In both cases the ids are
identical to those of the SentencePiece library, which is used here only for text normalisation.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.texts import to_list_array, map_chunks, map_texts

# Enum values for piece types and model types in the model protobuf.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_SPACE = "▁"
# Every path goes through the boundaries that no piece spans, so the search can be split there. The
# first of these pre-tokenization patterns that splits none of the model's pieces is used.
_WORD_PATTERNS = (
    r"▁*[^▁\n.,]++(?<=[a-z])|▁*[^▁\n]+|▁+|\n",
    r"▁*[^▁\n]+|▁+|\n",
    r".+",
)
_UNKNOWN_PENALTY = 10.0
_MAX_MODEL_BYTES = 64 << 20
_CACHED_WORDS = 500_000
_CACHED_PAIRS = 300_000
_LONGEST_CACHED_WORD = 24


def read_model(path: str | None = None) -> bytes:
    """Read a ``.model`` file as bytes. Defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()


def encode(
    docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row into the ``keep`` columns, ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when normalisation
    changes the text or the text contains the model's whitespace marker. Null or empty text yields
    no pieces, and duplicate rows are preserved.
    """
    model_broadcast = _broadcast_model(docs, model)

    def encode_batch(texts: pa.Array) -> list:
        tokenizer = _get_tokenizer(model_broadcast)
        texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        id_arrays = [tokenizer.encode(text) for text in texts]
        lengths = [len(ids) for ids in id_arrays]
        round_trips = [
            tokenizer.decode(ids) == text for ids, text in zip(id_arrays, texts)
        ]
        return [to_list_array(np.concatenate(id_arrays), lengths), lengths, round_trips]

    return map_texts(
        docs,
        encode_batch,
        "piece_ids array<int>, n_pieces long, round_trip boolean",
        keep,
    )


def decode(df: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Decode each row's ``piece_ids``, returning the ``keep`` columns and ``text``.

    A null array decodes to an empty string. Control pieces are skipped, and null or
    out-of-vocabulary ids are treated as the unknown piece.
    """
    model_broadcast = _broadcast_model(df, model)

    def decode_batch(id_arrays: pa.Array) -> list:
        tokenizer = _get_tokenizer(model_broadcast)
        return [
            [tokenizer.decode(ids.values.fill_null(-1).to_numpy()) for ids in id_arrays]
        ]

    return map_chunks(
        df, [coalesce("piece_ids", array())], decode_batch, "text string", keep
    )


class Tokenizer:
    """A model's automaton and lookup tables, with bounded caches for words and piece pairs."""

    def __init__(self, model: bytes) -> None:
        pieces, model_type = _parse_model(model)
        self.normalise = SentencePieceProcessor(model_proto=model).normalize
        self.adds_space = self.normalise("a").startswith(_SPACE)
        self.ids = {
            text: _pack_piece_id(id_)
            for id_, (text, _, piece_type) in enumerate(pieces)
            if piece_type == _NORMAL
        }
        self.letters = {text for text in self.ids if len(text) == 1}
        self.scores = {
            text: score for text, score, piece_type in pieces if piece_type == _NORMAL
        }
        self.unknown_id = [piece_type for _, _, piece_type in pieces].index(_UNKNOWN)
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.surfaces = np.array(
            [_surface_bytes(text, piece_type) for text, _, piece_type in pieces], object
        )
        self.byte_ids = {
            self.surfaces[id_][0]: id_
            for id_, (_, _, piece_type) in enumerate(pieces)
            if piece_type == _BYTE
        }
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.automaton.add_word(piece, (piece, len(piece), score))
        self.automaton.make_automaton()
        splitters = (
            re.compile(pattern, re.DOTALL).findall for pattern in _WORD_PATTERNS
        )
        self.words = next(
            split
            for split in splitters
            if all(len(split(piece)) == 1 for piece in self.ids)
        )
        is_stable_pair = partial(_is_stable_pair, self.scores)
        self.may_follow = (
            lru_cache(_CACHED_PAIRS)(is_stable_pair) if model_type == _BPE else None
        )
        self.known_words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode text as piece ids."""
        get_cached = self.known_words.get
        ids = [
            get_cached(word) or self._encode_word(word)
            for word in self.words(self.normalise(text))
        ]
        ids = np.frombuffer(b"".join(ids), np.int32)
        if self.byte_ids:
            return ids
        return ids[(ids != self.unknown_id) | (np.diff(ids, prepend=-1) != 0)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ids to text."""
        is_valid = (ids >= 0) & (ids < len(self.surfaces))
        text_bytes = b"".join(
            self.surfaces[np.where(is_valid, ids, self.unknown_id)].tolist()
        )
        escaped_text = text_bytes.decode(errors="replace").removeprefix(
            _SPACE * self.adds_space
        )
        return escaped_text.replace(_SPACE, " ")

    def _encode_word(self, word: str) -> bytes:
        """Encode a word using a two-generation cache, so recently used words survive eviction."""
        ids = self.older_words.pop(word, None) or self._best_path(word)
        if len(self.known_words) >= _CACHED_WORDS:
            self.older_words = self.known_words.copy()
            self.known_words.clear()
        if len(word) <= _LONGEST_CACHED_WORD:
            self.known_words[word] = ids
        return ids

    def _best_path(self, word: str) -> bytes:
        """Return the packed ids on the Viterbi path.

        The score and backpointer lists are indexed by the position of a prefix's last character;
        index -1 is the empty prefix.
        """
        matches = self.automaton.iter(word)
        may_follow = self.may_follow
        if not self.letters.issuperset(word):
            unknown_edges = (
                (pos, (char, 1, self.unknown_score)) for pos, char in enumerate(word)
            )
            matches = heapq.merge(
                matches,
                (edge for edge in unknown_edges if edge[1][0] not in self.letters),
            )
        best_scores = [-inf] * len(word) + [0.0]
        last_pieces = [""] * (len(word) + 1)
        finalized_pos = -1
        for pos, (piece, length, score) in matches:
            if (
                pos > finalized_pos
                and (path_score := best_scores[pos - length] + score) > best_scores[pos]
            ):
                if not may_follow:
                    best_scores[pos], last_pieces[pos] = path_score, piece
                elif may_follow(last_pieces[pos - length], piece):
                    best_scores[pos], last_pieces[pos], finalized_pos = (
                        path_score,
                        piece,
                        pos,
                    )
        path, pos = [], len(word) - 1
        while piece := last_pieces[pos]:
            path.append(self.ids.get(piece) or self._spelled(piece))
            pos -= len(piece)
        return b"".join(path[::-1])

    def _spelled(self, char: str) -> bytes:
        return b"".join(
            _pack_piece_id(self.byte_ids.get(b, self.unknown_id)) for b in char.encode()
        )


def _is_stable_pair(merges: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE merging two pieces' characters, best score first, yields those pieces."""
    symbols = list(left + right)
    while len(symbols) > 1:
        scores = [merges.get(a + b, -inf) for a, b in pairwise(symbols)]
        if max(scores) == -inf:
            break
        pos = scores.index(max(scores))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols == ([left, right] if left else [right])


def _broadcast_model(df: DataFrame, model: bytes) -> Broadcast:
    if len(model) > _MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(model)} bytes is too large to broadcast")
    _parse_model(model)
    return df.sparkSession.sparkContext.broadcast({"model": model})


def _get_tokenizer(model_broadcast: Broadcast) -> Tokenizer:
    """Return the tokenizer, cached in the worker's copy of the broadcast for reuse across tasks."""
    if "tokenizer" not in model_broadcast.value:
        model_broadcast.value["tokenizer"] = Tokenizer(model_broadcast.value["model"])
    return model_broadcast.value["tokenizer"]


def _pack_piece_id(piece_id: int) -> bytes:
    return struct.pack("i", piece_id)


def _surface_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: " ⁇ ", _CONTROL: ""}[piece_type].encode()


def _parse_model(model: bytes) -> tuple[list[tuple[str, float, int]], int]:
    """Parse the model protobuf into a list of (text, score, piece type) and the model type."""
    pieces, model_type = [], _UNIGRAM
    for field_number, message in _iter_protobuf_fields(model):
        if field_number == 1:
            piece = dict(_iter_protobuf_fields(message))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append((piece[1].decode(), score, piece.get(3, _NORMAL)))
        elif field_number == 2:
            model_type = dict(_iter_protobuf_fields(message)).get(3, model_type)
    piece_types = {piece_type for _, _, piece_type in pieces}
    if model_type not in (_UNIGRAM, _BPE) or piece_types - {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces work"
        )
    return pieces, model_type


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, start = 0, offset
        while offset == start or message[offset - 1] & 0x80:
            value |= (message[offset] & 0x7F) << 7 * (offset - start)
            offset += 1
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
