"""Encodes full texts as token ids, using a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfscout.llm.arrays import binary_column, lengths_to_offsets, bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are passed between operators as binary values of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Enough text per chunk to amortize the cost of scanning the piece cache.
CHUNK_BYTES = 4 << 20

_CACHE_BYTES = 4 << 20
_PIECES_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its token byte lengths, broadcast to executors. ``end_id`` is the end-of-text id."""

    shared: Broadcast
    end_id: int
    largest_id: int
    cuts_at_spaces: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Load a local tokenizer file. Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
        raw_json = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        definition = json.loads(raw_json)
        token_to_id = Tokenizer.from_str(raw_json).get_vocab()
        token_lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
        token_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        for token in definition["added_tokens"]:
            token_lengths[token["id"]] = len(token["content"].encode())
        tokenizer_bc = spark.sparkContext.broadcast((raw_json, token_lengths))
        return cls(
            tokenizer_bc,
            end_id,
            max(end_id, len(token_lengths) - 1),
            _can_split_on_whitespace(definition),
        )


class TextEncoder:
    """A per-task text encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    A byte-level tokenizer never merges a word with trailing whitespace, so texts are split at those boundaries and
    each distinct piece is encoded once, which is several times faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, vocabulary: Vocabulary):
        definition, self._token_bytes = vocabulary.shared.value
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and text offsets. Nulls count as empty."""
        encode_fn = (
            self._encode_by_piece
            if self._vocabulary.cuts_at_spaces
            else self._encode_whole
        )
        ids, offsets = encode_fn(*bytes_and_offsets(texts))
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _encode_whole(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = binary_column(content, offsets).cast(pa.string()).to_pylist()
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_piece(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_split = _is_safe_split(content)
        n_cached = len(self._known_pieces)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = pa.concat_arrays(
            [self._known_pieces, binary_column(content, split_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_new(*bytes_and_offsets(pieces.dictionary[n_cached:])),
            ]
        )
        # Cache the pieces seen first, since they tend to be the most frequent.
        n_to_cache = (
            np.searchsorted(bytes_and_offsets(pieces.dictionary)[1], _CACHE_BYTES) - 1
        )
        self._known_pieces, self._known_ids = (
            pieces.dictionary[:n_to_cache],
            ids[:n_to_cache],
        )
        encoded, piece_offsets = bytes_and_offsets(ids.take(pieces.indices[n_cached:]))
        return (
            encoded.view(ID_TYPE),
            piece_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_new(self, content: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode uncached pieces, concatenating them at safe split points and separating them by token byte length."""
        is_break = ~_is_safe_split(content)[offsets]
        is_break[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(content, offsets[is_break])
        return binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_safe_split(content: np.ndarray) -> np.ndarray:
    """Flag each space or line feed after a known non-whitespace character. Includes an entry for the end offset."""
    follows_word = np.zeros(len(content) + 3, bool)
    # Detect visible ASCII, two-byte characters from U+00C0 and three-byte characters from U+4000 by their lead byte.
    follows_word[1:-2] = (content > 0x20) & (content < 0x7F)
    follows_word[2:-1] |= content >= 0xC3
    follows_word[3:] |= content >= 0xE4
    return follows_word[:-2] & np.append(
        (content == ord(" ")) | (content == ord("\n")), False
    )


def _can_split_on_whitespace(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and its tokens reproduce the input bytes."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition["normalizer"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )
