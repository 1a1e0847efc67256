"""Batch text encoding with a serialized ``tokenizers`` tokenizer."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabulark.llm.batches import (
    SPACE,
    to_binary_array,
    lengths_to_bounds,
    to_flat_bytes,
    segment_ids,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_LAST_BYTE_OF_SPACE = [0x80, 0x81, 0x9A, 0xC2]


class TokenSpans(NamedTuple):
    """Start and end character offsets of each token within its text. ``bounds`` delimits the tokens of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encoder for any tokenizer. Special tokens are never added, and any in the input are encoded as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the bounds of each text."""
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
            [len(text_ids) for text_ids in ids]
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return the character span of each token. A token covering part of a character spans the whole character."""
        offsets = [
            self._tokenizer.encode(text, add_special_tokens=False).offsets
            for text in texts.to_pylist()
        ]
        starts, ends = (
            np.array(list(chain.from_iterable(offsets)), np.int64).reshape(-1, 2).T
        )
        return TokenSpans(
            starts,
            ends,
            lengths_to_bounds([len(text_offsets) for text_offsets in offsets]),
        )


class ByteLevelEncoder(Encoder):
    """Encoder for plain byte-level BPE that caches token IDs per word, giving the same results several times faster.

    Such a tokenizer never merges a non-whitespace character with the whitespace that follows it. A text can therefore
    be split at those boundaries and encoded word by word, and most words are cache hits.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._remembered: dict[bytes, bytes] = {}

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        expected_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and config["post_processor"] is None
            and config["model"].get("type") == "BPE"
            and not any(
                map(
                    config["model"].get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and all(token["special"] for token in config["added_tokens"])
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_flat_bytes(texts)
        is_boundary = _token_boundaries(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        token_ids, id_bounds = self._ids_of_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        word_idx = words.indices.to_numpy()
        lengths = np.diff(id_bounds)[word_idx]
        return (
            token_ids[concat_ranges(id_bounds[word_idx], lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(word_bounds, text_bounds)],
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        (data, text_bounds), (ids, bounds) = to_flat_bytes(texts), self.ids(texts)
        char_offsets = lengths_to_bounds(data & 0xC0 != 0x80)
        byte_offsets = lengths_to_bounds(self._n_bytes[ids])
        text_starts = char_offsets[text_bounds][segment_ids(bounds)]
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return TokenSpans(starts - text_starts, ends - text_starts, bounds)

    def _ids_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        if uncached := [word for word in words if word not in self._remembered]:
            data, bounds = to_flat_bytes(pa.array(uncached, pa.binary()))
            # Tokenizer calls are expensive, so concatenate words wherever no token can cross the boundary between them.
            is_split = ~_token_boundaries(data)[bounds]
            is_split[::_WORDS_PER_CALL] = True
            ids, _ = super().ids(
                to_binary_array(data, bounds[is_split]).cast(pa.string())
            )
            ids_per_word = to_binary_array(
                ids, np.searchsorted(lengths_to_bounds(self._n_bytes[ids]), bounds)
            )
            self._remembered.update(
                zip(uncached, ids_per_word.to_numpy(zero_copy_only=False))
            )
        data, bounds = to_flat_bytes(
            pa.array([self._remembered[word] for word in words], pa.binary())
        )
        return data.view(np.uint32), bounds // 4


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file from the driver and return a factory that builds its encoder in any task.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    encoder_cls = (
        ByteLevelEncoder if ByteLevelEncoder.suits(tokenizer_json) else Encoder
    )
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: encoder_cls(broadcast_json.value)


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets (0 to ``len(data)``) where ASCII whitespace follows definite non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    is_boundary[1:-1] = (
        (next_bytes == SPACE) | ((next_bytes >= 9) & (next_bytes <= 13))
    ) & (data[:-1] > SPACE)
    non_ascii_idx = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[non_ascii_idx + 1] = ~np.isin(
        data[non_ascii_idx - 1], _BEFORE_LAST_BYTE_OF_SPACE
    )
    return is_boundary
