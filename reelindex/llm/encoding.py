"""Encode text to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelindex.llm.ragged import (
    WordCache,
    append_to_each,
    to_list_array,
    split_texts,
    list_lengths,
    sum_per_list,
)

# The probe texts cover each character class on both sides of each separator type.
_PROBE_TOKENS = ("the", "A", "12", ".", "):", "'s", "é", "\u0301", "語")
_PROBE_SEPARATORS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    " \n ",
    ".",
    ",",
    ". ",
    ",\n",
)
_PROBE_TEXTS = [
    "".join(parts) for parts in product(_PROBE_TOKENS, _PROBE_SEPARATORS, _PROBE_TOKENS)
]
# Per-call overhead exceeds the cost of encoding a word, so pieces are batched and delimited by a sentinel token.
_SENTINEL = "\x00"
_PIECES_PER_CALL = 128


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers encode words independently, so texts are split at word boundaries and each distinct piece
    is encoded once. If probing shows that a tokenizer depends on cross-word context, texts are encoded whole.

    The vocabulary file is read when the encoder is constructed, so executors don't need access to it.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @property
    def sha256(self) -> str:
        """The SHA-256 hex digest of the vocabulary file."""
        return hashlib.sha256(self._definition).hexdigest()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self._stops_at_words:
            return append_to_each(self._encode_by_word(texts), end_id)
        return append_to_each(_encode_texts(self.tokenizer, texts.to_pylist()), end_id)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pieces that can be encoded independently."""
        return split_texts(
            texts,
            _mark_word_boundaries if self._stops_at_words else _mark_no_boundaries,
        )

    def encode_apart(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece independently and return its token ids."""
        return (
            self._encode_fenced(pieces)
            if self._stops_at_words
            else _encode_texts(self.tokenizer, pieces)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        pieces = split_texts(texts, _mark_word_boundaries)
        ids = self._cache(pieces.flatten())
        return to_list_array(ids.flatten(), sum_per_list(pieces, list_lengths(ids)))

    def _encode_fenced(self, pieces: list[str]) -> pa.ListArray:
        offsets = range(0, len(pieces), _PIECES_PER_CALL)
        batches = [
            _SENTINEL.join(pieces[offset : offset + _PIECES_PER_CALL]) + _SENTINEL
            for offset in offsets
        ]
        ids = _encode_texts(self._fenced, batches).flatten().to_numpy()
        is_sentinel = ids == self._fenced.token_to_id(_SENTINEL)
        if is_sentinel.sum() != len(pieces):
            return _encode_texts(self.tokenizer, pieces)
        return to_list_array(
            ids[~is_sentinel], np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
        )

    @cached_property
    def _fenced(self) -> Tokenizer:
        tokenizer = Tokenizer(self.tokenizer.model)
        tokenizer.normalizer, tokenizer.pre_tokenizer = (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )
        tokenizer.add_tokens(
            [
                token
                for _, token in sorted(
                    self.tokenizer.get_added_tokens_decoder().items()
                )
            ]
        )
        tokenizer.add_special_tokens([_SENTINEL])
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_fenced)

    @cached_property
    def _stops_at_words(self) -> bool:
        probes = _PROBE_TEXTS + [
            f"a {token.content} b"
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        return self._encode_by_word(pa.array(probes)).equals(
            _encode_texts(self.tokenizer, probes)
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        [len(text_ids) for text_ids in ids],
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds after known non-whitespace, and commas and periods after a lowercase ASCII letter."""
    mask = (data == ord(" ")) | (data == ord("\n"))
    mask[1:] &= data[:-1] > ord(" ")
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    mask[1:] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    return mask


def _mark_no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)
