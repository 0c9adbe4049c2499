"""Compute exact token counts, running the merge algorithm only where needed.

Before any document is read, each vocabulary entry is encoded in isolation. Entries that encode to a
single token are the *whole tokens*. Vocabulary membership isn't sufficient, since the merge order can
make an entry unreachable. Tasks then split texts into pre-tokens at boundaries that no token can cross.
A pre-token that is a whole token counts as one, and only the rest are passed to the tokenizer library.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from reelindex.llm.corpus import prepare_texts
from reelindex.llm.encoding import TextEncoder
from reelindex.llm.ragged import (
    WordCache,
    split_texts,
    filter_lists,
    list_lengths,
    sum_per_list,
)
from reelindex.llm.workers import BatchColumns, map_texts, share

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Count each document's tokens, excluding BOS and EOS, in a single pass with no shuffle.

    Args:
        tokenizer_path: Path to a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file.
        limit: The context length used to compute ``over_limit``. Texts are not truncated.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_bytes``, ``n_tokens``,
        ``over_limit`` and ``n_whole``, the number of tokens counted without merging. Null or empty text
        has zero bytes and zero tokens. Other columns are ignored, and empty input returns no rows.
    """
    counter = share(docs.sparkSession, TokenCounter(tokenizer_path))

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            *counter.value.count(batch["text"]),
        )

    counts = map_texts(
        prepare_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long, n_whole long",
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_whole",
    )


class TokenCounter:
    """A token counter with a fast path for ``whole_tokens``, the entries verified to encode to one token."""

    def __init__(self, path: str) -> None:
        self._vocabulary: _Vocabulary = (
            _JsonVocabulary(path)
            if path.endswith(".json")
            else _SentencePieceVocabulary(path)
        )
        entries = self._vocabulary.strings()
        self.whole_tokens = pa.array(entries, pa.binary()).filter(
            pc.equal(self._vocabulary.count_apart(entries), 1)
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total token count and its number of pre-tokens that are whole tokens."""
        pre_tokens = self._vocabulary.cut(texts)
        is_whole = pc.is_in(pre_tokens.flatten(), self.whole_tokens)
        remaining = filter_lists(pre_tokens, pc.invert(is_whole))
        whole_counts = sum_per_list(pre_tokens, is_whole)
        return (
            whole_counts + sum_per_list(remaining, self._merged(remaining.flatten())),
            whole_counts,
        )

    @cached_property
    def _merged(self) -> WordCache:
        return WordCache(self._vocabulary.count_apart)


class _Vocabulary(Protocol):
    def strings(self) -> list[str]:
        """Return the vocabulary entries as they would appear in text."""

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""

    def count_apart(self, pre_tokens: list[str]) -> pa.Array:
        """Encode each pre-token separately and return its token count."""


class _JsonVocabulary:
    def __init__(self, path: str) -> None:
        self._encoder = TextEncoder(path)

    def strings(self) -> list[str]:
        tokenizer = self._encoder.tokenizer
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        entries = (
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        )
        return [
            f" {entry.removesuffix(word_suffix)}" if word_suffix else entry
            for entry in entries
        ]

    def cut(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.cut(texts)

    def count_apart(self, pre_tokens: list[str]) -> pa.Array:
        return pa.array(list_lengths(self._encoder.encode_apart(pre_tokens)))


class _SentencePieceVocabulary:
    """A SentencePiece vocabulary. It has no pre-tokenizer, so split points are derived from its entries.

    Two characters can never be merged if the byte pair at their boundary occurs in no entry.
    """

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self._prefix = (
            self._model.normalize("a").removesuffix("a").replace(_SPACE_MARK, " ")
        )
        self._check_model(path)
        self._apart = np.ones(1 << 16, bool)
        for entry in self.strings():
            self._apart[_byte_pairs(np.frombuffer(entry.encode(), np.uint8))] = False
        self._apart.reshape(256, 256)[:, 0x80:0xC0] = False

    def strings(self) -> list[str]:
        model = self._model
        return [
            model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(model.get_piece_size())
            if not (
                model.is_byte(token_id)
                or model.is_control(token_id)
                or model.is_unknown(token_id)
            )
        ]

    def cut(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        return split_texts(
            prefixed,
            lambda data: np.append(True, self._apart[_byte_pairs(data)])[: len(data)],
        )

    def count_apart(self, pre_tokens: list[str]) -> pa.Array:
        # A newline never merges, so prepending one separates the pre-token from the model's dummy prefix space.
        prefix_count, *prefixed_counts = map(
            len,
            self._model.encode(
                ["\n" + text for text in ("", *pre_tokens)], num_threads=1
            ),
        )
        return pa.array(np.array(prefixed_counts, np.int64) - prefix_count)

    def _check_model(self, path: str) -> None:
        probe = "  ".join(map(chr, range(1, 0xD800))) + "e\u0301 \ufb01 "
        preserves_text = self._model.normalize(probe) == (self._prefix + probe).replace(
            " ", _SPACE_MARK
        )
        has_byte_fallback = (
            self._model.is_byte(self._model.encode("\n")[-1])
            if preserves_text
            else False
        )
        if not has_byte_fallback or any("\n" in entry for entry in self.strings()):
            raise ValueError(
                f"{path}: the shortcut needs byte fallback, no normalization and no merged line feeds"
            )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
