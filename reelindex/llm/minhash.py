"""MinHash signatures and exact, task-local Jaccard similarity over word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reelindex.llm.ragged import (
    to_list_array,
    dictionary_encode_words,
    list_parent_indices,
    splitmix64,
    list_lengths,
    split_words,
)


def compute_signatures(
    texts: pa.Array, shingle_words: int, num_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of ``num_hashes`` 16-bit values for each text.

    The probability that two signatures agree at a given position is the Jaccard similarity of their texts.
    """
    words = split_words(texts)
    unique_words, word_indices = dictionary_encode_words(words.flatten())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    shingles, offsets = _build_shingles(words, word_hashes[word_indices], shingle_words)
    shingle_hashes = splitmix64(
        shingles @ _generate_odd_multipliers(0, shingle_words)
    ).astype(np.uint32)

    min_hashes = np.empty((num_hashes, len(texts)), np.uint32)
    permuted = np.empty_like(shingle_hashes)
    for row, multiplier in zip(
        min_hashes,
        _generate_odd_multipliers(shingle_words, num_hashes).astype(np.uint32),
    ):
        np.minimum.reduceat(
            np.multiply(shingle_hashes, multiplier, out=permuted), offsets, out=row
        )
    return splitmix64(min_hashes.T.astype(np.uint64, order="C")).astype("<u2")


class ShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded rather than hashed so that comparisons are exact.

    A text's *deviations* are its symmetric difference from the shingles that most texts contain. Two texts
    differ exactly in the shingles where only one of them deviates. The cost of comparing near-duplicates
    therefore scales with their shared deviations rather than with all the content they have in common.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = split_words(texts)
        shingles, offsets = _build_shingles(
            words,
            words.flatten().dictionary_encode().indices.to_numpy() + 1,
            shingle_words,
        )
        shingle_type = pa.binary(shingle_words * shingles.itemsize)
        encoded = pa.Array.from_buffers(
            shingle_type, len(shingles), [None, pa.py_buffer(shingles)]
        ).dictionary_encode()
        self._sets = [
            _sorted_unique(ids)
            for ids in np.split(encoded.indices.to_numpy(), offsets[1:])
        ]
        self._sizes = np.array([len(ids) for ids in self._sets])
        doc_freqs = np.bincount(np.concatenate(self._sets))
        self._usual = np.flatnonzero(2 * doc_freqs > len(self))
        deviation_sets = [self._deviations(ids) for ids in self._sets]
        self._deviation_counts = np.array([len(ids) for ids in deviation_sets])
        deviations = np.concatenate(deviation_sets)
        text_indices = np.repeat(np.arange(len(self)), self._deviation_counts)
        self._deviating = to_list_array(
            text_indices[np.argsort(deviations)],
            np.bincount(deviations, minlength=len(doc_freqs)),
        )

    def __len__(self) -> int:
        return len(self._sets)

    def jaccard(self, text_index: int, other_indices: Sequence[int]) -> np.ndarray:
        """Return the Jaccard similarity of the text at ``text_index`` to each text in ``other_indices``."""
        return self._similarities(self._sets[text_index], other_indices)

    def jaccard_to_consensus(
        self, reference_indices: Sequence[int], other_indices: Sequence[int]
    ) -> np.ndarray:
        """Return the Jaccard similarity of each text in ``other_indices`` to the consensus shingle set.

        The consensus holds the shingles found in more than half of the texts in ``reference_indices``.
        """
        shingle_ids, counts = np.unique(
            np.concatenate([self._sets[i] for i in reference_indices]),
            return_counts=True,
        )
        return self._similarities(
            shingle_ids[2 * counts > len(reference_indices)], other_indices
        )

    def _similarities(
        self, shingle_ids: np.ndarray, other_indices: Sequence[int]
    ) -> np.ndarray:
        deviations = self._deviations(shingle_ids)
        shared_counts = np.bincount(
            self._deviating.take(deviations).flatten().to_numpy(), minlength=len(self)
        )[other_indices]
        symmetric_diff_sizes = (
            len(deviations) + self._deviation_counts[other_indices] - 2 * shared_counts
        )
        total_sizes = len(shingle_ids) + self._sizes[other_indices]
        return (total_sizes - symmetric_diff_sizes) / (
            total_sizes + symmetric_diff_sizes
        )

    def _deviations(self, shingle_ids: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingle_ids, self._usual, assume_unique=True)


def _build_shingles(
    words: pa.ListArray, word_ids: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word ids per shingle, and each text's row offset. A short text yields one zero-padded row."""
    lengths = list_lengths(words)
    padded = np.zeros(len(word_ids) + shingle_words * len(lengths), word_ids.dtype)
    padded[np.arange(len(word_ids)) + shingle_words * list_parent_indices(words)] = (
        word_ids
    )
    counts = np.maximum(1, lengths - shingle_words + 1)
    offsets = np.cumsum(counts) - counts
    padded_starts = np.cumsum(lengths + shingle_words) - lengths - shingle_words
    return (
        sliding_window_view(padded, shingle_words)[
            np.arange(counts.sum()) + np.repeat(padded_starts - offsets, counts)
        ],
        offsets,
    )


def _generate_odd_multipliers(offset: int, count: int) -> np.ndarray:
    return splitmix64(
        np.arange(offset + 1, offset + 1 + count, dtype=np.uint64)
    ) | np.uint64(1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values).astype(np.intp)
    return values[np.append(True, values[1:] != values[:-1])]
