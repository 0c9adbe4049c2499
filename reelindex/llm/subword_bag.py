"""A fastText-style linear classifier over averaged subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

Each word is represented by itself and the character n-grams of ``<word>``, all hashed into one embedding
table. A misspelling not seen in training therefore shares most of its embeddings with the original word.
A text's vector is the mean over the subwords of all its words, with each word's weight capped so none dominates.

Because the model is linear, the output layer can be applied to each embedding before averaging instead of
after. Training and scoring both do this, and propagate one scalar per subword instead of a vector:
its *logit*, here meaning the positive class's logit minus the negative class's.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelindex.llm.adam import Adam
from reelindex.llm.ragged import (
    WordCache,
    list_parent_indices,
    splitmix64,
    list_lengths,
    split_words,
)

# Stripped only from the ends of a word, since inside a word these may be substitutes for letters.
_PUNCTUATION = string.punctuation + "«»„“”‘’…¡¿"
_WORDS_PER_CHUNK = 20_000
_TYPICAL_SUBWORDS_PER_WORD = 16
# Fixed norm of the output layer. If it could grow freely, the embeddings could shrink to avoid the L1 penalty.
_OUTPUT_NORM = 64.0


@dataclass(frozen=True)
class SubwordBagSettings:
    """Model size and training hyperparameters.

    Attributes:
        buckets: The number of hash buckets (rows) in the embedding table.
        dimensions: The embedding dimension.
        gram_lengths: The character n-gram lengths, each at least 2.
        steps: The number of full-batch gradient steps.
        learning_rate: The initial Adam learning rate for the embeddings.
        sparsity: The L1 penalty on the embeddings, divided by the square root of the number of examples. It
            keeps subwords that occur in one class only by chance at zero.
        dropout: The fraction of subwords masked at each step, which makes the model robust to misspellings.
        max_word_share: The maximum weight of a repeated word in a text's mean.
        neutral_words: The number of zero-vector words added to each mean, to smooth the scores of very short texts.
        positive_share: The positive class's share of the loss, regardless of class imbalance.
    """

    buckets: int = 1 << 20
    dimensions: int = 4
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    steps: int = 80
    learning_rate: float = 0.5
    sparsity: float = 2e-3
    dropout: float = 0.15
    max_word_share: float = 0.01
    neutral_words: int = 30
    positive_share: float = 0.3


@dataclass(frozen=True)
class SubwordBag:
    """A trained model: ``embeddings`` (buckets x dimensions), ``output`` (dimensions x 2) and two ``biases``."""

    settings: SubwordBagSettings
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each full text. Texts with no words are scored by the biases."""
        text_matrix = _TextWordMatrix(texts, self.settings)
        word_logits = self._cache(text_matrix.words.view(pa.binary())).to_numpy()
        return _sigmoid(text_matrix.means(word_logits) + np.diff(self.biases))

    @cached_property
    def _cache(self) -> WordCache:
        bucket_logits = self.embeddings @ np.diff(self.output)[:, 0]
        return WordCache(
            lambda words: pa.array(
                _WordSubwordMatrix(words, self.settings).sums(bucket_logits)
            )
        )


def train_subword_bag(
    texts: pa.Array,
    labels: np.ndarray,
    settings: SubwordBagSettings = SubwordBagSettings(),
) -> SubwordBag:
    """Jointly fit the embeddings, output layer and biases to 0/1 labels. With no examples, all scores are 0.5."""
    text_matrix = _TextWordMatrix(texts, settings)
    subword_matrix = _WordSubwordMatrix(text_matrix.words.to_pylist(), settings)
    used_buckets = subword_matrix.renumber_buckets()
    class_priors = np.array([1 - settings.positive_share, settings.positive_share])
    sample_weights = class_priors[labels] / np.bincount(labels, minlength=2)[labels]

    embeddings = np.zeros((len(used_buckets), settings.dimensions), np.float32)
    rng = np.random.default_rng(0)
    output = rng.normal(size=(settings.dimensions, 1)).astype(np.float32) * np.float32(
        [-1, 1]
    )
    biases = np.log(class_priors) if len(labels) else np.zeros(2)
    embedding_optimizer = Adam(
        embeddings, settings.learning_rate, settings.steps, epsilon=1e-5
    )
    output_optimizer = Adam(output, 1.0, settings.steps)
    bias_optimizer = Adam(biases, 0.1, settings.steps)
    for _ in range(settings.steps if len(labels) else 0):
        output *= _OUTPUT_NORM / np.linalg.norm(output)
        projection = np.diff(output)[:, 0]
        keep_mask = rng.random(len(used_buckets)) >= settings.dropout
        logits = text_matrix.means(
            subword_matrix.sums(keep_mask * (embeddings @ projection))
        ) + np.diff(biases)
        logit_grads = sample_weights * (_sigmoid(logits) - labels)
        bucket_grads = keep_mask * subword_matrix.shared_out(
            text_matrix.shared_out(logit_grads)
        ).astype(np.float32)
        output_optimizer.step(np.outer(bucket_grads @ embeddings, np.float32([-1, 1])))
        bias_optimizer.step(logit_grads.sum() * np.array([-1, 1]))
        embedding_optimizer.step(
            np.outer(bucket_grads, projection),
            l1_penalty=settings.sparsity / math.sqrt(len(labels)),
        )

    embedding_table = np.zeros((settings.buckets, settings.dimensions), np.float32)
    embedding_table[used_buckets] = embeddings
    return SubwordBag(settings, embedding_table, output, biases)


class _TextWordMatrix:
    """A sparse matrix holding the weight of each of the distinct ``words`` in each text."""

    def __init__(self, texts: pa.Array, settings: SubwordBagSettings) -> None:
        words = split_words(texts)
        raw_words = words.flatten().view(pa.string()).dictionary_encode()
        normalized_words = pc.utf8_trim(
            pc.utf8_lower(raw_words.dictionary), _PUNCTUATION
        ).dictionary_encode()
        word_ids = normalized_words.indices.take(raw_words.indices).to_numpy()
        packed_coords, counts = np.unique(
            list_parent_indices(words) << 32 | word_ids, return_counts=True
        )
        self.words = normalized_words.dictionary
        self._texts = len(texts)
        self._rows = packed_coords >> 32
        self._columns = packed_coords & 0xFFFFFFFF
        lengths = list_lengths(words)[self._rows] + settings.neutral_words
        self._shares = (
            np.minimum(counts, np.maximum(1, settings.max_word_share * lengths))
            / lengths
        )

    def means(self, word_values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-word values for each text."""
        return np.bincount(
            self._rows, self._shares * word_values.take(self._columns), self._texts
        )

    def shared_out(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``means``, mapping per-text values back to words."""
        return np.bincount(
            self._columns, self._shares * text_values.take(self._rows), len(self.words)
        )


class _WordSubwordMatrix:
    """A sparse matrix mapping words to their subword hash buckets, chunked to keep temporary arrays small."""

    def __init__(self, words: list[str], settings: SubwordBagSettings) -> None:
        chunks = (
            slice(start, start + _WORDS_PER_CHUNK)
            for start in range(0, len(words), _WORDS_PER_CHUNK)
        )
        self._chunks = [
            (chunk, *_hash_subwords(words[chunk], settings)) for chunk in chunks
        ]
        self._words = len(words)
        self._buckets = settings.buckets

    def renumber_buckets(self) -> np.ndarray:
        """Reindex the used buckets contiguously, in place, and return their original indices."""
        in_use = np.zeros(self._buckets, bool)
        for _, _, buckets in self._chunks:
            in_use[buckets] = True
        new_indices, self._buckets = np.cumsum(in_use) - 1, int(in_use.sum())
        for _, _, buckets in self._chunks:
            buckets[:] = new_indices[buckets]
        return np.flatnonzero(in_use)

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the sum of the per-bucket values for each word, divided by the typical subword count."""
        word_values = np.zeros(self._words)
        for chunk, word_indices, buckets in self._chunks:
            word_values[chunk] = np.bincount(word_indices, bucket_values.take(buckets))
        return word_values / _TYPICAL_SUBWORDS_PER_WORD

    def shared_out(self, word_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``sums``, mapping per-word values back to buckets."""
        bucket_values = np.zeros(self._buckets)
        for chunk, word_indices, buckets in self._chunks:
            bucket_values += np.bincount(
                buckets, word_values[chunk].take(word_indices), self._buckets
            )
        return bucket_values / _TYPICAL_SUBWORDS_PER_WORD


def _hash_subwords(
    words: list[str], settings: SubwordBagSettings
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = np.arange(len(words), dtype=np.int16)
    word_indices = np.repeat(
        word_ids, np.fromiter(map(len, words), np.int64, len(words)) + 2
    )
    code_points = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), "<u4")
    features = [
        (
            word_ids,
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, words)),
                np.uint64,
                len(words),
            ),
        )
    ]
    ngram_hashes = code_points.astype(np.uint64)
    for length in range(2, max(settings.gram_lengths, default=0) + 1):
        ngram_hashes = splitmix64(ngram_hashes[:-1] << 21 ^ code_points[length - 1 :])
        if length in settings.gram_lengths:
            within_word = np.flatnonzero(
                word_indices[: len(ngram_hashes)] == word_indices[length - 1 :]
            )
            features.append((word_indices[within_word], ngram_hashes[within_word]))
    word_indices, hashes = map(np.concatenate, zip(*features))
    return word_indices, (hashes % np.uint64(settings.buckets)).astype(np.int32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp(0, logits))
