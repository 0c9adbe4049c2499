"""Vectorized operations on Arrow list arrays of words or token ids, avoiding per-word Python overhead."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32()), values
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(list_offsets(lists))


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_numpy_arrays(lists: pa.ListArray, dtype: str | None = None) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array."""
    values = np.asarray(lists.flatten().to_numpy(), dtype)
    return [values[start:end] for start, end in pairwise(list_offsets(lists).tolist())]


def sum_per_list(lists: pa.ListArray, values: pa.Array | np.ndarray) -> np.ndarray:
    """Sum ``values`` per list. ``values`` must align with the flattened values of ``lists``."""
    values = np.asarray(values)
    offsets = list_offsets(lists)
    sums = np.zeros(len(lists), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def filter_lists(lists: pa.ListArray, mask: pa.Array | np.ndarray) -> pa.ListArray:
    """Filter the elements of each list with a boolean ``mask`` over the flattened values."""
    return to_list_array(lists.flatten().filter(mask), sum_per_list(lists, mask))


def append_to_each(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Return the numeric lists with ``value`` appended to each."""
    return to_list_array(
        np.insert(lists.flatten().to_numpy(), list_offsets(lists)[1:], value),
        list_lengths(lists) + 1,
    )


def compute_checksums(token_ids: pa.ListArray) -> list[int]:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    return [zlib.crc32(ids) for ids in to_numpy_arrays(token_ids, "<u4")]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into non-empty words, as bytes, with A to Z lowercased."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts)).cast(pa.list_(pa.binary()))
    return filter_lists(words, pc.binary_length(words.flatten()).to_numpy() > 0)


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words as Python objects, and the dictionary index of each element of ``words``."""
    encoded = words.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def split_texts(
    texts: pa.Array, start_mask_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text into segments that concatenate back to the original.

    ``start_mask_fn`` takes the concatenated bytes of all texts and returns a boolean mask of segment starts.
    """
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_start = np.append(start_mask_fn(data), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    return to_list_array(segments, np.diff(np.searchsorted(starts, offsets)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the output function of SplitMix64 (Steele, Lea and Flood 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordCache:
    """A bounded cache that memoizes an expensive function per distinct word.

    When the cache is full, eviction retains only the most frequently used short words, up to half the capacity.
    """

    _BYTES_PER_WORD = 32

    def __init__(
        self, compute_fn: Callable[[list[str]], pa.Array], capacity: int = 650_000
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._rows: dict[bytes, int] = {}
        self._results = compute_fn([])
        self._uses = np.zeros(0, np.int32)
        self._bytes = 0

    def __len__(self) -> int:
        return len(self._rows)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each of ``words``, given as UTF-8 bytes."""
        if (
            len(self._rows) > self._capacity
            or self._bytes > self._capacity * self._BYTES_PER_WORD
        ):
            self._make_room()
        unique_words, word_indices = dictionary_encode_words(words)
        cache_indices = np.fromiter(
            map(self._rows.get, unique_words, repeat(-1)), np.int64, len(unique_words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._rows) + np.arange(len(misses))
        self._add(unique_words[misses].tolist())
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices).take(word_indices)

    def _add(self, words: list[bytes]) -> None:
        results = self._compute([word.decode(errors="replace") for word in words])
        self._results = pa.concat_arrays([self._results, results])
        self._uses = np.pad(self._uses, (0, len(words)))
        self._rows.update(zip(words, count(len(self._rows))))
        self._bytes += sum(map(len, words))

    def _make_room(self) -> None:
        words = np.array(list(self._rows), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        usage_order = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            usage_order[lengths[usage_order] <= self._BYTES_PER_WORD][
                : self._capacity // 2
            ]
        )
        self._rows = dict(zip(words[retained], count()))
        self._results, self._uses, self._bytes = (
            self._results.take(retained),
            self._uses[retained],
            lengths[retained].sum(),
        )
