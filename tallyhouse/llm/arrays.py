"""Executor-side utilities for handling text and other ragged data as flat NumPy arrays."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Tasks process rows in blocks of about this many bytes to limit the size of intermediate arrays.
BLOCK_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        array = combine_chunks(array).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        array = combine_chunks(array)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as NumPy arrays."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive `row_offsets` into one row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


class WordCache:
    """A cache of token ids per distinct word, cleared when it exceeds `capacity` words."""

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], capacity: int = 2_000_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._forget()

    def __call__(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word in a binary array, encoding only cache misses."""
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._forget()
        # Look up cached words in the input, not the reverse, to avoid building a large hash table.
        dict_array = words.dictionary_encode()
        matches = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = dict_array.dictionary.take(misses)
        new_ids = self._encode(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, new_ids.values], dtype=np.int32),
            np.concatenate(
                [self._ids.offsets, new_ids.offsets[1:] + self._ids.offsets[-1]]
            ),
        )
        return self._ids.take(cache_indices).take(dict_array.indices.to_numpy())

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.empty(0, np.int32), lengths_to_offsets([]))


def combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Combine a chunked array into a single array. Plain arrays are returned unchanged."""
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return RaggedArray.of_lists(lists).values.reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    bounds = [*np.flatnonzero(changes(*keys)).tolist(), len(keys[0])]
    return (slice(start, end) for start, end in pairwise(bounds))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to about `limit`. Items are never split."""
    return runs((np.cumsum(sizes) - sizes) // limit)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat binary array of words and per-text offsets."""
    data, offsets = RaggedArray.of_bytes(texts)
    non_space = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    after_space = np.concatenate([[True], ~non_space])
    after_space[offsets] = True
    is_start = non_space & after_space[:-1]
    word_bytes = data[non_space]
    if lower:
        word_bytes += (word_bytes - ord("A") < 26).view(np.uint8) << 5
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_start[non_space]), len(word_bytes))
    )
    return words.to_binary(), np.searchsorted(np.flatnonzero(is_start), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word in a binary array."""
    dict_array = words.dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[dict_array.indices.to_numpy()]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about `limit` bytes in `column`."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_by_size(
                RaggedArray.of_bytes(batch[column]).lengths, limit
            )
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by integer keys. Groups must fit in memory."""
    group_batches, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for rows in runs(*columns):
            key = [column[rows.start] for column in columns]
            if group_batches and key != current_key:
                yield pa.concat_batches(group_batches)
                group_batches = []
            current_key = key
            group_batches.append(batch[rows])
    if group_batches:
        yield pa.concat_batches(group_batches)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused Arrow memory afterwards, so reused workers do not retain it."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def release_unused_memory() -> None:
    """Release unused Arrow memory to the OS, and NumPy memory too if `malloc_trim` is available.

    Each allocator retains freed memory, so the peak usage of a worker's steps would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def apply_text_udf(
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    limit: int = BLOCK_BYTES,
) -> Column:
    """Apply an Arrow UDF to `text`. Each task calls `start` once to get its per-block function."""

    @releasing_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = start()
        for texts in batches:
            for rows in chunk_by_size(RaggedArray.of_bytes(texts).lengths, limit):
                yield process_block(texts[rows])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()("text")


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
