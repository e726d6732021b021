"""Utilities for processing a task's Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedsieve.llm.memory import release_freed_buffers

# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the exact Arrow schema that Spark expects for task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(slice_ids).tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a text batch with :func:`slice_by_size` to limit the memory used by derived arrays."""
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes):
        yield texts[batch_slice]
    release_freed_buffers()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b" "
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated UTF-8 bytes and offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary_type = pa.large_binary()
    join_args = (
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    _, offsets_buffer, data_buffer = pc.binary_join_element_wise(*join_args).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the given offsets into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def drop_masked_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> pa.Array:
    """Return the texts delimited by ``offsets`` with the masked bytes removed."""
    new_offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    return split_bytes(data[~drop_mask], new_offsets).cast(pa.string())


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = concat_text_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_runs(self.in_word)
        #: Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return split_bytes(self.data[self.in_word], offsets).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.encoded()
        return hash_byte_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. N-grams at the end of the array are truncated."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(ngram_size):
        shifted_hashes = word_hashes[offset:]
        hashes[: len(shifted_hashes)] += shifted_hashes
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
