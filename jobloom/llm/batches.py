"""Helpers for processing Arrow text batches within a task using bounded memory."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays for a slice can be up to 100 times the size of its input text.
_SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` uint64 values. The high bits are the best mixed."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + num_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    The words of text ``n`` are ``codes[offsets[n]:offsets[n + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the given vocabulary, dropping words that map to an empty string."""
        non_empty_mask = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[non_empty_mask],
            lengths_to_offsets(non_empty_mask)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that fit within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def bucket_by_length(texts: pa.Array) -> list[np.ndarray]:
    """Group row indices into buckets of similar-length texts, about one megabyte per bucket."""
    sizes = pc.binary_length(texts).to_numpy()
    row_indices = np.argsort(sizes, kind="stable")
    bucket_ids = np.cumsum(sizes[row_indices], dtype=np.int64) // _SLICE_BYTES
    return np.split(row_indices, np.flatnonzero(np.diff(bucket_ids)) + 1)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` one slice at a time. Texts must not be null."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = bucket_by_length(texts)
        results = pa.concat_arrays(
            [func(texts.take(row_indices)) for row_indices in slices]
        )
        return results.take(np.argsort(np.concatenate(slices)))

    return arrow_udf(apply_in_slices, from_arrow_type(result_type))
