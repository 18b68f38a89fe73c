"""Vectorized tokenization and word shingling, without a Python object per word. Null texts are treated as empty."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    sliding_uint64_windows,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 21


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text, to bound task memory."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            for column in text_columns
        )
        for start, length in zip(
            *find_runs(lengths_to_offsets(row_bytes)[:-1] // size)
        ):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
    )
    return words.filter(is_non_empty), counts


class Words:
    """The lowercased words of a batch of texts, represented as byte offsets and lengths.

    Attributes:
        counts: The number of words in each text.
        lengths: The length of each word in bytes.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
    ):
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        word_byte_lookup = np.ones(256, bool)
        word_byte_lookup[list(separators.encode("ascii"))] = False
        is_word_byte = word_byte_lookup[data]
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[offsets] = False
        self._eight_bytes = sliding_uint64_windows(data)
        self._starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - self._starts
        )
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self._read(self._starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            self._read(
                self._starts[word_idx] + chunk_offsets,
                self.lengths[word_idx] - chunk_offsets,
            )
            + mix64(chunk_offsets)
        )
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``stem_bytes`` bytes (at most eight) of each word."""
        return mix64(self._read(self._starts, np.minimum(self.lengths, stem_bytes)))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] << (8 * (8 - np.minimum(lengths, 8))).astype(
            np.uint64
        )


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct lowercased word shingles, and the shingle count per text.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle of all its words.
    """
    words = Words(texts)
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum() + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    window_hashes = np.ones(padded_lengths.sum(), np.uint64)
    for offset in range(shingle_size):
        window_hashes = mix64(
            window_hashes + padded_hashes[offset : offset + len(window_hashes)]
        )
    counts = padded_lengths - shingle_size + 1
    hashes = np.concatenate(
        [
            np.sort(window_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    text_ids = lengths_to_segment_ids(counts)
    distinct_idx, _ = find_runs(text_ids, hashes)
    return hashes[distinct_idx], np.bincount(
        text_ids[distinct_idx], minlength=len(counts)
    )
