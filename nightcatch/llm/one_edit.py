"""Find all word pairs at edit distance one, using range searches in k-d trees over letter-count vectors.

A substitution increments one count and decrements another, and an insertion increments one count. So a word need only
be compared with same-length words within L1 distance two, and with words one letter shorter within distance one.

Each word length has one two-level tree. The top level is built from a bounded sample, and its leaves are the cells by
which Spark partitions all words. A word probes only the cells whose bounding box is within range. Each task builds the
bottom level from its cell's words, searches it, and verifies the letter order. The result is independent of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.arrays import lengths_to_offsets, mix64, concat_ranges, find_runs
from nightcatch.llm.kd_tree import KdTree
from nightcatch.llm.tiles import apply_in_tiles
from nightcatch.sources.workspace import materialize

# Code points are bucketed modulo this value. The letters a to z never collide, and collisions only reduce distances.
_VECTOR_DIMENSIONS = 32
_LEAF_SIZE = 4
_SAMPLES_PER_CELL = 32
_QUERIES_PER_BATCH = 2048
_LETTERS_PER_BATCH = 1 << 21


def one_edit_pairs(
    words: DataFrame, *, cell_letters: int = 1 << 19, sample_letters: int = 1 << 22
) -> DataFrame:
    """Return each distinct pair of words that differ by exactly one inserted, deleted or substituted code point.

    Args:
        words: A materialized table with one row per distinct non-empty ``word``, and its count ``n``.
        cell_letters: Approximate total number of letters in the words that one task searches.
        sample_letters: Approximate maximum number of letters collected to build the top-level trees.

    Returns:
        ``word``, ``n``, ``near`` and ``near_n``.
    """
    sample_rate = _SAMPLES_PER_CELL * F.length("word") / cell_letters
    (expected_letters,) = words.agg(
        F.sum(F.least(sample_rate, F.lit(1)) * F.length("word"))
    ).first()
    rate_scale = min(1.0, sample_letters / (expected_letters or 1))
    uniform_hash = F.pmod(F.xxhash64("word", F.lit("sample")), F.lit(1 << 40)) / (
        1 << 40
    )
    sample = (
        words.where(uniform_hash < F.least(sample_rate, F.lit(1)) * rate_scale)
        .select("word")
        .toArrow()["word"]
    )
    # Ship the trees in the task closure. A broadcast variable would need their class installed on the executors.
    routing_trees = {
        letters.shape[1]: KdTree(letter_counts(letters), _SAMPLES_PER_CELL)
        for _, letters in _group_by_length(sample)
    }

    def route_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _group_by_length(batch["word"]):
                for length, word_idx, leaf, is_home_cell in _cells_to_probe(
                    routing_trees, letters
                ):
                    cell_columns = {
                        "length": np.full(len(word_idx), length),
                        "leaf": leaf,
                        "at_home": is_home_cell,
                    }
                    yield pa.record_batch(
                        {
                            name: batch[name].take(rows[word_idx])
                            for name in ("word", "n")
                        }
                        | cell_columns
                    )

    schema = "word string, n bigint, length bigint, leaf bigint, at_home boolean"
    routed_df = materialize(words.select("word", "n").mapInArrow(route_words, schema))
    return apply_in_tiles(
        routed_df.where("at_home"),
        routed_df,
        _search_cell,
        "word string, n bigint, near string, near_n bigint",
        cell=["length", "leaf"],
        identity="word",
        weight="length",
        tile_weight=cell_letters,
    )


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Return the letter-count vector of each row of code points."""
    flat_idx = (
        np.arange(len(letters))[:, None] * _VECTOR_DIMENSIONS
        + letters % _VECTOR_DIMENSIONS
    )
    counts = np.bincount(
        flat_idx.ravel(), minlength=len(letters) * _VECTOR_DIMENSIONS
    ).reshape(-1, _VECTOR_DIMENSIONS)
    return counts.astype(np.min_scalar_type(-letters.shape[1] - 1))


def _group_by_length(
    words: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and code point matrix of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for start, count in zip(*find_runs(lengths[order])):
        rows = order[start : start + count]
        text = "".join(words.take(rows).to_pylist())
        yield rows, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(count, -1)


def _cells_to_probe(
    routing_trees: dict[int, KdTree], letters: np.ndarray
) -> Iterator[tuple]:
    """Yield (length, word indices, leaves, home cell flags) for the words' own length and for one letter shorter.

    Among cells of the same length, a word probes only leaves numbered up to its own, to avoid duplicate pairs.
    """
    counts = letter_counts(letters)
    length = letters.shape[1]
    same_length_tree, shorter_tree = (
        routing_trees.get(key) or KdTree(counts[:1], 1) for key in (length, length - 1)
    )
    word_idx, leaf = same_length_tree.leaves_in_reach(counts, 1, 1)
    home_leaf = same_length_tree.leaves_of(counts)[word_idx]
    yield length, *(
        column[leaf <= home_leaf] for column in (word_idx, leaf, leaf == home_leaf)
    )
    word_idx, leaf = shorter_tree.leaves_in_reach(counts, 1, 0)
    yield length - 1, word_idx, leaf, np.zeros(len(word_idx), bool)


def _search_cell(residents: pa.Table, visitors: pa.Table) -> pa.Table:
    pairs = [np.zeros((2, 0), np.int64)]
    for _, candidate_letters in _group_by_length(residents["word"]):
        index = _CellIndex(candidate_letters)
        for rows, query_letters in _group_by_length(visitors["word"]):
            for start in range(0, len(rows), _QUERIES_PER_BATCH):
                matches = index.near_words(
                    query_letters[start : start + _QUERIES_PER_BATCH]
                )
                pairs.extend(
                    np.stack([rows[start + query], word]) for query, word in matches
                )
    query_idx, candidate_idx = np.concatenate(pairs, axis=1)
    left = visitors.take(query_idx)
    right = residents.take(candidate_idx)
    # Pairs within the same cell are found in both directions, so keep only one.
    is_duplicate = pc.and_(left["at_home"], pc.greater(left["word"], right["word"]))
    matches = pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "near": right["word"],
            "near_n": right["n"],
        }
    )
    return matches.filter(pc.invert(is_duplicate))


class _CellIndex:
    """An index of same-length words, backed by a k-d tree of their distinct letter-count vectors.

    Anagrams share a vector, and there can be very many. One edit leaves either half of a word unchanged, so the words
    of a vector are sorted by a hash of each half, and only those matching the query in one half are compared in full.
    """

    def __init__(self, letters: np.ndarray):
        counts = letter_counts(letters)
        length = letters.shape[1]
        row_bytes = counts.view(f"V{counts.strides[0]}").ravel()
        _, first_idx, vector_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        self._letters = letters
        self._tree = KdTree(counts[first_idx], _LEAF_SIZE)
        self._head = slice(length // 2)
        self._tail = slice(length // 2 - length, None)
        keys_by_half = (
            _hash_letters(letters[:, half]) + mix64(vector_idx)
            for half in (self._head, self._tail)
        )
        self._by_half = [(np.sort(keys), np.argsort(keys)) for keys in keys_by_half]

    def near_words(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, word) index pairs at edit distance one. Queries must be the same length or one letter longer."""
        length = self._letters.shape[1]
        query_idx, vector_idx = self._tree.points_in_reach(
            letter_counts(queries), 1, int(queries.shape[1] == length)
        )
        for half, (keys, word_order) in zip((self._head, self._tail), self._by_half):
            lookup_keys = _hash_letters(queries[:, half])[query_idx] + mix64(vector_idx)
            starts = np.searchsorted(keys, lookup_keys)
            counts = np.searchsorted(keys, lookup_keys, "right") - starts
            for start, size in zip(
                *find_runs(
                    lengths_to_offsets(counts)[:-1] * length // _LETTERS_PER_BATCH
                )
            ):
                batch = slice(start, start + size)
                query = np.repeat(query_idx[batch], counts[batch])
                word = word_order[concat_ranges(starts[batch], counts[batch])]
                query_letters = queries[query]
                word_letters = self._letters[word]
                same_prefix = (
                    query_letters[:, self._head] == word_letters[:, self._head]
                ).all(axis=1)
                is_match = _is_one_edit_apart(query_letters, word_letters) & (
                    same_prefix == (half is self._head)
                )
                yield query[is_match], word[is_match]


def _hash_letters(letters: np.ndarray) -> np.ndarray:
    return letters.astype(np.uint64) @ mix64(np.arange(1, letters.shape[1] + 1))


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    if longer.shape == shorter.shape:
        return (longer != shorter).sum(axis=1) == 1
    from_first_mismatch = np.logical_or.accumulate(longer[:, :-1] != shorter, axis=1)
    return ~(from_first_mismatch & (longer[:, 1:] != shorter)).any(axis=1)
