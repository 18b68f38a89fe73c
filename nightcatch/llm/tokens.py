"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightcatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from nightcatch.llm.corpus import sanitize_text
from nightcatch.llm.words import slice_batches, split_words

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

# Each cached word takes about 150 bytes, and the worker retains the cache after the job ends.
_WORD_CACHE_SIZE = 1 << 17
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 256
# Non-ASCII Latin-1 letters, and the punctuation allowed at the end of a Latin word.
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_TRAILING_PUNCTUATION = ["", ".", ","]
_LATIN_WORD_PATTERN = re.compile(
    f"([A-Za-z{_ACCENTED_LETTERS}]+)([{''.join(_TRAILING_PUNCTUATION)}]?)"
)
_PROBE_TEXT = "The Tokenizers' word,  by\nword. It's unheardofness, ÉTÉ. 42"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``max_tokens`` into pieces.

    A null or empty text yields a single piece containing only ``end_id``. Rows are not deduplicated, so duplicate rows
    yield duplicate pieces, and a null ``doc_id`` stays null. Other columns are dropped.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library file. It is loaded on the driver and broadcast.
        by_word: Encode each distinct word only once, which is several times faster. Requires a tokenizer that
            lowercases, drops whitespace, and encodes each run of letters independently.

    Raises:
        ValueError: If ``by_word`` would change the token ids this tokenizer produces.

    Returns:
        ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    if by_word and _encode_by_word(driver_tokenizer, pa.array([_PROBE_TEXT]), {})[
        0
    ].tobytes() != next(_encode(driver_tokenizer, [_PROBE_TEXT])):
        raise ValueError(f"{tokenizer_file} cannot encode word by word.")
    # Workers reuse broadcast values across tasks, so the word cache persists along with the tokenizer.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((driver_tokenizer, {}))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer multithreading, since each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, word_cache = broadcast_state.value
        for batch in slice_batches(batches, "text"):
            if by_word:
                data, offsets = _encode_by_word(tokenizer, batch["text"], word_cache)
            else:
                data, offsets = to_bytes_and_offsets(
                    pa.array(
                        _encode(tokenizer, batch["text"].to_pylist()), pa.large_binary()
                    )
                )
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_tokens)
            row_idx = lengths_to_segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_idx] - piece_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> Iterator[bytes]:
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        batch = strings[start : start + _ENCODE_BATCH_SIZE]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, word_cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(texts)
    dict_array = words.dictionary_encode()
    encoded = _encode_words(
        tokenizer,
        dict_array.dictionary.to_numpy(zero_copy_only=False).tolist(),
        word_cache,
    )
    data, word_offsets = to_bytes_and_offsets(
        pa.array(encoded, pa.large_binary()).take(dict_array.indices)
    )
    return data, word_offsets[lengths_to_offsets(word_counts)]


def _encode_words(
    tokenizer: Tokenizer, words: list[str], word_cache: dict[str, bytes]
) -> list[bytes]:
    """Return the packed token ids of each word, reading and updating the cache.

    The pre-tokenizer maps a run of Latin letters character by character and never splits it, so such words are passed
    directly to the tokenizer's model.
    """

    def cache_word(word: str, ids: bytes) -> bytes:
        if len(word_cache) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            word_cache[word] = ids
        return ids

    def encode_latin_word(lowercased: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in model_tokenize(
                    lowercased
                    if lowercased.isascii()
                    else lowercased.translate(translation_table)
                )
            ]
        )

    model_tokenize = tokenizer.model.tokenize
    punctuation_ids = dict(
        zip(_TRAILING_PUNCTUATION, _encode(tokenizer, _TRAILING_PUNCTUATION))
    )
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _ACCENTED_LETTERS
    }
    encoded = list(map(word_cache.get, words))
    fallback_indices = []
    for i in [i for i, ids in enumerate(encoded) if ids is None]:
        if match := _LATIN_WORD_PATTERN.fullmatch(words[i]):
            lowercased = match[1].lower()
            encoded[i] = (
                word_cache.get(lowercased)
                or cache_word(lowercased, encode_latin_word(lowercased))
            ) + punctuation_ids[match[2]]
        else:
            fallback_indices.append(i)
    for i, ids in zip(
        fallback_indices, _encode(tokenizer, [words[i] for i in fallback_indices])
    ):
        encoded[i] = cache_word(words[i], ids)
    return encoded
