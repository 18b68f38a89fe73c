from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nightcatch.llm.arrays import pack_payloads, unpack_payloads
from nightcatch.llm.corpus import apply_bloom_filter
from nightcatch.llm.words import Words, slice_batches, split_words
from tests.llm.texts import words_of
from tests.support import values

LONGS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.lists(
    st.none() | st.text("ab é🦟\0\t\x0b\x1c\xa0", max_size=30), min_size=1, max_size=8
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS), max_size=30))
def test_payload_round_trip_preserves_entries_and_addresses(entries):
    packed = pack_payloads(*np.array(entries, np.int64).reshape(-1, 3).T)
    row_indices, keys, entry_values = unpack_payloads(packed["parcel"], 2)
    assert sorted(
        zip(packed["address"].to_numpy()[row_indices], keys, entry_values)
    ) == sorted(entries)


def test_small_and_compressed_payloads_round_trip_in_one_batch():
    addresses = np.repeat(np.arange(7), [1, 500, 15, 16, 3, 2, 40])
    keys, entry_values = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, len(addresses))
    )
    packed = pack_payloads(addresses, keys, entry_values).slice(1)
    row_indices, *unpacked = unpack_payloads(packed["parcel"], 2)
    assert np.array_equal(
        [packed["address"].to_numpy()[row_indices], *unpacked],
        [addresses[1:], keys[1:], entry_values[1:]],
    )


@deterministic_settings
@given(TEXTS)
def test_both_tokenizers_match_reference_regex(texts):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    expected = list(map(words_of, texts))
    (words, counts), hashed = split_words(column), Words(column)
    assert words.to_pylist() == [word for text_words in expected for word in text_words]
    assert counts.tolist() == hashed.counts.tolist() == list(map(len, expected))
    assert (
        len({*zip(words.to_pylist(), hashed.hashes())})
        == len(words.unique())
        == len(set(hashed.hashes()))
    )


@deterministic_settings
@given(TEXTS, st.integers(1, 50))
def test_slice_batches_preserves_all_rows(texts, size):
    slices = slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", size=size
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_ids = values(
        apply_bloom_filter(spark.range(100_000), spark.range(0, 100_000, 50), ["id"]),
        "id",
    )
    assert set(filtered_ids) >= set(range(0, 100_000, 50))
    assert len(filtered_ids) < 2100
