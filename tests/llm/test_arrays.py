import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    argsort_hashes,
    hash_bucket,
    pack,
    batch_slices,
    unpack,
)
from tallyhouse.llm.hash_arrays import MemoryMappedTable, write_shard
from tallyhouse.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, split_words

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
uint64_arrays = st.lists(st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)


@deterministic_settings
@given(uint64_arrays)
def test_pack_unpack_round_trip(values):
    assert unpack(pack(values)).view(np.uint64).tolist() == values.tolist()


@deterministic_settings
@given(uint64_arrays)
def test_argsort_hashes_matches_stable_argsort(values):
    assert argsort_hashes(values).tolist() == np.argsort(values, kind="stable").tolist()


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_batch_slices_cover_input_and_split_at_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in batch_slices(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 20 for batch in batches)


@deterministic_settings
@given(st.lists(st.none() | st.text("aZ9é東 \n\x0b\x00_.", max_size=12)))
def test_split_words_matches_regex_tokenization(texts):
    for translation_table, word_pattern in [
        (WHITESPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]:
        expected = [
            re.findall(word_pattern, (text or "").encode().lower()) for text in texts
        ]
        words = split_words(
            pa.array(["skipped", *texts], pa.string())[1:], translation_table
        )
        terms, ids = words.terms()
        assert terms.take(ids).to_pylist() == sum(expected, [])
        assert words.hashed_terms()[1].tolist() == ids.tolist()
        assert words.lengths.tolist() == list(map(len, expected))


def test_word_hash_uses_every_byte_and_ignores_context():
    words = [
        "a" * n + marker + "a" * m
        for n in range(20)
        for m in range(20)
        for marker in "b\x00"
    ]
    hashes, _ = split_words(pa.array(words), WHITESPACE_TABLE).hashed_terms()
    reversed_hashes, _ = split_words(
        pa.array(["\n".join(words[::-1])]), WHITESPACE_TABLE
    ).hashed_terms()
    assert (
        len(hashes) == len(words) and hashes.tolist() == reversed_hashes[::-1].tolist()
    )


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [2, 20_000])
def test_memory_mapped_table_returns_stored_values_or_zeros(tmp_path, key_type, size):
    rng = np.random.default_rng(size)
    hashes, missing_hashes = rng.integers(0, 2**64, (2, size), np.uint64)
    counts = rng.zipf(1.5, (size, 2))
    for shard in range(3):
        shard_mask = hash_bucket(hashes, 3) == shard
        write_shard(
            str(tmp_path), shard, 3, hashes[shard_mask], counts[shard_mask], key_type
        )
    actual = MemoryMappedTable(None, str(tmp_path), 3, 2).look_up(
        np.concatenate([hashes, missing_hashes, hashes])
    )
    assert np.array_equal(actual, np.vstack([counts, 0 * counts, counts]))
