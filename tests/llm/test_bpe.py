import random
import sys

import pytest
import tiktoken

from tallyhouse.llm import bpe
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Synthetic pre-tokenization edge cases: contractions, whitespace runs and multi-byte characters.
FRAGMENTS = [*"'ls \na7é東😀.", "'ll", "'re", "  ", "\r\n", "Zq"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options).encode_ordinary


@pytest.mark.parametrize(
    "chunk_chars, overlap", [(5, 0), (7, 4), (64, 16), (16_384, 128)]
)
def test_token_ids_match_tiktoken_regardless_of_chunking(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 500,
        " " * 300 + "x",
        generate_text(1, 4000),
    ] * 2
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(200)]
    docs_df = with_conflicting_columns(make_df(spark, [(None, text) for text in texts]))
    encoded_df = bpe.encode(docs_df, vocabulary, chunk_chars, overlap)
    rows = check_and_drop_conflicting_columns(
        encoded_df.select("*", bpe.decode_tokens("token_ids", vocabulary))
    )
    assert sorted(row[1] or "" for row in rows) == sorted(text or "" for text in texts)
    for _, text, token_ids, decoded in rows:
        assert (token_ids, decoded) == (expected_ids(text or ""), (text or "").encode())


def test_token_ids_match_tiktoken_across_unicode_range(spark, vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, sys.maxunicode, 37),
        *vocabulary.too_new[::9],
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bpe.encode(
        make_df(spark, [(1, text)]), vocabulary
    ).first().token_ids == expected_ids(text)


def test_decode_returns_raw_bytes_and_propagates_nulls(spark, vocabulary, expected_ids):
    partial_char_ids = expected_ids("😀")[:1]
    ids_df = make_df(
        spark, [(partial_char_ids,), (None,), ([],), ([1, None],)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(bpe.decode_tokens("ids", vocabulary)).collect()
    ]
    assert decoded == ["😀".encode()[:3], None, b"", None]
