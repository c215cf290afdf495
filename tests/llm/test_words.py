"""Tests that vectorized word tokenization and hashing match a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from backshelf.llm.batches import iter_text_slices, with_text_columns
from backshelf.llm.words import (
    code_points,
    tokenize_lowercase,
    split_on_whitespace,
    utf8_bytes,
    hash_windows,
)

TEXTS = st.lists(st.text("ab É\n\t\0😀", max_size=40), max_size=6)


def make_sliced_large_string_array(texts):
    return pa.array(["skipped", *texts], pa.large_string())[1:]


def assert_hashes_match_values(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS, st.sampled_from([utf8_bytes, code_points]), st.integers(1, 5))
def test_hashes_are_equal_iff_words_or_ngrams_are_equal(texts, encode, width):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    text = encode(make_sliced_large_string_array(texts))
    words = split_on_whitespace(text)
    hashes = text.hashes(words.start, words.end)
    assert words.row.tolist() == [
        row for row, row_words in enumerate(expected) for _ in row_words
    ]
    assert_hashes_match_values(
        hashes.tolist(), [word for row_words in expected for word in row_words]
    )

    ngram_hashes, is_full = hash_windows(hashes, words.row, width)
    ngrams = [
        tuple(row_words[start : start + width])
        for row_words in expected
        for start in range(len(row_words))
    ]
    assert is_full.tolist() == [len(ngram) == width for ngram in ngrams]
    assert_hashes_match_values(ngram_hashes.tolist(), ngrams)


def test_tokenize_lowercase_preserves_offsets_and_splits_letters_digits_and_ideographs():
    source = "İstanbul's 12km, STRAẞE 漢字"
    text, words = tokenize_lowercase(make_sliced_large_string_array([source]))
    assert len(text.units) == len(source)
    assert [source[a:b] for a, b in zip(words.start, words.end)] == [
        "İstanbul",
        "s",
        "12",
        "km",
        "STRAẞE",
        "漢",
        "字",
    ]


def test_text_slices_limit_size_without_splitting_texts():
    texts = [
        "x" * length for length in np.random.default_rng(0).integers(0, 50, 200)
    ] + ["y" * 1000, None]
    slices = [
        batch.to_pylist()
        for _, batch in iter_text_slices(pa.array(texts), max_bytes=100)
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(sum(map(len, batch[:-1])) <= 100 for batch in slices)


def test_invalid_utf8_is_passed_to_kernel_as_replacement_characters(spark):
    # The middle byte is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    result_df = with_text_columns(
        invalid_df,
        lambda texts: [np.diff(code_points(texts).offsets)],
        "n_chars bigint",
    )
    assert result_df.select("n_chars").first().n_chars == 3
