"""Tests that sequence packing preserves all tokens, respects capacity and minimizes the sequence count."""

import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backshelf.llm.configurations import pack_best_fit, solve_knapsack, plan_packing
from backshelf.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from backshelf.llm.token_ids import WordCachingEncoder, get_token_byte_lengths
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns

TEXT_FRAGMENTS = [
    "word",
    "É",
    "'s",
    "'",
    "12",
    ",",
    ".",
    "<",
    "<|endoftext|>",
    "😀",
    *" \n\t\x1c\x85\xa0 　",
    " ",
    "\n",
]


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name):
    return WordCachingEncoder(
        tokenizer(name), get_token_byte_lengths(tokenizer(name)), []
    )


def get_token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def build_and_validate_plan(histogram):
    plan = plan_packing(histogram)
    assigned_counts = np.zeros_like(histogram)
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) < len(histogram) and n_sequences > 0
        np.add.at(assigned_counts, list(configuration), n_sequences)
    assert assigned_counts.tolist() == histogram.tolist()
    return plan


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([DEFAULT_TOKENIZER, "word_bpe_49k.json"]),
)
def test_word_caching_encoder_matches_full_text_tokenization(texts, name):
    ids, lengths = encoder(name).encode(pa.array(texts, pa.large_string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [get_token_ids(text, name) for text in texts]


def test_knapsack_finds_optimal_value_for_each_capacity():
    values = np.zeros(21)
    values[[4, 7, 9]] = [3.0, 6.0, 7.5]
    candidates = [
        (4 * a + 7 * b + 9 * c, 3 * a + 6 * b + 7.5 * c)
        for a, b, c in np.ndindex(6, 3, 3)
    ]
    assert solve_knapsack(values)[0].tolist() == [
        max(value for size, value in candidates if size <= capacity)
        for capacity in range(21)
    ]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**10]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_exactly_once(counts):
    build_and_validate_plan(np.array([0, *counts]))


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert pack_best_fit(histogram, Counter()).total() == 11_000
    assert build_and_validate_plan(histogram).total() == 9000


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(5, 1, 100_000).astype(int) % 512 + 1
    assert (
        build_and_validate_plan(np.bincount(lengths, minlength=513)).total()
        <= lengths.sum() / 512 * 1.0002
    )


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
def test_documents_round_trip_through_packed_sequences(request, session):
    boundary_rows = [(20 + extra, "a" + " a" * (62 + extra)) for extra in (0, 1, 64)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        *[(9, "twice")] * 2,
        (10, prose(0, 20_000)),
    ]
    rows += [
        (100 + seed, prose(seed, seed % 17) if seed % 3 else "a hot length")
        for seed in range(300)
    ]
    docs_df = with_extra_columns(
        documents(request.getfixturevalue(session), rows), "length", "offset", "_part"
    )
    packed_df = pack_documents(docs_df, capacity=64)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 64 + 2

    expected = Counter()
    for doc_id, text in rows:
        ids = [*get_token_ids(text), 0]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id,
                chunk_index,
                max(end - 64, 0),
                tuple(ids[max(end - 64, 0) : end]),
            ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in chunks
    )


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(spark.range(5, 10).toDF("length"), capacity=8)
