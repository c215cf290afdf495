"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from backshelf.llm import jaccard
from backshelf.llm.components import connected_components
from backshelf.llm.jaccard import JaccardJoin
from backshelf.llm.prefix_filter import Tile
from backshelf.llm.shingles import find_shared_tokens
from backshelf.operators.joins import BROADCAST_BYTES_SETTING
from backshelf.scratch import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_same_rows, get_physical_plan, session_settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    similarities = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


def brute_force_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"edit{rng.randrange(30)}"]
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    cluster = [
        apply_random_edits(prose("crowd", 100), rng.randrange(4), rng)
        for _ in range(120)
    ]
    chain = [
        " ".join(prose("chain", 300).split()[start : start + 100])
        for start in range(0, 200, 7)
    ]
    pairs = [
        apply_random_edits(prose(seed // 2, 20 + seed // 2 * 3), seed % 2 * 2, rng)
        for seed in range(80)
    ]
    boilerplate = [
        prose("footer", 60) + " " + prose(1000 + seed, seed) for seed in range(30)
    ]
    short_texts = ["one two", "ONE\ttwo ", "one two three", "É", "é"]
    long_texts = [
        prose("long", 30_000),
        apply_random_edits(prose("long", 30_000), 300, rng),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *pairs,
        *boilerplate,
        *short_texts,
        *long_texts,
    ]
    return list(zip(rng.sample(range(-100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("session", "join"),
    [
        ("spark", JaccardJoin(4, 0.85)),
        ("spark", JaccardJoin(block_sets=3, n_orders=5)),
        ("huge_spark", JaccardJoin(3, 0.9, block_sets=10, block_tokens=500)),
    ],
)
def test_components_match_brute_force(request, corpus, session, join):
    sets = {doc_id: shingle_set(text, join.shingle_words) for doc_id, text in corpus}
    component_ids = brute_force_components(
        sets, brute_force_similar_pairs(sets, join.threshold)
    )
    actual_df = join.components(documents(request.getfixturevalue(session), corpus))
    assert_same_rows(
        actual_df,
        [
            (doc_id, len(shingles), component_ids[doc_id])
            for doc_id, shingles in sets.items()
        ],
    )


def test_links_match_brute_force_with_identical_sets_deduplicated(spark, corpus):
    sets = {doc_id: shingle_set(text, 5) for doc_id, text in corpus}
    min_ids = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    expected = [
        (a, b, j)
        for a, b, j in brute_force_similar_pairs(sets, 0.8)
        if min_ids[sets[a]] == a and min_ids[sets[b]] in (a, b)
    ]
    assert_same_rows(
        JaccardJoin(block_sets=20).links(documents(spark, corpus)), expected
    )


def test_keep_first_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x y"),
        *[(4, "same row")] * 3,
        (4, "same id"),
        (5, "same id"),
    ]
    unmatched_rows = [(None, "a b c d"), (6, None), (7, ""), (8, "")]
    docs_df = with_extra_columns(
        documents(spark, rows + unmatched_rows), "component_id", "set_id", "_finding0"
    )
    expected = [
        (1, "a b c d"),
        (3, "a b c x y"),
        (4, "same row"),
        (4, "same id"),
        *unmatched_rows,
    ]
    assert_same_rows(
        JaccardJoin(shingle_words=1).keep_first(docs_df),
        [(*row, *["extra"] * 3) for row in expected],
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    tiled_row_counts = []
    original_with_tokens = JaccardJoin._with_tokens

    def with_tokens_spy(tiled_df, tokens_df):
        tiled_row_counts.append(tiled_df.count())
        return original_with_tokens(tiled_df, tokens_df)

    monkeypatch.setattr(
        jaccard.JaccardJoin, "_with_tokens", staticmethod(with_tokens_spy)
    )
    near_duplicates = [(i, f"{prose('crowd', 100)} visitor{i}") for i in range(3000)]
    components_df = JaccardJoin(block_sets=20).components(
        documents(spark, near_duplicates)
    )
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(tiled_row_counts) <= 2 * len(near_duplicates)


def test_token_ranking_avoids_sort_merge_join_when_shared_shingles_exceed_broadcast_limit(
    spark,
):
    rows = [(i, f"{prose(i // 2, 100)} own{i}") for i in range(200)]
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        tokens_df = find_shared_tokens(documents(spark, rows), 5)
        assert "SortMergeJoin" not in get_physical_plan(tokens_df)
        assert [(row.n_shingles, len(row.tokens)) for row in tokens_df.collect()] == [
            (97, 96)
        ] * 200


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
def test_frequent_shingle_ranks_last_and_edge_case_texts_have_no_tokens(
    request, session
):
    texts = [
        None,
        "",
        " ",
        "alone",
        *(f"common pair{i // 2} own{i}" for i in range(2000)),
    ]
    token_rows = find_shared_tokens(
        documents(request.getfixturevalue(session), list(enumerate(texts))), 1
    ).collect()
    assert [(row.n_shingles, len(row.tokens)) for row in token_rows] == [(3, 2)] * 2000
    assert [
        len({row.tokens[position] for row in token_rows}) for position in (0, 1)
    ] == [1000, 1]


def test_more_token_orderings_prune_candidates_without_losing_links():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(60, 20, replace=False)) for _ in range(150)]
    sets += [np.sort(np.append(tokens[1:], 99)) for tokens in sets[:20]]
    table = pa.table(
        {
            "set_id": range(170),
            "n_shingles": [20] * 170,
            "tokens": sets,
            "prefix_length": [5] * 170,
        }
    )
    tiles = [Tile(table, Fraction(4, 5), n_orders) for n_orders in (1, 2, 4)]
    n_candidates_1, n_candidates_2, n_candidates_4 = (
        tile.candidates().sum() for tile in tiles
    )
    assert n_candidates_1 > n_candidates_2 > n_candidates_4
    assert [tile.every_link().num_rows for tile in tiles] == [20, 20, 20]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10**9), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:]),
    ]
    roots_df = connected_components(literal_table(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        roots_df,
        [
            pair
            for pair in brute_force_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )
