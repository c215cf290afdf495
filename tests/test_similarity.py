"""Check document similarity and row correlation searches against a brute-force all-pairs baseline."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from backshelf.operators import forest, neighbours, signatures
from backshelf.operators.joins import BROADCAST_BYTES_SETTING
from backshelf.operators.packed_vectors import pack_vectors
from backshelf.scratch import literal_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    build_corpus,
    run_sql,
    session_settings,
    collect_task_metrics,
)


def compute_exact_similarities(corpus):
    weights = (
        corpus.positive_weights()
        .toPandas()
        .pivot(index="item_id", columns="term", values="weight")
    )
    return brute_force.pairwise_similarities(weights.fillna(0.0))


@pytest.mark.parametrize(
    ("min_score", "max_split_terms"), [(0.3, 1000), (0.8, 1000), (1.0, 1000), (0.6, 3)]
)
def test_similar_pairs_match_brute_force(
    spark, monkeypatch, min_score, max_split_terms
):
    monkeypatch.setattr(signatures, "MAX_SPLIT_TERMS", max_split_terms)
    rng = np.random.default_rng(3)
    texts = [
        " ".join(f"w{word}" for word in rng.zipf(1.5, rng.integers(0, 9)))
        for _ in range(400)
    ]
    corpus = build_corpus(spark, texts)
    scores = compute_exact_similarities(corpus).stack()
    expected = [
        (a, b, score)
        for (a, b), score in scores.items()
        if a < b and round(score, 9) >= min_score
    ]
    pairs_df = neighbours.find_similar_pairs(corpus, min_score)
    assert expected
    assert_same_rows(
        [
            (*sorted([row.item_id, row.other_item_id]), row.score)
            for row in pairs_df.collect()
        ],
        expected,
    )


def test_similar_pairs_match_brute_force_when_large_bucket_is_tiled(spark, monkeypatch):
    monkeypatch.setattr(signatures, "BLOCK_BYTES", 1000)
    rng = np.random.default_rng(3)
    overlapping_texts = [
        " ".join(f"w{word}" for word in rng.choice(12, 8)) for _ in range(200)
    ]
    long_texts = [
        " ".join([f"v{word}" for word in range(1100)] + ["w0 w1"] * repeats)
        for repeats in (1, 2, 300)
    ]
    corpus = build_corpus(spark, overlapping_texts + long_texts)
    scores = compute_exact_similarities(corpus).stack()
    expected = [
        (a, b, score)
        for (a, b), score in scores.items()
        if a < b and round(score, 9) >= 0.8
    ]
    pairs = neighbours.find_similar_pairs(corpus).collect()
    assert_same_rows(
        [(*sorted([row.item_id, row.other_item_id]), row.score) for row in pairs],
        expected,
    )


def test_dissimilar_candidate_pairs_are_not_shuffled(spark):
    def measure_shuffle(n_texts: int) -> int:
        rng = np.random.default_rng(0)
        corpus = build_corpus(
            spark,
            [
                " ".join(f"w{word}" for word in rng.choice(150, 30))
                for _ in range(n_texts)
            ],
        )
        with session_settings(
            spark,
            {
                BROADCAST_BYTES_SETTING: "50000",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            return collect_task_metrics(
                spark, lambda: neighbours.find_similar_pairs(corpus).collect()
            )["shuffled"]

    assert 0 < measure_shuffle(1200) < 5 * measure_shuffle(300)


def test_packed_vectors_preserve_exact_weights(spark):
    long_text = " ".join(f"w{word}" for word in range(17_000))
    corpus = build_corpus(
        spark,
        [
            long_text,
            long_text,
            "w0 " * 20_000 + "w9999 " * 128 + "rare",
            "rare",
            "once",
            "",
        ],
    )
    packed_df, codec = pack_vectors(corpus)
    vectors = codec.unpack(
        packed_df.toArrow().sort_by("item_id")["packed"].combine_chunks()[1:]
    )
    weights = (
        corpus.positive_weights()
        .where("item_id != '0'")
        .toPandas()
        .sort_values(["item_id", "df", "term"])
    )
    expected = weights.groupby("item_id")["weight"].transform(
        lambda vector: vector / np.linalg.norm(vector)
    )
    np.testing.assert_allclose(vectors["weights"].flatten(), expected, rtol=1e-12)
    np.testing.assert_array_equal(
        vectors["terms"].flatten(), weights.groupby(["df", "term"]).ngroup()
    )


@pytest.mark.parametrize(("n_vectors", "n_terms"), [(2000, 100), (40, 1000)])
def test_signature_batch_size_is_bounded(monkeypatch, n_vectors, n_terms):
    monkeypatch.setattr(signatures, "SLICE_ROWS", 5000)
    vector = {
        "point_id": b"",
        "terms": [*range(n_terms)],
        "weights": [n_terms**-0.5] * n_terms,
        "n_rare": 0,
    }
    input_batch = pa.record_batch(
        {name: [value] * n_vectors for name, value in vector.items()}
    )
    batches = list(signatures._generate_signatures([input_batch], bar=0.8))
    assert sum(map(len, batches)) > 10**6
    assert (
        max(map(len, batches)) <= 5000
        and max(batch.get_total_buffer_size() for batch in batches) < 300_000
    )


@pytest.fixture
def rounds(monkeypatch):
    """Record the result of each search round. A round compares each row with a fixed number of other rows."""
    results = []
    original_materialize_with = forest.materialize_with

    def materialize_and_record(df, **aggregations):
        results.append(original_materialize_with(df, **aggregations))
        return results[-1]

    monkeypatch.setattr(forest, "materialize_with", materialize_and_record)
    return results


def compute_neighbour_recall(corpus, neighbours_pdf) -> float:
    scores = compute_exact_similarities(corpus)
    top_scores = -np.sort(-(scores.to_numpy() - 2 * np.eye(len(scores))), axis=1)[:, :5]
    thresholds = np.maximum(
        top_scores[scores.index.get_indexer(neighbours_pdf["item_id"]), -1] - 1e-9, 0.5
    )
    return (neighbours_pdf["score"] >= thresholds).sum() / (top_scores >= 0.5).sum()


def test_finds_neighbours_with_just_over_half_term_overlap(spark):
    rng = np.random.default_rng(0)
    word_samples = [
        [f"w{word}" for word in rng.choice(5000, 145, replace=False)]
        for _ in range(500)
    ]
    corpus = build_corpus(
        spark,
        [
            " ".join(tokens)
            for words in word_samples
            for tokens in (words[:100], words[45:])
        ],
    )
    assert (
        compute_neighbour_recall(
            corpus, neighbours.find_nearest_neighbours(corpus).toPandas()
        )
        >= 0.98
    )


def test_shuffle_bytes_per_term_are_bounded_per_tree(spark, rounds):
    rng = np.random.default_rng(0)
    corpus = build_corpus(
        spark,
        [" ".join(f"w{word}" for word in rng.choice(20_000, 200)) for _ in range(500)],
    )
    shuffle_bytes = collect_task_metrics(
        spark, lambda: neighbours.find_nearest_neighbours(corpus).collect()
    )["shuffled"]
    assert (
        0
        < shuffle_bytes
        < 8 * corpus.positive_weights().count() * len(rounds) * forest.TREES_PER_ROUND
    )


def test_finds_neighbours_of_long_texts(spark, cases):
    texts = pd.read_parquet(Path(cases["sample"][1], "documents.parquet"))["text"]
    corpus = build_corpus(
        spark, texts.str.lower().str.findall(r"[^\W_]+").str.join(" ").tolist()
    )
    assert (
        compute_neighbour_recall(
            corpus, neighbours.find_nearest_neighbours(corpus).toPandas()
        )
        >= 0.98
    )


def test_search_avoids_all_pairs_when_texts_differ_only_in_common_terms(
    spark, monkeypatch, rounds
):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(0)
    near_duplicates = [
        " ".join(
            ["terms of sale apply"] * 30 + [f"w{word}" for word in rng.choice(30, 4)]
        )
        for _ in range(3000)
    ]
    corpus = build_corpus(
        spark, near_duplicates + [f"own{i // 2}" for i in range(1000)]
    )
    assert (
        compute_neighbour_recall(
            corpus, neighbours.find_nearest_neighbours(corpus).toPandas()
        )
        >= 0.9
    )
    assert (
        len(rounds) * forest.TREES_PER_ROUND * forest.BLOCK_ROWS
        < len(near_duplicates) / 2
    )


def test_near_duplicates_do_not_trigger_early_stopping_for_other_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    word_samples = [
        [f"w{word}" for word in rng.choice(500, 58, replace=False)] for _ in range(500)
    ]
    paired_texts = [
        " ".join(tokens)
        for words in word_samples
        for tokens in (words[:40], words[18:])
    ]
    # A term must appear in at least two documents to get a weight.
    near_duplicates = [
        " ".join(["terms of sale apply"] * 200 + [f"own{i // 2}"])
        for i in range(12_000)
    ]
    corpus = build_corpus(spark, paired_texts + near_duplicates)
    weights = corpus.positive_weights().where("term LIKE 'w%'").toPandas()
    scores = brute_force.pairwise_similarities(
        weights.pivot(index="item_id", columns="term", values="weight").fillna(0.0)
    )
    scores = scores.stack()
    expected_pairs = {(a, b) for a, b in scores[scores >= 0.5].index if a != b}
    actual_pairs = {
        (row.item_id, row.neighbour_id)
        for row in neighbours.find_nearest_neighbours(corpus).collect()
    }
    recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    assert recall >= 0.99


def create_single_label_embeddings(spark, vectors: np.ndarray):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    return literal_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
