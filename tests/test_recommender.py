"""Tests for the recommender on a dataset small enough to verify by hand."""

import json
from dataclasses import replace

import pytest

from backshelf.operators.evaluation import tail_share
from backshelf.plans import tuning
from backshelf.plans.recommender import (
    CHARACTER_SETTINGS,
    DEFAULT_SETTINGS,
    Settings,
    recommend_by_shelf,
    run_recommender,
)
from backshelf.plans.tuning import tune_recommender
from backshelf.scratch import literal_table
from backshelf.sources.tables import SCHEMAS
from tests.small_shop import PRODUCTS, RATINGS, STOP_WORDS, write_raw_files
from tests.support import assert_same_rows


def tables(spark, ratings=RATINGS, products=PRODUCTS):
    return literal_table(spark, ratings, SCHEMAS["ratings"]), literal_table(
        spark, products, SCHEMAS["products"]
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (
            DEFAULT_SETTINGS,
            [("A", "B", 0.874693, 0.567424), ("B", "A", 0.874693, 0.486178)],
        ),
        (
            replace(DEFAULT_SETTINGS, metric="squared_score"),
            [("A", "C", 0.775368, 0.466974), ("B", "A", 0.339946, 0.220033)],
        ),
        (
            CHARACTER_SETTINGS,
            [
                (head, item, 10.027732, 8.513556)
                for head, item in ("AB", "AD", "BA", "BD")
            ],
        ),
    ],
    ids=["cosine", "squared score", "characters"],
)
def test_returns_expected_recommendations_for_each_configuration(
    spark, settings, expected
):
    actual = recommend_by_shelf(*tables(spark), STOP_WORDS, settings).recommendations()
    assert_same_rows(
        actual.select("head_id", "item_id", "score", "threshold"),
        expected,
        tolerance=1e-6,
    )


def test_zero_score_pairs_are_not_stored_but_count_toward_threshold(spark):
    sparse, dense = (
        recommend_by_shelf(*tables(spark), STOP_WORDS, keep_zeros=keep)
        for keep in (False, True)
    )
    assert (sparse.candidates.scores.count(), dense.candidates.scores.count()) == (4, 6)
    scores_by_head = dense.candidates.scores.selectExpr(
        "head_id", "cosine", "cosine AS again"
    ).groupBy("head_id")
    expected = scores_by_head.agg({"cosine": "avg"}).join(
        scores_by_head.agg({"again": "stddev_pop"}), "head_id"
    )
    assert_same_rows(
        sparse.candidates.statistics().select("head_id", "mean_score", "std_score"),
        expected,
    )


def test_no_recommendations_when_all_candidate_scores_are_equal(spark):
    products = [
        ("A", [["Games", "PC"]], "space fleet quest"),
        ("Z", [["Toys", "Plush"]], "quest bear"),
    ]
    products += [
        (f"copy {i}", [["Games", "PC"]], "space space fleet") for i in range(7)
    ]
    ratings = [("u", item, 5.0, 1) for item, _, _ in products + products[:1] * 5]
    recommender = recommend_by_shelf(*tables(spark, ratings, products), [])
    assert recommender.recommendations().count() == 0
    assert recommender.candidates.thresholds().first().std_score == 0
    heads = literal_table(spark, [["A"]], "head_id string")
    assert_same_rows(
        tail_share(heads, recommender.recommendations()), [("A", 0, 0, None)]
    )


def test_job_writes_all_outputs_and_is_idempotent(spark, tmp_path):
    paths = write_raw_files(tmp_path)
    output = tmp_path / "output"
    for _ in range(2):
        run_recommender(spark, *paths, str(output), STOP_WORDS, Settings(k=2))

    def read_output(name, *columns):
        return spark.read.parquet(str(output / name)).select(*columns)

    clusters = dict(read_output("clusters", "item_id", "cluster_id").collect())
    assert [clusters[item] == clusters["A"] for item in sorted(clusters)] == [
        True
    ] * 4 + [False] * 2
    assert_same_rows(
        read_output("recommendations", "head_id", "item_id"), [("A", "B"), ("B", "A")]
    )
    assert_same_rows(
        read_output(
            "tail_share",
            "head_id",
            "cluster_size",
            "n_candidates",
            "n_recs",
            "tail_share",
        ),
        [("A", 4, 3, 1, 0.0), ("B", 4, 3, 1, 0.0)],
    )
    assert_same_rows(
        read_output("rejected_ratings", "line", "reason"), [("u1,A", "short")] * 2
    )
    assert_same_rows(read_output("rejected_metadata", "reason"), [("corrupt",)])
    assert json.loads((output / "report.json").read_text())["n_clustered_heads"] == 2


@pytest.mark.parametrize(
    "wrong", [{"metric": "dot"}, {"alpha": -0.1}, {"k": 0}, {"head_fraction": 1.0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_tuning_counts_holdout_hits_for_each_configuration(spark):
    holdout = [
        ("u3", "B", 5.0, 9),
        ("u3", "C", 5.0, 9),
        ("u2", "C", 5.0, 9),
        ("u2", "E", 5.0, 9),
        ("u0", "C", 5.0, 9),
    ]
    grid = tune_recommender(
        *tables(spark, RATINGS + holdout),
        STOP_WORDS,
        cutoff_ts=5,
        ks=[2],
        head_fractions=[0.5, 0.9],
        alphas=[0, 0.3],
    )
    # With alpha=0, C is also recommended for A. With head_fraction=0.9, only A is HEAD and B is one of 7 TAIL items.
    assert_same_rows(
        grid.select(
            "head_fraction",
            "alpha",
            "n_recs",
            "tail_coverage",
            "n_pairs",
            "n_hits",
            "precision",
            "place",
        ),
        [
            (0.9, 0.0, 2, 2 / 7, 4, 3, 3 / 8, 1),
            (0.5, 0.0, 3, 1 / 6, 4, 3, 3 / 11, 2),
            (0.9, 0.3, 1, 1 / 7, 4, 1, 1 / 4, 3),
            (0.5, 0.3, 2, 0.0, 4, 1, 1 / 7, 4),
        ],
    )


def test_tuning_materializes_fewer_rows_than_grid_size(spark, monkeypatch):
    materialized_dfs = []
    materialize = tuning.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(tuning, "materialize", materialize_spy)
    holdout = [
        ("u3", "B", 5.0, 9),
        ("u3", "C", 5.0, 9),
        ("u2", "C", 5.0, 9),
        ("u2", "E", 5.0, 9),
        ("u0", "C", 5.0, 9),
    ]
    small_alphas = [step * 1e-6 for step in range(39)]
    param_grid = {
        "ks": [2],
        "head_fractions": [0.5, 0.9],
        "alphas": [*small_alphas, 0.3],
    }
    grid = tune_recommender(
        *tables(spark, RATINGS + holdout), STOP_WORDS, cutoff_ts=5, **param_grid
    )
    assert_same_rows(
        grid.select(
            "head_fraction", "alpha", "n_recs", "tail_coverage", "n_hits", "precision"
        ),
        [(0.9, alpha, 2, 2 / 7, 3, 3 / 8) for alpha in small_alphas]
        + [(0.5, alpha, 3, 1 / 6, 3, 3 / 11) for alpha in small_alphas]
        + [(0.9, 0.3, 1, 1 / 7, 1, 1 / 4), (0.5, 0.3, 2, 0.0, 1, 1 / 7)],
    )
    assert max(df.count() for df in materialized_dfs) < 20
