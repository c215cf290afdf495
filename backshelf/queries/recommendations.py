"""Queries that generate and evaluate recommendations from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators import evaluation, suggestions
from backshelf.operators.audiences import find_shared_rater_candidates
from backshelf.operators.catalog import (
    select_complete_products,
    deduplicate_products,
    with_shelf,
)
from backshelf.operators.popularity import BROAD_HEAD_FRACTION, NARROW_HEAD_FRACTION
from backshelf.plans.recommender import (
    BROAD_HEAD_SETTINGS,
    CHARACTER_SETTINGS,
    match_unrated_to_heads,
    recommend_by_cluster,
    recommend_by_shelf,
    recommend_by_topic,
)
from backshelf.plans.tuning import tune_recommender
from backshelf.queries.inputs import load_text_inputs
from backshelf.sources.tables import load_table

PAIR_COLUMNS = ("head_id", "item_id")
RESULT_COLUMNS = ("segment", "score", "threshold")
SWEPT_ALPHAS = (0.0, 0.3, 1.0, 2.0, 3.0)
# 1 July 2013, UTC: the start of the last year of the rating history.
HOLDOUT_START_TS = 1_372_636_800


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each HEAD item against every other item on its shelf that has a description, using both metrics."""
    recommender = recommend_by_shelf(
        *load_text_inputs(spark, data_dir), keep_zeros=True
    )
    return recommender.candidates.scores.select(
        *PAIR_COLUMNS, "segment", "cosine", "squared_score"
    )


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HEAD item's recommendation threshold and the underlying score statistics."""
    return (
        recommend_by_shelf(*load_text_inputs(spark, data_dir))
        .candidates.thresholds()
        .drop("shelf")
    )


def shelf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each HEAD item, recommend items on its shelf whose description similarity exceeds its threshold."""
    return (
        recommend_by_shelf(*load_text_inputs(spark, data_dir))
        .recommendations()
        .select(*PAIR_COLUMNS, *RESULT_COLUMNS)
    )


def shelf_recommendations_by_characters(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Shelf recommendations by the characters of the category text and the squared score."""
    recommender = recommend_by_shelf(
        *load_text_inputs(spark, data_dir), CHARACTER_SETTINGS
    )
    return recommender.recommendations().select(*PAIR_COLUMNS, *RESULT_COLUMNS)


def cluster_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend within five category clusters fitted on the input tables."""
    return (
        recommend_by_cluster(*load_text_inputs(spark, data_dir))
        .recommendations()
        .select(*PAIR_COLUMNS, "cluster_id", *RESULT_COLUMNS)
    )


def recommend_from_start_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend within clusters initialized from ``start_centers``, which makes the result deterministic."""
    start_centers = load_table(spark, data_dir, "start_centers")
    recommender = recommend_by_cluster(
        *load_text_inputs(spark, data_dir), start_centers=start_centers
    )
    return recommender.recommendations().select(
        *PAIR_COLUMNS, "cluster_id", *RESULT_COLUMNS
    )


def topic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HEAD item's candidates within its description topic, with a ``recommended`` flag."""
    recommender = recommend_by_topic(
        *load_text_inputs(spark, data_dir), keep_zeros=True
    )
    return recommender.judged().select(
        *PAIR_COLUMNS, "top_topic", *RESULT_COLUMNS, "recommended"
    )


def co_rated_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each HEAD item, recommend items whose rater set similarity exceeds its threshold. Requires no metadata."""
    candidates = find_shared_rater_candidates(load_table(spark, data_dir, "ratings"))
    return candidates.recommended().select(
        *PAIR_COLUMNS, "segment", "n_shared", "score", "threshold"
    )


def top_tail_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten TAIL recommendations for each HEAD item's product page."""
    return suggestions.select_top_tail_items(
        recommend_by_shelf(
            *load_text_inputs(spark, data_dir), BROAD_HEAD_SETTINGS
        ).recommendations()
    )


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three TAIL items per user from the recommendations for the HEAD items they rated."""
    tail_recommendations = top_tail_per_head(spark, data_dir)
    return suggestions.suggest_for_users(
        load_table(spark, data_dir, "ratings"), tail_recommendations
    )


def unrated_item_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unrated (cold-start) product to the HEAD items it would be recommended for."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    matches = match_unrated_to_heads(
        recommend_by_shelf(ratings, products, stop_words, BROAD_HEAD_SETTINGS),
        products,
        stop_words,
    )
    return matches.select("item_id", "head_id", "score", "threshold")


def tail_share_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TAIL share of each categorized HEAD item's recommendations at the narrow and broad cutoffs."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    recommender = recommend_by_shelf(ratings, products, stop_words, BROAD_HEAD_SETTINGS)
    heads, recommendations = evaluation.filter_by_head_fractions(
        recommender.recommendations(),
        recommender.profile,
        (NARROW_HEAD_FRACTION, BROAD_HEAD_FRACTION),
    )
    categorized_ids = select_complete_products(products, "categories").selectExpr(
        "item_id AS head_id"
    )
    categorized_heads = heads.join(categorized_ids, "head_id", "left_semi").select(
        *heads.columns
    )
    return evaluation.tail_share(categorized_heads, recommendations, "head_fraction")


def tail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each shelf's TAIL items that are recommended at least once."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    recommender = recommend_by_shelf(ratings, products, stop_words, BROAD_HEAD_SETTINGS)
    items = deduplicate_products(with_shelf(products)).join(
        recommender.profile, "item_id"
    )
    return evaluation.tail_coverage(items, recommender.recommendations(), "shelf")


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the concentration of item exposure between recommendations and ratings."""
    recommender = recommend_by_shelf(
        *load_text_inputs(spark, data_dir), BROAD_HEAD_SETTINGS
    )
    return evaluation.compute_exposure_concentration(
        recommender.profile, recommender.recommendations()
    )


def threshold_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how raising the threshold affects recommendation count, similarity and TAIL coverage."""
    return evaluation.sweep_alphas(
        recommend_by_shelf(*load_text_inputs(spark, data_dir)).candidates, SWEPT_ALPHAS
    )


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each popular item's recommendations differ between the cosine and the squared score."""
    return evaluation.compare_metrics(
        recommend_by_shelf(*load_text_inputs(spark, data_dir)).candidates
    )


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate on the last year of ratings for a recommender trained on the earlier ratings."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    recommender = recommend_by_shelf(
        ratings.filter(f"ts < {HOLDOUT_START_TS}"),
        products,
        stop_words,
        BROAD_HEAD_SETTINGS,
    )
    holdout = evaluation.Holdout.split(ratings, HOLDOUT_START_TS, recommender.profile)
    return holdout.hit_rate(recommender.recommendations(), recommender.profile)


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search cluster counts, HEAD fractions and thresholds, ranked by TAIL coverage and holdout-year hits."""
    return tune_recommender(*load_text_inputs(spark, data_dir), HOLDOUT_START_TS)
