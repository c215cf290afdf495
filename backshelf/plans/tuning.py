"""Grid search over the cluster count, HEAD fraction and similarity threshold, evaluated on held-out ratings.

Most pairs are recommended under many settings. Each is stored, joined and shuffled once, with one bit per setting:
setting ``n`` of the grid is bit ``n % 64`` of the bitmasks on ``page`` ``n // 64``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backshelf.concurrency import run_concurrently
from backshelf.functions.numeric import explode_values
from backshelf.functions.text import StopWords
from backshelf.operators.catalog import deduplicate_products
from backshelf.operators.clustering import fit_clusters_by_k
from backshelf.operators.evaluation import (
    Holdout,
    recommend_by_alpha,
    filter_by_head_fractions,
)
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.popularity import item_segments, segment
from backshelf.operators.scoring import CandidateScores
from backshelf.plans.recommender import (
    DEFAULT_SETTINGS,
    Settings,
    build_clustering_corpus,
    build_similarity_corpus,
)
from backshelf.scratch import literal_table, materialize

PARAM_COLUMNS = ["k", "head_fraction", "alpha"]
MASK_BITS = 64


def tune_recommender(
    ratings: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    cutoff_ts: int,
    ks: Sequence[int] = (3, 5, 10),
    head_fractions: Sequence[float] = (0.05, 0.1, 0.5),
    alphas: Sequence[float] = (0.0, 0.3, 1.0, 2.0),
    base_settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the recommender on the ratings before ``cutoff_ts`` for every setting, and evaluate it on the rest.

    Returns one row per setting:

    - ``n_recs`` and ``tail_share``: the number of recommended pairs, and the fraction whose item is TAIL.
    - ``tail_coverage``: the fraction of TAIL items that are recommended at least once.
    - ``n_pairs``, ``n_hits`` and ``hit_rate``: the held-out user-item pairs, and how many would have been
      recommended. All settings use the same pairs, from users who had rated a head at the lowest HEAD fraction.
    - ``precision``: hits per impression, which prevents the most permissive setting from always ranking first.
    - ``merit``: the geometric mean of coverage, hit rate and precision. ``place`` ranks by it, with 1 the best.
    """
    settings = replace(base_settings, head_fraction=min(head_fractions))
    profile = item_segments(
        ratings.filter(F.col("ts") < cutoff_ts), settings.head_fraction
    )
    candidates, holdout = run_concurrently(
        ratings.sparkSession,
        lambda: _score_candidates_by_k(profile, products, stop_words, settings, ks),
        lambda: Holdout.split(ratings, cutoff_ts, profile),
    )
    recs_by_alpha = recommend_by_alpha(candidates, alphas, settings.metric)
    _, recs_by_setting = filter_by_head_fractions(
        recs_by_alpha, profile, head_fractions
    )
    param_grid = list(itertools.product(ks, head_fractions, alphas))
    index_col = _setting_index(ks, head_fractions, alphas)
    recommendations = materialize(
        _with_setting_bitmasks(recs_by_setting.withColumn("setting", index_col))
    )

    trials = materialize(holdout.trials)
    n_pairs = trials.select("user_id", "item_id").distinct().count()
    return (
        literal_table(
            ratings.sparkSession,
            param_grid,
            "k int, head_fraction double, alpha double",
        )
        .withColumn("setting", index_col)
        .join(_compute_coverage(recommendations, holdout.user_heads), "setting", "left")
        .join(_count_hits(recommendations, trials), "setting", "left")
        .join(_count_tail_items(profile, head_fractions), "head_fraction", "left")
        .fillna(0)
        .selectExpr(
            *PARAM_COLUMNS,
            "n_recs",
            "try_divide(n_tail_recs, n_recs) AS tail_share",
            "try_divide(n_reached, n_tail) AS tail_coverage",
            f"{n_pairs}L AS n_pairs",
            "n_hits",
            f"try_divide(n_hits, {n_pairs}) AS hit_rate",
            "try_divide(n_hits, n_shown) AS precision",
        )
        .withColumn(
            "merit", F.expr("coalesce(cbrt(tail_coverage * hit_rate * precision), 0)")
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.orderBy(F.desc("merit"), "n_recs", *PARAM_COLUMNS)
            ),
        )
    )


def _score_candidates_by_k(
    profile: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    settings: Settings,
    ks: Sequence[int],
) -> CandidateScores:
    """Score candidates for all clusterings at once. Each document appears once per ``k``, grouped by ``cluster``."""
    items = (
        deduplicate_products(products)
        .filter("categories IS NOT NULL")
        .join(profile, "item_id")
    )
    clusterings, corpus = run_concurrently(
        items.sparkSession,
        lambda: fit_clusters_by_k(
            build_clustering_corpus(items, settings), ks, settings.seed
        ),
        lambda: build_similarity_corpus(items, stop_words, settings),
    )
    assignments = [
        clustering.assignments().selectExpr(
            "item_id", f"{k} AS k", f"'{k}/' || cluster_id AS cluster"
        )
        for k, clustering in clusterings.items()
    ]
    return CandidateScores.within(
        corpus.with_attributes(reduce(DataFrame.unionByName, assignments)), "cluster"
    )


def _setting_index(*choices: Sequence[float]) -> Column:
    """Return the zero-based index of a row's `PARAM_COLUMNS` values in the Cartesian product of ``choices``."""
    index = F.lit(0)
    for name, values in zip(PARAM_COLUMNS, choices):
        index = (
            index * len(values)
            + F.array_position(F.lit([float(value) for value in values]), F.col(name))
            - 1
        )
    return index


def _with_setting_bitmasks(recs_by_setting: DataFrame) -> DataFrame:
    """Build bitmasks per pair and ``page``: the settings that recommend it, and the subset where its item is TAIL."""
    bit_expr = f"shiftleft(1L, int(setting % {MASK_BITS}))"
    return recs_by_setting.groupBy(
        "head_id", "item_id", F.expr(f"setting DIV {MASK_BITS} AS page")
    ).agg(
        F.expr(f"bit_or({bit_expr}) AS mask"),
        F.expr(f"bit_or(if(segment = 'TAIL', {bit_expr}, 0)) AS tail_mask"),
    )


def _sum_by_setting(df: DataFrame, mask: str, **sum_exprs: str) -> DataFrame:
    """Sum each named expression per ``setting``, over the rows where that setting's bit is set in ``mask``."""
    set_bits_expr = (
        f"filter(sequence(0, {MASK_BITS - 1}), bit -> getbit({mask}, bit) = 1)"
    )
    return (
        df.groupBy("page", mask)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .selectExpr("*", f"explode({set_bits_expr}) AS bit")
        .groupBy(F.expr(f"page * {MASK_BITS} + bit AS setting"))
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )


def _compute_coverage(recommendations: DataFrame, user_heads: DataFrame) -> DataFrame:
    """Count the recommended pairs, TAIL pairs, distinct TAIL items and impressions per setting."""
    users_per_head = materialize(
        user_heads.groupBy("head_id").agg(F.expr("count(*) AS n_users"))
    )
    impressions = skew_aware_join(
        recommendations, users_per_head, "head_id", "left", spread_by="item_id"
    )
    item_tail_masks = recommendations.groupBy("item_id", "page").agg(
        F.expr("bit_or(tail_mask) AS tail_mask")
    )
    return (
        _sum_by_setting(impressions, "mask", n_recs="1", n_shown="n_users")
        .join(
            _sum_by_setting(recommendations, "tail_mask", n_tail_recs="1"),
            "setting",
            "left",
        )
        .join(
            _sum_by_setting(item_tail_masks, "tail_mask", n_reached="1"),
            "setting",
            "left",
        )
    )


def _count_hits(recommendations: DataFrame, trials: DataFrame) -> DataFrame:
    matched_trials = skew_aware_join(
        trials, recommendations, ["head_id", "item_id"], spread_by="user_id"
    )
    hits = matched_trials.groupBy("user_id", "item_id", "page").agg(
        F.expr("bit_or(mask) AS mask")
    )
    return _sum_by_setting(hits, "mask", n_hits="1")


def _count_tail_items(profile: DataFrame, head_fractions: Sequence[float]) -> DataFrame:
    return (
        profile.withColumn("head_fraction", explode_values(head_fractions))
        .groupBy("head_fraction")
        .agg(F.count_if(segment(F.col("head_fraction")) == "TAIL").alias("n_tail"))
    )
