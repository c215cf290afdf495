"""Evaluate recommendations by long-tail coverage and holdout hit rate.

``recommendations`` has one row per ``head_id`` and recommended ``item_id``, with that item's ``segment``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.numeric import explode_values
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.ordering import with_position
from backshelf.operators.popularity import segment
from backshelf.operators.scoring import ALPHA, CandidateScores
from backshelf.scratch import literal_table, materialize


def tail_share(
    heads: DataFrame, recommendations: DataFrame, *group_cols: str
) -> DataFrame:
    """Add ``n_recs``, ``n_tail`` and ``tail_share`` to ``heads``. The share is null without recommendations."""
    join_keys = [*group_cols, "head_id"]
    counts = recommendations.groupBy(*join_keys).agg(
        F.expr("count(*) AS n_recs"), F.expr("count_if(segment = 'TAIL') AS n_tail")
    )
    return heads.join(counts, join_keys, "left").selectExpr(
        *heads.columns,
        "coalesce(n_recs, 0) AS n_recs",
        "coalesce(n_tail, 0) AS n_tail",
        "n_tail / n_recs AS tail_share",
    )


def tail_coverage(
    items: DataFrame, recommendations: DataFrame, group_col: str
) -> DataFrame:
    """Count the TAIL items recommended at least once in each group of ``items``, including the null group."""
    tail_rec_counts = (
        recommendations.filter("segment = 'TAIL'")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_recs"))
    )
    return (
        items.join(tail_rec_counts, "item_id", "left")
        .groupBy(group_col)
        .agg(
            F.expr("count_if(segment = 'HEAD') AS n_head"),
            F.expr("count_if(segment = 'TAIL') AS n_tail"),
            F.expr("coalesce(sum(n_recs), 0) AS n_tail_recs"),
            F.expr("count(n_recs) AS n_reached"),
        )
        .withColumn("coverage", F.try_divide("n_reached", "n_tail"))
    )


def compute_exposure_concentration(
    profile: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Measure how concentrated exposure is across rated items, by ``source``: ``ratings`` or ``recommendations``.

    A recommended item gets one impression per rating of each head that recommends it. Returns ``n_items``, the
    ``n_seen`` items with any exposure, the TAIL share of exposure, and its Gini coefficient.
    """
    audiences = profile.filter("segment = 'HEAD'").selectExpr(
        "item_id AS head_id", "n_ratings AS audience"
    )
    impressions = (
        skew_aware_join(recommendations, audiences, "head_id", spread_by="item_id")
        .groupBy("item_id")
        .agg(F.expr("sum(audience) AS n_shown"))
    )
    unpivot_expr = "stack(2, 'ratings', double(n_ratings), 'recommendations', nvl(n_shown, 0D)) AS (source, attention)"
    exposure_histogram = (
        profile.join(impressions, "item_id", "left")
        .selectExpr("segment", unpivot_expr)
        .groupBy("source", "attention")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(segment = 'TAIL') AS n_tail"))
    )
    # Tied items share their mean rank, so only the distinct exposure values need to be sorted.
    mean_rank = "try_divide(sum(attention * n * (running_total - n / 2)), sum(attention * n)) - min(running_total - n)"
    return (
        with_position(exposure_histogram, ["source", "attention"], running_total="n")
        .groupBy("source")
        .agg(
            F.expr("sum(n) AS n_items"),
            F.expr("sum(if(attention > 0, n, 0)) AS n_seen"),
            F.expr(
                "try_divide(sum(attention * n_tail), sum(attention * n)) AS tail_share"
            ),
            F.expr(f"2 * ({mean_rank}) / sum(n) - 1 AS gini"),
        )
    )


def filter_by_head_fractions(
    recommendations: DataFrame, profile: DataFrame, fractions: Sequence[float]
) -> tuple[DataFrame, DataFrame]:
    """Derive the heads and recommendations for each ``head_fraction`` from a run with the lowest fraction.

    A head's scores and threshold do not depend on the fraction. Raising it only drops heads and relabels items.
    """
    heads = materialize(
        profile.filter("segment = 'HEAD'")
        .withColumn("head_fraction", explode_values(fractions))
        .filter(segment(F.col("head_fraction")) == "HEAD")
        .selectExpr("head_fraction", "item_id AS head_id", "max_ratings")
    )
    relabelled = skew_aware_join(
        recommendations, heads, "head_id", spread_by="item_id"
    ).withColumn("segment", segment(F.col("head_fraction")))
    return heads.drop("max_ratings"), relabelled.drop("max_ratings")


def recommend_by_alpha(
    candidates: CandidateScores, alphas: Sequence[float], metric: str = "cosine"
) -> DataFrame:
    """Return the recommended pairs for each ``alpha``, reusing one set of scores."""
    if min(alphas) < 0:
        raise ValueError("alpha must not be negative")
    scores_by_alpha = candidates.scores.withColumn("alpha", explode_values(alphas))
    return candidates.judged(metric, F.col("alpha"), scores_by_alpha).filter(
        "recommended"
    )


def sweep_alphas(
    candidates: CandidateScores, alphas: Sequence[float], metric: str = "cosine"
) -> DataFrame:
    """Return one row per ``alpha`` with the count, mean score and TAIL share of the pairs that pass its threshold."""
    totals = (
        recommend_by_alpha(candidates, alphas, metric)
        .groupBy("alpha")
        .agg(
            F.expr("count(*) AS n_recs"),
            F.expr("count(DISTINCT head_id) AS n_heads"),
            F.expr(
                "count(DISTINCT if(segment = 'TAIL', item_id, NULL)) AS n_tail_items"
            ),
            F.expr("count_if(segment = 'TAIL') / count(*) AS tail_share"),
            F.expr("avg(score) AS mean_score"),
        )
    )
    alpha_grid = literal_table(
        totals.sparkSession, [[alpha] for alpha in alphas], "alpha double"
    )
    return alpha_grid.join(totals, "alpha", "left").fillna(
        0, ["n_recs", "n_heads", "n_tail_items"]
    )


def compare_metrics(candidates: CandidateScores, alpha: float = ALPHA) -> DataFrame:
    """Per head, how many items the cosine, the squared score and both recommend, and the Jaccard overlap."""
    cosine_results = candidates.judged("cosine", alpha).selectExpr(
        *candidates.scores.columns, "recommended AS by_cosine"
    )
    counts = (
        candidates.judged("squared_score", alpha, cosine_results)
        .groupBy("head_id")
        .agg(
            F.expr("count_if(by_cosine) AS n_cosine"),
            F.expr("count_if(recommended) AS n_squared"),
            F.expr("count_if(by_cosine AND recommended) AS n_both"),
        )
    )
    return (
        candidates.index.heads()
        .select("head_id")
        .join(counts, "head_id", "left")
        .fillna(0)
        .withColumn(
            "jaccard", F.expr("try_divide(n_both, n_cosine + n_squared - n_both)")
        )
    )


@dataclass(frozen=True)
class Holdout:
    """A time-based holdout set for the users who rated a head before the cutoff.

    ``user_heads`` pairs each ``user_id`` with the heads that they rated in the training period. ``trials`` has one
    row per such pair and each ``item_id`` that the user first rated in the test period.
    """

    user_heads: DataFrame
    trials: DataFrame

    @classmethod
    def split(
        cls, ratings: DataFrame, cutoff_ts: int, train_profile: DataFrame
    ) -> Holdout:
        """Hold out the ratings at or after ``cutoff_ts``. Ratings with a null timestamp are ignored."""
        first_ratings = materialize(
            ratings.dropna(subset=["user_id", "item_id", "ts"])
            .groupBy("user_id", "item_id")
            .agg(F.expr(f"min(ts) < {cutoff_ts} AS is_earlier"))
        )
        heads = train_profile.filter("segment = 'HEAD'").selectExpr(
            "item_id AS head_id"
        )
        train_pairs = first_ratings.filter("is_earlier").selectExpr(
            "user_id", "item_id AS head_id"
        )
        user_heads = materialize(
            skew_aware_join(
                train_pairs, heads, "head_id", "left_semi", spread_by="user_id"
            )
        )
        test_pairs = first_ratings.filter("NOT is_earlier").select("user_id", "item_id")
        return cls(
            user_heads,
            skew_aware_join(test_pairs, user_heads, "user_id", spread_by="item_id"),
        )

    def hit_rate(
        self, recommendations: DataFrame, train_profile: DataFrame
    ) -> DataFrame:
        """Count test pairs and hits by the item's training segment: HEAD, TAIL, or NEW if it had no ratings."""
        recommended_pairs = materialize(
            recommendations.selectExpr("head_id", "item_id", "true AS is_shown")
        )
        item_hits = (
            skew_aware_join(
                self.trials,
                recommended_pairs,
                ["head_id", "item_id"],
                "left",
                spread_by="user_id",
            )
            .groupBy("user_id", "item_id")
            .agg(F.expr("any(is_shown) AS is_hit"))
            .groupBy("item_id")
            .agg(F.expr("count(*) AS n_pairs"), F.expr("count_if(is_hit) AS n_hits"))
        )
        counts = (
            item_hits.join(train_profile, "item_id", "left")
            .groupBy(F.expr("coalesce(segment, 'NEW') AS segment"))
            .agg(F.expr("sum(n_pairs) AS n_pairs"), F.expr("sum(n_hits) AS n_hits"))
        )
        segments = literal_table(
            counts.sparkSession, [["HEAD"], ["TAIL"], ["NEW"]], "segment string"
        )
        return (
            segments.join(counts, "segment", "left")
            .fillna(0)
            .withColumn("hit_rate", F.try_divide("n_hits", "n_pairs"))
        )
