"""Score each HEAD item against all other rated items by rater overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.joins import skew_aware_join
from backshelf.operators.popularity import NARROW_HEAD_FRACTION, with_segment
from backshelf.operators.scoring import CandidateScores, HeadIndex
from backshelf.scratch import materialize, get_table_size


def find_shared_rater_candidates(
    ratings: DataFrame, head_fraction: float = NARROW_HEAD_FRACTION
) -> CandidateScores:
    """Return candidates with ``n_shared`` distinct raters and the ``cosine`` similarity of the two rater sets.

    The heads' raters form an inverted index, so a user adds one row per (head, item) pair that they rated, and a very
    active user is spread over several tasks. Items without a shared rater count as zero scores in the thresholds.
    """
    item_users = materialize(
        ratings.filter("item_id IS NOT NULL")
        .groupBy("item_id", "user_id")
        .agg(F.expr("count(*) AS n"))
    )
    counts = item_users.groupBy("item_id").agg(
        F.expr("sum(n) AS n_ratings"), F.expr("count(user_id) AS n_raters")
    )
    profile = materialize(
        with_segment(counts, head_fraction).drop("n_ratings", "max_ratings")
    )
    heads = profile.filter("segment = 'HEAD'")

    raters = item_users.filter("user_id IS NOT NULL").drop("n")
    head_ratings = skew_aware_join(
        raters,
        heads,
        "item_id",
        spread_by="user_id",
        bounded_by=profile,
        counted_in="n_raters",
    )
    head_raters = materialize(
        head_ratings.selectExpr(
            "user_id", "item_id AS head_id", "n_raters AS n_head_raters"
        )
    )
    overlap_counts = (
        skew_aware_join(raters, head_raters, "user_id", spread_by="item_id")
        .filter("head_id != item_id")
        .groupBy("head_id", "n_head_raters", "item_id")
        .agg(F.expr("count(*) AS n_shared"))
        .join(profile, "item_id")
    )
    # All items belong to a single group, so the group key is a constant.
    cosine_expr = "n_shared / sqrt(double(n_head_raters) * n_raters) AS cosine"
    scores = overlap_counts.selectExpr(
        "0 AS catalog", "head_id", "item_id", "segment", "n_shared", cosine_expr
    )
    anchors = heads.selectExpr(
        "0 AS catalog",
        "item_id AS head_id",
        f"{get_table_size(profile).n_rows - 1}L AS n_candidates",
    )
    return CandidateScores(
        HeadIndex(materialize(anchors), "catalog"), materialize(scores)
    )
