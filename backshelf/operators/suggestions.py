"""Top-k TAIL item recommendations for product pages and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.functions.numeric import hash_columns, round_score
from backshelf.operators.joins import fits_broadcast, skew_aware_join
from backshelf.operators.ordering import top_k_per_group
from backshelf.scratch import materialize


def select_top_tail_items(recommendations: DataFrame, k: int = 10) -> DataFrame:
    """Return each head's top ``k`` TAIL items: ``head_id``, ``place``, ``item_id``, ``score`` and ``n_ratings``."""
    top_k = top_k_per_group(
        recommendations.filter("segment = 'TAIL'"), "head_id", _ranking_order(), k
    )
    return top_k.select("head_id", "place", "item_id", "score", "n_ratings")


def suggest_for_users(
    ratings: DataFrame, recommendations: DataFrame, k: int = 3
) -> DataFrame:
    """Return each user's top ``k`` recommendations based on the heads they rated, excluding already rated items.

    Each item gets its maximum ``score``, and ``n_heads`` counts the user's rated heads that recommend it.
    """
    # Rating a head adds its recommendations as candidates; rating a recommended item excludes it (null score).
    # Keying both cases by the rated item requires only one pass over the ratings and no join on users.
    lookup = materialize(
        recommendations.selectExpr(
            "item_id",
            "stack(2, head_id, score, item_id, double(NULL)) AS (rated_id, score)",
        ).distinct()
    )
    rated_items = ratings.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "item_id AS rated_id"
    )
    if not fits_broadcast(lookup):
        # Deduplicate before the shuffle join, since salting cannot spread identical rows across partitions.
        rated_items = rated_items.distinct()
    users = materialize(
        skew_aware_join(
            rated_items, lookup, "rated_id", "left_semi", spread_by="user_id"
        )
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_set(rated_id)) AS rated_ids"))
        .withColumn("taste", hash_columns("rated_ids"))
    )
    # Most users have rated the same one or two heads, so score each distinct set of rated items only once.
    item_sets = (
        users.select("taste", "rated_ids")
        .distinct()
        .selectExpr("taste", "explode(rated_ids) AS rated_id")
    )
    candidates = (
        skew_aware_join(item_sets, lookup, "rated_id", spread_by="taste")
        .groupBy("taste", "item_id")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("int(count(score)) AS n_heads"),
            F.expr("any(score IS NULL) AS is_rated"),
        )
        .filter("NOT is_rated")
    )
    top_k = materialize(top_k_per_group(candidates, "taste", _ranking_order(), k))
    suggestions = skew_aware_join(
        users.select("user_id", "taste"), top_k, "taste", spread_by="user_id"
    )
    return suggestions.select("user_id", "place", "item_id", "score", "n_heads")


def suggest_for_events(events: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join rating events with a non-null user to the rated head's recommendations, one row per event and item."""
    user_events = events.filter("user_id IS NOT NULL").selectExpr(
        "event_id", "user_id", "item_id AS head_id"
    )
    suggestions = skew_aware_join(
        user_events, recommendations, "head_id", spread_by="event_id"
    )
    return suggestions.select(
        "event_id", "place", "user_id", "head_id", "item_id", "score"
    )


def _ranking_order() -> list[Column]:
    return [round_score("score").desc(), F.asc("item_id")]
