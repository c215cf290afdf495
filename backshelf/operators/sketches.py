"""Approximate popularity metrics from mergeable sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.popularity import BROAD_HEAD_FRACTION, count_ratings_per_item

# A frequent-items sketch that tracks this many items has a count error of at most 0.011% of all rows.
TRACKED_ITEMS = 24_000
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^13 HyperLogLog registers give a standard error near 1.1%. Small sets use sparse mode and are almost exact.
RATER_SKETCH_BITS = 13


def popularity_sketch(
    ratings: DataFrame, tracked_items: int = TRACKED_ITEMS
) -> DataFrame:
    """Return one row with a frequent-items ``sketch`` whose size is bounded regardless of item cardinality."""
    return ratings.filter("item_id IS NOT NULL").selectExpr(
        f"approx_top_k_accumulate(item_id, {tracked_items}) AS sketch"
    )


def merge_popularity_sketches(
    sketches: DataFrame, tracked_items: int = TRACKED_ITEMS
) -> DataFrame:
    """Merge stored sketches, such as daily ones, without rescanning the ratings."""
    return sketches.selectExpr(
        f"approx_top_k_combine(sketch, {tracked_items}) AS sketch"
    )


def head_items_from_sketch(
    sketch: DataFrame,
    head_fraction: float = BROAD_HEAD_FRACTION,
    tracked_items: int = TRACKED_ITEMS,
) -> DataFrame:
    """Return items whose ``est_ratings`` exceeds ``est_cutoff`` (``head_fraction`` times the largest estimate)."""
    return (
        sketch.selectExpr(f"approx_top_k_estimate(sketch, {tracked_items}) AS items")
        .withColumn("est_cutoff", F.array_max("items.count") * head_fraction)
        .selectExpr("inline(items) AS (item_id, est_ratings)", "est_cutoff")
        .filter("est_ratings > est_cutoff")
    )


def popularity_quantiles(
    items: DataFrame, group: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return ``n_items`` and the approximate rating count (``est_ratings``) for each group and quantile ``q``."""
    probabilities = F.lit([float(q) for q in quantiles])
    estimates = F.percentile_approx("n_ratings", probabilities, QUANTILE_ACCURACY)
    return (
        items.groupBy(group)
        .agg(F.count("*").alias("n_items"), estimates.alias("estimates"))
        .select(
            group,
            "n_items",
            F.inline(F.arrays_zip(probabilities, "estimates")).alias(
                "q", "est_ratings"
            ),
        )
        .select(group, "q", "n_items", "est_ratings")
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each item's exact ``n_ratings`` and approximate distinct count of non-null users (``est_raters``)."""
    # Hash user ids first because the sketch ignores empty strings.
    sketch = F.expr(
        f"hll_sketch_agg(nvl2(user_id, xxhash64(user_id), NULL), {RATER_SKETCH_BITS})"
    )
    return count_ratings_per_item(
        ratings,
        F.least(F.hll_sketch_estimate(sketch), F.count("user_id")).alias("est_raters"),
    )
