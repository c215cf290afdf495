"""Item popularity, rating statistics and head/long-tail segmentation.

``ratings`` has the columns ``user_id``, ``item_id``, ``rating`` and ``ts``. Popularity is a row count, so it includes
duplicates and null ratings; means use finite ratings only. An item is HEAD if its count is strictly above
``head_fraction`` times the maximum count, and TAIL otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backshelf.functions.numeric import (
    explode_values,
    finite_or_null,
    is_finite,
    utc_date,
)
from backshelf.operators.ordering import (
    collect_paged_lists,
    with_position,
    with_position_and_running_total,
)
from backshelf.scratch import materialize, materialize_with

# Default HEAD cutoffs: broad for profiles and reports, narrow for the recommender.
BROAD_HEAD_FRACTION = 0.05
NARROW_HEAD_FRACTION = 0.5
# Timestamps equal to 0 or outside the years 1970 to 2099 are treated as unknown.
MAX_VALID_TIMESTAMP = 4_102_444_799


def count_ratings_per_item(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_ratings`` and any additional ``aggregates`` for each item."""
    return (
        ratings.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_ratings"), *aggregates)
    )


def segment(head_fraction: float | Column) -> Column:
    """Return an expression that labels a row HEAD or TAIL based on ``n_ratings`` and ``max_ratings``."""
    return F.when(
        F.col("n_ratings") > F.col("max_ratings") * head_fraction, "HEAD"
    ).otherwise("TAIL")


def with_segment(counts: DataFrame, head_fraction: float) -> DataFrame:
    """Add ``segment`` and ``max_ratings``, materializing ``counts`` to avoid recomputing it."""
    materialized, totals = materialize_with(
        counts, max_ratings="coalesce(max(n_ratings), 0)"
    )
    counts_with_max = materialized.selectExpr(
        "*", f"{totals['max_ratings']}L AS max_ratings"
    )
    return counts_with_max.select(
        *counts.columns, segment(head_fraction).alias("segment"), "max_ratings"
    )


def item_segments(
    ratings: DataFrame, head_fraction: float = BROAD_HEAD_FRACTION
) -> DataFrame:
    """Return ``item_id``, ``n_ratings``, ``segment`` and ``max_ratings``, reading only the ``item_id`` column."""
    return with_segment(count_ratings_per_item(ratings), head_fraction)


def average_ratings_per_item(ratings: DataFrame) -> DataFrame:
    """Return ``item_id``, ``n_ratings`` and ``avg_rating``, which is null if the item has no finite rating."""
    return count_ratings_per_item(
        ratings, F.avg(finite_or_null("rating")).alias("avg_rating")
    )


def item_profile(
    ratings: DataFrame, head_fraction: float = BROAD_HEAD_FRACTION
) -> DataFrame:
    """Return ``item_id``, ``n_ratings``, ``avg_rating``, ``segment`` and ``max_ratings`` for each item."""
    return with_segment(average_ratings_per_item(ratings), head_fraction)


def select_segment_items(profile: DataFrame, label: str = "TAIL") -> DataFrame:
    """Return the average rating and rating count of each item in the given segment."""
    return profile.filter(F.col("segment") == label).select(
        "item_id", "avg_rating", "n_ratings"
    )


def summarize_ratings_by_count(items: DataFrame) -> DataFrame:
    """For each rating count, return the number of items and the mean, min and max of their average ratings."""
    return items.groupBy("n_ratings").agg(
        F.count("*").alias("n_items"),
        F.avg("avg_rating").alias("mean_avg"),
        F.min("avg_rating").alias("min_avg"),
        F.max("avg_rating").alias("max_avg"),
    )


def collect_rater_lists(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Collect each item's raters and ratings into paginated parallel arrays, sorted by user and rating."""
    pages = collect_paged_lists(
        ratings,
        "item_id",
        {"user_ids": "user_id", "rating_values": "rating"},
        page_size,
    )
    return pages.withColumnRenamed("n_rows", "n_ratings")


def popularity_sort_order() -> list[Column]:
    """Return sort keys for descending popularity, breaking ties by item id."""
    return [F.desc("n_ratings"), F.asc("item_id")]


def top_items(ratings: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most rated items with their 1-based rank (``place``) and share of all ratings."""
    counts, totals = materialize_with(
        count_ratings_per_item(ratings), n_all="coalesce(sum(n_ratings), 0)"
    )
    order = popularity_sort_order()
    return (
        counts.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
        .selectExpr(
            "place",
            "item_id",
            "n_ratings",
            f"n_ratings / {totals['n_all']} AS rating_share",
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Return the count and share of each finite rating value; ``pos`` indexes the values in ascending order."""
    counts = (
        ratings.filter(is_finite("rating"))
        .groupBy("rating")
        .agg(F.expr("count(*) AS n_ratings"))
    )
    return with_position(counts, ["rating"], running_total="n_ratings").selectExpr(
        "rating",
        "int(pos) AS pos",
        "n_ratings",
        "n_ratings / grand_total AS rating_share",
    )


def popularity_curve(ratings: DataFrame) -> DataFrame:
    """Rank all items by descending popularity and compute the cumulative share of ratings."""
    curve = with_position_and_running_total(
        count_ratings_per_item(ratings), popularity_sort_order(), "n_ratings"
    )
    return curve.selectExpr(
        "pos", "item_id", "n_ratings", "running_total / grand_total AS running_share"
    )


def fit_linear_trend(
    points: DataFrame, x: str = "pos", y: str = "n_ratings"
) -> DataFrame:
    """Return the least-squares fit of ``y`` on ``x`` as one row. Coefficients are null with fewer than two points."""
    return points.selectExpr(
        "count(*) AS n_points",
        f"regr_slope({y}, {x}) AS slope",
        f"regr_intercept({y}, {x}) AS intercept",
    )


def fit_popularity_trend(ratings: DataFrame) -> DataFrame:
    """Compute the equivalent of `fit_linear_trend` on `popularity_curve` without ranking individual items.

    Items with the same count occupy consecutive positions, so the midpoint of that range can be used for all of
    them. Positions run from 0 to N - 1, so their mean and variance have closed forms.
    """
    histogram = with_position(
        _count_items_by_rating_count(ratings),
        [F.desc("n_ratings")],
        running_total="n_items",
    )
    centered_position = "running_total - n_items / 2 - grand_total / 2"
    return (
        histogram.selectExpr(
            "coalesce(sum(n_items), 0) AS n_points",
            "sum(n_items * n_ratings) AS total",
            f"sum(n_items * n_ratings * ({centered_position})) AS co_moment",
        )
        .withColumn(
            "slope", F.expr("try_divide(12 * co_moment, pow(n_points, 3) - n_points)")
        )
        .selectExpr(
            "n_points",
            "slope",
            "try_divide(total, n_points) - slope * (n_points - 1) / 2 AS intercept",
        )
    )


def sweep_head_fractions(ratings: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each HEAD fraction, return the cutoff, the HEAD and TAIL item counts and the TAIL share of ratings."""
    histogram, totals = materialize_with(
        _count_items_by_rating_count(ratings), max_ratings="coalesce(max(n_ratings), 0)"
    )
    return (
        histogram.withColumn("head_fraction", explode_values(fractions))
        .withColumn("max_ratings", F.lit(totals["max_ratings"]))
        .withColumn("segment", segment(F.col("head_fraction")))
        .groupBy("head_fraction", F.expr("head_fraction * max_ratings AS cutoff"))
        .agg(
            F.expr("sum(if(segment = 'HEAD', n_items, 0)) AS n_head"),
            F.expr("sum(if(segment = 'TAIL', n_items, 0)) AS n_tail"),
            tail_rating_share("n_items * n_ratings"),
        )
    )


def yearly_head_tail(
    ratings: DataFrame, head_fraction: float = BROAD_HEAD_FRACTION
) -> DataFrame:
    """Summarize the HEAD/TAIL split per UTC year and count HEAD items that were not HEAD the previous year."""
    counts = materialize(
        ratings.filter(
            f"item_id IS NOT NULL AND ts BETWEEN 1 AND {MAX_VALID_TIMESTAMP}"
        )
        .groupBy(F.year(utc_date("ts")).alias("rating_year"), "item_id")
        .agg(F.expr("count(*) AS n_ratings"))
    )
    # Valid timestamps span 130 years, which bounds both this broadcast and the per-item window below.
    yearly_max = counts.groupBy("rating_year").agg(
        F.max("n_ratings").alias("max_ratings")
    )
    segmented = counts.join(F.broadcast(yearly_max), "rating_year").withColumn(
        "segment", segment(head_fraction)
    )
    new_heads = (
        segmented.filter("segment = 'HEAD'")
        .withColumn(
            "last_year",
            F.lag("rating_year").over(
                Window.partitionBy("item_id").orderBy("rating_year")
            ),
        )
        .groupBy("rating_year")
        .agg(
            F.expr(
                "count_if(last_year IS DISTINCT FROM rating_year - 1) AS n_new_heads"
            )
        )
    )
    yearly_stats = segmented.groupBy("rating_year", "max_ratings").agg(
        F.expr("sum(n_ratings) AS n_ratings"),
        F.expr("count(*) AS n_items"),
        F.expr("count_if(segment = 'HEAD') AS n_head"),
        tail_rating_share(),
    )
    return (
        yearly_stats.join(new_heads, "rating_year", "left")
        .fillna(0, "n_new_heads")
        .select(
            "rating_year",
            "n_ratings",
            "n_items",
            "max_ratings",
            "n_head",
            "n_new_heads",
            "tail_rating_share",
        )
    )


def tail_rating_share(count_expr: str = "n_ratings") -> Column:
    """Return an aggregate expression for the TAIL share of ratings. Requires a ``segment`` column."""
    return F.expr(
        f"sum(if(segment = 'TAIL', {count_expr}, 0)) / sum({count_expr}) AS tail_rating_share"
    )


def _count_items_by_rating_count(ratings: DataFrame) -> DataFrame:
    """Return the number of items (``n_items``) for each distinct ``n_ratings`` value."""
    return (
        count_ratings_per_item(ratings)
        .groupBy("n_ratings")
        .agg(F.expr("count(*) AS n_items"))
    )
