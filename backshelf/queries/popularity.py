"""Queries for item popularity, HEAD/TAIL segmentation and rating distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators import popularity, sketches
from backshelf.operators.catalog import select_complete_products, with_shelf
from backshelf.queries.inputs import load_catalog_inputs
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.tables import load_table

SWEPT_HEAD_FRACTIONS = (0.001, 0.01, 0.05, 0.1, 0.5)
POPULARITY_QUANTILES = (0.5, 0.75, 0.9, 0.99, 0.999)


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating and HEAD/TAIL segment of each rated item."""
    return popularity.item_profile(load_table(spark, data_dir, "ratings"))


def tail_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count of the TAIL items, which the recommender aims to promote."""
    return popularity.select_segment_items(item_profile(spark, data_dir), "TAIL")


def tail_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean ratings of TAIL items, grouped by rating count."""
    return popularity.summarize_ratings_by_count(tail_items(spark, data_dir))


def item_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's raters and their ratings in pages of 1,000."""
    return popularity.collect_rater_lists(load_table(spark, data_dir, "ratings"))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items by rating count."""
    return popularity.top_items(load_table(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return popularity.rating_histogram(load_table(spark, data_dir, "ratings"))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the rating histogram. The slope measures the bias toward high ratings."""
    return popularity.fit_linear_trend(rating_histogram(spark, data_dir))


def popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by descending rating count and compute their cumulative share of ratings."""
    return popularity.popularity_curve(load_table(spark, data_dir, "ratings"))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the popularity curve."""
    return popularity.fit_popularity_trend(load_table(spark, data_dir, "ratings"))


def head_fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the HEAD/TAIL split of items and ratings across five HEAD cutoffs."""
    return popularity.sweep_head_fractions(
        load_table(spark, data_dir, "ratings"), SWEPT_HEAD_FRACTIONS
    )


def yearly_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the HEAD/TAIL split per year to track the TAIL share of ratings over time."""
    return popularity.yearly_head_tail(load_table(spark, data_dir, "ratings"))


def approx_head_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the HEAD items from a saved fixed-size sketch instead of exact per-item counts."""
    sketch = sketches.popularity_sketch(load_table(spark, data_dir, "ratings"))
    return sketches.head_items_from_sketch(
        OutputFolder.scratch(spark).write("popularity_sketch", sketch)
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating count quantiles of rated items per shelf. Items without a shelf form their own group."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    products_with_shelf = with_shelf(select_complete_products(products, "categories"))
    items = popularity.count_ratings_per_item(ratings).join(
        products_with_shelf, "item_id", "left"
    )
    return sketches.popularity_quantiles(items, "shelf", POPULARITY_QUANTILES)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's approximate distinct rater count and rating count, to detect inflation by repeat ratings."""
    return sketches.estimate_distinct_raters(load_table(spark, data_dir, "ratings"))
