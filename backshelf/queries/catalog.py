"""Queries that join item popularity with product metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.functions.categories import categories_text
from backshelf.operators import catalog
from backshelf.operators.popularity import (
    NARROW_HEAD_FRACTION,
    item_profile,
    item_segments,
)
from backshelf.plans.features import filter_comparable_products
from backshelf.queries.inputs import load_catalog_inputs
from backshelf.sources.tables import load_table

PROFILE_COLUMNS = ("n_ratings", "avg_rating", "segment")


def categorized_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product rows with a non-null ID and categories using SQL, and add their categories as text."""
    items = catalog.query_products(
        load_table(spark, data_dir, "products"),
        f"""SELECT item_id, categories FROM {catalog.PRODUCTS_VIEW}
            WHERE item_id IS NOT NULL AND categories IS NOT NULL""",
    )
    return items.withColumn("categories_text", categories_text("categories"))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the categorized product rows of rated items to their profiles, keeping duplicates."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    profiled_products = catalog.with_profile(
        products.select("item_id", "categories").dropna(), item_profile(ratings)
    )
    return profiled_products.select("item_id", *PROFILE_COLUMNS, "categories")


def profile_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item that the recommender can score: those with ratings, categories and a description."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    items = filter_comparable_products(products).join(
        item_profile(ratings, NARROW_HEAD_FRACTION), "item_id"
    )
    return items.select("item_id", *PROFILE_COLUMNS, "categories", "description")


def catalog_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity and categories per item, including items that have only one of the two."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    return catalog.outer_join_profile_and_products(item_segments(ratings), products)


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items per segment that meet each of the recommender's metadata requirements."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    return catalog.population_counts(
        item_segments(ratings, NARROW_HEAD_FRACTION), products
    )


def category_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and the TAIL share of ratings for each node of the category tree."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    return catalog.category_tail_profile(item_segments(ratings), products)


def head_shelf_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each HEAD item to the rated products on its shelf, with their profiles."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    products_with_shelf = catalog.with_shelf(
        catalog.select_complete_products(products, "categories")
    )
    items = products_with_shelf.join(
        item_profile(ratings, NARROW_HEAD_FRACTION), "item_id"
    ).select("item_id", "shelf", *PROFILE_COLUMNS)
    return catalog.join_heads_to_group_members(items, "shelf").select(
        "head_id", *items.columns
    )
