"""Product metadata and its joins with item popularity.

``products`` has the columns ``item_id``, ``categories`` and ``description``. All are nullable, and rows
with the same id are exact duplicates. Empty arrays and empty strings are not treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.categories import categories_text, category_nodes, shelf
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.popularity import tail_rating_share
from backshelf.scratch import literal_table, materialize

PRODUCTS_VIEW = "product_metadata"


def select_complete_products(products: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``item_id`` and ``required_cols``, drop rows with nulls and deduplicate by id."""
    return (
        products.select("item_id", *required_cols).dropna().dropDuplicates(["item_id"])
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per non-null ``item_id``."""
    return products.filter("item_id IS NOT NULL").dropDuplicates(["item_id"])


def filter_rated_products(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the products whose id appears in the ratings."""
    return products.join(_distinct_rated_item_ids(ratings), "item_id", "left_semi")


def unrated(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the products whose id does not appear in the ratings."""
    return products.join(_distinct_rated_item_ids(ratings), "item_id", "left_anti")


def with_shelf(items: DataFrame) -> DataFrame:
    """Add each item's ``shelf``, a category-based group used in place of a learned cluster."""
    return items.withColumn("shelf", shelf("categories"))


def query_products(
    products: DataFrame, sql: str, view_name: str = PRODUCTS_VIEW
) -> DataFrame:
    """Register the products as the temporary view ``view_name`` and run a SQL query."""
    products.createOrReplaceTempView(view_name)
    return products.sparkSession.sql(sql)


def with_profile(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Inner join rows to their item's profile, collapsing duplicates before the join and restoring them afterwards.

    Duplicates are counted per source partition, which bounds the cost of exploding any single row.
    """
    row_counts = (
        df.withColumn("_source", F.spark_partition_id())
        .groupBy(*df.columns, "_source")
        .count()
    )
    joined = skew_aware_join(
        materialize(row_counts), profile, "item_id", spread_by="_source"
    )
    return joined.withColumn("copy", F.expr("explode(sequence(1, count))")).drop(
        "_source", "count", "copy"
    )


def outer_join_profile_and_products(
    profile: DataFrame, products: DataFrame
) -> DataFrame:
    """Full outer join item popularity and categories; ``found_in`` indicates which sides contain the item."""
    return profile.join(
        select_complete_products(products, "categories"), "item_id", "full_outer"
    ).selectExpr(
        "item_id",
        "n_ratings",
        "segment",
        "categories",
        """CASE WHEN categories IS NULL THEN 'ratings'
                WHEN n_ratings IS NULL THEN 'products'
                ELSE 'both' END AS found_in""",
    )


def build_item_attribute_terms(profile: DataFrame, metadata: DataFrame) -> DataFrame:
    """Encode each item's segment, rating count and category lists as term frequencies: ``item_id``, ``term``, ``tf``.

    Each metadata record contributes its whole category list as one term. Items present in only one input are kept.
    """
    profile_terms = profile.selectExpr(
        "item_id",
        "explode(array('segment=' || segment, 'count=' || n_ratings)) AS term",
        "1L AS tf",
    )
    category_terms = (
        metadata.dropna(subset=["item_id", "categories"])
        .groupBy(
            "item_id",
            F.concat(F.lit("categories="), categories_text("categories")).alias("term"),
        )
        .agg(F.expr("count(*) AS tf"))
    )
    return profile_terms.unionByName(category_terms)


def population_counts(profile: DataFrame, products: DataFrame) -> DataFrame:
    """Count the HEAD, TAIL and UNRATED items that are listed, categorized, and both categorized and described."""
    listings = (
        products.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.expr("any(categories IS NOT NULL) AS is_categorized"),
            F.expr(
                "any(categories IS NOT NULL AND description IS NOT NULL) AS is_described"
            ),
        )
    )
    counts = (
        profile.join(listings, "item_id", "full_outer")
        .groupBy(F.expr("coalesce(segment, 'UNRATED') AS segment"))
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("sum(n_ratings) AS n_ratings"),
            F.expr("count(is_categorized) AS n_listed"),
            F.expr("count_if(is_categorized) AS n_categorized"),
            F.expr("count_if(is_described) AS n_described"),
        )
    )
    segments = literal_table(
        profile.sparkSession, [["HEAD"], ["TAIL"], ["UNRATED"]], "segment string"
    )
    return segments.join(counts, "segment", "left").fillna(0)


def category_tail_profile(profile: DataFrame, products: DataFrame) -> DataFrame:
    """Compute item, head and rating counts and the tail's share of ratings per ``node`` of the category tree."""
    return (
        select_complete_products(products, "categories")
        .join(profile, "item_id")
        .select(
            F.explode(category_nodes("categories")).alias("node"),
            "segment",
            "n_ratings",
        )
        .groupBy("node")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(segment = 'HEAD') AS n_head"),
            F.expr("sum(n_ratings) AS n_ratings"),
            tail_rating_share(),
        )
    )


def join_heads_to_group_members(items: DataFrame, group_col: str) -> DataFrame:
    """Pair each HEAD item, as ``head_id``, with every member of its non-null group, including itself."""
    members = materialize(items.filter(f"{group_col} IS NOT NULL"))
    heads = members.filter("segment = 'HEAD'").selectExpr(
        "item_id AS head_id", group_col
    )
    return skew_aware_join(
        members, heads, group_col, spread_by="item_id", bounded_by=members
    )


def _distinct_rated_item_ids(ratings: DataFrame) -> DataFrame:
    # Without this pre-aggregation every rating of the most popular item would be shuffled to one task.
    return ratings.select("item_id").distinct()
