"""Queries that fit or apply clustering, topic and mixture models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.operators import clustering
from backshelf.operators.catalog import select_complete_products, filter_rated_products
from backshelf.operators.mixture import fit_mixture
from backshelf.operators.popularity import (
    NARROW_HEAD_FRACTION,
    average_ratings_per_item,
    item_segments,
)
from backshelf.operators.tfidf import Corpus, hash_terms
from backshelf.operators.topics import fit_topics
from backshelf.plans.clustering import (
    cluster_hashed_labels,
    save_clustering,
    save_silhouettes,
)
from backshelf.plans.features import (
    build_category_corpus,
    category_terms,
    build_description_corpus,
)
from backshelf.plans.line_topics import save_topics
from backshelf.queries.inputs import load_catalog_inputs, load_text_inputs
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.tables import load_table

K_VALUES = (1, 5, 10, 20)


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated, categorized item to the nearest center in ``start_centers``."""
    corpus = build_category_corpus(*load_catalog_inputs(spark, data_dir))
    return clustering.assign_clusters(
        corpus, load_table(spark, data_dir, "start_centers")
    ).assignments()


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, HEAD count and sum of squared distances for each center in ``start_centers``."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    centers = load_table(spark, data_dir, "start_centers")
    items = select_complete_products(products, "categories").join(
        item_segments(ratings, NARROW_HEAD_FRACTION), "item_id"
    )
    clusters = clustering.assign_clusters(
        Corpus.fit(items, category_terms(), "segment"), centers
    )
    summary = clustering.summarize_centers(clusters.assignments(), centers)
    return summary.withColumn("total_cost", F.lit(clusters.fit.cost))


def kmeans_from_start_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from ``start_centers``, save the final centers and return the cluster assignments."""
    corpus = build_category_corpus(*load_catalog_inputs(spark, data_dir))
    clusters = clustering.refine_clusters(
        corpus, load_table(spark, data_dir, "start_centers")
    )
    save_clustering(clusters, OutputFolder.scratch(spark))
    return clusters.assignments()


def category_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=5) on the category labels and return the cluster assignments."""
    return clustering.fit_clusters(
        build_category_corpus(*load_catalog_inputs(spark, data_dir))
    ).assignments()


def category_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a category k-means model (k=5), and return each center's label weights, size and cost."""
    clusters = clustering.fit_clusters(
        build_category_corpus(*load_catalog_inputs(spark, data_dir))
    )
    save_clustering(clusters, OutputFolder.scratch(spark))
    return clusters.described_centers()


def hashed_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster saved hashed label vectors (k=5) and return the assignments with labels, hash indices and weights."""
    ratings, products = load_catalog_inputs(spark, data_dir)
    outputs = cluster_hashed_labels(
        filter_rated_products(
            select_complete_products(products, "categories"), ratings
        ),
        OutputFolder.scratch(spark),
    )
    vector = F.unwrap_udt(F.col("features"))
    hash_indices = hash_terms(F.col("labels")).cast("array<int>")
    weighted_assignments = outputs["assignments"].withColumn(
        "by_slot", F.map_from_arrays(vector["indices"], vector["values"])
    )
    return weighted_assignments.withColumn("slots", hash_indices).selectExpr(
        "item_id",
        "labels AS terms",
        "slots",
        "transform(slots, slot -> coalesce(by_slot[slot], 0)) AS weights",
        "cluster_id",
        "distance",
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from ``start_centers``, return each item's silhouette score and report the mean scores."""
    corpus = build_category_corpus(*load_catalog_inputs(spark, data_dir))
    clusters = clustering.refine_clusters(
        corpus, load_table(spark, data_dir, "start_centers")
    )
    return save_silhouettes(clusters, OutputFolder.scratch(spark))["silhouettes"]


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category cluster sizes and costs for several values of ``k``, to help choose the cluster count."""
    return clustering.compute_cost_by_k(
        build_category_corpus(*load_catalog_inputs(spark, data_dir)), K_VALUES
    )


def profile_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by mean rating and rating count (k=10), save the centers and report the total cost."""
    assignments, fit = clustering.cluster_profiles(
        average_ratings_per_item(load_table(spark, data_dir, "ratings"))
    )
    output = OutputFolder.scratch(spark)
    output.write("centers", fit.centers)
    output.report(n_iterations=fit.n_iterations, total_cost=fit.cost)
    return assignments


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics on the descriptions, return their word probabilities and report the vocabulary size."""
    model = fit_topics(build_description_corpus(*load_text_inputs(spark, data_dir)))
    return save_topics(model, OutputFolder.scratch(spark))["topics"]


def item_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics and return the topic distribution of each item with a description."""
    return fit_topics(
        build_description_corpus(*load_text_inputs(spark, data_dir))
    ).document_topics()


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two Gaussians on the 32 most frequent description words and return their weights, means and covariances."""
    return fit_mixture(build_description_corpus(*load_text_inputs(spark, data_dir)))
