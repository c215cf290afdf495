"""Cluster items by their corpus terms or by their rating profile.

Many items in a catalog have the same categories, so identical vectors are deduplicated into one weighted point before
k-means iterates, and the result is joined back to the items once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.concurrency import run_concurrently
from backshelf.functions.numeric import hash_columns, sum_of_squares
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.kmeans import (
    MAX_ITERATIONS,
    SEED,
    KMeansFit,
    compute_center_distances,
    select_nearest_cluster,
    compute_cluster_means,
    fit_kmeans,
    refine_centers,
)
from backshelf.operators.partial_sums import choose_partition_count
from backshelf.operators.tfidf import Corpus
from backshelf.scratch import literal_table, materialize

CATEGORY_CLUSTERS = 5
PROFILE_CLUSTERS = 10
SILHOUETTE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """A corpus and the k-means fit of its documents."""

    corpus: Corpus
    fit: KMeansFit

    def assignments(self) -> DataFrame:
        """Return each document's key, attributes, ``cluster_id`` and squared ``distance`` to its center."""
        key = self.corpus.key
        attributes = self.corpus.attributes
        assigned = skew_aware_join(
            self.corpus.with_point_ids(), self.fit.assigned, "point_id", spread_by=key
        )
        return assigned.select(key, *attributes, "cluster_id", "distance")

    def described_centers(self) -> DataFrame:
        """Return the positive center weights of each non-empty cluster, with its ``n_items`` and ``cost``.

        An all-zero center produces a single row.
        """
        clusters = self.fit.clusters()
        weights = self.fit.centers.filter("weight > 0")
        zero_centers = clusters.join(
            weights.select("cluster_id").distinct(), "cluster_id", "left_anti"
        )
        return weights.join(F.broadcast(clusters), "cluster_id").unionByName(
            zero_centers.withColumn("weight", F.lit(0.0)), allowMissingColumns=True
        )

    def silhouettes(self) -> DataFrame:
        """Return each document's key, ``cluster_id``, ``next_cluster_id`` and ``silhouette`` using squared distances.

        The mean squared distance to a cluster's members equals the squared distance to their mean plus their variance,
        which avoids pairwise comparisons. The last two columns are null if there is no other cluster.
        """
        points = self.fit.points
        assigned = self.fit.assigned
        center_distances = materialize(
            compute_center_distances(
                points, materialize(compute_cluster_means(points, assigned))
            ).join(assigned.selectExpr("point_id", "cluster_id AS own_id"), "point_id")
        )
        variances = (
            center_distances.filter("cluster_id = own_id")
            .groupBy("cluster_id")
            .agg(
                F.expr("sum(copies) AS n_items"),
                F.expr("sum(copies * distance) / sum(copies) AS variance"),
            )
        )
        member_distances = center_distances.join(
            F.broadcast(variances), "cluster_id"
        ).selectExpr(
            "point_id",
            "own_id",
            "cluster_id",
            "n_items",
            "distance + variance AS distance",
        )
        intra_cluster = member_distances.filter("cluster_id = own_id").selectExpr(
            "point_id", "cluster_id", "try_divide(distance * n_items, n_items - 1) AS a"
        )
        inter_cluster = select_nearest_cluster(
            member_distances.filter("cluster_id != own_id"), "point_id"
        ).toDF("point_id", "next_cluster_id", "b")
        ratio = "try_divide(b - a, greatest(a, b))"
        silhouette = f"CASE WHEN abs({ratio}) > {SILHOUETTE_TOLERANCE} THEN {ratio} WHEN b IS NOT NULL THEN 0 END"
        point_scores = intra_cluster.join(inter_cluster, "point_id", "left").withColumn(
            "silhouette", F.expr(silhouette)
        )
        key = self.corpus.key
        documents = skew_aware_join(
            self.corpus.with_point_ids(),
            point_scores,
            "point_id",
            spread_by=key,
            bounded_by=center_distances,
        )
        return documents.select(key, "cluster_id", "next_cluster_id", "silhouette")


def distinct_points(corpus: Corpus) -> DataFrame:
    """Materialize one k-means point for each distinct bag of terms."""
    return materialize(corpus.points())


def fit_clusters(
    corpus: Corpus, k: int = CATEGORY_CLUSTERS, seed: int = SEED
) -> Clustering:
    """Fit ``k`` clusters to the documents' term weights."""
    return Clustering(corpus, fit_kmeans(distinct_points(corpus), k, corpus.idf, seed))


def refine_clusters(
    corpus: Corpus, initial_centers: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> Clustering:
    """Fit clusters starting from ``initial_centers``, so that both the clusters and their ids are reproducible."""
    return Clustering(
        corpus,
        refine_centers(
            distinct_points(corpus), initial_centers, corpus.idf, max_iterations
        ),
    )


def assign_clusters(corpus: Corpus, centers: DataFrame) -> Clustering:
    """Assign each document to the nearest of the given centers without updating them."""
    return refine_clusters(corpus, centers, max_iterations=0)


def fit_clusters_by_k(
    corpus: Corpus, k_values: Sequence[int], seed: int = SEED
) -> dict[int, Clustering]:
    """Fit one clustering for each value of ``k``."""
    fits = _fit_kmeans_by_k(distinct_points(corpus), corpus.idf, k_values, seed)
    return {k: Clustering(corpus, fit) for k, fit in fits.items()}


def compute_cost_by_k(
    corpus: Corpus, k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Compute ``n_items``, ``cost`` (within-cluster sum of squares) and the norm of the mean per ``k`` and cluster."""
    points = distinct_points(corpus)
    fits = _fit_kmeans_by_k(points, corpus.idf, k_values, seed)
    # Tag the cluster ids with their k to compute the means of all the clusterings in a single pass.
    tagged_assignments = [
        fit.assigned.selectExpr(
            "point_id", "copies", f"struct({k} AS k, cluster_id AS id) AS cluster_id"
        )
        for k, fit in fits.items()
    ]
    assigned = reduce(DataFrame.unionByName, tagged_assignments)
    means = (
        compute_cluster_means(points, assigned)
        .groupBy("cluster_id")
        .agg(F.expr("sum(weight * weight) AS sq_mean"))
    )
    return (
        assigned.join(points.drop("copies"), "point_id")
        .withColumn("sq_norm", sum_of_squares("weights"))
        .groupBy("cluster_id")
        .agg(
            F.expr("sum(copies) AS n_items"),
            F.expr("sum(copies * sq_norm) AS sq_total"),
        )
        .join(means, "cluster_id")
        .selectExpr(
            "cluster_id.k",
            "cluster_id.id AS cluster_id",
            "n_items",
            "greatest(sq_total - n_items * sq_mean, 0) AS cost",
            "sqrt(sq_mean) AS mean_norm",
        )
    )


def summarize_centers(assignments: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute ``n_items``, ``n_head`` and ``cost`` for every cluster, including empty ones."""
    totals = assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS n_items"),
        F.expr("count_if(segment = 'HEAD') AS n_head"),
        F.expr("sum(distance) AS cost"),
    )
    return (
        centers.select("cluster_id")
        .distinct()
        .join(totals, "cluster_id", "left")
        .fillna(0)
    )


def cluster_profiles(
    profile: DataFrame, k: int = PROFILE_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, KMeansFit]:
    """Cluster the items with a non-null mean rating on the unscaled features ``(avg_rating, n_ratings)``.

    Returns each item with ``cluster_id``, ``center_rating``, ``center_count`` and ``distance``, and the fit.
    """
    items = materialize(
        profile.filter("avg_rating IS NOT NULL").select(
            "item_id", "avg_rating", "n_ratings"
        )
    )
    points = materialize(
        items.groupBy("avg_rating", "n_ratings")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "concat_ws(' ', avg_rating, n_ratings) AS point_id",
            "copies",
            "array('avg_rating', 'n_ratings') AS terms",
            "array(avg_rating, n_ratings) AS weights",
        )
    )
    vocabulary = literal_table(
        profile.sparkSession, [["avg_rating"], ["n_ratings"]], "term string"
    )
    fit = fit_kmeans(points, k, vocabulary, seed)
    centers = fit.centers.groupBy("cluster_id").agg(
        F.expr("sum(if(term = 'avg_rating', weight, 0)) AS center_rating"),
        F.expr("sum(if(term = 'n_ratings', weight, 0)) AS center_count"),
    )
    keyed_items = items.withColumn(
        "point_id", F.concat_ws(" ", "avg_rating", "n_ratings")
    )
    # Counts can be very large, so compute the distance from the differences to avoid catastrophic cancellation.
    clustered = (
        skew_aware_join(keyed_items, fit.assigned, "point_id", spread_by="item_id")
        .join(F.broadcast(centers), "cluster_id")
        .selectExpr(
            *items.columns,
            "cluster_id",
            "center_rating",
            "center_count",
            "pow(avg_rating - center_rating, 2) + pow(n_ratings - center_count, 2) AS distance",
        )
    )
    return clustered, fit


def cluster_features(
    items: DataFrame, k: int = CATEGORY_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, KMeansFit]:
    """Cluster a materialized table of ``item_id`` and ``features``, a sparse ``pyspark.ml`` vector column.

    Returns the items with ``cluster_id`` and ``distance``, and the fit, whose terms are the vectors' indices.
    """
    vector = F.unwrap_udt(F.col("features"))
    vector_cols = {
        "_terms": vector["indices"].cast("array<string>"),
        "_weights": vector["values"],
    }
    keyed_items = items.withColumns(vector_cols).withColumn(
        "point_id", hash_columns(*vector_cols)
    )
    distinct_vectors = (
        keyed_items.groupBy("point_id", *vector_cols)
        .count()
        .toDF("point_id", "terms", "weights", "copies")
    )
    points = materialize(
        distinct_vectors.repartition(choose_partition_count(items), "point_id")
    )
    fit = fit_kmeans(
        points, k, points.selectExpr("explode(terms) AS term").distinct(), seed
    )
    clustered = skew_aware_join(
        keyed_items, fit.assigned, "point_id", spread_by="item_id"
    )
    return clustered.select(*items.columns, "cluster_id", "distance"), fit


def _fit_kmeans_by_k(
    points: DataFrame, vocabulary: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, KMeansFit]:
    fits = run_concurrently(
        points.sparkSession,
        *(partial(fit_kmeans, points, k, vocabulary, seed) for k in k_values),
    )
    return dict(zip(k_values, fits))
