"""Clustering job, and the saved model that later runs use to assign items to clusters without refitting."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.concurrency import run_concurrently
from backshelf.functions.categories import categories_text
from backshelf.operators.clustering import (
    CATEGORY_CLUSTERS,
    Clustering,
    assign_clusters,
    cluster_features,
    fit_clusters,
)
from backshelf.operators.kmeans import CENTERS_SCHEMA, SEED
from backshelf.operators.popularity import BROAD_HEAD_FRACTION
from backshelf.operators.tfidf import (
    N_HASH_BUCKETS,
    Corpus,
    TermLookup,
    count_terms,
    hash_terms,
    load_idf,
    build_hashed_vectors,
    with_ml_features,
)
from backshelf.plans.features import CategoryTerms, category_terms
from backshelf.plans.raw_inputs import read_profile_and_metadata
from backshelf.scratch import materialize, releases_scratch
from backshelf.sources.filesystem import child
from backshelf.sources.outputs import JobResult, OutputFolder


@dataclass(frozen=True)
class CategoryModel:
    """Fitted IDF weights and cluster centers."""

    idf: DataFrame
    centers: DataFrame
    terms: CategoryTerms = "labels"

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, terms: CategoryTerms = "labels"
    ) -> CategoryModel:
        """Load the model that `save_clustering` wrote to the output folder ``path``."""
        centers = spark.read.schema(CENTERS_SCHEMA).parquet(child(path, "centers"))
        return cls(load_idf(spark, child(path, "term_weights")), centers, terms)

    def assign(self, products: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``item_id``, ``keep_cols``, the nearest ``cluster_id`` and ``distance``. Unseen terms get weight 0."""
        documents = materialize(
            count_terms(products, category_terms(self.terms), "item_id", *keep_cols)
        )
        return assign_clusters(
            Corpus(documents, TermLookup(self.idf)), self.centers
        ).assignments()


def save_clustering(clustering: Clustering, output: OutputFolder) -> dict[str, Any]:
    """Write ``centers`` and ``term_weights``, and report the iteration count and total cost.

    The centers use the same schema as initial centers, so they can warm-start a later fit.
    """
    output.write("centers", clustering.fit.centers)
    output.write("term_weights", clustering.corpus.idf)
    return output.report(
        n_iterations=clustering.fit.n_iterations, total_cost=clustering.fit.cost
    )


def save_silhouettes(clustering: Clustering, output: OutputFolder) -> JobResult:
    """Write each item's silhouette score to ``silhouettes``, and report the per-cluster and overall means."""
    silhouettes = output.write("silhouettes", clustering.silhouettes())
    means = dict(silhouettes.rollup("cluster_id").agg(F.avg("silhouette")).collect())
    metrics = output.report(
        mean_silhouette=means.pop(None, None), by_cluster=dict(sorted(means.items()))
    )
    return JobResult({"silhouettes": silhouettes}, metrics)


def cluster_hashed_labels(
    items: DataFrame,
    output: OutputFolder,
    k: int = CATEGORY_CLUSTERS,
    n_slots: int = N_HASH_BUCKETS,
    seed: int = SEED,
) -> JobResult:
    """Cluster categorized items using feature hashing, and save the feature table so other models can reuse it.

    Writes ``vectors`` (each item's distinct ``labels`` and its hashed TF-IDF ``features``), the ``assignments`` and
    ``centers`` (by hash bucket) fitted on that table, and a report.
    """
    labels = category_terms("labels")
    labelled_items = items.withColumn("labels", F.sort_array(F.array_distinct(labels)))
    tfidf_vectors = build_hashed_vectors(
        Corpus.fit(labelled_items, hash_terms(labels, n_slots), "labels"), n_slots
    )
    vectors = output.write(
        "vectors",
        with_ml_features(tfidf_vectors).select("item_id", "labels", "features"),
    )
    assignments, fit = cluster_features(vectors, k, seed)
    tables = {
        "vectors": vectors,
        "assignments": output.write("assignments", assignments),
        "centers": output.write(
            "centers",
            fit.centers.selectExpr("cluster_id", "int(term) AS slot", "weight"),
        ),
    }
    return JobResult(
        tables, output.report(n_iterations=fit.n_iterations, total_cost=fit.cost)
    )


@releases_scratch
def run_clustering(
    spark: SparkSession,
    ratings_path: str,
    metadata_path: str,
    output_path: str,
    k: int = CATEGORY_CLUSTERS,
    terms: CategoryTerms = "characters",
    head_fraction: float = BROAD_HEAD_FRACTION,
    seed: int = SEED,
) -> JobResult:
    """Read the raw files and cluster the rated products by their categories.

    Writes the rejected lines, ``items`` (profiles with their category text), ``assignments``, the model and a
    report.
    """
    output = OutputFolder(spark, output_path)
    profile, products = read_profile_and_metadata(
        ratings_path, metadata_path, output, head_fraction
    )
    joined = profile.drop("max_ratings").join(
        products.select("item_id", "categories").dropna(), "item_id"
    )
    items = output.write(
        "items", joined.withColumn("categories_text", categories_text("categories"))
    )
    corpus = Corpus.fit(
        items, category_terms(terms), "n_ratings", "avg_rating", "segment"
    )
    clustering = fit_clusters(corpus, k, seed)
    assignments, metrics = run_concurrently(
        spark,
        lambda: output.write("assignments", clustering.assignments()),
        lambda: save_clustering(clustering, output),
    )
    centers = spark.read.schema(clustering.fit.centers.schema).parquet(
        output.path_of("centers")
    )
    return JobResult(
        {"items": items, "assignments": assignments, "centers": centers}, metrics
    )
