"""Long-tail recommender: for each popular item, recommend unusually similar items from the same group.

1. Count the ratings per item and label each item HEAD or TAIL.
2. Group the rated products: by k-means on their categories, by shelf, or by description topic.
3. Compute TF-IDF weights for the products that have a description, across all groups.
4. Score each head against the rest of its group, and keep items ``alpha`` standard deviations above its mean score.

TAIL items are not boosted. They get recommended because similarity, unlike co-rating, does not depend on popularity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.concurrency import run_concurrently
from backshelf.functions.text import StopWords
from backshelf.operators.catalog import deduplicate_products, unrated, with_shelf
from backshelf.operators.clustering import (
    CATEGORY_CLUSTERS,
    Clustering,
    fit_clusters,
    refine_clusters,
)
from backshelf.operators.evaluation import tail_share
from backshelf.operators.kmeans import SEED
from backshelf.operators.popularity import (
    BROAD_HEAD_FRACTION,
    NARROW_HEAD_FRACTION,
    item_segments,
)
from backshelf.operators.scoring import ALPHA, METRICS, CandidateScores
from backshelf.operators.tfidf import MIN_DOC_FREQ, Corpus, Terms
from backshelf.operators.topics import N_TOPICS, fit_topics
from backshelf.plans.features import (
    CategoryTerms,
    TextSource,
    TextTerms,
    category_terms,
    filter_comparable_products,
    text_terms,
)
from backshelf.plans.raw_inputs import read_profile_and_metadata
from backshelf.scratch import releases_scratch, get_table_size
from backshelf.sources.outputs import JobResult, OutputFolder

SETTING_CHOICES = {
    "cluster_terms": get_args(CategoryTerms),
    "compared_text": get_args(TextSource),
    "compared_terms": get_args(TextTerms),
    "metric": tuple(METRICS),
}


@dataclass(frozen=True)
class Settings:
    """The recommender's parameters.

    Attributes:
        head_fraction: An item is HEAD if its rating count exceeds this fraction of the largest count.
        k: The number of clusters or topics.
        alpha: The recommendation threshold, in standard deviations above a head's mean score.
        min_doc_freq: The minimum document frequency. Rarer terms get a weight of 0.
        cluster_terms: Cluster on whole category labels, or on the characters of the category text.
        compared_text: Compute similarity on descriptions, or on the category text.
        compared_terms: Tokenize that text into words or characters.
        metric: Cosine similarity, or the squared score, which divides by the squared norms.
        seed: The random seed for initializing the clusters or topics.
    """

    head_fraction: float = NARROW_HEAD_FRACTION
    k: int = CATEGORY_CLUSTERS
    alpha: float = ALPHA
    min_doc_freq: int = MIN_DOC_FREQ
    cluster_terms: CategoryTerms = "labels"
    compared_text: TextSource = "description"
    compared_terms: TextTerms = "words"
    metric: str = "cosine"
    seed: int = SEED

    def __post_init__(self) -> None:
        for name, allowed in SETTING_CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {', '.join(allowed)}")
        if not 0 <= self.head_fraction < 1:
            raise ValueError("head_fraction must be at least 0 and below 1")
        if self.alpha < 0 or self.k < 1:
            raise ValueError("alpha must be at least 0 and k at least 1")

    def terms(self, stop_words: StopWords) -> Terms:
        """Return the terms used to compute product similarity."""
        return text_terms(stop_words, self.compared_text, self.compared_terms)


DEFAULT_SETTINGS = Settings()
BROAD_HEAD_SETTINGS = Settings(head_fraction=BROAD_HEAD_FRACTION)
TOPIC_SETTINGS = Settings(k=N_TOPICS)
# Clustering and scoring both use the characters of the category text; descriptions only need to be non-null.
CHARACTER_SETTINGS = Settings(
    cluster_terms="characters",
    compared_text="categories",
    compared_terms="characters",
    metric="squared_score",
)


@dataclass(frozen=True)
class Recommender:
    """Scored candidates, with the ``profile`` and ``corpus`` they were computed from."""

    settings: Settings
    profile: DataFrame
    corpus: Corpus
    candidates: CandidateScores

    def judged(self) -> DataFrame:
        """Return every stored candidate with its ``score``, ``threshold`` and ``recommended`` flag."""
        return self.candidates.judged(self.settings.metric, self.settings.alpha)

    def recommendations(self) -> DataFrame:
        """Return the recommended pairs, with each item's group, ``segment`` and ``n_ratings``."""
        return self.candidates.recommended(self.settings.metric, self.settings.alpha)


def build_clustering_corpus(
    items: DataFrame, settings: Settings, *extra_cols: str
) -> Corpus:
    """Build the clustering corpus from the categories of ``items``."""
    return Corpus.fit(
        items,
        category_terms(settings.cluster_terms),
        *extra_cols,
        min_doc_freq=settings.min_doc_freq,
    )


def build_similarity_corpus(
    items: DataFrame, stop_words: StopWords, settings: Settings, *extra_cols: str
) -> Corpus:
    """Build the similarity corpus from the ``items`` that have a description. Requires the profile columns."""
    described_items = items.filter("description IS NOT NULL")
    terms = settings.terms(stop_words)
    return Corpus.fit(
        described_items,
        terms,
        "segment",
        "n_ratings",
        *extra_cols,
        min_doc_freq=settings.min_doc_freq,
    )


def build_shelf_corpus(
    profile: DataFrame, products: DataFrame, stop_words: StopWords, settings: Settings
) -> Corpus:
    """Build the similarity corpus, including each document's ``shelf``."""
    items = with_shelf(filter_comparable_products(products)).join(profile, "item_id")
    return build_similarity_corpus(items, stop_words, settings, "shelf")


def recommend_by_shelf(
    ratings: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    settings: Settings = DEFAULT_SETTINGS,
    keep_zeros: bool = False,
) -> Recommender:
    """Recommend within shelves, which needs no model. ``keep_zeros`` retains candidates with a score of 0."""
    profile = item_segments(ratings, settings.head_fraction)
    corpus = build_shelf_corpus(profile, products, stop_words, settings)
    return Recommender(
        settings, profile, corpus, CandidateScores.within(corpus, "shelf", keep_zeros)
    )


def recommend_by_cluster(
    ratings: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    settings: Settings = DEFAULT_SETTINGS,
    start_centers: DataFrame | None = None,
    keep_zeros: bool = False,
) -> Recommender:
    """Recommend within k-means category clusters, fitted from scratch or warm-started from ``start_centers``."""
    profile = item_segments(ratings, settings.head_fraction)
    _, recommender = _cluster_and_score(
        profile,
        deduplicate_products(products),
        stop_words,
        settings,
        start_centers,
        keep_zeros,
    )
    return recommender


def recommend_by_topic(
    ratings: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    settings: Settings = TOPIC_SETTINGS,
    keep_zeros: bool = False,
) -> Recommender:
    """Recommend within each document's dominant topic, which can match similar items across shelves."""
    profile = item_segments(ratings, settings.head_fraction)
    corpus = build_similarity_corpus(
        filter_comparable_products(products).join(profile, "item_id"),
        stop_words,
        settings,
    )
    topics = fit_topics(corpus, settings.k, seed=settings.seed).document_topics()
    corpus = corpus.with_attributes(topics.select("item_id", "top_topic"))
    return Recommender(
        settings,
        profile,
        corpus,
        CandidateScores.within(corpus, "top_topic", keep_zeros),
    )


def match_unrated_to_heads(
    shelf_recommender: Recommender, products: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Match unrated products to same-shelf heads whose threshold they pass, without refitting weights or thresholds."""
    settings = shelf_recommender.settings
    candidates = shelf_recommender.candidates
    unrated_items = with_shelf(
        unrated(filter_comparable_products(products), shelf_recommender.profile)
    )
    scores = candidates.index.score(
        shelf_recommender.corpus.apply_to(
            unrated_items, settings.terms(stop_words), "shelf"
        )
    )
    return candidates.judged(settings.metric, settings.alpha, scores).filter(
        "recommended"
    )


@releases_scratch
def run_recommender(
    spark: SparkSession,
    ratings_path: str,
    metadata_path: str,
    output_path: str,
    stop_words: StopWords,
    settings: Settings = DEFAULT_SETTINGS,
    write_candidates: bool = False,
) -> JobResult:
    """Run the recommender on raw files.

    Writes the rejected lines, ``clusters`` (every clustered item with its profile), ``recommendations``,
    ``tail_share`` (one row per clustered head) and a report. With ``write_candidates`` it also writes
    ``candidates``: each head paired with every other item in its cluster that has a description, recommended or not.
    """
    output = OutputFolder(spark, output_path)
    profile, products = read_profile_and_metadata(
        ratings_path, metadata_path, output, settings.head_fraction
    )
    clustering, recommender = _cluster_and_score(
        profile, products, stop_words, settings, keep_zeros=write_candidates
    )

    def write_pairs() -> dict[str, DataFrame]:
        columns = ("head_id", "item_id", "cluster_id", "segment", "score", "threshold")
        scored_pairs = recommender.judged().select(*columns, "recommended")
        written = {}
        if write_candidates:
            scored_pairs = written["candidates"] = output.write(
                "candidates", scored_pairs
            )
        written["recommendations"] = output.write(
            "recommendations", scored_pairs.filter("recommended").select(*columns)
        )
        return written

    tables, clusters = run_concurrently(
        spark, write_pairs, lambda: output.write("clusters", clustering.assignments())
    )
    heads = _summarize_clustered_heads(clusters, recommender.candidates)
    tail_shares = output.write(
        "tail_share", tail_share(heads, tables["recommendations"])
    )
    metrics = output.report(
        n_clustered_items=get_table_size(clusters).n_rows,
        n_clustered_heads=get_table_size(tail_shares).n_rows,
        n_recommendations=get_table_size(tables["recommendations"]).n_rows,
        clustering_cost=clustering.fit.cost,
    )
    return JobResult(
        {**tables, "clusters": clusters, "tail_share": tail_shares}, metrics
    )


def _cluster_and_score(
    profile: DataFrame,
    products: DataFrame,
    stop_words: StopWords,
    settings: Settings,
    start_centers: DataFrame | None = None,
    keep_zeros: bool = False,
) -> tuple[Clustering, Recommender]:
    """Cluster and score ``products`` (one row per item). Items without a description are clustered but not scored."""
    items = products.filter("categories IS NOT NULL").join(profile, "item_id")

    def cluster_items() -> Clustering:
        category_corpus = build_clustering_corpus(
            items, settings, *profile.drop("item_id", "max_ratings").columns
        )
        if start_centers is None:
            return fit_clusters(category_corpus, settings.k, settings.seed)
        return refine_clusters(category_corpus, start_centers)

    clustering, corpus = run_concurrently(
        items.sparkSession,
        cluster_items,
        lambda: build_similarity_corpus(items, stop_words, settings),
    )
    corpus = corpus.with_attributes(
        clustering.assignments().select("item_id", "cluster_id")
    )
    return clustering, Recommender(
        settings,
        profile,
        corpus,
        CandidateScores.within(corpus, "cluster_id", keep_zeros),
    )


def _summarize_clustered_heads(
    clusters: DataFrame, candidates: CandidateScores
) -> DataFrame:
    """Return the cluster size and candidate count of every clustered head, including those without a description."""
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    return (
        clusters.filter("segment = 'HEAD'")
        .withColumnRenamed("item_id", "head_id")
        .join(F.broadcast(cluster_sizes), "cluster_id")
        .join(candidates.index.heads(), candidates.head_key, "left")
        .selectExpr(
            "head_id",
            "n_ratings",
            "cluster_id",
            "cluster_size",
            "coalesce(n_candidates, 0) AS n_candidates",
        )
    )
