"""Queries that turn descriptions and categories into weighted terms and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators import tfidf
from backshelf.operators.catalog import (
    select_complete_products,
    filter_rated_products,
    unrated,
)
from backshelf.operators.texts import clean_descriptions
from backshelf.plans.features import (
    build_category_corpus,
    filter_comparable_products,
    build_description_corpus,
    text_terms,
)
from backshelf.queries.inputs import load_catalog_inputs, load_text_inputs
from backshelf.scratch import materialize
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.tables import load_stop_words, load_table


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from every description."""
    products = select_complete_products(
        load_table(spark, data_dir, "products"), "description"
    )
    return clean_descriptions(products, load_stop_words(spark, data_dir))


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each rated item's description words, with and without the minimum document frequency."""
    return build_description_corpus(*load_text_inputs(spark, data_dir)).weights()


def category_label_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each rated item's category labels."""
    return (
        build_category_corpus(*load_catalog_inputs(spark, data_dir), "labels")
        .weights()
        .drop("plain_weight")
    )


def category_char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character-level TF-IDF for each rated item's category text."""
    return (
        build_category_corpus(*load_catalog_inputs(spark, data_dir), "characters")
        .weights()
        .drop("plain_weight")
    )


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for description words using feature hashing (2^20 buckets), which needs no vocabulary."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    return tfidf.hashed_tfidf(
        filter_rated_products(filter_comparable_products(products), ratings),
        text_terms(stop_words),
    )


def description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table with one sparse vector per item, along with its indexed vocabulary."""
    corpus = build_description_corpus(*load_text_inputs(spark, data_dir))
    output = OutputFolder.scratch(spark)
    vocabulary = output.write("vocabulary", tfidf.build_indexed_vocabulary(corpus.idf))
    return output.write("vectors", tfidf.build_sparse_vectors(corpus, vocabulary))


def description_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the IDF model of the description words and reload it as a later run would."""
    output = OutputFolder.scratch(spark)
    output.write(
        "term_weights", build_description_corpus(*load_text_inputs(spark, data_dir)).idf
    )
    return tfidf.load_idf(spark, output.path_of("term_weights"))


def unrated_items_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the descriptions of unrated products, using the model fitted on rated products."""
    ratings, products, stop_words = load_text_inputs(spark, data_dir)
    rated_ids = materialize(ratings.select("item_id").distinct())
    unrated_corpus = build_description_corpus(rated_ids, products, stop_words).apply_to(
        unrated(filter_comparable_products(products), rated_ids), text_terms(stop_words)
    )
    return (
        unrated_corpus.weights()
        .filter(f"df >= {tfidf.MIN_DOC_FREQ}")
        .select("item_id", "term", "tf", "weight")
    )
