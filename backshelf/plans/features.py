"""Product tokenizers and corpus builders shared by the jobs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.functions.categories import categories_text, labels
from backshelf.functions.text import StopWords, characters, tokens, words
from backshelf.operators.catalog import select_complete_products, filter_rated_products
from backshelf.operators.texts import with_filtered_words
from backshelf.operators.tfidf import Corpus, Terms

CategoryTerms = Literal["labels", "characters"]
TextSource = Literal["description", "categories"]
TextTerms = Literal["words", "characters"]


def category_terms(term_type: CategoryTerms = "labels") -> Column:
    """Return a product's category labels, or the characters of its category text."""
    return (
        labels("categories")
        if term_type == "labels"
        else characters(categories_text("categories"))
    )


def text_terms(
    stop_words: StopWords,
    source: TextSource = "description",
    term_type: TextTerms = "words",
) -> Terms:
    """Return a word or character tokenizer for a product's description or category text that removes stop words."""
    text = (
        F.col("description")
        if source == "description"
        else categories_text("categories")
    )
    raw_tokens = words(text) if term_type == "words" else tokens(text)
    terms = (
        F.col("kept") if term_type == "words" else characters(F.array_join("kept", " "))
    )
    return lambda products: with_filtered_words(
        products, raw_tokens, stop_words
    ).withColumn("terms", terms)


def build_category_corpus(
    ratings: DataFrame, products: DataFrame, term_type: CategoryTerms = "labels"
) -> Corpus:
    """Build a corpus of category terms from the rated products that have categories."""
    return Corpus.fit(
        filter_rated_products(
            select_complete_products(products, "categories"), ratings
        ),
        category_terms(term_type),
    )


def filter_comparable_products(products: DataFrame) -> DataFrame:
    """Return the products that can be compared: those with both categories and a description."""
    return select_complete_products(products, "categories", "description")


def build_description_corpus(
    ratings: DataFrame, products: DataFrame, stop_words: StopWords
) -> Corpus:
    """Build a corpus of description words from the rated products that have categories and a description."""
    return Corpus.fit(
        filter_rated_products(filter_comparable_products(products), ratings),
        text_terms(stop_words),
    )
