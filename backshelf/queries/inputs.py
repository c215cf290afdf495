"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.functions.text import StopWords
from backshelf.scratch import scratch_path
from backshelf.sources.lines import write_lines
from backshelf.sources.tables import load_stop_words, load_table


def load_catalog_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ratings and products tables."""
    return load_table(spark, data_dir, "ratings"), load_table(
        spark, data_dir, "products"
    )


def load_text_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, StopWords]:
    """Load the ratings, products and stop words."""
    return (*load_catalog_inputs(spark, data_dir), load_stop_words(spark, data_dir))


def raw_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of raw lines to text files in a scratch directory and return the directory path."""
    return write_lines(load_table(spark, data_dir, table), scratch_path(spark, table))
