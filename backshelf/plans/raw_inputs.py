"""Shared ingestion step for jobs that read a ratings file and a metadata file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from backshelf.concurrency import run_concurrently
from backshelf.operators.popularity import with_segment
from backshelf.sources.metadata_json import read_products
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.ratings_csv import read_item_means


def read_profile_and_metadata(
    ratings_path: str,
    metadata_path: str,
    output: OutputFolder,
    head_fraction: float,
    read_metadata: Callable[
        [SparkSession, str, OutputFolder], DataFrame
    ] = read_products,
) -> list[DataFrame]:
    """Load the item profile and the metadata concurrently, quarantining rejected records in ``output``."""
    spark = output.spark
    return run_concurrently(
        spark,
        lambda: with_segment(
            read_item_means(spark, ratings_path, output), head_fraction
        ),
        lambda: read_metadata(spark, metadata_path, output),
    )
