"""Attribute job: compute TF-IDF weights for each item's segment, rating count and category lists."""

from __future__ import annotations

from pyspark.sql import SparkSession

from backshelf.operators.catalog import build_item_attribute_terms
from backshelf.operators.popularity import BROAD_HEAD_FRACTION
from backshelf.operators.tfidf import MIN_DOC_FREQ, TermLookup, fit_idf, apply_idf
from backshelf.plans.raw_inputs import read_profile_and_metadata
from backshelf.scratch import releases_scratch, get_table_size
from backshelf.sources.metadata_json import read_records
from backshelf.sources.outputs import JobResult, OutputFolder


@releases_scratch
def run_attributes(
    spark: SparkSession,
    ratings_path: str,
    metadata_path: str,
    output_path: str,
    head_fraction: float = BROAD_HEAD_FRACTION,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> JobResult:
    """Combine each item's popularity and categories from raw files and compute TF-IDF weights for them.

    Writes the rejected lines, the ``attributes`` of items found in either file, their ``weights`` and a report.
    """
    output = OutputFolder(spark, output_path)
    profile, records = read_profile_and_metadata(
        ratings_path, metadata_path, output, head_fraction, read_records
    )
    attributes = output.write(
        "attributes", build_item_attribute_terms(profile, records)
    )
    n_items = attributes.select("item_id").distinct().count()
    idf = fit_idf(attributes, n_items, min_doc_freq)
    weights = output.write("weights", apply_idf(attributes, TermLookup(idf)).drop("df"))
    metrics = output.report(n_items=n_items, n_terms=get_table_size(idf).n_rows)
    return JobResult({"attributes": attributes, "weights": weights}, metrics)
