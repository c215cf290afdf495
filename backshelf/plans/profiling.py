"""Popularity job: compute each item's mean rating, rating count and segment from a raw ratings file."""

from __future__ import annotations

from pyspark.sql import SparkSession

from backshelf.operators.popularity import (
    BROAD_HEAD_FRACTION,
    popularity_sort_order,
    select_segment_items,
    with_segment,
)
from backshelf.scratch import releases_scratch, get_table_size
from backshelf.sources.outputs import JobResult, OutputFolder
from backshelf.sources.ratings_csv import read_item_means


@releases_scratch
def run_profile(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    head_fraction: float = BROAD_HEAD_FRACTION,
    strict: bool = False,
) -> JobResult:
    """Compute the rating count, mean rating and segment for each item in a raw ratings file.

    Writes the rejected lines, the ``profile`` sorted by descending rating count, the ``tail_items`` and a report.
    """
    output = OutputFolder(spark, output_path)
    items = with_segment(
        read_item_means(spark, ratings_path, output, strict), head_fraction
    )
    sorted_items = items.select(
        "item_id", "avg_rating", "n_ratings", "segment"
    ).orderBy(*popularity_sort_order())
    profile = output.write("profile", sorted_items)
    tail_items = output.write("tail_items", select_segment_items(profile, "TAIL"))
    first_row = items.select("max_ratings").first()
    metrics = output.report(
        max_ratings=first_row.max_ratings if first_row else 0,
        n_items=get_table_size(profile).n_rows,
        n_tail_items=get_table_size(tail_items).n_rows,
    )
    return JobResult({"profile": profile, "tail_items": tail_items}, metrics)
