"""Validate raw input lines before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.scratch import literal_table
from backshelf.sources.metadata_json import (
    METADATA_STATUSES,
    parse_metadata_lines,
    records_are_consistent,
)
from backshelf.sources.ratings_csv import RATING_STATUSES, parse_rating_lines


def build_validation_report(
    rating_lines_df: DataFrame, metadata_lines_df: DataFrame
) -> DataFrame:
    """Return ``n_lines``, ``line_share`` and ``first_line_id`` for each input and possible status.

    Both inputs must have the columns ``line_id`` and ``line``.
    """
    ratings_df = parse_rating_lines(rating_lines_df).selectExpr(
        "'ratings' AS input_name", "status", "1L AS n_lines", "line_id AS first_line_id"
    )
    metadata_df = (
        parse_metadata_lines(metadata_lines_df)
        .groupBy("status", "item_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(line_id) AS first_line_id"),
            records_are_consistent().alias("is_agreed"),
        )
        .selectExpr(
            "'metadata' AS input_name",
            "if(item_id IS NULL OR is_agreed, status, 'conflict') AS status",
            "n_lines",
            "first_line_id",
        )
    )
    statuses_by_input = {"ratings": RATING_STATUSES, "metadata": METADATA_STATUSES}
    zero_counts_df = literal_table(
        rating_lines_df.sparkSession,
        [
            (name, status, 0, None)
            for name, statuses in statuses_by_input.items()
            for status in statuses
        ],
        "input_name string, status string, n_lines bigint, first_line_id bigint",
    )
    return (
        ratings_df.unionByName(metadata_df)
        .unionByName(zero_counts_df)
        .groupBy("input_name", "status")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("min(first_line_id) AS first_line_id"),
        )
        .selectExpr(
            "input_name",
            "status",
            "n_lines",
            "try_divide(n_lines, sum(n_lines) OVER (PARTITION BY input_name)) AS line_share",
            "first_line_id",
        )
    )
