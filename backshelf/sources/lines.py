"""Read and write plain UTF-8 text files with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCEPTED = "accepted"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``line`` column, keeping blank and duplicate lines."""
    return spark.read.schema("line string").text(path)


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write the ``line`` column unchanged as text files in a new directory, and return its path."""
    lines_df.select("line").write.text(path)
    return path
