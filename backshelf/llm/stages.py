"""Run the stages of a corpus pipeline sequentially."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from backshelf.scratch import scratch_path, scratch_scope, write_table
from backshelf.sources.filesystem import FileSystem, child

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run each stage, write its output to the shared scratch directory as Parquet, and read it back for the next.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so at most
    two outputs are on disk at a time.
    """
    spark, previous_dir = docs.sparkSession, None
    for name, stage in stages:
        path = scratch_path(spark, name)
        stage_dir = FileSystem(spark, path).make_temporary_folder(path)
        with scratch_scope(spark):
            docs, _ = write_table(stage(spark, docs, data_dir), child(path, "result"))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
