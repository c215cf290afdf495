"""Partition sizing and per-iteration aggregation of partial sums for the iterative models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from backshelf.scratch import get_table_size

POINTS_PER_PARTITION = 100_000
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def choose_partition_count(points: DataFrame) -> int:
    """Choose a partition count based on row count, since byte size is a poor proxy for the cost of an iteration."""
    return max(
        points.sparkSession.sparkContext.defaultParallelism,
        get_table_size(points).n_rows // POINTS_PER_PARTITION,
    )


def estimate_batch_count(points: DataFrame) -> int:
    """Estimate the number of Arrow batches per pass, assuming `choose_partition_count` partitions."""
    rows_per_batch = max(int(points.sparkSession.conf.get(BATCH_ROWS_SETTING)), 1)
    return (
        choose_partition_count(points) + get_table_size(points).n_rows // rows_per_batch
    )


def collect_sums(
    partial_sums: DataFrame, keys: list[str], aggregate_on_driver: bool
) -> pa.Table:
    """Sum the non-key columns by key. Set ``aggregate_on_driver`` for small inputs to avoid a shuffle."""
    value_columns = [name for name in partial_sums.columns if name not in keys]
    if not aggregate_on_driver:
        return (
            partial_sums.groupBy(*keys)
            .sum(*value_columns)
            .toArrow()
            .rename_columns([*keys, *value_columns])
        )
    sums = (
        partial_sums.toArrow()
        .group_by(keys, use_threads=False)
        .aggregate([(name, "sum") for name in value_columns])
    )
    return sums.rename_columns([*keys, *value_columns])
