"""Backfill an incremental job by replaying a stored table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from backshelf.scratch import scratch_path
from backshelf.sources.filesystem import FileSystem, child
from backshelf.streaming.batches import StreamJob, read_stream

N_DELIVERIES = 3
MAX_ROWS_PER_FILE = 1_000_000


def write_deliveries(
    df: DataFrame, n_deliveries: int = N_DELIVERIES
) -> list[list[str]]:
    """Write ``df`` unchanged to scratch files without a shuffle, and return the file paths grouped by delivery."""
    staging_dir = scratch_path(df.sparkSession, "deliveries")
    rows_per_file = min(MAX_ROWS_PER_FILE, math.ceil(df.count() / n_deliveries))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    file_names = FileSystem(df.sparkSession, staging_dir).names(staging_dir)
    paths = [
        child(staging_dir, name) for name in file_names if name.endswith(".parquet")
    ]
    files_per_delivery = math.ceil(len(paths) / n_deliveries)
    return [
        paths[start : start + files_per_delivery]
        for start in range(0, len(paths), files_per_delivery)
    ]


def replay(
    job: StreamJob, df: DataFrame, table_name: str, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Stream ``df``, the rows of the input table ``table_name``, through a job and return its result.

    The job runs twice to simulate a schedule. The first run processes all but the last delivery and stops; the
    second resumes from the checkpoint after the last delivery arrives.
    """
    spark = df.sparkSession
    input_dir = scratch_path(spark, "inbox")
    fs = FileSystem(spark, input_dir)
    fs.make_folder(input_dir)
    deliveries = write_deliveries(df, n_deliveries)
    for run_deliveries in (deliveries[:-1], deliveries[-1:]):
        for delivery in run_deliveries:
            for path in delivery:
                fs.move(path, child(input_dir, path.rsplit("/", 1)[1]))
        stream_df = read_stream(
            spark, input_dir, table_name, files_per_batch=len(deliveries[0])
        )
        job.start(stream_df).awaitTermination()
    return job.read()
