"""Stream a directory of Parquet files and process it in micro-batches.

Spark replays the last micro-batch after a failure. Each batch has a label that is stable across replays, and the
tables skip labels they have already committed, so writes are idempotent and every row is applied exactly once.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from backshelf.scratch import scratch_path, scratch_scope
from backshelf.sources.filesystem import child
from backshelf.sources.tables import SCHEMAS

# Deduplication state grows without bound, so store it in RocksDB on executor disks instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in ``input_dir`` using the schema of the input table ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``. No watermark is set because an event can be redelivered at any time."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    # Streaming dropDuplicates has no map-side combine, so pre-deduplicate to keep a hot event ID from skewing one task.
    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables from a stream.

    The tables and the checkpoint are both stored under ``path`` because neither is usable without the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, which selects the rows the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as the same label may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Trigger every ``interval`` if given; otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.select(stream_df)
            .writeStream.foreachBatch(self._apply_batch)
            .trigger(**trigger)
        )
        with _stream_start_lock, _use_state_store_defaults(stream_df.sparkSession):
            return writer.option(
                "checkpointLocation", child(self.path, "checkpoint")
            ).start()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operator runs exactly once. Read it back in the job's own session,
        # because adaptive query execution is disabled in the streaming session.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(path),
                f"batch-{batch_id}",
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings so a streaming query can copy them at startup."""
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, so Spark's default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
