"""Streaming jobs for the product change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.operators.changes import get_newer_changes
from backshelf.plans.clustering import CategoryModel
from backshelf.sources.committed import KeyedTable
from backshelf.sources.filesystem import child
from backshelf.streaming.batches import StreamJob


class ClusterAssignmentJob(StreamJob):
    """Assigns new and updated products to the nearest cluster center of a frozen model.

    An item that is deleted or loses its categories keeps a tombstone: a row with a null cluster, hidden from readers.
    The tombstone's version prevents an older, late-arriving change from restoring the item and keeps replays idempotent.
    """

    SCHEMA = "item_id string, change_id bigint, changed_ts bigint, cluster_id bigint, distance double"

    def __init__(self, spark: SparkSession, path: str, model: CategoryModel):
        super().__init__(spark, path)
        self.model = model
        self.assignments = KeyedTable(
            spark, child(path, "assignments"), self.SCHEMA, ["item_id"]
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "item_id",
            "change_id",
            "changed_ts",
            "categories",
            "NOT is_removed AND categories IS NOT NULL AS is_placed",
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        changes = get_newer_changes(batch_df, self.assignments.read())
        updates = self.model.assign(
            changes, "change_id", "changed_ts", "is_placed"
        ).selectExpr(
            "item_id",
            "change_id",
            "changed_ts",
            "if(is_placed, cluster_id, NULL) AS cluster_id",
            "if(is_placed, distance, NULL) AS distance",
        )
        self.assignments.merge(updates, batch_label)

    def read(self) -> DataFrame:
        return (
            self.assignments.read().filter("cluster_id IS NOT NULL").drop("changed_ts")
        )
