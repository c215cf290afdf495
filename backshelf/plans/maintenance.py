"""Incremental updates to the stored profile, product and recommendation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.functions.numeric import RELATIVE_TOLERANCE, finite_or_null
from backshelf.operators.catalog import deduplicate_products
from backshelf.operators.changes import get_newer_changes
from backshelf.operators.popularity import (
    BROAD_HEAD_FRACTION,
    count_ratings_per_item,
    with_segment,
)
from backshelf.scratch import (
    materialize,
    materialize_with,
    scratch_scope,
    get_table_size,
)
from backshelf.sources.committed import AppendTable, KeyedTable
from backshelf.sources.filesystem import child
from backshelf.sources.tables import SCHEMAS

_INITIAL_LOAD = "first-load"


class ProfileTable:
    """The item profile, stored as rating sums and counts so the means can be updated incrementally."""

    SCHEMA = "item_id string, n_ratings bigint, n_finite bigint, rating_sum double, segment string"

    def __init__(
        self, spark: SparkSession, path: str, head_fraction: float = BROAD_HEAD_FRACTION
    ):
        if not 0 <= head_fraction < 1:
            raise ValueError("head_fraction must be at least 0 and below 1")
        self.spark = spark
        self.head_fraction = head_fraction
        self._items = KeyedTable(spark, child(path, "items"), self.SCHEMA, ["item_id"])
        self._events = AppendTable(
            spark,
            child(path, "events"),
            "event_id bigint, item_id string, rating double",
        )

    def read(self) -> DataFrame:
        """Return the current profile: ``item_id``, ``n_ratings``, ``avg_rating`` and ``segment``."""
        return self._items.read().selectExpr(
            "item_id",
            "n_ratings",
            "try_divide(rating_sum, n_finite) AS avg_rating",
            "segment",
        )

    def load_history(self, ratings: DataFrame) -> None:
        """Initialize the table from the rating history."""
        with scratch_scope(self.spark):
            self._items.replace(
                with_segment(_rating_totals(ratings), self.head_fraction), _INITIAL_LOAD
            )

    def add(self, ratings: DataFrame, commit_label: str) -> None:
        """Add ratings that are known to be new. This is a no-op if ``commit_label`` was already applied."""
        if commit_label in self._items.labels():
            return
        existing = self._items.read()
        new_totals = _rating_totals(ratings)
        # Counts only increase, so only newly rated items and current HEAD items can change segment, and the
        # most-rated item is in one of those two groups. No other rows are rewritten.
        affected = existing.filter("segment = 'HEAD'").unionByName(
            existing.filter("segment = 'TAIL'").join(
                new_totals.select("item_id"), "item_id", "left_semi"
            )
        )
        totals = (
            affected.drop("segment")
            .unionByName(new_totals)
            .groupBy("item_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_ratings", "n_finite", "rating_sum")
                )
            )
        )
        with scratch_scope(self.spark):
            self._items.merge(with_segment(totals, self.head_fraction), commit_label)

    def merge_delivery(self, feed: DataFrame, delivery_name: str) -> None:
        """Merge a delivery of feed events, deduplicating by ``event_id`` across deliveries."""
        events = feed.select("event_id", "item_id", "rating").distinct()
        # When IDs increase over time, this range filter lets the scan skip all but the recent event log files.
        min_event_id, max_event_id = feed.selectExpr(
            "min(event_id)", "max(event_id)"
        ).first()
        existing_events = self._events.read().filter(
            F.col("event_id").between(min_event_id, max_event_id)
        )
        self._events.append(
            events.join(existing_events, "event_id", "left_anti"),
            f"delivery-{delivery_name}",
        )
        # Replaying from the event log also recovers a delivery whose run failed between the two writes.
        applied_labels = set(self._items.labels())
        for commit_label in self._events.labels():
            if commit_label not in applied_labels:
                self.add(self._events.read(commit_label), commit_label)


def _rating_totals(ratings: DataFrame) -> DataFrame:
    rating = finite_or_null("rating")
    return count_ratings_per_item(
        ratings, F.count(rating).alias("n_finite"), F.sum(rating).alias("rating_sum")
    )


class ProductTable:
    """The product table. Deletes are kept as tombstones so a late-arriving older change cannot restore the item."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._items = KeyedTable(spark, path, SCHEMAS["product_changes"], ["item_id"])

    def read(self) -> DataFrame:
        """Return the active products, each with the ``change_id`` of its latest change, if any."""
        return (
            self._items.read()
            .filter("NOT is_removed")
            .select("item_id", "categories", "description", "change_id")
        )

    def load(self, products: DataFrame) -> None:
        """Initialize the table from a product snapshot."""
        initial_rows = deduplicate_products(products).selectExpr(
            "*",
            "bigint(NULL) AS change_id",
            "bigint(NULL) AS changed_ts",
            "false AS is_removed",
        )
        self._items.replace(initial_rows, _INITIAL_LOAD)

    def apply(self, changes: DataFrame, commit_label: str) -> dict[str, int]:
        """Apply each item's latest change, and return how many products were inserted, updated and deleted."""
        if commit_label in self._items.labels():
            return {"n_inserted": 0, "n_updated": 0, "n_deleted": 0}
        existing = self._items.read().withColumn("was_listed", ~F.col("is_removed"))
        with scratch_scope(self.spark):
            newer_changes, counts = materialize_with(
                get_newer_changes(changes, existing, "was_listed"),
                n_inserted="count_if(NOT is_removed AND was_listed IS NOT TRUE)",
                n_updated="count_if(NOT is_removed AND was_listed)",
                n_deleted="count_if(is_removed AND was_listed)",
            )
            if get_table_size(newer_changes).n_rows:
                self._items.merge(newer_changes, commit_label)
        return counts


class RecommendationTable:
    """The published recommendations, with one row per ``head_id`` and ``item_id``."""

    SCHEMA = "head_id string, item_id string, segment string, score double"

    def __init__(self, spark: SparkSession, path: str):
        self._pairs = KeyedTable(spark, path, self.SCHEMA, ["head_id", "item_id"])

    def read(self) -> DataFrame:
        """Return the current recommendation pairs."""
        return self._pairs.read()

    def publish(self, recommendations: DataFrame) -> None:
        """Initialize the table with the first set of recommendations."""
        self._pairs.replace(recommendations, _INITIAL_LOAD)

    def refresh(self, recommendations: DataFrame) -> DataFrame:
        """Sync the table to match ``recommendations``, writing only the changed rows.

        Returns the changes, with ``change_kind`` set to ``added``, ``dropped`` or ``rescored``. Dropped pairs
        have their old ``segment`` and ``score``; all others have the new values.
        """
        key_cols = self._pairs.key
        old = self.read().selectExpr(*key_cols, "struct(segment, score) AS old")
        new = recommendations.selectExpr(*key_cols, "struct(segment, score) AS new")
        change_kind_sql = f"""CASE WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'dropped'
            WHEN new.segment != old.segment OR abs(new.score - old.score) > {RELATIVE_TOLERANCE} * old.score
            THEN 'rescored' END"""
        changes = materialize(
            old.join(new, key_cols, "full_outer")
            .selectExpr(
                *key_cols,
                f"{change_kind_sql} AS change_kind",
                "coalesce(new, old) AS pair",
            )
            .filter("change_kind IS NOT NULL")
            .select(*key_cols, "change_kind", "pair.*")
        )
        if get_table_size(changes).n_rows:
            commit_label = f"refresh-{len(self._pairs.labels())}"
            self._pairs.merge(
                changes, commit_label, delete_where="change_kind = 'dropped'"
            )
        return changes
