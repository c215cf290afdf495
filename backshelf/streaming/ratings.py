"""Streaming jobs for the rating feed. Results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.functions.numeric import SECONDS_PER_DAY, is_finite, utc_date
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.ordering import with_position
from backshelf.operators.popularity import BROAD_HEAD_FRACTION, count_ratings_per_item
from backshelf.operators.suggestions import suggest_for_events
from backshelf.plans.maintenance import ProfileTable
from backshelf.scratch import materialize, materialize_with
from backshelf.sources.committed import AppendTable, BucketedLog, KeyedTable
from backshelf.sources.filesystem import child
from backshelf.sources.tables import SCHEMAS
from backshelf.streaming.batches import StreamJob, deduplicate_events


class ItemProfileJob(StreamJob):
    """Maintains each item's rating count, mean rating and segment."""

    def __init__(
        self, spark: SparkSession, path: str, head_fraction: float = BROAD_HEAD_FRACTION
    ):
        super().__init__(spark, path)
        self.profile = ProfileTable(spark, path, head_fraction)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(
            stream_df.filter("item_id IS NOT NULL").select(
                "event_id", "item_id", "rating"
            )
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.profile.add(batch_df, batch_label)

    def read(self) -> DataFrame:
        return self.profile.read()


class DailyHistogramJob(StreamJob):
    """Counts finite ratings by UTC date and value, and quarantines events that are not on time.

    An event is on time if it was received within ``tolerance_seconds`` before or after its event time. This check
    depends only on the event itself, whereas a watermark would depend on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance_seconds: int = 7 * SECONDS_PER_DAY,
    ):
        super().__init__(spark, path)
        self.tolerance_seconds = tolerance_seconds
        self.counts = KeyedTable(
            spark,
            child(path, "histogram"),
            "rated_on date, rating double, n_ratings bigint",
            ["rated_on", "rating"],
        )
        self.untimely = AppendTable(
            spark, child(path, "untimely_events"), SCHEMAS["rating_feed"]
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(stream_df)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        delay = F.try_subtract("received_ts", "ts")
        is_on_time = delay.between(
            -self.tolerance_seconds, self.tolerance_seconds
        ).eqNullSafe(True)
        self.untimely.append(batch_df.filter(~is_on_time), batch_label)
        totals = (
            batch_df.filter(is_on_time & is_finite("rating"))
            .groupBy(utc_date("ts").alias("rated_on"), "rating")
            .agg(F.expr("count(*) AS n_added"))
            .join(self.counts.read(), self.counts.key, "left")
            .selectExpr(
                *self.counts.key, "n_added + coalesce(n_ratings, 0) AS n_ratings"
            )
        )
        self.counts.merge(totals, batch_label)

    def read(self) -> DataFrame:
        return self.counts.read()


class HeadPromotionsJob(StreamJob):
    """Detects TAIL items that cross the historical HEAD threshold and records the event that promoted each one.

    Historical ratings are counted only on the first run, which fixes the threshold. Events are ordered by
    ``(received_ts, event_id)``, so a late arrival can move an item's promotion to an earlier event. To support this,
    candidate promotion events are logged in ``n_buckets`` buckets. A batch reads only the buckets of the items it
    promotes, so for a large catalog set ``n_buckets`` well above the number of promotions per batch.
    """

    SCHEMA = "item_id string, old_ratings bigint, n_ratings bigint, event_id bigint, received_ts bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        head_fraction: float = BROAD_HEAD_FRACTION,
        n_buckets: int = 32,
    ):
        super().__init__(spark, path)
        baseline = AppendTable(
            spark, child(path, "history_counts"), "item_id string, n_ratings bigint"
        )
        baseline.append(count_ratings_per_item(history), "first-start")
        self.old_counts = baseline.read().withColumnRenamed("n_ratings", "old_ratings")
        (max_ratings,) = self.old_counts.selectExpr(
            "coalesce(max(old_ratings), 0)"
        ).first()
        self.largest_tail_count = math.floor(head_fraction * max_ratings)
        self.items = KeyedTable(spark, child(path, "items"), self.SCHEMA, ["item_id"])
        event_schema = "item_id string, received_ts bigint, event_id bigint"
        self.events = BucketedLog(
            spark, child(path, "events"), event_schema, "item_id", n_buckets
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(
            stream_df.filter("item_id IS NOT NULL").select(*self.events.schema.names)
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        if batch_label in self.items.labels():
            return
        affected_items, metrics = materialize_with(
            self._touched_items(batch_df), n_open="count_if(is_open)"
        )
        pending_items = affected_items.filter("is_open OR event_id IS NULL").select(
            "item_id"
        )
        candidate_events = skew_aware_join(
            batch_df,
            pending_items,
            "item_id",
            "left_semi",
            spread_by="event_id",
            bounded_by=affected_items,
        )
        self.events.append(candidate_events, batch_label)
        updates = affected_items.filter("NOT is_open")
        if metrics["n_open"]:
            updates = updates.unionByName(
                self._with_tipping_event(affected_items), allowMissingColumns=True
            )
        self.items.merge(updates, batch_label)

    def read(self) -> DataFrame:
        return self.items.read().filter("event_id IS NOT NULL")

    def _touched_items(self, batch_df: DataFrame) -> DataFrame:
        """Return new totals for the batch's historical TAIL items. ``is_open`` flags those needing a promotion lookup."""
        is_open_sql = f"""n_ratings > {self.largest_tail_count}
            AND (received_ts IS NULL OR earliest_ts <= received_ts)"""
        return (
            batch_df.groupBy("item_id")
            .agg(
                F.expr("count(*) AS n_added"), F.expr("min(received_ts) AS earliest_ts")
            )
            .join(self.old_counts, "item_id", "left")
            .fillna(0, "old_ratings")
            .filter(F.col("old_ratings") <= self.largest_tail_count)
            .join(self.items.read().drop("old_ratings"), "item_id", "left")
            .withColumn(
                "n_ratings", F.expr("coalesce(n_ratings, old_ratings) + n_added")
            )
            .selectExpr(*self.items.schema.names, f"{is_open_sql} AS is_open")
        )

    def _with_tipping_event(self, affected_items: DataFrame) -> DataFrame:
        """Look up promotion events by global row position to avoid shuffling all of an item's events to one task."""
        promoted_items = affected_items.filter("is_open").select(
            "item_id", "old_ratings", "n_ratings"
        )
        logged_events = self.events.read_buckets_of(promoted_items)
        events = skew_aware_join(
            logged_events,
            promoted_items,
            "item_id",
            spread_by="event_id",
            bounded_by=affected_items,
        )
        indexed_events = with_position(events, ["item_id", "received_ts", "event_id"])
        promotion_positions = indexed_events.groupBy("item_id").agg(
            F.expr(f"min(pos) + {self.largest_tail_count} - min(old_ratings) AS pos")
        )
        return indexed_events.join(
            promotion_positions.select("pos"), "pos", "left_semi"
        )


class TailSuggestionsJob(StreamJob):
    """Emits the top ``k`` precomputed tail recommendations for each rating of a head item."""

    SCHEMA = "event_id bigint, place int, user_id string, head_id string, item_id string, score double"

    def __init__(
        self, spark: SparkSession, path: str, recommendations: DataFrame, k: int = 3
    ):
        super().__init__(spark, path)
        self.lists = materialize(
            recommendations.filter(F.col("place") <= k).select(
                "head_id", "place", "item_id", "score"
            )
        )
        self.suggestions = AppendTable(spark, child(path, "suggestions"), self.SCHEMA)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(
            stream_df.select("event_id", "user_id", "item_id").dropna()
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.suggestions.append(suggest_for_events(batch_df, self.lists), batch_label)

    def read(self) -> DataFrame:
        return self.suggestions.read()
