"""Queries that update stored tables through incremental batches and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.concurrency import run_concurrently
from backshelf.plans.clustering import CategoryModel
from backshelf.plans.features import build_category_corpus
from backshelf.plans.maintenance import ProductTable, ProfileTable, RecommendationTable
from backshelf.plans.publishing import ShelfPublication
from backshelf.plans.recommender import BROAD_HEAD_SETTINGS, recommend_by_shelf
from backshelf.queries.inputs import load_catalog_inputs, load_text_inputs
from backshelf.queries.recommendations import top_tail_per_head
from backshelf.scratch import scratch_path
from backshelf.sources.outputs import OutputFolder
from backshelf.sources.tables import load_table
from backshelf.streaming.batches import StreamJob
from backshelf.streaming.products import ClusterAssignmentJob
from backshelf.streaming.ratings import (
    DailyHistogramJob,
    HeadPromotionsJob,
    ItemProfileJob,
    TailSuggestionsJob,
)
from backshelf.streaming.replay import replay, write_deliveries


def recommend_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shelf recommendations in three runs: one stopped halfway, one that resumes, and a no-op rerun."""
    inputs = load_text_inputs(spark, data_dir)
    path = scratch_path(spark, "publication")

    def prepare_publication() -> ShelfPublication:
        publication = ShelfPublication(spark, path, BROAD_HEAD_SETTINGS)
        publication.prepare(*inputs, n_waves=2)
        return publication

    interrupted_run = prepare_publication()
    interrupted_run.publish(max_waves=len(interrupted_run.pending_waves()) // 2)
    prepare_publication().publish()
    final_run = prepare_publication()
    final_run.publish()
    return final_run.read()


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating feed into the profile batch by batch and return it with each item's previous segment."""
    profile_table = ProfileTable(spark, scratch_path(spark, "profile"))
    profile_table.load_history(load_table(spark, data_dir, "ratings"))
    old_segments_df = profile_table.read().selectExpr(
        "item_id", "segment AS old_segment"
    )
    feed_df = load_table(spark, data_dir, "rating_feed")
    for batch_id, files in enumerate(write_deliveries(feed_df)):
        profile_table.merge_delivery(
            spark.read.schema(feed_df.schema).parquet(*files), str(batch_id)
        )
    return profile_table.read().join(old_segments_df, "item_id", "left")


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply product updates, inserts and deletes, report their counts and return the updated table."""
    output = OutputFolder.scratch(spark)
    product_table = ProductTable(spark, output.path_of("products"))
    product_table.load(load_table(spark, data_dir, "products"))
    output.report(
        **product_table.apply(load_table(spark, data_dir, "product_changes"), "changes")
    )
    return product_table.read()


def recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation pairs added or dropped after applying the rating feed and product changes."""
    ratings_df, products_df, stop_words = load_text_inputs(spark, data_dir)
    published_table = RecommendationTable(spark, scratch_path(spark, "recommendations"))
    events_df = (
        load_table(spark, data_dir, "rating_feed")
        .select("event_id", "item_id")
        .distinct()
    )
    all_ratings_df = ratings_df.select("item_id").union(events_df.select("item_id"))
    _, updated = run_concurrently(
        spark,
        lambda: published_table.publish(
            recommend_by_shelf(
                ratings_df, products_df, stop_words, BROAD_HEAD_SETTINGS
            ).recommendations()
        ),
        lambda: recommend_by_shelf(
            all_ratings_df,
            products_upsert(spark, data_dir),
            stop_words,
            BROAD_HEAD_SETTINGS,
        ),
    )
    return published_table.refresh(updated.recommendations()).filter(
        "change_kind != 'rescored'"
    )


def stream_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed and return the resulting item profile."""
    return _replay_table(
        spark,
        data_dir,
        "rating_feed",
        ItemProfileJob(spark, scratch_path(spark, "profile")),
    )


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily histogram of the feed's on-time ratings. Other events go to a side table."""
    return _replay_table(
        spark,
        data_dir,
        "rating_feed",
        DailyHistogramJob(spark, scratch_path(spark, "histogram")),
    )


def stream_head_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail items promoted to the head, each with the feed event that triggered its promotion."""
    job = HeadPromotionsJob(
        spark, scratch_path(spark, "promotions"), load_table(spark, data_dir, "ratings")
    )
    return _replay_table(spark, data_dir, "rating_feed", job)


def stream_tail_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three similar tail items for each incoming rating of a head item."""
    job = TailSuggestionsJob(
        spark, scratch_path(spark, "suggestions"), top_tail_per_head(spark, data_dir)
    )
    return _replay_table(spark, data_dir, "rating_feed", job)


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product changes and return the latest cluster assignment of each new or updated product."""
    idf = build_category_corpus(*load_catalog_inputs(spark, data_dir)).idf
    model = CategoryModel(idf, load_table(spark, data_dir, "start_centers"))
    job = ClusterAssignmentJob(spark, scratch_path(spark, "assignments"), model)
    return _replay_table(spark, data_dir, "product_changes", job)


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, job: StreamJob
) -> DataFrame:
    return replay(job, load_table(spark, data_dir, table), table)
