"""Incremental and streaming jobs produce the same results regardless of batching, replays or failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from backshelf.plans.clustering import CategoryModel
from backshelf.plans.features import build_category_corpus
from backshelf.plans.maintenance import ProductTable, ProfileTable, RecommendationTable
from backshelf.plans.publishing import ShelfPublication
from backshelf.queries import updates_sql
from backshelf.queries.inputs import load_catalog_inputs, load_text_inputs
from backshelf.queries.recommendations import top_tail_per_head
from backshelf.scratch import literal_table
from backshelf.sources.filesystem import FileSystem
from backshelf.sources.tables import SCHEMAS, load_table
from backshelf.streaming.batches import read_stream
from backshelf.streaming.products import ClusterAssignmentJob
from backshelf.streaming.ratings import (
    DailyHistogramJob,
    HeadPromotionsJob,
    ItemProfileJob,
    TailSuggestionsJob,
)
from tests.support import assert_same_rows, get_file_mtimes, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Fail the n-th upcoming commit after its data is written, either before or after writing the commit marker."""
    original_write_text = FileSystem.write_text

    def schedule_crash(n: int, after_marker: bool = False):
        calls = []

        def failing_write_text(self, path, text):
            calls.append(path)
            if len(calls) != n or after_marker:
                original_write_text(self, path, text)
            if len(calls) == n:
                raise SimulatedCrash

        monkeypatch.setattr(FileSystem, "write_text", failing_write_text)

    return schedule_crash


def test_publishing_is_atomic_and_resumes_without_rewriting_files(
    spark, odd_shop, tmp_path, crash_at_commit
):
    def prepare_publication():
        publication = ShelfPublication(spark, str(tmp_path))
        publication.prepare(*load_text_inputs(spark, odd_shop), n_waves=3)
        return publication

    crash_at_commit(2)
    with pytest.raises(SimulatedCrash):
        prepare_publication()
    first_attempt = prepare_publication()
    crash_at_commit(2)
    with pytest.raises(SimulatedCrash):
        first_attempt.publish()
    expected = run_sql(odd_shop, updates_sql.RECOMMEND_RESUME_AFTER_STOP)
    finished_shelves = {row.shelf for row in first_attempt.finished_shelves().collect()}
    committed_rows = [
        tuple(row.values())
        for row in expected.to_pylist()
        if row["shelf"] in finished_shelves
    ]
    assert 0 < len(committed_rows) < expected.num_rows
    assert_same_rows(first_attempt.read(), committed_rows)

    mtimes_after_crash = get_file_mtimes(tmp_path)
    assert prepare_publication().publish() == ["wave-1", "wave-2"]
    mtimes_after_restart = get_file_mtimes(tmp_path)
    assert mtimes_after_crash.items() <= mtimes_after_restart.items()
    assert (
        prepare_publication().publish() == []
        and get_file_mtimes(tmp_path) == mtimes_after_restart
    )
    assert_same_rows(prepare_publication().read(), expected)


def test_merge_handles_overlapping_replayed_and_failed_deliveries(
    spark, odd_shop, tmp_path, crash_at_commit
):
    feed_df = load_table(spark, odd_shop, "rating_feed")
    profile = ProfileTable(spark, str(tmp_path))
    profile.load_history(load_table(spark, odd_shop, "ratings"))
    crash_at_commit(2)
    with pytest.raises(SimulatedCrash):
        profile.merge_delivery(feed_df.filter("event_id > 600"), "late")
    profile.merge_delivery(feed_df.filter("event_id < 800"), "early")
    mtimes_before = get_file_mtimes(tmp_path)
    profile.merge_delivery(feed_df.filter("event_id < 800"), "early")
    assert get_file_mtimes(tmp_path) == mtimes_before
    profile.merge_delivery(feed_df, "everything-again")
    expected = run_sql(odd_shop, updates_sql.PROFILE_INCREMENTAL_MERGE).drop_columns(
        "old_segment"
    )
    assert_same_rows(profile.read(), expected)


def test_head_item_is_demoted_to_tail_without_new_ratings(spark, tmp_path):
    def create_ratings(item_id, n):
        return literal_table(spark, [("u", item_id, 4.0, 1)] * n, SCHEMAS["ratings"])

    profile = ProfileTable(spark, str(tmp_path))
    profile.add(create_ratings("fading", 1), "first")
    profile.add(create_ratings("rising", 20), "second")
    assert_same_rows(
        profile.read(), [("fading", 1, 4.0, "TAIL"), ("rising", 20, 4.0, "HEAD")]
    )


def test_product_table_counts_applied_changes_and_ignores_stale_changes(
    spark, tmp_path
):
    def create_changes(*rows):
        return literal_table(
            spark,
            [(*row, None, f"text {row[0]}") for row in rows],
            SCHEMAS["product_changes"],
        )

    table = ProductTable(spark, str(tmp_path))
    table.load(
        literal_table(
            spark,
            [(item_id, [["Games"]], "old") for item_id in "ABC"],
            SCHEMAS["products"],
        )
    )
    first_df = create_changes(
        (1, "A", 50, False),
        (2, "B", 50, True),
        (3, "N", 50, False),
        (4, "unknown", 50, True),
    )
    assert table.apply(first_df, "first") == {
        "n_inserted": 1,
        "n_updated": 1,
        "n_deleted": 1,
    }
    stale_df = first_df.union(
        create_changes((9, "B", 49, False), (0, "unknown", 50, False))
    )
    assert table.apply(stale_df, "stale") == {
        "n_inserted": 0,
        "n_updated": 0,
        "n_deleted": 0,
    }
    assert table.apply(create_changes((5, "B", 50, False)), "return")["n_inserted"] == 1
    assert_same_rows(
        table.read(),
        [
            ("A", None, "text 1", 1),
            ("B", None, "text 5", 5),
            ("C", [["Games"]], "old", None),
            ("N", None, "text 3", 3),
        ],
    )


def test_refresh_replaces_recommendations_and_is_idempotent(spark, tmp_path):
    old = [
        ("H", "same", "TAIL", 0.5),
        ("H", "moved", "TAIL", 0.5),
        ("H", "gone", "HEAD", 0.7),
    ]
    new = [
        ("H", "same", "TAIL", 0.5),
        ("H", "moved", "TAIL", 0.6),
        ("H", "fresh", "TAIL", 0.9),
    ]
    table = RecommendationTable(spark, str(tmp_path))
    table.publish(literal_table(spark, old, table.SCHEMA))
    diff_df = table.refresh(literal_table(spark, new, table.SCHEMA)).select(
        "item_id", "change_kind", "score"
    )
    assert_same_rows(
        diff_df,
        [("moved", "rescored", 0.6), ("gone", "dropped", 0.7), ("fresh", "added", 0.9)],
    )
    mtimes = get_file_mtimes(tmp_path)
    assert (
        table.refresh(literal_table(spark, new, table.SCHEMA)).count() == 0
        and get_file_mtimes(tmp_path) == mtimes
    )
    assert_same_rows(table.read(), new)


@pytest.fixture
def stream_with_crashes(spark, odd_shop, tmp_path, crash_at_commit):
    """Stream a table, latest rows first, through a job that crashes once before a commit and once after a commit."""

    def run_job(job, table_name: str, time_column: str):
        input_dir = str(tmp_path / "inbox")
        source_df = load_table(spark, odd_shop, table_name)
        latest_first_df = source_df.orderBy(F.desc(time_column)).coalesce(1)
        latest_first_df.write.option(
            "maxRecordsPerFile", source_df.count() // 4 + 1
        ).parquet(input_dir)
        stream_df = read_stream(spark, input_dir, table_name, files_per_batch=1)
        for after_marker in (False, True):
            crash_at_commit(2, after_marker)
            with pytest.raises(StreamingQueryException):
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        return job.read()

    return run_job


def test_item_profile_job_recovers_from_crashes(
    spark, odd_shop, tmp_path, stream_with_crashes
):
    result_df = stream_with_crashes(
        ItemProfileJob(spark, str(tmp_path / "job")), "rating_feed", "received_ts"
    )
    assert_same_rows(result_df, run_sql(odd_shop, updates_sql.STREAM_ITEM_PROFILE))


def test_daily_histogram_job_recovers_from_crashes(
    spark, odd_shop, tmp_path, stream_with_crashes
):
    job = DailyHistogramJob(spark, str(tmp_path / "job"))
    result_df = stream_with_crashes(job, "rating_feed", "received_ts")
    assert_same_rows(result_df, run_sql(odd_shop, updates_sql.STREAM_RATING_HISTOGRAM))
    invalid_ts_sql = "SELECT DISTINCT * FROM rating_feed WHERE ts IS NULL OR abs(ts::HUGEINT - received_ts) > 604800"
    assert_same_rows(job.untimely.read(), run_sql(odd_shop, invalid_ts_sql))


def test_head_promotions_job_recovers_from_crashes(
    spark, odd_shop, tmp_path, stream_with_crashes
):
    job = HeadPromotionsJob(
        spark, str(tmp_path / "job"), load_table(spark, odd_shop, "ratings")
    )
    result_df = stream_with_crashes(job, "rating_feed", "received_ts")
    assert_same_rows(result_df, run_sql(odd_shop, updates_sql.STREAM_HEAD_PROMOTIONS))


def test_tail_suggestions_job_recovers_from_crashes(
    spark, odd_shop, tmp_path, stream_with_crashes
):
    job = TailSuggestionsJob(
        spark, str(tmp_path / "job"), top_tail_per_head(spark, odd_shop)
    )
    result_df = stream_with_crashes(job, "rating_feed", "received_ts")
    assert_same_rows(result_df, run_sql(odd_shop, updates_sql.STREAM_TAIL_SUGGESTIONS))


def test_cluster_assignment_job_recovers_from_crashes(
    spark, odd_shop, tmp_path, stream_with_crashes
):
    idf = build_category_corpus(*load_catalog_inputs(spark, odd_shop)).idf
    job = ClusterAssignmentJob(
        spark,
        str(tmp_path / "job"),
        CategoryModel(idf, load_table(spark, odd_shop, "start_centers")),
    )
    result_df = stream_with_crashes(job, "product_changes", "changed_ts")
    assert_same_rows(
        result_df, run_sql(odd_shop, updates_sql.STREAM_CLUSTER_ASSIGNMENT)
    )
