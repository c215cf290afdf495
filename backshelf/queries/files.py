"""Queries that read raw files, run end-to-end jobs on them, or export to files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from backshelf.concurrency import run_concurrently
from backshelf.operators import texts
from backshelf.operators.popularity import item_profile
from backshelf.operators.topics import fit_topics
from backshelf.plans.attributes import run_attributes
from backshelf.plans.clustering import run_clustering
from backshelf.plans.line_topics import (
    build_character_corpus,
    run_line_topics,
    save_line_topics,
)
from backshelf.plans.profiling import run_profile
from backshelf.plans.recommender import CHARACTER_SETTINGS, run_recommender
from backshelf.queries.inputs import raw_files
from backshelf.scratch import scratch_path
from backshelf.sources.lines import read_lines
from backshelf.sources.metadata_json import (
    infer_top_level_schema,
    read_products,
    read_records,
)
from backshelf.sources.outputs import LOSSLESS_OPTIONS, OutputFolder
from backshelf.sources.ratings_csv import read_ratings
from backshelf.sources.tables import load_stop_words, load_table
from backshelf.sources.validation import build_validation_report


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job and return each head's category-cluster candidates with a ``recommended`` flag."""
    stop_words = load_stop_words(spark, data_dir)
    return run_recommender(
        spark, *_prepare_job_paths(spark, data_dir), stop_words, write_candidates=True
    )["candidates"]


def recommend_from_files_by_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job, clustering and scoring on the characters of the category text."""
    stop_words = load_stop_words(spark, data_dir)
    result = run_recommender(
        spark,
        *_prepare_job_paths(spark, data_dir),
        stop_words,
        CHARACTER_SETTINGS,
        write_candidates=True,
    )
    return result["candidates"]


def tail_share_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job and return the share of each head's recommendations that are TAIL."""
    return run_recommender(
        spark, *_prepare_job_paths(spark, data_dir), load_stop_words(spark, data_dir)
    )["tail_share"]


def profile_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the popularity job and return each item's mean rating, rating count and segment."""
    ratings_path = raw_files(spark, data_dir, "rating_lines")
    return run_profile(spark, ratings_path, scratch_path(spark, "output"))["profile"]


def cluster_categories_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return each rated product's profile, cluster and distance."""
    return run_clustering(spark, *_prepare_job_paths(spark, data_dir))["assignments"]


def topics_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic job, fitting three topics on the characters of each metadata line's last field."""
    metadata_path = raw_files(spark, data_dir, "metadata_lines")
    return run_line_topics(spark, metadata_path, scratch_path(spark, "output"))[
        "topics"
    ]


def attribute_tfidf_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the attribute job and return the TF-IDF of each item's segment, count and category lists."""
    return run_attributes(spark, *_prepare_job_paths(spark, data_dir))["weights"]


def ratings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ratings into typed rows. Rejected lines are quarantined."""
    return read_ratings(
        spark, raw_files(spark, data_dir, "rating_lines"), OutputFolder.scratch(spark)
    )


def metadata_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw metadata into typed records. Corrupt lines are quarantined."""
    return read_records(
        spark, raw_files(spark, data_dir, "metadata_lines"), OutputFolder.scratch(spark)
    )


def products_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw metadata into a table with one row per item. Invalid records are quarantined."""
    output = OutputFolder.scratch(spark)
    return output.write(
        "products",
        read_products(spark, raw_files(spark, data_dir, "metadata_lines"), output),
    )


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of valid lines in each raw input, and why the others were rejected."""
    return build_validation_report(
        load_table(spark, data_dir, "rating_lines"),
        load_table(spark, data_dir, "metadata_lines"),
    )


def metadata_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every top-level field of the raw metadata, with its inferred type and how often it is populated."""
    return infer_top_level_schema(_read_metadata_lines(spark, data_dir))


def raw_line_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a consecutively indexed corpus from the last field of each raw metadata line."""
    return texts.build_line_corpus(
        load_table(spark, data_dir, "metadata_lines"), ["line_id"]
    )


def raw_line_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw metadata line's index and topic distribution. Also writes the indexed corpus and the topics."""
    corpus = build_character_corpus(raw_line_corpus(spark, data_dir), "line_id")
    topic_distributions = save_line_topics(
        fit_topics(corpus), OutputFolder.scratch(spark)
    )["topic_mixes"]
    return topic_distributions.select(
        "line_id", "doc_index", "total_weight", "topic_shares", "top_topic"
    )


def last_field_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the raw metadata lines by last field and collect their first fields."""
    return texts.last_field_groups(_read_metadata_lines(spark, data_dir))


def last_field_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `last_field_groups` lists in pages of 1,000, for skewed files where a group won't fit in one row."""
    return texts.last_field_pages(_read_metadata_lines(spark, data_dir))


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item profile as Parquet, JSON Lines and CSV, partitioned by segment, and read each back."""
    profile = item_profile(load_table(spark, data_dir, "ratings")).drop("max_ratings")
    output = OutputFolder.scratch(spark)
    exports = [
        output.export(file_format, profile, file_format, "segment").selectExpr(
            f"'{file_format}' AS file_format", "*"
        )
        for file_format in LOSSLESS_OPTIONS
    ]
    return reduce(DataFrame.unionByName, exports)


def _prepare_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the raw ratings directory, the raw metadata directory and a new output directory."""
    unpack_tasks = (
        partial(raw_files, spark, data_dir, table)
        for table in ("rating_lines", "metadata_lines")
    )
    return (*run_concurrently(spark, *unpack_tasks), scratch_path(spark, "output"))


def _read_metadata_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, raw_files(spark, data_dir, "metadata_lines"))
