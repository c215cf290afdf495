"""Schemas and loaders for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.functions.text import StopWords
from backshelf.scratch import materialize
from backshelf.sources.filesystem import child

SCHEMAS = {
    "ratings": "user_id string, item_id string, rating double, ts bigint",
    "rating_lines": "line_id bigint, line string",
    "rating_feed": (
        "event_id bigint, user_id string, item_id string, rating double, ts bigint, received_ts bigint"
    ),
    "products": "item_id string, categories array<array<string>>, description string",
    "metadata_lines": "line_id bigint, line string",
    "product_changes": (
        "change_id bigint, item_id string, changed_ts bigint, is_removed boolean, "
        "categories array<array<string>>, description string"
    ),
    "stop_words": "word string",
    "start_centers": "cluster_id bigint, term string, weight double",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

# Stop word lists of up to this many rows are inlined in query plans as literals. Longer ones are joined as tables.
MAX_LITERAL_STOP_WORDS = 10_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(child(data_dir, f"{name}.parquet"))


def load_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Load the ``stop_words`` table in the format that the text operators expect."""
    return stop_list(load_table(spark, data_dir, "stop_words"))


def stop_list(words_df: DataFrame) -> StopWords:
    """Return the distinct words of a single-column table: a list if the table is small, otherwise a DataFrame."""
    rows = words_df.take(MAX_LITERAL_STOP_WORDS + 1)
    if len(rows) > MAX_LITERAL_STOP_WORDS:
        return materialize(words_df.toDF("word").dropna().distinct())
    return sorted({word for (word,) in rows if word is not None})
