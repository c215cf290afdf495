"""Training-data table schemas and loading, and join helpers that avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.operators.joins import broadcast_if_small
from backshelf.sources.filesystem import child

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(child(data_dir, f"{name}.parquet"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash distinguishes different texts that share an id."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "string(text) AS text",
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_{prefix}{i}") not in existing_names
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to documents by left-joining a table with at most one row per ``doc_id`` and ``text_hash``.

    ``build_columns`` receives the matching row of ``results`` as a struct, or null if there is no match. The texts
    are not shuffled if the results are small enough to broadcast.
    """
    struct_name = unique_column_name(docs, "finding")
    result_col = F.col(struct_name)
    packed = broadcast_if_small(results).select(
        F.struct(*results.columns).alias(struct_name)
    )
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        F.xxhash64("text") == result_col["text_hash"]
    )
    return (
        docs.join(packed, join_condition, "left")
        .withColumns(dict(build_columns(result_col)))
        .drop(struct_name)
    )
