"""Text processing operators for raw lines and product descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.text import (
    StopWords,
    drop_words,
    field_count,
    first_field,
    last_field,
    tokens,
)
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.ordering import collect_paged_lists, with_position
from backshelf.scratch import materialize


def with_filtered_words(
    items: DataFrame, words: Column, stop_words: StopWords
) -> DataFrame:
    """Add a ``kept`` array column containing ``words`` with stop words removed.

    Order and duplicates are preserved. ``item_id`` must be unique.
    """
    if not isinstance(stop_words, DataFrame):
        return items.withColumn("kept", drop_words(words, stop_words))
    items = materialize(items)
    exploded_words = items.select("item_id", F.posexplode(words).alias("place", "word"))
    filtered_words = (
        skew_aware_join(
            exploded_words, stop_words, "word", "left_anti", spread_by="item_id"
        )
        .groupBy("item_id")
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS kept"))
    )
    return items.join(filtered_words, "item_id", "left").withColumn(
        "kept", F.coalesce("kept", F.slice(words, 1, 0))
    )


def clean_descriptions(products: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return each description without stop words (``cleaned``), with counts of kept and removed tokens."""
    tokenized = products.select("item_id", tokens("description").alias("tokens"))
    return with_filtered_words(tokenized, F.col("tokens"), stop_words).selectExpr(
        "item_id",
        "array_join(kept, ' ') AS cleaned",
        "size(kept) AS n_kept",
        "size(tokens) - size(kept) AS n_removed",
    )


def build_line_corpus(lines: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Return a 0-based ``doc_index``, the ``order_by`` columns, ``last_field`` and ``n_fields`` for each line."""
    fields = lines.select(
        *order_by,
        last_field("line").alias("last_field"),
        field_count("line").alias("n_fields"),
    )
    return with_position(fields, order_by, "doc_index").select(
        "doc_index", *fields.columns
    )


def last_field_groups(lines: DataFrame) -> DataFrame:
    """Group lines by ``last_field``, returning ``n_lines`` and the sorted ``first_fields``, including duplicates.

    Duplicates are pre-aggregated into counts before the shuffle and expanded only in the output row. That row must
    still fit in memory; `last_field_pages` has no such limit.
    """
    return (
        _select_first_and_last_fields(lines)
        .groupBy("last_field", "first_field")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("last_field")
        .agg(
            F.expr("sum(copies) AS n_lines"),
            F.expr("sort_array(collect_list(struct(first_field, copies))) AS runs"),
        )
        .selectExpr(
            "last_field",
            "n_lines",
            "flatten(transform(runs, run -> array_repeat(run.first_field, int(run.copies)))) AS first_fields",
        )
    )


def last_field_pages(lines: DataFrame, page_size: int = 1000) -> DataFrame:
    """Group lines like `last_field_groups`, but paginate each list to support groups of any size."""
    pages = collect_paged_lists(
        _select_first_and_last_fields(lines),
        "last_field",
        {"first_fields": "first_field"},
        page_size,
    )
    return pages.withColumnRenamed("n_rows", "n_lines")


def _select_first_and_last_fields(lines: DataFrame) -> DataFrame:
    return lines.select(
        last_field("line").alias("last_field"), first_field("line").alias("first_field")
    )
