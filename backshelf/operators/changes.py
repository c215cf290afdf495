"""Resolve duplicate and out-of-order product changes.

An item's latest change is the one with the greatest ``changed_ts``, with ties broken by the greatest ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.ordering import top_k_per_group


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each item."""
    return top_k_per_group(
        changes, "item_id", [F.desc("changed_ts"), F.desc("change_id")], 1
    ).drop("place")


def get_newer_changes(
    changes: DataFrame, target: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the latest change for each item, unless ``target`` already has that version or a newer one.

    ``target`` has one row per item with its ``changed_ts`` and ``change_id``. Its ``passthrough_cols`` are included
    in the result.
    """
    versions = target.selectExpr(
        "item_id", "struct(changed_ts, change_id) AS stored_version", *passthrough_cols
    )
    return (
        get_latest_changes(changes)
        .join(versions, "item_id", "left")
        .filter(
            "stored_version.change_id IS NULL OR struct(changed_ts, change_id) > stored_version"
        )
        .drop("stored_version")
    )
