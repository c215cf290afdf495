"""Column expressions for product categories, stored as an array of paths, each an array of labels from root to leaf."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shelf(categories: Column | str) -> Column:
    """Return the second label of the first category path, or null if there is none."""
    return F.get(F.get(categories, 0), 1)


def labels(categories: Column | str) -> Column:
    """Flatten all paths into an array of non-null labels, keeping duplicates."""
    return F.array_compact(F.flatten(F.array_compact(categories)))


def categories_text(categories: Column | str) -> Column:
    """Format the paths as a string like ``[['A', 'B'], []]``. Labels are not escaped and nulls render as ``None``."""
    quote = F.lit("'")

    def format_path(path: Column) -> Column:
        return _format_list(
            F.transform(path, lambda label: F.concat(quote, label, quote))
        )

    return _format_list(F.transform(categories, format_path))


def category_nodes(categories: Column | str) -> Column:
    """Return the distinct category tree nodes as path prefixes. Each path is truncated at its first null label."""

    def get_path_prefixes(path: Column) -> Column:
        return F.transform(path, lambda _, depth: F.slice(path, 1, depth + 1))

    prefixes = F.flatten(F.transform(F.array_compact(categories), get_path_prefixes))
    return F.array_distinct(
        F.filter(prefixes, lambda node: F.forall(node, F.isnotnull))
    )


def _format_list(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ", ", "None"), F.lit("]"))
