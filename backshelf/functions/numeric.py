"""Numeric column expressions and the tolerances that keep results reproducible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with row order, so values within this tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-9
RANKING_DECIMALS = 9
SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def exceeds_with_tolerance(value: Column, bar: Column) -> Column:
    """Check whether ``value`` exceeds the non-negative threshold ``bar`` by more than floating-point error."""
    return value > bar * (1 + RELATIVE_TOLERANCE)


def round_score(score_col: str) -> Column:
    """Round the score to the precision used for ranking and threshold comparisons."""
    scale = float(10**RANKING_DECIMALS)
    return F.rint(F.col(score_col) * scale) / scale


def explode_values(values: Sequence[float]) -> Column:
    """Explode each row into one row per value, so that all values can be evaluated in a single pass."""
    return F.explode(F.lit([float(value) for value in values]))


def utc_date(epoch_seconds_col: str) -> Column:
    """Convert Unix epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.col(epoch_seconds_col) / SECONDS_PER_DAY).try_cast("int")
    )


def hash_columns(*col_names: str) -> Column:
    """Return a 128-bit hash of the columns, for use as a compact key for matching identical vectors."""
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, {', '.join(col_names)})), 16, '0')"
        for seed in (0, 1)
    )
    return F.expr(f"unhex({' || '.join(hash_exprs)})")


def sum_of_squares(col_name: str) -> Column:
    """Return the squared L2 norm of an array column."""
    return F.expr(f"aggregate({col_name}, 0D, (total, entry) -> total + entry * entry)")
