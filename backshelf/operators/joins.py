"""An equi-join that handles skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.scratch import materialize, get_table_size, ensure_materialized

BROADCAST_BYTES_SETTING = "spark.backshelf.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT_SETTING = "spark.backshelf.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 250_000
# Caps the size of the broadcast hot-key table. Any key beyond the cap accounts for under 1/100,000 of the work.
MAX_HOT_KEYS = 100_000


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Return whether the measured size of ``df`` times ``copies`` is within the session's broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    n_bytes = get_table_size(df).n_bytes
    return n_bytes is not None and n_bytes * copies <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold. Intended for joins without key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    bounded_by: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join without sending all rows for a hot key of ``left``, the large side, to a single task.

    ``right`` is broadcast if its measured size allows. Otherwise both sides are shuffled and hot keys are salted:
    each hot key's rows are hashed on ``spread_by`` into a number of buckets proportional to its join output, and
    only that key's rows in ``right`` are replicated to each bucket.

    ``bounded_by`` is a table of known size that is at least as large as ``right``; if it can be broadcast,
    ``right`` need not be measured. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    If ``right`` has one row per key and a column with that key's row count in ``left``, pass the column name as
    ``counted_in`` to detect hot keys without scanning ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the repeated rows of the other side"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in join_keys):
        raise ValueError(
            "the keys must have the same types on both sides, or their hashes would differ"
        )
    if bounded_by is not None and not fits_broadcast(bounded_by):
        # Materialize the right side to avoid recomputing it for the size check, hot-key detection and join.
        right, bounded_by = ensure_materialized(right), None
    if bounded_by is not None or fits_broadcast(right):
        return left.join(F.broadcast(right), join_keys, how)
    return salted_join(left, right, join_keys, how, spread_by, counted_in)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    spread_by: str,
    counted_in: str | None,
) -> DataFrame:
    """Join with salted hot keys. Used by `skew_aware_join` when ``right`` is too large to broadcast."""
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = _find_hot_keys(_count_rows_per_key(left, right, join_keys, counted_in))
    if get_table_size(hot_keys).n_rows == 0:
        return left.join(right, join_keys, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", F.xxhash64(*join_keys))
        return (
            hashed.join(F.broadcast(hot_keys), "_key_hash", "left")
            .fillna(1, "_n_salts")
            .drop("_key_hash")
        )

    salted_left = with_salt_count(left).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_n_salts")
    )
    replicated_right = with_salt_count(right).withColumn(
        "_salt", F.expr("explode(sequence(0, _n_salts - 1))")
    )
    return (
        salted_left.drop("_n_salts")
        .join(replicated_right.drop("_n_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, join_keys: list[str], counted_in: str | None
) -> DataFrame:
    """Return each join key's hash and its row count on each side."""
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    if counted_in:
        return right.select(
            key_hash, F.col(counted_in).alias("n_large"), F.lit(1).alias("n_other")
        )
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_large")).union(
        right.select(key_hash, F.lit(False))
    )
    return tagged_keys.groupBy("_key_hash").agg(
        F.expr("count_if(is_large) AS n_large"),
        F.expr("count_if(NOT is_large) AS n_other"),
    )


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the hash and salt count of each key whose join output is too large for one task."""
    rows_per_salt = int(
        key_counts.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
    )
    n_salts_sql = f"ceil(n_large / {rows_per_salt} * greatest(n_other, 1))"
    return materialize(
        key_counts.selectExpr("_key_hash", f"least({n_salts_sql}, n_large) AS _n_salts")
        .filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )
