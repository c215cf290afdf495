"""Row numbering, running totals, top-k and pagination without sorting a whole table or hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backshelf.operators.joins import broadcast_if_small, skew_aware_join
from backshelf.scratch import literal_table, materialize, materialize_with

Order = Sequence[Column | str]

# Spark sorts all of a task's rows for collect_list, so the partition count must scale with the row count.
ROWS_PER_TASK = 200_000
# A key spanning multiple pages is hot if its row count exceeds this fraction of an average partition.
HOT_KEY_FRACTION = 0.25


def with_position(
    df: DataFrame,
    order_by: Order,
    output_col: str = "pos",
    running_total: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers in ``order_by`` order, or in input order if it is empty.

    Sorted range partitions are numbered in parallel, then offset by the row count of the preceding partitions.
    Only one summary row per partition is collected to the driver. If ``running_total`` names an integer
    column, the result also includes its cumulative sum (``running_total``) and overall sum (``grand_total``).
    """
    ranges = _materialize_sorted_ranges(df, order_by)
    range_stats = ranges.groupBy("_range").agg(
        F.min("_serial"),
        F.count("*"),
        F.expr(f"coalesce(sum({running_total or 0}), 0)"),
    )
    offsets, rows_before, total_before = [], 0, 0
    for range_id, first_serial, n_rows, total in sorted(range_stats.collect()):
        offsets.append((range_id, rows_before - first_serial, total_before))
        rows_before += n_rows
        total_before += total

    offsets_df = literal_table(
        df.sparkSession, offsets, "_range int, _shift bigint, _total_before bigint"
    )
    output_exprs = [f"_serial + _shift AS {output_col}"]
    if running_total:
        range_cumsum_sql = (
            f"sum({running_total}) OVER (PARTITION BY _range ORDER BY _serial)"
        )
        output_exprs += [
            f"_total_before + {range_cumsum_sql} AS running_total",
            f"{total_before}L AS grand_total",
        ]
    return ranges.join(F.broadcast(offsets_df), "_range").selectExpr(
        *df.columns, *output_exprs
    )


def with_position_and_running_total(
    df: DataFrame, order_by: Order, count_col: str
) -> DataFrame:
    """Like `with_position` with a running total, but in a single sort. ``count_col`` must be the first sort key.

    Equal counts form runs, within which the total increases linearly. Counts that sum to ``n`` have at most
    ``sqrt(2 * n)`` distinct values, so the number of runs stays small even for large inputs.
    """
    ranges = _materialize_sorted_ranges(df, order_by)
    runs = ranges.groupBy("_range", count_col).agg(
        F.min("_serial").alias("first_serial"), F.count("*")
    )
    offsets, rows_before, total_before = [], 0, 0
    for range_id, value, first_serial, n_rows in sorted(
        runs.collect(), key=lambda run: run.first_serial
    ):
        offsets.append(
            (
                range_id,
                value,
                rows_before - first_serial,
                total_before - rows_before * value,
            )
        )
        rows_before += n_rows
        total_before += n_rows * value

    offsets_df = literal_table(
        df.sparkSession,
        offsets,
        f"_range int, {count_col} bigint, _shift bigint, _base bigint",
    )
    return ranges.join(
        broadcast_if_small(offsets_df), ["_range", count_col]
    ).selectExpr(
        *df.columns,
        "_serial + _shift AS pos",
        f"_base + (_serial + _shift + 1) * {count_col} AS running_total",
        f"{total_before}L AS grand_total",
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``.

    For limits up to 1,000, Spark applies the limit map-side, so hot groups are truncated before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {k}")


def collect_paged_lists(
    df: DataFrame, key: str, list_columns: Mapping[str, str], page_size: int
) -> DataFrame:
    """Collect each key's rows into sorted lists of at most ``page_size`` entries.

    ``list_columns`` maps each output list name to its source column; rows are sorted by these columns,
    nulls first. Returns the non-null ``key``, ``page_no``, the key's ``n_rows`` over all pages, and the lists.

    Most keys are sorted in a single task after one shuffle. Only hot keys are range-partitioned and numbered.
    """
    columns = list(list_columns.values())
    df = df.filter(f"{key} IS NOT NULL").select(key, *columns)
    key_counts, metrics = materialize_with(
        df.groupBy(key).count(), n_rows="coalesce(sum(count), 0)"
    )
    is_hot = F.col("count") > max(
        page_size,
        HOT_KEY_FRACTION
        * metrics["n_rows"]
        / _choose_partition_count(df, metrics["n_rows"]),
    )
    hot_keys, hot_metrics = materialize_with(
        key_counts.filter(is_hot), n_rows="coalesce(sum(count), 0)"
    )
    regular_df, hot_df = (
        skew_aware_join(
            df, hot_keys, key, how, spread_by=columns[0], counted_in="count"
        )
        for how in ("left_anti", "left_semi")
    )
    return (
        _paginate_regular_keys(
            regular_df,
            key,
            columns,
            page_size,
            metrics["n_rows"] - hot_metrics["n_rows"],
        )
        .unionByName(
            _paginate_hot_keys(hot_df, key, columns, page_size, hot_metrics["n_rows"])
        )
        .selectExpr(
            key,
            "page_no",
            "n_rows",
            *(f"page.{column} AS {name}" for name, column in list_columns.items()),
        )
    )


def _paginate_regular_keys(
    df: DataFrame, key: str, columns: list[str], page_size: int, n_rows: int
) -> DataFrame:
    """Collect each key's rows into one sorted array and slice it into pages."""
    pages_sql = f"transform(sequence(1, size(entries), {page_size}), start -> slice(entries, start, {page_size}))"
    return (
        df.repartition(_choose_partition_count(df, n_rows), key)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct(*columns))).alias("entries"),
        )
        .selectExpr(key, "n_rows", f"posexplode({pages_sql}) AS (page_no, page)")
    )


def _paginate_hot_keys(
    df: DataFrame, key: str, columns: list[str], page_size: int, n_rows: int
) -> DataFrame:
    """Number each key's rows across sorted range partitions and aggregate each page separately."""
    n_partitions = _choose_partition_count(df, n_rows)
    # Break ties by source partition id so that heavily duplicated rows are still split across partitions.
    ranges = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        n_partitions, key, *columns, "_source"
    )
    numbered = with_position(
        ranges.drop("_source").sortWithinPartitions(key, *columns), [], "_pos"
    )
    key_stats = materialize(
        numbered.groupBy(key).agg(
            F.min("_pos").alias("_first_pos"), F.count("*").alias("n_rows")
        )
    )
    return (
        skew_aware_join(numbered, key_stats, key, spread_by="_pos")
        .withColumn("page_no", F.expr(f"int((_pos - _first_pos) DIV {page_size})"))
        .repartition(n_partitions, key, "page_no")
        .groupBy(key, "page_no", "n_rows")
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("page"))
    )


def _choose_partition_count(df: DataFrame, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within `ROWS_PER_TASK`."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // ROWS_PER_TASK + 1,
    )


def _materialize_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Materialize sorted ranges with a partition id (``_range``) and consecutive ids within each (``_serial``)."""
    if order_by:
        # Break ties by source partition id so that heavily duplicated rows are still split across partitions.
        df = (
            df.withColumn("_source", F.spark_partition_id())
            .repartitionByRange(*order_by, "_source")
            .drop("_source")
            .sortWithinPartitions(*order_by)
        )
    return materialize(
        df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
