"""Tests for the join and ordering operators that avoid data skew and single-partition bottlenecks."""

import pytest
from pyspark.sql import functions as F

from backshelf.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    skew_aware_join,
)
from backshelf.operators.ordering import (
    collect_paged_lists,
    top_k_per_group,
    with_position,
)
from backshelf.scratch import literal_table, materialize
from tests.support import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def skewed(huge_spark):
    """Return 3,000 rows, two thirds of them with the same hot key and some with a null key."""
    key_expr = "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2900 THEN string(id DIV 3) END"
    return huge_spark.range(3000, numPartitions=6).selectExpr(
        "id", f"{key_expr} AS key"
    )


@pytest.fixture
def lookup(huge_spark):
    rows = [("hot", 1), ("hot", 2), ("700", 3), ("unused", 4), (None, 5)]
    return literal_table(huge_spark, rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        skew_aware_join(skewed, lookup, "key", how, spread_by="id"),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup):
    joined_df = skew_aware_join(skewed, lookup, "key", spread_by="id")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )


def test_broadcast_decision_uses_uncompressed_size(spark):
    df = spark.range(3000).selectExpr("id", "string(id DIV 3) AS key")
    long_texts = materialize(
        spark.range(100).selectExpr("string(id) AS key", "repeat('x', 10000) AS text")
    )
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "500000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert not fits_broadcast(long_texts) and fits_broadcast(
            long_texts.select("key")
        )
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(df, long_texts, "key", spread_by="id")
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            skew_aware_join(df, long_texts.select("key"), "key", spread_by="id")
        )


def test_rejects_joins_that_are_unsafe_to_salt(skewed, lookup):
    with pytest.raises(ValueError):
        skew_aware_join(skewed, lookup, "key", "full", spread_by="id")
    with pytest.raises(ValueError):
        skew_aware_join(
            skewed, lookup.withColumnRenamed("value", "id"), "id", spread_by="id"
        )


def test_positions_and_running_totals_continue_across_partitions(skewed):
    numbered_df = with_position(skewed.select("id"), [F.desc("id")], running_total="id")
    total = sum(range(3000))
    assert_same_rows(
        numbered_df,
        [(n, 2999 - n, total - n * (n - 1) // 2, total) for n in range(3000)],
    )


def test_unordered_rows_are_numbered_without_gaps(skewed):
    assert sorted(row.pos for row in with_position(skewed, []).collect()) == list(
        range(3000)
    )


def test_duplicate_rows_are_split_across_range_partitions(skewed):
    numbered_df = with_position(skewed.filter("key = 'hot'").select("key"), ["key"])
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_paged_lists_are_sorted_within_each_key(skewed):
    pages = collect_paged_lists(skewed, "key", {"ids": "id"}, page_size=700).filter(
        "key IN ('hot', '700')"
    )
    expected = [
        ("hot", page, 2000, list(range(2000))[700 * page :][:700]) for page in range(3)
    ]
    assert_same_rows(pages, [*expected, ("700", 0, 3, [2100, 2101, 2102])])


def test_paged_lists_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_partition_size(n_rows: int) -> int:
        df = spark.range(n_rows).selectExpr(
            "id", "if(id % 2 = 0, -1, id DIV 100) AS key"
        )
        by_partition = collect_paged_lists(
            df, "key", {"ids": "id"}, page_size=1000
        ).groupBy(F.spark_partition_id())
        return max(
            row.n_rows
            for row in by_partition.agg(F.sum(F.size("ids")).alias("n_rows")).collect()
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert get_max_partition_size(1_600_000) < 1.3 * get_max_partition_size(600_000)


@pytest.mark.parametrize(
    ("session", "n_other_keys"),
    [("spark", 0), ("spark", 250), ("spark", 999), ("huge_spark", 0)],
)
def test_paged_lists_keep_duplicates_and_sort_nulls_first_nan_last_regardless_of_skew(
    request, session, n_other_keys
):
    entries = [
        (None, None),
        (None, 1.0),
        ("", 2.0),
        ("B", None),
        *[("B", 3.0)] * 4,
        ("B", float("nan")),
        ("a", 1.0),
    ]
    entries_by_key = {
        "all": entries,
        "": entries[4:],
        "one": entries[:1],
        None: entries,
    }
    entries_by_key |= {str(i): entries[-1:] for i in range(n_other_keys)}
    rows = [
        (key, *entry)
        for key, key_entries in entries_by_key.items()
        for entry in reversed(key_entries)
    ]
    df = literal_table(
        request.getfixturevalue(session), rows, "key string, user string, value double"
    )
    expected = [
        (
            key,
            start // 3,
            len(key_entries),
            *map(list, zip(*key_entries[start : start + 3])),
        )
        for key, key_entries in entries_by_key.items()
        for start in range(0, len(key_entries), 3)
        if key is not None
    ]
    list_columns = {"users": "user", "numbers": "value"}
    assert_same_rows(
        collect_paged_lists(df, "key", list_columns, page_size=3), expected
    )
    assert collect_paged_lists(
        df.filter("key IS NULL"), "key", list_columns, page_size=3
    ).isEmpty()


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, "key", [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_k_df).split("Exchange")[1]
    assert_same_rows(
        top_k_df.filter("key = 'hot'"), [(1999, "hot", 1), (1998, "hot", 2)]
    )
