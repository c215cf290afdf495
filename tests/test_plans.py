"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from backshelf import scratch
from backshelf.operators.popularity import count_ratings_per_item
from backshelf.queries import popularity, recommendations
from backshelf.sources.tables import load_table
from tests.support import get_physical_plan

BOTTLENECK_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|EvalPython|InArrow|InPandas"


@pytest.fixture
def all_plans(monkeypatch):
    """Provide a function that runs a query and returns the physical plans of its intermediate tables and result."""
    plans, write_table = [], scratch.write_table

    def write_table_spy(df, path, **kwargs):
        plans.append(get_physical_plan(df))
        return write_table(df, path, **kwargs)

    def capture_plans(query, session, shop):
        result = query(session, shop)
        return "\n".join([*plans, get_physical_plan(result)])

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    return capture_plans


def test_rating_counts_prune_columns_and_partially_aggregate_before_shuffle(
    spark, odd_shop
):
    map_side_plan = get_physical_plan(
        count_ratings_per_item(load_table(spark, odd_shop, "ratings"))
    ).split("Exchange")[1]
    assert "partial_count" in map_side_plan
    assert (
        "PushedFilters: [IsNotNull(item_id)], ReadSchema: struct<item_id:string>"
        in map_side_plan
    )


@pytest.mark.parametrize("case", ["odd", "huge"])
def test_recommender_scans_each_input_once_and_has_no_bottleneck(
    all_plans, cases, case
):
    plans = all_plans(recommendations.top_tail_per_head, *cases[case])
    assert not re.search(BOTTLENECK_PATTERN, plans)
    assert plans.count("ReadSchema: struct<item_id:string>") == 1
    assert plans.count("ReadSchema: struct<item_id:string,categories") == 1
    assert plans.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query", [popularity.popularity_curve, popularity.item_rater_lists]
)
def test_row_numbering_avoids_single_partition_shuffle(all_plans, cases, query):
    plans = all_plans(query, *cases["odd"])
    assert "rangepartitioning" in plans and not re.search(BOTTLENECK_PATTERN, plans)


def test_popularity_curve_is_sorted_once(all_plans, cases):
    plans = all_plans(popularity.popularity_curve, *cases["odd"])
    assert plans.count("Sort [") == 1 and "Window" not in plans
