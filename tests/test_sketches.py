"""Sketch estimates stay within their documented error bounds of the exact values."""

import numpy as np

from backshelf.operators import sketches
from backshelf.queries import inputs_sql, popularity, popularity_sql
from backshelf.scratch import materialize
from tests.support import collect_rows, run_sql, runs


def assert_valid_head_estimates(heads_pdf, exact_counts):
    max_error = 0.0002 * exact_counts.sum()
    cutoff = 0.05 * exact_counts.max()
    estimates = heads_pdf.set_index("item_id")["est_ratings"]
    assert ((estimates - exact_counts[estimates.index]).abs() <= max_error).all()
    assert set(exact_counts.index[exact_counts > cutoff + 2 * max_error]) <= set(
        estimates.index
    )
    assert (exact_counts[estimates.index] > cutoff - 2 * max_error).all()
    assert (heads_pdf["est_cutoff"] == 0.05 * estimates.max()).all()


@runs(popularity.approx_head_items, "sample", "odd", "empty")
def test_approx_head_items(result, shop):
    exact_counts = (
        run_sql(shop, popularity_sql.ITEM_PROFILE)
        .to_pandas()
        .set_index("item_id")["n_ratings"]
    )
    assert_valid_head_estimates(result.to_pandas(), exact_counts)


def test_merged_sketches_find_head_items_when_cardinality_exceeds_capacity(spark):
    ratings_df = spark.range(600_000).selectExpr(
        "id", "string(bigint(pow(1e7, rand(1)))) AS item_id"
    )
    left, right = (
        materialize(sketches.popularity_sketch(ratings_df.where(cond)))
        for cond in ("id < 3e5", "id >= 3e5")
    )
    heads_df = sketches.head_items_from_sketch(
        sketches.merge_popularity_sketches(left.union(right))
    )
    exact_counts = ratings_df.toArrow().to_pandas()["item_id"].value_counts()
    assert len(exact_counts) > 5 * sketches.TRACKED_ITEMS
    assert_valid_head_estimates(heads_df.toPandas(), exact_counts)


@runs(popularity.approx_popularity_quantiles, "sample", "odd", "empty")
def test_approx_popularity_quantiles(result, shop):
    sql = f"WITH {inputs_sql.items(0.05)} SELECT shelf, list(n_ratings) FROM profile LEFT JOIN listed USING (item_id)"
    counts_by_shelf = dict(
        zip(*run_sql(shop, f"{sql} GROUP BY shelf").to_pydict().values())
    )
    quantile_rows = collect_rows(result)
    assert len(quantile_rows) == 5 * len(counts_by_shelf)
    for shelf, q, n_items, estimate in quantile_rows:
        counts = np.array(counts_by_shelf[shelf])
        rank_error = 1 + 0.0005 * n_items
        assert n_items == len(counts) and estimate in counts
        assert (
            (counts < estimate).sum() + 1 - rank_error
            <= q * n_items
            <= (counts <= estimate).sum() + rank_error
        )


@runs(popularity.approx_distinct_raters, "sample", "odd", "empty")
def test_approx_distinct_raters(result, shop):
    sql = "SELECT item_id, count(*) n, count(DISTINCT user_id) raters FROM ratings WHERE item_id NOTNULL GROUP BY 1"
    joined_pdf = result.to_pandas().merge(run_sql(shop, sql).to_pandas(), how="outer")
    error = (joined_pdf["est_raters"] - joined_pdf["raters"]).abs()
    assert joined_pdf.eval(
        "n_ratings == n and est_raters <= n and (est_raters == 0) == (raters == 0)"
    ).all()
    assert (error <= np.maximum(0.05 * joined_pdf["raters"], 1)).all()
