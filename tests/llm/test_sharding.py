"""Tests that the random shuffle preserves all rows, produces exact shard sizes and is uniform."""

import math
from collections import Counter

import numpy as np
import pytest

from backshelf.llm.sharding import (
    _hypergeometric_sql,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from backshelf.scratch import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import get_physical_plan


def assert_exact_shards(rows, n_shards):
    sizes = [len(range(shard, len(rows), n_shards)) for shard in range(n_shards)]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(3, 4, 5), (400, 2600, 900), (0, 9, 4), (6, 2, 8)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, draws):
    n_trials = 5000
    outcomes = (
        spark.range(n_trials)
        .selectExpr(_hypergeometric_sql(f"{good}L", f"{bad}L", f"{draws}L", "id"))
        .collect()
    )
    observed = (
        np.bincount([outcome for (outcome,) in outcomes], minlength=draws + 1)
        / n_trials
    )
    pmf = [
        math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
        for k in range(draws + 1)
    ]
    assert np.abs(np.cumsum(observed - pmf)).max() < 1.95 / math.sqrt(n_trials)
    assert not observed[np.array(pmf) == 0].any()


def test_communication_matrix_matches_marginals_and_passes_chi_squared_check(spark):
    source_counts = {source: 150 + 30 * source for source in range(21) if source != 4}
    block_counts = dict(
        enumerate(map(len, np.array_split(range(sum(source_counts.values())), 19)))
    )
    cells_df = sample_communication_matrix(
        literal_table(spark, list(source_counts.items()), "source int, n bigint"),
        literal_table(spark, list(block_counts.items()), "block bigint, n bigint"),
        n_sources=21,
        seed=1,
    ).toPandas()
    assert cells_df.groupby("source").n.sum().to_dict() == source_counts
    assert cells_df.groupby("block").n.sum().to_dict() == block_counts
    matrix = (
        cells_df.pivot(index="source", columns="block", values="n").fillna(0).to_numpy()
    )
    expected = np.outer(matrix.sum(1), matrix.sum(0)) / matrix.sum()
    dof = 19 * 18
    assert abs(((matrix - expected) ** 2 / expected).sum() - dof) < 4 * math.sqrt(
        2 * dof
    )


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(
    spark, huge_spark
):
    def collect_shuffled(session, seed):
        return (
            shuffle_into_shards(session.range(0, 6001, 1, 7), 3, seed)
            .orderBy("shard", "slot")
            .collect()
        )

    rows = collect_shuffled(spark, 1)
    assert_exact_shards(rows, 3)
    permutation = np.array([row.id for row in rows])
    assert sorted(permutation) == list(range(6001))
    assert abs(np.corrcoef(permutation, np.arange(6001))[0, 1]) < 0.05
    assert abs(np.corrcoef(permutation[1:], permutation[:-1])[0, 1]) < 0.05
    assert collect_shuffled(huge_spark, 1) == rows != collect_shuffled(spark, 2)


def test_shuffle_preserves_edge_case_rows_and_handles_column_name_conflicts(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (9, "long " * 200_000),
        *[(7, "copy")] * 4,
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "Shard", "slot", "source", "rank", "a.b"
    )
    sharded_df = shuffle_into_shards(docs_df, 16)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        "rank",
        "a.b",
        "shard",
        "slot",
    ]
    assert not any(
        name in get_physical_plan(sharded_df) for name in ("Python", "Pandas", "Arrow")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_exact_shards(written_rows, 16)
    assert Counter(row[:5] for row in written_rows) == Counter(
        (*row, "extra", "extra", "extra") for row in rows
    )


def test_empty_input_returns_empty_output(spark):
    assert shuffle_into_shards(documents(spark, []), 4).isEmpty()
