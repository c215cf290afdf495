"""Approximate top-k neighbour search using an incrementally grown LSH forest (Bawa et al., "LSH forest", 2005).

Each *tree* sorts the rows by a randomized key for which similar rows tend to share a long prefix. The sorted rows are
split into fixed-size blocks, and each block is scored exactly. The cost per row is therefore independent of local
density: a dense cluster is split by the key suffix, so it never requires an all-pairs comparison.

Trees are added in rounds until the improvement is negligible. Convergence is checked for the whole table and,
separately, for the *open* rows, which had fewer than k close neighbours before the round. Rows in dense clusters
fill their lists immediately and would otherwise outweigh the rows that have not yet converged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backshelf.functions.numeric import RANKING_DECIMALS, round_score
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.ordering import top_k_per_group
from backshelf.scratch import materialize, materialize_with, get_table_size

BLOCK_ROWS = 256
TREES_PER_ROUND = 4
ROWS_PER_TASK = 200_000
# Stop once a round changes both the total score and the set of close neighbours by at most this fraction.
CONVERGENCE_FRACTION = 0.01

# Returns the binary sort key of each row in a batch for the given tree index.
SortKeyFn = Callable[[pa.RecordBatch, int], pa.Array]
# Returns the pairwise score matrix of a block, with NaN for pairs that cannot be neighbours.
ScoreFn = Callable[[pa.Table], np.ndarray]


def search_forest(
    df: DataFrame,
    key: str,
    sort_keys: SortKeyFn,
    scores: ScoreFn,
    k: int,
    close_threshold: float,
    close_only: bool = False,
) -> DataFrame:
    """Return up to ``k`` neighbours per row as ``key``, ``other_<key>``, the exact ``score`` and ``place`` (rank).

    ``df`` must be materialized and unique on ``key``. Neighbours scoring at least ``close_threshold`` are *close*.
    With ``close_only``, lower-scoring neighbours are included only if they are found in the first round.
    """
    n_rows = get_table_size(df).n_rows
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_rows // BLOCK_ROWS + 1, n_cores),
        n_rows * TREES_PER_ROUND // ROWS_PER_TASK,
    )
    df, id_type = (
        df.withColumnRenamed(key, "id"),
        df.schema[key].dataType.simpleString(),
    )
    top_k = None
    id_window = Window.partitionBy("id")
    sort_cols = ["tree", "sort_key", F.xxhash64("tree", "id")]
    for first_tree in count(0, TREES_PER_ROUND):
        add_sort_keys = partial(
            _add_tree_sort_keys,
            sort_keys=sort_keys,
            trees=range(first_tree, first_tree + TREES_PER_ROUND),
        )
        score_blocks = partial(
            _score_block_pairs,
            scores=scores,
            k=k,
            floor=close_threshold if close_only and first_tree else -np.inf,
        )
        new_candidates = (
            df.mapInArrow(
                add_sort_keys, f"{df.schema.toDDL()}, tree bigint, sort_key binary"
            )
            .repartitionByRange(n_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("sort_key")
            .mapInArrow(
                score_blocks,
                f"tree bigint, id {id_type}, other_id {id_type}, score double",
            )
        )
        candidates = (
            new_candidates
            if top_k is None
            else new_candidates.unionByName(top_k.drop("place"))
        )
        by_pair = candidates.repartition("id").groupBy("id", "other_id")
        pairs = by_pair.agg(F.expr("max(score) AS score"), F.expr("min(tree) AS tree"))
        previous_score = F.when(F.col("tree") < first_tree, F.col("score"))
        pairs = pairs.withColumns(
            {
                "old_sum": F.sum(previous_score).over(id_window),
                "is_open": F.count_if(previous_score >= close_threshold).over(id_window)
                < k,
            }
        )
        # Break ties in favour of the earlier tree so that equal scores cannot prevent convergence.
        top_k, convergence_flags = materialize_with(
            top_k_per_group(
                pairs, "id", [round_score("score").desc(), "tree", "other_id"], k
            ),
            all_rows_settled=_has_converged_sql("true", close_threshold, first_tree),
            open_rows_settled=_has_converged_sql(
                "is_open", close_threshold, first_tree
            ),
        )
        top_k = top_k.drop("old_sum", "is_open")
        if all(convergence_flags.values()):
            break
    ranked = top_k_per_group(
        top_k.drop("tree"), "id", [round_score("score").desc(), "other_id"], k
    )
    return ranked.toDF(key, f"other_{key}", "score", "place")


def expand_neighbours_to_members(
    members: DataFrame, key: str, scored_pairs: DataFrame, k: int
) -> DataFrame:
    """Expand scores between deduplicated points to per-row neighbours: ``key``, ``other_id``, ``place``, ``score``.

    ``members`` is a materialized mapping from ``key`` to ``point_id``. ``scored_pairs`` has ``point_id``,
    ``other_point_id`` and ``score``, including self-pairs. One extra candidate is kept to allow for the self-match.
    """
    member_ids = members.select("point_id", key)
    lowest_ids = top_k_per_group(member_ids, "point_id", [key], k + 1).selectExpr(
        "point_id AS other_point_id", f"{key} AS other_id"
    )
    candidates = skew_aware_join(
        scored_pairs,
        lowest_ids,
        "other_point_id",
        spread_by="point_id",
        bounded_by=members,
    )
    point_neighbours = materialize(
        top_k_per_group(
            candidates, "point_id", [round_score("score").desc(), "other_id"], k + 1
        )
    )
    member_neighbours = skew_aware_join(
        member_ids, point_neighbours, "point_id", spread_by=key
    ).filter(f"{key} != other_id")
    return top_k_per_group(member_neighbours, key, ["place"], k).select(
        key, "other_id", "place", "score"
    )


def _has_converged_sql(predicate: str, close_threshold: float, first_tree: int) -> str:
    """Build a SQL aggregate that is true if trees from ``first_tree`` on barely improved the ``predicate`` rows."""
    score_sum = f"coalesce(sum(if({predicate}, score, 0)), 0)"
    previous_sum = f"coalesce(sum(if({predicate} AND place = 1, old_sum, 0)), 0)"
    is_close = f"{predicate} AND score >= {close_threshold}"
    return f"""{score_sum} - {previous_sum} <= {CONVERGENCE_FRACTION} * abs({score_sum})
        AND count_if({is_close} AND tree >= {first_tree}) <= {CONVERGENCE_FRACTION} * count_if({is_close})
        OR count_if({predicate} AND tree >= {first_tree}) = 0"""


def _add_tree_sort_keys(
    batches: Iterator[pa.RecordBatch], sort_keys: SortKeyFn, trees: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree in trees:
            tree_batch = batch.append_column("tree", pa.repeat(tree, batch.num_rows))
            yield tree_batch.append_column("sort_key", sort_keys(batch, tree))


def _score_block_pairs(
    batches: Iterator[pa.RecordBatch], scores: ScoreFn, k: int, floor: float
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        score_matrix = scores(block)
        np.fill_diagonal(score_matrix, np.nan)
        row_idx, col_idx = top_k_mask(
            score_matrix, ~(score_matrix >= floor), k
        ).nonzero()
        pairs = (
            block.select(["tree", "id"])
            .take(row_idx)
            .append_column("other_id", block["id"].take(col_idx))
        )
        yield from pairs.append_column(
            "score", pa.array(score_matrix[row_idx, col_idx])
        ).to_batches()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield evenly sized blocks of at most `BLOCK_ROWS` consecutive rows from one tree, each sorted by id."""
    for batch in batches:
        for tree in pc.unique(batch["tree"]):
            tree_rows = pa.table(batch.filter(pc.equal(batch["tree"], tree)))
            for indices in np.array_split(
                np.arange(tree_rows.num_rows), -(-tree_rows.num_rows // BLOCK_ROWS)
            ):
                yield tree_rows.slice(indices[0], len(indices)).sort_by("id")


def top_k_mask(matrix: np.ndarray, is_excluded: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest entries per row. If columns are sorted by id, the lowest id wins ties."""
    remaining = np.ascontiguousarray(matrix.round(RANKING_DECIMALS))
    remaining[is_excluded] = -np.inf
    for _ in range(min(k, matrix.shape[1])):
        remaining[np.arange(len(matrix)), remaining.argmax(1)] = -np.inf
    return np.isneginf(remaining) & ~is_excluded


def build_binary_keys(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive binary keys with the given numbers of elements."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
