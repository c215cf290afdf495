"""Cluster center initialization with k-means|| (Bahmani et al., "Scalable k-means++", 2012).

Each round samples candidate centers, weighting each point by its ``copies`` count times its squared distance to the
nearest existing candidate. Each candidate is then weighted by the points assigned to it. Only the candidates, a fixed
multiple of ``k``, are collected to the driver, where weighted k-means produces the initial centers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backshelf.operators.center_matrix import DISTANCE_TOLERANCE, CenterMatrix
from backshelf.operators.sparse_rows import SparseRows

N_ROUNDS = 3
OVERSAMPLING = 12
N_RESTARTS = 3
MAX_LLOYD_ITERATIONS = 20


def initialize_centers(points: DataFrame, k: int, seed: int) -> CenterMatrix:
    """Return up to ``k`` initial centers for a non-empty DataFrame of k-means points."""
    candidates = _sample_weighted_points(points, None, OVERSAMPLING * k, f"{seed}, 0")
    for round_idx in range(1, N_ROUNDS):
        candidates = pa.concat_tables(
            [
                candidates,
                _sample_weighted_points(
                    points, candidates, OVERSAMPLING * k, f"{seed}, {round_idx}"
                ),
            ]
        )
    compute_weights = partial(_compute_candidate_weights, candidates=candidates)
    weight_sums = (
        points.mapInArrow(compute_weights, "candidate bigint, n double")
        .groupBy("candidate")
        .sum("n")
        .toArrow()
    )
    candidate_weights = np.bincount(
        weight_sums[0].to_numpy(), weight_sums[1].to_numpy(), candidates.num_rows
    )
    vectors = SparseRows(candidates)
    rng = np.random.default_rng(seed)

    def run_local_kmeans() -> CenterMatrix:
        centers = CenterMatrix.spread_over(vectors, candidate_weights, k, rng)
        for _ in range(MAX_LLOYD_ITERATIONS):
            centers, shift = centers.moved(centers.totals(vectors, candidate_weights))
            if not shift:
                break
        return centers

    solutions = [run_local_kmeans() for _ in range(N_RESTARTS)]
    return min(
        solutions,
        key=lambda centers: centers.distances(vectors).min(0) @ candidate_weights,
    )


def _sample_weighted_points(
    points: DataFrame, candidates: pa.Table | None, n_samples: int, seed: str
) -> pa.Table:
    """Draw a weighted sample without replacement.

    Each point gets an exponentially distributed key (``time``) with its sampling weight as the rate, and the points
    with the smallest keys are selected.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64(point_id, {seed}), 11) + 1) / {2**53}"
    keyed_points = points.selectExpr(
        "terms", "weights", f"-ln({uniform_expr}) / copies AS time"
    )

    def sample_by_distance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sq_distances = _find_nearest_candidates(
                SparseRows(pa.table(batch)), SparseRows(candidates)
            )
            eligible = np.flatnonzero(sq_distances >= DISTANCE_TOLERANCE)
            keys = batch["time"].to_numpy()[eligible] / sq_distances[eligible]
            selected = np.argsort(keys)[:n_samples]
            yield batch.take(eligible[selected]).set_column(
                2, "time", pa.array(keys[selected])
            )

    sample_pool = (
        keyed_points
        if candidates is None
        else keyed_points.mapInArrow(sample_by_distance, keyed_points.schema)
    )
    sample = (
        sample_pool.orderBy("time")
        .limit(n_samples)
        .toArrow()
        .select(["terms", "weights"])
    )
    return sample.cast(
        pa.schema({"terms": pa.list_(pa.string()), "weights": pa.list_(pa.float64())})
    )


def _compute_candidate_weights(
    batches: Iterator[pa.RecordBatch], candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nearest, _ = _find_nearest_candidates(
            SparseRows(pa.table(batch)), SparseRows(candidates)
        )
        weight_sums = np.bincount(nearest, batch["copies"].to_numpy())
        yield pa.record_batch(
            {
                "candidate": np.flatnonzero(weight_sums),
                "n": weight_sums[weight_sums > 0],
            }
        )


def _find_nearest_candidates(
    vectors: SparseRows, candidates: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest candidate index and squared distance, densifying one candidate at a time."""
    n_terms = len(vectors.terms)
    columns = (
        pc.index_in(candidates.terms, vectors.terms)
        .fill_null(n_terms)
        .to_numpy()[candidates.columns]
    )
    offsets = np.searchsorted(candidates.rows, np.arange(1, candidates.n_rows))
    nearest = np.zeros(vectors.n_rows, int)
    min_partial_distance = np.full(vectors.n_rows, np.inf)
    for i, (candidate_columns, weights) in enumerate(
        zip(np.split(columns, offsets), np.split(candidates.weights, offsets))
    ):
        dense = np.bincount(candidate_columns, weights, n_terms + 1)
        partial_distance = weights @ weights - 2 * vectors.sum_by_row(
            vectors.weights * dense[vectors.columns]
        )
        nearest[partial_distance < min_partial_distance] = i
        min_partial_distance = np.minimum(min_partial_distance, partial_distance)
    return nearest, min_partial_distance + vectors.sum_by_row(vectors.weights**2)
