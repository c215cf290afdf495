"""The dense matrix of cluster centers that is sent to tasks, and the k-means computations that run on it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from backshelf.functions.numeric import RELATIVE_TOLERANCE
from backshelf.operators.sparse_rows import SparseRows

DISTANCE_TOLERANCE = 1e-9
SEEDING_TRIALS = 16


class CenterMatrix:
    """Cluster centers with one row per term and one column per cluster id, in ascending order."""

    def __init__(self, weights: pd.DataFrame):
        self.weights = weights
        self.k = weights.shape[1]
        self._sq_norms = (weights.to_numpy() ** 2).sum(0)

    @classmethod
    def from_rows(cls, rows: pa.Table) -> CenterMatrix:
        """Build from ``cluster_id``, ``term`` and ``weight`` rows. A null term only declares its cluster id."""
        entries = rows.filter(rows["term"].is_valid()).to_pandas()
        weights = entries.pivot(index="term", columns="cluster_id", values="weight")
        return cls(weights.reindex(columns=np.unique(rows["cluster_id"])).fillna(0.0))

    @classmethod
    def spread_over(
        cls,
        vectors: SparseRows,
        sample_weights: np.ndarray,
        k: int,
        rng: np.random.Generator,
    ) -> CenterMatrix:
        """Pick up to ``k`` distinct vectors as initial centers by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        terms = vectors.terms.to_pandas()

        def build_centers(rows: Sequence[int]) -> CenterMatrix:
            columns = [
                vectors.sum_by_term(vectors.weights * (vectors.rows == row))
                for row in rows
            ]
            return cls(pd.DataFrame(np.column_stack(columns), index=terms))

        center_rows = [
            rng.choice(len(sample_weights), p=sample_weights / sample_weights.sum())
        ]
        costs = sample_weights * build_centers(center_rows).distances(vectors)[0]
        while len(center_rows) < k and costs.any():
            candidates = rng.choice(len(costs), SEEDING_TRIALS, p=costs / costs.sum())
            candidate_costs = np.minimum(
                costs, sample_weights * build_centers(candidates).distances(vectors)
            )
            best_idx = candidate_costs.sum(1).argmin()
            center_rows.append(candidates[best_idx])
            costs = candidate_costs[best_idx]
        return build_centers(center_rows)

    def to_rows(self) -> pa.Table:
        """Return the non-zero weights in `from_rows` format, plus one null-term row for each all-zero center."""
        terms = pa.array([*self.weights.index, None], pa.string())
        values = np.vstack([self.weights.to_numpy(), np.zeros(self.k)])
        term_idx, cluster_idx = np.vstack([values[:-1] != 0, ~values.any(0)]).nonzero()
        return self._rows(
            cluster_idx, terms.take(term_idx), values[term_idx, cluster_idx]
        )

    def distances(self, vectors: SparseRows) -> np.ndarray:
        """Compute squared distances, with one row per center and one column per vector."""
        aligned_weights = self.weights.reindex(
            vectors.terms.to_pandas(), fill_value=0.0
        ).to_numpy()
        dots = np.stack(
            [
                vectors.sum_by_row(vectors.weights * center[vectors.columns])
                for center in aligned_weights.T
            ]
        )
        distances = (
            vectors.sum_by_row(vectors.weights**2) - 2 * dots + self._sq_norms[:, None]
        )
        return np.where(distances < DISTANCE_TOLERANCE, 0.0, distances)

    def totals(self, vectors: SparseRows, sample_weights: np.ndarray) -> pa.Table:
        """Sum the vectors' weights by nearest cluster and term. The null term holds the cluster size."""
        distances = self.distances(vectors)
        terms = vectors.terms_and_null()
        nearest = (distances <= distances.min(0) * (1 + RELATIVE_TOLERANCE)).argmax(0)
        totals = np.zeros((self.k, len(terms)))
        np.add.at(
            totals,
            (nearest[vectors.rows], vectors.columns),
            vectors.weights * sample_weights[vectors.rows],
        )
        totals[:, -1] = np.bincount(nearest, sample_weights, self.k)
        cluster_idx, term_idx = totals.nonzero()
        return self._rows(
            cluster_idx, terms.take(term_idx), totals[cluster_idx, term_idx]
        )

    def moved(self, totals: pa.Table) -> tuple[CenterMatrix, float]:
        """Return the centers updated to the means from the `totals` of all vectors, and the maximum center shift."""
        sizes = (
            totals.filter(totals["term"].is_null())
            .to_pandas()
            .set_index("cluster_id")["weight"]
        )
        old_centers, means = self.weights.align(
            self.from_rows(totals).weights / sizes, axis=0, fill_value=0.0
        )
        new_centers = old_centers.copy()
        new_centers[means.columns] = means
        return (
            CenterMatrix(new_centers),
            np.linalg.norm((new_centers - old_centers).to_numpy(), axis=0).max(),
        )

    def _rows(
        self, cluster_idx: np.ndarray, terms: pa.Array, values: np.ndarray
    ) -> pa.Table:
        cluster_ids = self.weights.columns.to_numpy(np.int64)[cluster_idx]
        return pa.table({"cluster_id": cluster_ids, "term": terms, "weight": values})
