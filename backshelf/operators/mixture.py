"""A full-covariance Gaussian mixture model over the weights of a corpus's most frequent terms.

``pyspark.ml`` adds a constant to every density. In 32 dimensions most densities are smaller than that constant, so
most points get uniform responsibilities and it stops far from a likelihood maximum. This module works in log space.
Each EM iteration is a single pass that accumulates moments, whose size depends only on the number of terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.sparse_rows import SparseRows
from backshelf.operators.tfidf import Corpus
from backshelf.scratch import literal_table, materialize_with

N_COMPONENTS = 2
N_TERMS = 32
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3
# Added to the variances when computing densities, because a term may be absent from an entire component.
COVARIANCE_REGULARIZATION = 1e-6
MIXTURE_SCHEMA = "component int, term_a string, term_b string, weight double, mean_a double, covariance double"


@dataclass(frozen=True)
class _Gaussians:
    """The parameters of all components, stacked along the first axis."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> _Gaussians:
        """Estimate parameters from each component's weighted sum of outer products of the vectors ``(1, x)``."""
        sizes = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
        means = moments[:, 0, 1:] / sizes[:, None]
        covariances = (
            moments[:, 1:, 1:] / sizes[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        return cls(
            sizes / sizes.sum(),
            means,
            (covariances + covariances.transpose(0, 2, 1)) / 2,
        )

    def log_joint(self, points: np.ndarray) -> np.ndarray:
        """Return log(weight * density) with one row per component and one column per point."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, 0) + COVARIANCE_REGULARIZATION
        whitened = (points - self.means[:, None, :]) @ (
            eigenvectors / np.sqrt(variances)[:, None, :]
        )
        log_constants = np.log(self.weights) - np.log(2 * np.pi * variances).sum(1) / 2
        return log_constants[:, None] - (whitened**2).sum(2) / 2


def fit_mixture(
    corpus: Corpus, k: int = N_COMPONENTS, n_terms: int = N_TERMS
) -> DataFrame:
    """Fit ``k`` Gaussians to all documents and return one row per component and ordered pair of terms.

    Covariance size is quadratic in the number of dimensions, so the features are limited to the weights of the
    ``n_terms`` terms with the highest document frequency.
    """
    spark = corpus.documents.sparkSession
    idf = dict(
        corpus.idf.orderBy(F.desc("df"), "term").select("term", "idf").take(n_terms)
    )
    if not idf:
        return literal_table(spark, [], MIXTURE_SCHEMA)
    points, metrics = materialize_with(
        corpus.documents.groupBy(
            F.filter("terms", lambda entry: entry["term"].isin(*idf)).alias("terms")
        )
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("copies", "terms.term AS terms", "terms.tf AS weights"),
        mean_size="sum(copies * size(terms)) / sum(copies)",
    )

    _, gaussians = _run_em_step(
        points, idf, k, partial(_initial_log_joint, k=k, mean_size=metrics["mean_size"])
    )
    log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        previous_log_likelihood = log_likelihood
        log_likelihood, gaussians = _run_em_step(points, idf, k, gaussians.log_joint)
        if log_likelihood - previous_log_likelihood < CONVERGENCE_TOLERANCE:
            break

    terms = list(idf)
    rows = [
        (
            component,
            terms[a],
            terms[b],
            gaussians.weights[component],
            gaussians.means[component, a],
            covariance,
        )
        for (component, a, b), covariance in np.ndenumerate(gaussians.covariances)
    ]
    return literal_table(spark, rows, MIXTURE_SCHEMA)


def _run_em_step(
    points: DataFrame,
    idf: dict[str, float],
    k: int,
    log_joint_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[float, _Gaussians]:
    """Compute responsibilities from ``log_joint_fn`` and return the log-likelihood and the refitted Gaussians."""
    shape = (k, len(idf) + 1, len(idf) + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_likelihood, moments = 0.0, np.zeros(shape)
        for batch in batches:
            features = _dense(batch, idf)
            copies = batch["copies"].to_numpy()
            log_joint = log_joint_fn(features)
            log_marginal = np.logaddexp.reduce(log_joint, axis=0)
            augmented = np.column_stack([np.ones(len(features)), features])
            moments += (
                augmented.T * (copies * np.exp(log_joint - log_marginal))[:, None, :]
            ) @ augmented
            log_likelihood += copies @ log_marginal
        yield pa.record_batch(
            {
                "cell": np.arange(moments.size + 1),
                "total": np.append(moments, log_likelihood),
            }
        )

    cell_totals = (
        points.mapInArrow(accumulate_moments, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.expr("sum(total) AS total"))
    )
    totals = cell_totals.toArrow().sort_by("cell")["total"].to_numpy()
    return totals[-1], _Gaussians.from_moments(totals[:-1].reshape(shape))


def _dense(batch: pa.RecordBatch, idf: dict[str, float]) -> np.ndarray:
    term_counts = SparseRows(pa.table(batch))
    feature_idx = pc.index_in(term_counts.terms, pa.array(list(idf))).to_numpy()
    dense = np.zeros((term_counts.n_rows, len(idf)))
    dense[term_counts.rows, feature_idx[term_counts.columns]] = term_counts.weights
    return dense * list(idf.values())


def _initial_log_joint(points: np.ndarray, k: int, mean_size: float) -> np.ndarray:
    """Return initial component log-scores based on each point's term count and, more weakly, its top-weighted term."""
    component_by_size = np.minimum((points > 0).sum(1) * k // (2 * mean_size), k - 1)
    components = np.arange(k)[:, None]
    return 3.0 * (components == component_by_size) + (
        components == points.argmax(1) % k
    )
