"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features assigns each text a latent quality ``q``, and ordered thresholds divide that
scale into grades: ``P(grade >= k) = sigmoid(q - threshold[k])`` (McCullagh, "Regression models for ordinal data",
1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.batches import with_text_columns
from backshelf.llm.linear import (
    Features,
    SparseWeights,
    sample_labels,
    collect_features,
    shape_features,
    sigmoid,
    select_informative_slots,
    word_features,
)
from backshelf.llm.optimisers import lbfgs

N_STEPS = 300
# Variance of the Gaussian prior on each weight.
WEIGHT_VARIANCE = 1000.0
# Minimum G statistic for a feature to be selected.
MIN_G_STATISTIC = 12.0


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model with shared weights and increasing thresholds for grades 1 and above."""

    weights: SparseWeights
    thresholds: np.ndarray

    def score(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least ``min_probability``.
        Scores depend only on the text, which is never truncated. Null or blank texts get grade 0 with probability 1,
        identical texts get identical results, and no rows are dropped.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.thresholds)}")

        def score_texts(texts: pa.Array) -> tuple:
            features = _extract_features(texts)
            has_words = np.bincount(features.row, minlength=len(texts)) > 0
            tail_probs = (
                sigmoid(self.weights.apply(features)[:, None] - self.thresholds)
                * has_words[:, None]
            )
            return (
                tail_probs.sum(axis=1),
                tail_probs[:, min_grade - 1],
                tail_probs[:, min_grade - 1] >= min_probability,
            )

        return with_text_columns(
            docs,
            score_texts,
            "expected_grade double, tail_probability double, kept boolean",
        )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_ratings: int = 10_000,
    seed: int = 42,
) -> GradeModel:
    """Fit a model to ``ratings``, which have a ``doc_id`` and an integer ``grade`` from 0 to ``n_grades - 1``.

    Features are extracted on the executors, and the model is fitted with NumPy on at most ``max_ratings`` ratings
    sampled by hash. Duplicate ratings count once, while conflicting ratings count separately. Ratings with a null or
    out-of-range grade, or with no matching document, are ignored. Without ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    valid_ratings = ratings.filter(F.col("grade").between(0, n_grades - 1)).selectExpr(
        "doc_id", "int(grade) AS label"
    )
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    features, grades = collect_features(
        docs, sample_labels(matched_ratings, max_ratings, seed), _extract_features
    )
    return maximise_ordinal_likelihood(features, grades, n_grades)


def maximise_ordinal_likelihood(
    features: Features, grades: np.ndarray, n_grades: int
) -> GradeModel:
    """Jointly fit the weights and thresholds. The loss is convex, and infinite unless thresholds strictly increase."""
    cumulative_probs = np.cumsum(np.bincount(grades, minlength=n_grades) + 0.5)[:-1] / (
        len(grades) + 0.5 * n_grades
    )
    slots, _ = select_informative_slots(features, grades, n_grades, MIN_G_STATISTIC)
    features = features.restricted_to(slots)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = np.split(params, [n_grades - 1])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        quality = features.times(weights)
        logit_below = bounds[grades] - quality
        logit_above = quality - bounds[grades + 1]
        interval_width = np.diff(bounds)[grades]
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(-np.expm1(-interval_width))
        )
        prob_below = sigmoid(logit_below)
        prob_above = sigmoid(logit_above)
        width_term = np.exp(-interval_width) / -np.expm1(-interval_width)
        lower_grad, neg_upper_grad = (
            np.bincount(grades, prob + width_term, n_grades)
            for prob in (prob_below, prob_above)
        )
        weight_grad = (
            features.transposed_times(prob_above - prob_below, len(slots))
            + weights / WEIGHT_VARIANCE
        )
        l2_penalty = weights @ weights / (2 * WEIGHT_VARIANCE)
        return loss.sum() + l2_penalty, np.append(
            lower_grad[1:] - neg_upper_grad[:-1], weight_grad
        )

    initial_params = np.append(
        np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(len(slots))
    )
    thresholds, weights = np.split(
        lbfgs(compute_loss_and_gradient, initial_params, N_STEPS), [n_grades - 1]
    )
    return GradeModel(SparseWeights(slots, weights), thresholds)


def _extract_features(texts: pa.Array) -> Features:
    words = word_features(texts)
    shapes = shape_features(texts)
    return Features(
        len(texts), *(np.append(*pair) for pair in zip(words[1:], shapes[1:]))
    )
