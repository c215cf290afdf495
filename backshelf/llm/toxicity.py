"""A toxicity classifier trained on confirmed toxic examples and unlabelled text.

No labelled negatives are required. If a fraction ``prior`` of all text is toxic, the risk on clean text is the
risk on unlabelled text minus ``prior`` times that on toxic text. A flexible model can push this estimate below zero
by overfitting, so training switches to gradient ascent on it whenever that happens (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).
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
    recover_damped_counts,
    sigmoid,
    select_informative_slots,
    word_features,
)
from backshelf.llm.optimisers import adam
from backshelf.llm.tables import unique_column_name

THRESHOLD = 0.3
N_STEPS = 300
LEARNING_RATE = 0.1
# Feature values are around 0.1, so weights are updated this much faster than the bias.
WEIGHT_SCALE = 10.0
# Both penalties are divided by the square root of the number of positives. L2 spreads the weight across
# co-occurring words, so that each of them is also recognised on its own.
L1_PENALTY = 0.0001
L2_PENALTY = 0.0003
# Feature selection thresholds: the frequency ratio of positive to unlabelled text, and the G statistic. Repeats
# within a text are counted with damping, so that a few examples are enough to detect abuse in a rare language.
MIN_ENRICHMENT = 2.0
MIN_G_STATISTIC = 6.0
PRIOR_MARGIN = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on hashed words and stems. Weights are non-negative, so harmless words never offset toxic ones."""

    weights: SparseWeights
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least ``threshold``.

        The score depends only on the text, which is not truncated. Null or empty texts get the lowest score,
        identical texts get identical scores, and no rows are dropped.
        """
        scored = with_text_columns(docs, self._score_texts, "score double")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_harmless(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            with_text_columns(docs, self._score_texts, f"{score_col} double")
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def _score_texts(self, texts: pa.Array) -> tuple:
        return (sigmoid(self.weights.apply(word_features(texts)) + self.bias),)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_positives: int = 4_000,
    max_unlabelled: int = 10_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed_toxic`` as a positive and all documents as the unlabelled set.

    Features are extracted on the executors, and NumPy fits the weights on at most ``max_positives`` and
    ``max_unlabelled`` documents sampled by hash. Duplicate ids count once; null and unknown ids are ignored. If there
    are no positives, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is the share of toxic documents, from 0 to 1")
    doc_ids = docs.select("doc_id")
    positives = doc_ids.join(confirmed_toxic.select("doc_id"), "doc_id", "left_semi")
    sample = sample_labels(
        positives.withColumn("label", F.lit(1)), max_positives, seed
    ).unionByName(
        sample_labels(doc_ids.withColumn("label", F.lit(0)), max_unlabelled, seed + 1)
    )
    features, labels = collect_features(docs, sample, word_features)
    return minimise_non_negative_risk(features, labels == 1, prior)


def minimise_non_negative_risk(
    features: Features, is_positive: np.ndarray, prior: float
) -> ToxicityModel:
    """Fit the model with the sigmoid loss, treating rows that are not positive as unlabelled."""
    n_positive = int(is_positive.sum())
    n_unlabelled = int((~is_positive).sum())
    if not n_positive or not n_unlabelled:
        return ToxicityModel(
            SparseWeights(np.zeros(0, int), np.zeros(0)), float(np.log(PRIOR_MARGIN))
        )
    prior = float(np.clip(prior, PRIOR_MARGIN, 1 - PRIOR_MARGIN))
    slots, lift = select_informative_slots(
        features, is_positive, 2, MIN_G_STATISTIC, recover_damped_counts(features)
    )
    slots = slots[lift[1] > MIN_ENRICHMENT * lift[0]]
    features = features.restricted_to(slots)
    toxic_risk_weights = np.where(is_positive, prior / n_positive, 0)
    clean_risk_weights = np.where(is_positive, -prior / n_positive, 1 / n_unlabelled)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = sigmoid(params[0] + WEIGHT_SCALE * features.times(params[1:]))
        clean_risk = clean_risk_weights @ scores
        logit_grads = (
            (
                clean_risk_weights - toxic_risk_weights
                if clean_risk >= 0
                else -clean_risk_weights
            )
            * scores
            * (1 - scores)
        )
        penalty_grad = (L1_PENALTY + L2_PENALTY * params[1:]) / np.sqrt(n_positive)
        return np.append(
            logit_grads.sum(),
            WEIGHT_SCALE * features.transposed_times(logit_grads, len(slots))
            + penalty_grad,
        )

    zero_weights = np.zeros(len(slots))
    initial_params = np.append(np.log(prior / (1 - prior)), zero_weights)
    lower_bounds = np.append(-np.inf, zero_weights)
    params = adam(
        compute_gradient, initial_params, N_STEPS, LEARNING_RATE, lower_bounds
    )
    nonzero_idx = np.flatnonzero(params[1:])
    return ToxicityModel(
        SparseWeights(slots[nonzero_idx], WEIGHT_SCALE * params[1:][nonzero_idx]),
        float(params[0]),
    )
