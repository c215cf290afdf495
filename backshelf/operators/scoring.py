"""Score each HEAD document against the other documents in its group and compute its recommendation threshold.

Document terms are joined to an inverted index of the head vectors, so only pairs that share a term are generated
and no single task has to process a large group. Omitted pairs have an implicit score of 0 and are accounted for
in each head's mean and standard deviation through the group size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backshelf.functions.numeric import exceeds_with_tolerance
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.tfidf import Corpus
from backshelf.scratch import materialize

# Recommendation threshold, in standard deviations above a head's mean score.
ALPHA = 0.3
# ``squared_score`` omits the square root in the cosine denominator, so it favours low-norm vectors and may exceed 1.
METRICS = {
    "cosine": "dot / sqrt(head_sq_norm * sq_norm)",
    "squared_score": "dot / (head_sq_norm * sq_norm)",
}
STDDEV_TOLERANCE = 1e-7


@dataclass(frozen=True)
class HeadIndex:
    """Inverted index of the heads that have candidates, keyed by group and term.

    A posting's ``factor`` is the dot product contribution of one occurrence of its term in a candidate. Each
    head also has one sentinel posting, with an empty term and factor 0, that stores its ``n_candidates``.
    """

    postings: DataFrame
    group: str

    @classmethod
    def build(cls, corpus: Corpus, group: str) -> HeadIndex:
        """Index a corpus whose documents have ``segment`` and the ``group`` column. Null groups are skipped."""
        documents = corpus.documents.filter(f"{group} IS NOT NULL")
        candidate_counts = (
            documents.groupBy(group)
            .agg(F.expr("count(*) - 1 AS n_candidates"))
            .filter("n_candidates > 0")
        )
        heads = documents.filter("segment = 'HEAD'")
        sentinels = heads.join(candidate_counts, group).selectExpr(
            group, "item_id AS head_id", "'' AS term", "0D AS factor", "n_candidates"
        )
        postings = (
            corpus.with_documents(heads)
            .positive_weights(group)
            .selectExpr(
                group,
                "item_id AS head_id",
                "term",
                "weight * idf AS factor",
                f"sum(weight * weight) OVER (PARTITION BY {group}, item_id) AS head_sq_norm",
            )
        )
        return cls(
            materialize(postings.unionByName(sentinels, allowMissingColumns=True)),
            group,
        )

    def heads(self) -> DataFrame:
        """Return the group, ``head_id`` and ``n_candidates`` of each head with at least one candidate."""
        return self.postings.filter("n_candidates IS NOT NULL").select(
            self.group, "head_id", "n_candidates"
        )

    def score(self, corpus: Corpus, keep_zeros: bool = False) -> DataFrame:
        """Score documents against the heads in their group using all `METRICS`.

        Returns ``head_id``, ``item_id``, the document attributes and one column per metric. Pairs that
        share no weighted term are included only if ``keep_zeros`` is set.
        """
        groups_with_heads = self.heads().select(self.group)
        candidates = skew_aware_join(
            corpus.documents,
            groups_with_heads,
            self.group,
            "left_semi",
            spread_by="item_id",
            bounded_by=self.postings,
        )
        terms_expr = (
            "array_append(terms, named_struct('term', '', 'tf', 0L))"
            if keep_zeros
            else "terms"
        )
        term_counts = corpus.documents.selectExpr(
            "item_id", *corpus.attributes, f"inline({terms_expr})"
        )
        pair_columns = ["head_id", "item_id", *corpus.attributes]
        return (
            skew_aware_join(
                term_counts, self.postings, [self.group, "term"], spread_by="item_id"
            )
            .filter("head_id != item_id")
            .groupBy(*pair_columns)
            .agg(
                F.expr("sum(tf * factor) AS dot"),
                F.expr("max(head_sq_norm) AS head_sq_norm"),
            )
            .join(
                corpus.with_documents(candidates).squared_norms(self.group),
                ["item_id", self.group],
                "left",
            )
            .selectExpr(
                *pair_columns,
                *(
                    f"if(dot > 0, {formula}, 0D) AS {name}"
                    for name, formula in METRICS.items()
                ),
            )
        )


@dataclass(frozen=True)
class CandidateScores:
    """Materialized candidate scores for all heads, reusable across metrics and thresholds."""

    index: HeadIndex
    scores: DataFrame

    @classmethod
    def within(
        cls, corpus: Corpus, group: str, keep_zeros: bool = False
    ) -> CandidateScores:
        """Score every head in the corpus against the rest of its ``group``."""
        index = HeadIndex.build(corpus, group)
        return cls(index, materialize(index.score(corpus, keep_zeros)))

    @property
    def head_key(self) -> list[str]:
        """The composite key of a head. It includes the group because an item may belong to several groups."""
        return [self.index.group, "head_id"]

    def statistics(self, metric: str = "cosine") -> DataFrame:
        """Return ``n_candidates``, ``n_positive``, ``mean_score`` and ``std_score`` for each head.

        The mean and standard deviation include zero scores.
        """
        positive_stats = (
            self.scores.filter(f"{metric} > 0")
            .groupBy(*self.head_key)
            .agg(
                F.expr("count(*) AS n_positive"),
                F.expr(f"avg({metric}) AS positive_mean"),
                F.expr(f"var_pop({metric}) AS positive_variance"),
            )
        )
        # Use the law of total variance to include the zero scores without catastrophic cancellation.
        variance_expr = "share * positive_variance + share * (1 - share) * positive_mean * positive_mean"
        return (
            self.index.heads()
            .join(positive_stats, self.head_key, "left")
            .selectExpr("*", "n_positive / n_candidates AS share")
            .selectExpr(
                *self.head_key,
                "n_candidates",
                "coalesce(n_positive, 0) AS n_positive",
                "coalesce(share * positive_mean, 0) AS mean_score",
                f"coalesce(sqrt({variance_expr}), 0) AS std_score",
            )
        )

    def thresholds(self, metric: str = "cosine", alpha: float = ALPHA) -> DataFrame:
        """Return each head's statistics and ``threshold`` for reporting.

        Standard deviations below `STDDEV_TOLERANCE` are treated as floating-point noise and set to 0.
        """
        denoised_std = F.expr(f"if(std_score < {STDDEV_TOLERANCE}, 0, std_score)")
        return (
            self.statistics(metric)
            .withColumn("std_score", denoised_std)
            .withColumn("threshold", _score_threshold(alpha))
        )

    def judged(
        self,
        metric: str = "cosine",
        alpha: float | Column = ALPHA,
        scores: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``score``, the head's ``threshold`` and a ``recommended`` flag to each scored pair.

        Pass ``scores`` to evaluate other pairs against the same heads without affecting the thresholds.
        """
        scores = self.scores if scores is None else scores
        scores_with_stats = skew_aware_join(
            scores,
            self.statistics(metric),
            self.head_key,
            spread_by="item_id",
            bounded_by=self.index.postings,
        )
        return (
            scores_with_stats.withColumn("threshold", _score_threshold(alpha))
            .selectExpr(*scores.columns, f"{metric} AS score", "threshold")
            .withColumn(
                "recommended",
                exceeds_with_tolerance(F.col("score"), F.col("threshold")),
            )
        )

    def recommended(self, metric: str = "cosine", alpha: float = ALPHA) -> DataFrame:
        """Return all pairs that exceed their head's threshold, with no top-k limit."""
        return self.judged(metric, alpha).filter("recommended").drop("recommended")


def _score_threshold(alpha: float | Column) -> Column:
    if not isinstance(alpha, Column) and alpha < 0:
        raise ValueError(
            "alpha must not be negative, or items that share nothing would be recommended"
        )
    return F.col("mean_score") + F.col("std_score") * alpha
