"""Train the classifiers from a label table: ``doc_id``, plus ``quality`` and ``toxic`` (each 0, 1 or null).

A deterministic 25% of the IDs is held out for evaluation, and no model is trained on their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.grading import GradeModel, fit_grade_model
from backshelf.llm.likelihood_ratio import RatioModel, fit_ratio_model
from backshelf.llm.toxicity import ToxicityModel, fit_toxicity_model
from backshelf.operators.joins import broadcast_if_small

IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the documents labelled toxic as positives. The other labels only help estimate the class prior."""
    train_labels = labels.filter(f"NOT {IS_HELD_OUT}")
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity_model(docs, train_labels.filter("toxic = 1"), prior)


def train_grade_model(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Train a model with three grades: 0 (low quality), 1 (well-formed but toxic) and 2 (well-formed, non-toxic)."""
    ratings = labels.selectExpr(
        "doc_id", "if(quality = 0, 0, quality + 1 - toxic) AS grade"
    )
    return fit_grade_model(docs, ratings.filter(f"NOT {IS_HELD_OUT}"), n_grades=3)


def train_ratio_model(docs: DataFrame, labels: DataFrame) -> RatioModel:
    """Train a likelihood-ratio model that compares the documents labelled high quality with the whole corpus."""
    trusted_ids = labels.filter(f"NOT {IS_HELD_OUT} AND quality = 1").select("doc_id")
    return fit_ratio_model(
        docs, docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    )
