"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Handling of nulls, empty or long texts
and duplicate rows is defined by each stage's underlying operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backshelf.llm.decontamination import Decontaminator
from backshelf.llm.jaccard import JaccardJoin
from backshelf.llm.labels import train_toxicity_model
from backshelf.llm.line_dedup import filter_duplicate_lines
from backshelf.llm.packing import pack_documents
from backshelf.llm.stages import run_stages
from backshelf.llm.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier from the labeled positives in ``docs`` and drop the documents it flags."""
    return train_toxicity_model(
        docs, load_table(spark, sf_dir, "labels")
    ).keep_harmless(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, drop documents left blank, and recompute ``n_chars``."""
    return filter_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a leaked benchmark item."""
    return Decontaminator().keep_clean(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return run_stages(load_table(spark, sf_dir, "documents"), STAGES, sf_dir)
