"""Queries that run each training-data operator with its standard settings, as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.llm.decontamination import Decontaminator
from backshelf.llm.html_text import render_pages
from backshelf.llm.jaccard import JaccardJoin
from backshelf.llm.labels import (
    IS_HELD_OUT,
    train_grade_model,
    train_ratio_model,
    train_toxicity_model,
)
from backshelf.llm.line_dedup import dedup_lines
from backshelf.llm.packing import pack_documents
from backshelf.llm.sharding import shuffle_into_shards
from backshelf.llm.tables import load_table


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and a hash of each remaining text."""
    deduplicated = dedup_lines(load_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a uniform shuffle into 16 shards balanced by row count, with text sizes and checksums."""
    return shuffle_into_shards(
        load_table(spark, data_dir, "documents"), n_shards=16
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        load_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different slot values."""
    return (
        Decontaminator()
        .flag(_load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark"))
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _load_texts(spark, data_dir)
    scored = train_toxicity_model(docs, load_table(spark, data_dir, "labels")).score(
        docs
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def rendered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's URL, title and visible text, preserving its layout."""
    return render_pages(load_table(spark, data_dir, "pages")).drop("html")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(_load_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being at least well-formed, and keep/drop decision."""
    docs = _load_texts(spark, data_dir)
    return (
        train_grade_model(docs, load_table(spark, data_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, trusted-to-raw likelihood ratio, and whether it passes both filters."""
    docs = _load_texts(spark, data_dir)
    return (
        train_ratio_model(docs, load_table(spark, data_dir, "labels"))
        .judge(docs)
        .drop("text")
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
