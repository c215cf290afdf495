"""Quality filter based on a document's likelihood under a trusted corpus relative to the raw corpus.

Both are modelled as multinomials over hashed n-grams (Xie et al., "Data selection for language models via importance
resampling", 2023). Instead of resampling, this module applies a fixed threshold to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.batches import (
    prepare_text_column,
    iter_text_slices,
    with_text_columns,
)
from backshelf.llm.text_statistics import with_text_statistics
from backshelf.llm.words import (
    GOLDEN,
    code_points,
    group_indices,
    split_on_whitespace,
    hash_windows,
)

BUCKET_BITS = 16
N_BUCKETS = 2**BUCKET_BITS
CODE_POINT_BITS = 21


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratio of the probability in the trusted corpus to the probability in the raw corpus."""

    log_ratios: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the mean log ratio over all n-grams in the text, or 0 if the text is null or empty."""

        def score_texts(texts: pa.Array) -> tuple:
            row_idx, buckets = _hash_ngrams_to_buckets(texts)
            n_ngrams = np.bincount(row_idx, minlength=len(texts))
            return (
                np.bincount(row_idx, self.log_ratios[buckets], len(texts))
                / np.maximum(n_ngrams, 1),
            )

        return with_text_columns(docs, score_texts, "log_ratio double")

    def judge(self, docs: DataFrame, min_log_ratio: float = -0.4) -> DataFrame:
        """Add the text statistics, ``log_ratio`` and ``kept`` (the base rule passes and the ratio meets the threshold).

        High-quality text scores about 0 when the raw corpus is also high quality, so the threshold is negative. By
        default, a text is rejected if its typical n-gram is over 1.5 times as likely in the raw corpus. The threshold
        is inclusive. No rows are dropped, identical texts get the same result, and null or empty texts fail the base
        rule.
        """
        scored = self.score(with_text_statistics(docs))
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )


def fit_ratio_model(
    raw: DataFrame, trusted: DataFrame, pseudo_count: float = 1.0
) -> RatioModel:
    """Fit the model from the n-gram counts of ``text`` in both DataFrames. Duplicate rows are counted each time.

    For smoothing, ``pseudo_count`` is added to each trusted count, and a proportional amount to each raw count. An
    unseen bucket therefore has a ratio of 1 regardless of corpus sizes, as does every bucket if either input is empty.
    """
    raw_counts = count_ngrams_by_bucket(raw)
    trusted_counts = count_ngrams_by_bucket(trusted)
    if not raw_counts.any():
        return RatioModel(np.zeros(N_BUCKETS))
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return RatioModel(
        np.log(trusted_counts + pseudo_count) - np.log(expected_counts + pseudo_count)
    )


def count_ngrams_by_bucket(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in each hash bucket, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                totals += np.bincount(
                    _hash_ngrams_to_buckets(texts)[1], minlength=N_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select(prepare_text_column(docs).alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), N_BUCKETS
    )


def _hash_ngrams_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every word unigram, word bigram and character trigram."""
    text = code_points(texts)
    words = split_on_whitespace(text)
    unigrams = text.hashes(words.start, words.end)
    bigrams, is_bigram = hash_windows(unigrams, words.row, 2)
    chars = text.units.astype(np.uint64)
    char_row_idx = group_indices(np.diff(text.offsets))
    is_trigram = char_row_idx[:-2] == char_row_idx[2:]
    trigrams = (
        (chars[:-2] << CODE_POINT_BITS | chars[1:-1]) << CODE_POINT_BITS | chars[2:]
    ) * GOLDEN
    trigrams = (trigrams ^ trigrams >> 32) * GOLDEN
    row_idx = np.concatenate(
        [words.row, words.row[is_bigram], char_row_idx[2:][is_trigram]]
    )
    hashes = np.concatenate([unigrams, bigrams[is_bigram], trigrams[is_trigram]])
    return row_idx, (hashes >> (64 - BUCKET_BITS)).view(np.int64)
