"""Shared utilities for the linear text classifiers: feature hashing and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.llm.batches import lists, with_text_columns
from backshelf.llm.words import (
    classify_characters,
    code_points,
    tokenize_lowercase,
    mix64,
    split_on_whitespace,
    mark_run_starts,
    hash_windows,
)
from backshelf.operators.joins import broadcast_if_small
from backshelf.scratch import materialize

SLOT_BITS = 21
N_SLOTS = 2**SLOT_BITS
# Word prefixes of these lengths are also features, so that inflections of a word share a weight.
STEM_LENGTHS = (5, 7)
# Added to a text's feature count before normalization, so that one word in a very short text cannot dominate.
LENGTH_PRIOR = 50
SAMPLE_PARTITIONS = 16
ENTRIES_PER_STEP = 2**20


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text and one column per hash slot."""

    n_rows: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the weighted sum of each row."""
        return np.bincount(self.row, self.value * weights[self.slot], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_slots: int) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of each slot."""
        return np.bincount(self.slot, self.value * row_weights[self.row], n_slots)

    def restricted_to(self, slots: np.ndarray) -> Features:
        """Select the given slots and reindex them from 0."""
        slot_to_idx = np.full(N_SLOTS, -1, np.int32)
        slot_to_idx[slots] = np.arange(len(slots))
        selected = np.flatnonzero(slot_to_idx[self.slot] >= 0)
        return Features(
            self.n_rows,
            self.row[selected],
            slot_to_idx[self.slot[selected]].astype(np.int64),
            self.value[selected],
        )


@dataclass(frozen=True)
class SparseWeights:
    """A model's non-zero weights. There are at most ``N_SLOTS``, few enough to serialize with the tasks."""

    slots: np.ndarray
    values: np.ndarray

    def apply(self, features: Features) -> np.ndarray:
        """Return the weighted sum of each text's features."""
        return features.times(self._dense)

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(N_SLOTS, np.float32)
        dense[self.slots] = self.values
        return dense


def word_features(texts: pa.Array) -> Features:
    """Extract hashed features for lowercased words and their stems.

    Each value is the sublinear term frequency divided by the square root of the text's smoothed feature count.
    """
    text, words = tokenize_lowercase(texts)
    rows = [words.row]
    hashes = [text.hashes(words.start, words.end)]
    for length in STEM_LENGTHS:
        long_word_idx = np.flatnonzero(words.end - words.start > length)
        rows.append(words.row[long_word_idx])
        hashes.append(
            text.hashes(words.start[long_word_idx], words.start[long_word_idx] + length)
            + 1
        )
    row, slot, count = _count_hashed_features(
        np.concatenate(rows), np.concatenate(hashes)
    )
    return Features(
        len(texts), row, slot, (1 + np.log(count)) / _length_scales(row)[row]
    )


def recover_damped_counts(features: Features) -> np.ndarray:
    """Undo the length normalization of `word_features` to recover the sublinear term frequencies."""
    return (
        features.value
        * _length_scales(features.row).astype(features.value.dtype)[features.row]
    )


def shape_features(texts: pa.Array) -> Features:
    """Extract word-shape unigrams and bigrams, weighted by the square root of their relative frequency in the text.

    A shape encodes the class and case of a word's first and last characters, its approximate length, and whether it
    repeats the previous word.
    """
    text = code_points(texts)
    lower_chars = code_points(pc.utf8_lower(texts)).units
    words = split_on_whitespace(text)
    shapes = 2 * np.log2(words.end - words.start).astype(np.uint64)
    shapes += mark_run_starts(words.row, text.hashes(words.start, words.end))
    for char_idx in (words.start, words.end - 1):
        chars = text.units[char_idx]
        char_class = classify_characters(chars)
        shapes = mix64(shapes) + np.where(
            char_class > 0, 2 * char_class + (chars != lower_chars[char_idx]), chars + 8
        )
    shapes = mix64(shapes)
    row, slot, count = _count_hashed_features(
        np.tile(words.row, 2), np.append(shapes, hash_windows(shapes, words.row, 2)[0])
    )
    return Features(
        len(texts), row, slot, np.sqrt(count / np.bincount(row, count)[row])
    )


def sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows of ``doc_id`` and ``label``, deterministically by hash."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    return (
        labels.filter("doc_id IS NOT NULL")
        .orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .distinct()
    )


def collect_features(
    docs: DataFrame, sample: DataFrame, featurize: Callable[[pa.Array], Features]
) -> tuple[Features, np.ndarray]:
    """Collect a bounded sample's features and labels to the driver, in an order independent of input partitioning.

    If several texts share an ID, the lexicographically smallest is used.
    """

    def featurize_to_lists(texts: pa.Array) -> tuple:
        features = featurize(texts)
        lengths = np.bincount(features.row, minlength=len(texts))
        order = np.argsort(features.row, kind="stable")
        slots = features.slot[order].astype(np.int32)
        values = features.value[order].astype(np.float32)
        return lists(slots, lengths), lists(values, lengths)

    sampled = docs.select("doc_id", "text").join(
        broadcast_if_small(materialize(sample)), "doc_id"
    )
    by_document = sampled.repartition(SAMPLE_PARTITIONS, "doc_id").groupBy(
        "label", "doc_id"
    )
    texts = by_document.agg(F.min("text").alias("text")).sortWithinPartitions(
        "label", "doc_id"
    )
    table = (
        with_text_columns(
            texts, featurize_to_lists, "slots array<int>, values array<float>"
        )
        .drop("text")
        .toArrow()
    )
    row = np.repeat(
        np.arange(table.num_rows, dtype=np.int32),
        pc.list_value_length(table["slots"]).to_numpy(),
    )
    slot, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")
    )
    return Features(table.num_rows, row, slot, value), table["label"].to_numpy()


def select_informative_slots(
    features: Features,
    labels: np.ndarray,
    n_labels: int,
    min_g_statistic: float,
    counts: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Select slots that occur in multiple texts and whose G statistic against the labels exceeds ``min_g_statistic``.

    ``counts`` is the number of occurrences that each entry of ``features`` represents. Also returns the lift
    (observed over expected count) for each label and selected slot.
    """
    slots = np.flatnonzero(np.bincount(features.slot) > 1)
    counts = np.broadcast_to(counts, features.slot.shape)
    totals = np.zeros(n_labels * N_SLOTS)
    label_offsets = labels.astype(np.int64) * N_SLOTS
    for start in range(0, len(counts), ENTRIES_PER_STEP):
        batch = slice(start, start + ENTRIES_PER_STEP)
        np.add.at(
            totals,
            label_offsets[features.row[batch]] + features.slot[batch],
            counts[batch].astype(float),
        )
    observed = totals.reshape(n_labels, N_SLOTS)[:, slots]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    lift = np.divide(
        observed, expected, out=np.zeros(observed.shape), where=observed > 0
    )
    is_informative = (
        2 * (observed * np.log(np.where(observed > 0, lift, 1))).sum(axis=0)
        > min_g_statistic
    )
    return slots[is_informative], lift[:, is_informative]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _length_scales(row: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bincount(row) + LENGTH_PRIOR)


def _count_hashed_features(
    row: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat_idx, count = np.unique(
        row << SLOT_BITS | hashes.view(np.int64) & (N_SLOTS - 1), return_counts=True
    )
    return flat_idx >> SLOT_BITS, flat_idx & (N_SLOTS - 1), count
