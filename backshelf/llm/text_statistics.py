"""Length, symbol and repetition statistics for texts, and the base rule of the quality filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from backshelf.llm.batches import with_text_columns
from backshelf.llm.words import (
    TextBuffer,
    mix64,
    split_on_whitespace,
    mark_run_starts,
    utf8_bytes,
    hash_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean"
)


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    r"""Add statistics columns computed over each full text, with words split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines, split on ``\n``, that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated trigrams

    All counts are zero for a null or empty text. No rows are filtered out.
    """

    def compute_statistics(texts: pa.Array) -> tuple:
        text = utf8_bytes(texts)
        words = split_on_whitespace(text)
        n_words = np.bincount(words.row, minlength=len(texts))
        word_bytes = np.bincount(words.row, words.end - words.start, len(texts)).astype(
            np.int64
        )
        word_chars = word_bytes - _count_per_text(text, text.units & 0xC0 == 0x80)
        n_symbols = _count_per_text(
            text, np.isin(text.units, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
        )

        lines = text.runs((text.units != ord("\n")).view(np.uint8))
        has_word = np.searchsorted(words.start, lines.start) < np.searchsorted(
            words.start, lines.end
        )
        is_duplicate, _ = _mark_duplicates(
            lines.row, text.hashes(lines.start, lines.end)
        )
        n_dup_lines = np.bincount(
            lines.row[is_duplicate & has_word], minlength=len(texts)
        )

        windows, is_full = hash_windows(
            text.hashes(words.start, words.end), words.row, REPEAT_WINDOW
        )
        repeat_starts = np.flatnonzero(
            _mark_duplicates(words.row, windows)[1] & is_full
        )
        is_covered = np.zeros(len(windows), bool)
        is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        n_repeat_words = np.bincount(words.row[is_covered], minlength=len(texts))

        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed

    return with_text_columns(docs, compute_statistics, STATISTICS_SCHEMA)


def _count_per_text(text: TextBuffer, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), text.offsets))


def _mark_duplicates(
    row: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a text: all occurrences but one, and all occurrences."""
    keys = hashes + mix64(row.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~mark_run_starts(keys[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_idx]] = True
    is_repeated = is_duplicate.copy()
    is_repeated[order[duplicate_idx - 1]] = True
    return is_duplicate, is_repeated
