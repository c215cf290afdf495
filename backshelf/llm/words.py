"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

OTHER, LETTER, DIGIT, IDEOGRAPH = range(4)
# Kana and the CJK ideographs, which are written without spaces.
CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)


class Spans(NamedTuple):
    """Ordered spans of the concatenated texts, each with the row index of its text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TextBuffer(NamedTuple):
    """Concatenated texts, as bytes or code points. Text ``i`` is ``units[offsets[i]:offsets[i + 1]]``."""

    units: np.ndarray
    offsets: np.ndarray

    def runs(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of a single non-zero class within each text. Each ideograph is its own run."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == IDEOGRAPH)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        start = boundaries[nonzero_runs]
        return Spans(
            group_indices(np.diff(np.searchsorted(start, self.offsets))),
            start,
            boundaries[nonzero_runs + 1],
        )

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        n_bytes = (end - start) * self.units.itemsize
        n_chunks = np.maximum((n_bytes + 7) >> 3, 1)
        chunk_ends = np.cumsum(n_chunks)
        chunk_idx = positions_in_group(n_chunks)
        chunks = uint64_view[
            np.repeat(start * self.units.itemsize, n_chunks) + 8 * chunk_idx
        ]
        chunks[chunk_ends - 1] &= LOW_BYTE_MASKS[n_bytes - 8 * (n_chunks - 1)]
        sums = np.add.reduceat(
            mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN), chunk_ends - n_chunks
        )
        return mix64(sums + n_bytes.astype(np.uint64))


def utf8_bytes(texts: pa.LargeStringArray) -> TextBuffer:
    """Return a zero-copy view of the texts' UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.LargeStringArray) -> TextBuffer:
    """Decode the texts into Unicode code points."""
    utf32_bytes = utf8_bytes(texts).units.tobytes().decode().encode("utf-32-le")
    return TextBuffer(
        np.frombuffer(utf32_bytes, np.uint32),
        np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy())),
    )


def split_on_whitespace(buffer: TextBuffer) -> Spans:
    """Return the spans of tokens separated by ASCII whitespace."""
    is_word = (buffer.units != 0x20) & ((buffer.units < 0x09) | (buffer.units > 0x0D))
    return buffer.runs(is_word.view(np.uint8))


def classify_characters(chars: np.ndarray) -> np.ndarray:
    """Classify each code point as ``LETTER``, ``DIGIT``, ``IDEOGRAPH`` or ``OTHER``."""
    alphabet = np.arange(chars.max(initial=0) + 1, dtype=np.uint32).view("U1")
    classes = (
        np.char.isalpha(alphabet) * LETTER + np.char.isdigit(alphabet) * DIGIT
    ).astype(np.uint8)
    cjk_classes = classes[CJK_CODE_POINT_RANGE[0] : CJK_CODE_POINT_RANGE[1] + 1]
    cjk_classes[cjk_classes == LETTER] = IDEOGRAPH
    return classes.take(chars)


def tokenize_lowercase(texts: pa.LargeStringArray) -> tuple[TextBuffer, Spans]:
    """Return the lowercased texts, with code point offsets preserved, and their runs of letters or of digits."""
    buffer = code_points(pc.utf8_lower(texts))
    return buffer, buffer.runs(classify_characters(buffer.units))


def hash_windows(
    hashes: np.ndarray, row_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash sliding windows of ``width`` words, truncated at the end of each text, and flag the full windows."""
    windows = hashes.copy()
    is_full = np.ones(len(hashes), bool)
    for offset in range(1, width):
        is_full[-offset:] = False
        is_full[:-offset] = row_idx[offset:] == row_idx[:-offset]
        windows *= GOLDEN
        windows[:-offset] += hashes[offset:] * is_full[:-offset]
    return mix64(windows), is_full


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_group(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the lengths of consecutive groups."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any column."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
