"""TF-IDF vectors encoded in about three bytes per term, for searches that shuffle each vector several times.

Term ids are assigned by ascending document frequency. A packed vector stores delta-encoded term ids and term
frequencies as varints. The encoding is lossless: a term's id determines its ``idf``, and hence its exact weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.forest import build_binary_keys
from backshelf.operators.ordering import with_position
from backshelf.operators.tfidf import Corpus, TermLookup
from backshelf.scratch import materialize


@dataclass(frozen=True)
class Packing:
    """Run-length encoded ``df`` and ``idf`` by term id. A corpus of n entries has fewer than sqrt(2n) runs."""

    first_terms: np.ndarray
    df: np.ndarray
    idf: np.ndarray

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> pa.RecordBatch:
        """Decode packed vectors into ascending ``terms`` and L2-normalized ``weights``."""
        values, value_offsets = _decode_varints(
            packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
        )
        offsets = value_offsets // 2
        cumulative_deltas = np.append(0, values[::2].cumsum())
        lengths = np.diff(offsets)
        term_ids = cumulative_deltas[1:] - np.repeat(
            cumulative_deltas[offsets[:-1]], lengths
        )
        weights = (
            values[1::2]
            * self.idf[np.searchsorted(self.first_terms, term_ids, "right") - 1]
        )
        weights /= np.repeat(
            np.sqrt(np.add.reduceat(weights**2, offsets[:-1])), lengths
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, flat_values)
            for flat_values in (term_ids, weights)
        ]
        return pa.record_batch(list_arrays, ["terms", "weights"])

    def first_term_above(self, doc_freq: int) -> int:
        """Return the lowest term id whose document frequency exceeds ``doc_freq``, or the maximum int64 if none."""
        return int(
            self.first_terms[self.df > doc_freq].min(initial=np.iinfo(np.int64).max)
        )


def pack_vectors(corpus: Corpus) -> tuple[DataFrame, Packing]:
    """Return the key, attributes and ``packed`` vector of each nonzero document, and the `Packing` to decode them."""
    term_stats = corpus.idf.filter("idf > 0").select("term", "df", "idf")
    vocabulary = materialize(with_position(term_stats, ["df", "idf", "term"]))
    runs = (
        vocabulary.groupBy("df", "idf")
        .agg(F.expr("min(pos) AS pos"))
        .toArrow()
        .sort_by("pos")
    )
    metadata = corpus.documents.select(corpus.key, *corpus.attributes)
    packed = (
        TermLookup(vocabulary)
        .join(corpus.term_counts(*corpus.attributes), "inner", corpus.key)
        .groupBy(*metadata.columns)
        .agg(F.expr("sort_array(collect_list(struct(pos, tf))) AS entries"))
        .mapInArrow(
            _pack_batches, f"{metadata.schema.toNullable().toDDL()}, packed binary"
        )
    )
    return packed, Packing(*(runs[name].to_numpy() for name in ("pos", "df", "idf")))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_ids, term_counts = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        lengths = batch["entries"].value_lengths().to_numpy()
        row_starts = lengths.cumsum() - lengths
        deltas = np.diff(term_ids, prepend=0)
        deltas[row_starts] = term_ids[row_starts]
        packed = _encode_varints(
            np.column_stack([deltas, term_counts]).ravel(), 2 * row_starts
        )
        yield batch.drop_columns(["entries"]).append_column("packed", packed)


def _encode_varints(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    """Encode each row's integers as one binary value of LEB128 varints (low bits first, high bit for continuation)."""
    byte_widths = np.searchsorted(128 ** np.arange(1, 9), values, "right") + 1
    end_offsets = byte_widths.cumsum()
    byte_positions = np.arange(byte_widths.sum()) - np.repeat(
        end_offsets - byte_widths, byte_widths
    )
    data = (np.repeat(values, byte_widths) >> 7 * byte_positions).astype(np.uint8) | 128
    data[end_offsets - 1] &= 127
    return build_binary_keys(data, np.add.reduceat(byte_widths, row_starts))


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat integer array and the offsets that delimit each row."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    last_byte_idx = np.flatnonzero(data < 128)
    values = data[last_byte_idx].astype(np.int64)
    byte_widths = np.diff(last_byte_idx, prepend=-1)
    for bytes_read in range(1, byte_widths.max(initial=0)):
        pending_idx = np.flatnonzero(byte_widths > bytes_read)
        values[pending_idx] = (values[pending_idx] << 7) | (
            data[last_byte_idx[pending_idx] - bytes_read] & 127
        )
    return values, np.searchsorted(last_byte_idx, offsets - offsets[0])
