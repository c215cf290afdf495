"""All-pairs cosine similarity search over unit vectors using prefix filtering.

A vector's terms are sorted by ascending document frequency. A term's *suffix norm* (the ``reach`` column) is the L2
norm of the vector from that term onward. The cosine similarity of two vectors is at most the product of their suffix
norms at their rarest shared term (the prefix bound of Bayardo, Ma and Srikant, 2007, in the L2 form of Anastasiu and
Karypis, 2014). A vector is therefore indexed only by terms whose suffix norm meets the similarity threshold, ``bar``.

The bucket of a frequent term would still grow with the corpus, so it is split. Two vectors in that bucket either
share no other term or have a second shared term, to which the same bound applies.

Candidate pairs far outnumber similar pairs, so neither the candidates nor the buckets are shuffled. Instead, terms are
assigned to logical partitions (the ``part`` column), each packed vector is replicated to the partitions of its prefix
terms, and each partition scores its own buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.operators.joins import skew_aware_join
from backshelf.operators.packed_vectors import Packing
from backshelf.scratch import materialize_with

# Buckets for terms at or below this document frequency are small enough to leave unsplit.
RARE_DOC_FREQ = 16
# Vectors with more terms than this would generate too many term pairs, so they are matched in the unsplit buckets.
MAX_SPLIT_TERMS = 1000
# Approximate number of entries per slice when reading vectors and generating signatures.
SLICE_ROWS = 100_000
# Target packed bytes per logical partition. Partitions larger than one block are split into tiles of two blocks each.
BYTES_PER_PARTITION = 600_000
BLOCK_BYTES = 2_400_000
BYTES_PER_TASK = 16_000_000

# Returns a boolean mask of the terms that belong to a logical partition.
_PartitionFilter = Callable[[np.ndarray], np.ndarray]


def close_pairs(vectors: DataFrame, packing: Packing, bar: float) -> DataFrame:
    """Return all pairs of ``packed`` vectors whose cosine similarity (``score``) is at least the threshold ``bar``.

    Each pair appears once, with ``point_id`` less than ``other_point_id``.
    """
    prefixed_vectors, totals = materialize_with(
        vectors.select("point_id", "packed").mapInArrow(
            partial(_with_prefixes, packing=packing, bar=bar),
            "point_id bigint, packed binary, prefix array<bigint>",
        ),
        n_bytes="coalesce(sum(bigint(size(prefix)) * length(packed)), 0)",
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, totals["n_bytes"] // BYTES_PER_PARTITION)
    partition_ids_expr = (
        f"array_distinct(transform(prefix, term -> term % {n_partitions}))"
    )
    replicas = prefixed_vectors.selectExpr(
        "point_id", "packed", f"explode({partition_ids_expr}) AS part"
    )
    partition_sizes = replicas.groupBy("part").agg(
        F.expr("sum(length(packed)) AS n_bytes")
    )
    block_counts, totals = materialize_with(
        partition_sizes.selectExpr("*", f"ceil(n_bytes / {BLOCK_BYTES}) AS n_blocks"),
        tile_bytes="coalesce(sum(n_bytes * n_blocks), 0)",
    )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score_tile(
            pa.Table.from_batches(list(batches)), packing, bar, n_partitions
        )

    tile_key = ["part", "low_block", "high_block"]
    return (
        skew_aware_join(replicas, block_counts, "part", spread_by="point_id")
        .selectExpr(
            "*",
            "pmod(xxhash64(point_id), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS mate",
        )
        .selectExpr(
            *replicas.columns,
            "block",
            "least(block, mate) AS low_block",
            "greatest(block, mate) AS high_block",
        )
        .repartition(max(n_cores, totals["tile_bytes"] // BYTES_PER_TASK), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            score_tile, "point_id bigint, other_point_id bigint, score double"
        )
        .groupBy("point_id", "other_point_id")
        .agg(F.expr("max(score) AS score"))
    )


def _with_prefixes(
    batches: Iterator[pa.RecordBatch], packing: Packing, bar: float
) -> Iterator[pa.RecordBatch]:
    """Add a ``prefix`` column with each vector's terms whose suffix norm is at least ``bar``."""
    for batch in batches:
        for chunk in _slice_by_size(pc.binary_length(batch["packed"]).to_numpy()):
            vectors = packing.unpack(batch["packed"][chunk])
            rows = vectors["terms"].value_parent_indices().to_numpy()
            sq_weights = vectors["weights"].values.to_numpy() ** 2
            prefix_idx = np.flatnonzero(
                rows + 1 - (sq_weights.cumsum() - sq_weights) >= bar**2
            )
            offsets = np.searchsorted(rows[prefix_idx], np.arange(vectors.num_rows + 1))
            prefixes = pa.ListArray.from_arrays(
                offsets, vectors["terms"].values.take(prefix_idx)
            )
            yield batch[chunk].append_column("prefix", prefixes)


def _score_tile(
    tile: pa.Table, packing: Packing, bar: float, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs between a tile's two blocks whose rarest shared term belongs to its partition."""
    ids = tile["point_id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    partition_id = tile["part"][0].as_py()
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]

    def is_in_partition(terms: np.ndarray) -> np.ndarray:
        return terms % n_partitions == partition_id

    vectors = packing.unpack(tile["packed"])
    rows = vectors["terms"].value_parent_indices().to_numpy()
    offsets = vectors["terms"].offsets.to_numpy()
    terms = vectors["terms"].values.to_numpy()
    weights = vectors["weights"].values.to_numpy()
    sizes = np.diff(offsets)
    n_terms = int(terms.max()) + 1
    n_rare = np.bincount(
        rows[terms < packing.first_term_above(RARE_DOC_FREQ)], minlength=len(ids)
    )
    indexed_vectors = vectors.append_column("point_id", pa.array(np.arange(len(ids))))
    signatures = list(
        _generate_signatures(
            [indexed_vectors.append_column("n_rare", pa.array(n_rare))],
            bar,
            is_in_partition,
        )
    )
    if not signatures:
        return
    entry_keys = rows * n_terms + terms
    for left, right in _generate_candidate_pairs(
        pa.Table.from_batches(signatures), len(ids), n_terms, bar
    ):
        in_tile = is_diagonal | (block_ids[left] != block_ids[right])
        ordered_pairs = np.where(
            sizes[left] <= sizes[right], [left, right], [right, left]
        )[:, in_tile]
        for chunk in _slice_by_size(sizes[ordered_pairs[0]]):
            shorter, longer = ordered_pairs[:, chunk]
            pair_idx, entry_idx = _expand_ranges(offsets[shorter], sizes[shorter])
            lookup_keys = longer[pair_idx] * n_terms + terms[entry_idx]
            match_idx = np.searchsorted(entry_keys, lookup_keys, "right") - 1
            pair_idx, entry_idx, match_idx = np.stack([pair_idx, entry_idx, match_idx])[
                :, entry_keys[match_idx] == lookup_keys
            ]
            scores = np.bincount(
                pair_idx, weights[entry_idx] * weights[match_idx], len(shorter)
            )
            rarest_shared = terms[
                entry_idx[np.searchsorted(pair_idx, np.arange(len(shorter)))]
            ]
            similar_idx = np.flatnonzero(
                (scores >= bar) & is_in_partition(rarest_shared)
            )
            if len(similar_idx):
                low_ids, high_ids = np.sort(
                    [ids[shorter[similar_idx]], ids[longer[similar_idx]]], axis=0
                )
                yield pa.record_batch(
                    {
                        "point_id": low_ids,
                        "other_point_id": high_ids,
                        "score": scores[similar_idx],
                    }
                )


def _generate_candidate_pairs(
    signatures: pa.Table, n_rows: int, n_terms: int, bar: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row pairs that share a bucket and whose similarity upper bound there is at least ``bar``.

    This is a self-join on the bucket key, with the ``is_host`` signatures as the build side.
    """
    # Keep each row's signatures contiguous so that most duplicate pairs fall into the same chunk.
    signatures = signatures.sort_by("point_id")
    rows, weights, suffix_norms, is_build_side = (
        signatures[name].to_numpy()
        for name in ("point_id", "weight", "reach", "is_host")
    )
    bucket_keys = (
        signatures["first_term"].to_numpy() * (n_terms + 1)
        + signatures["second_term"].fill_null(n_terms).to_numpy()
    )
    residual_norms = np.sqrt(np.maximum(suffix_norms**2 - weights**2, 0))
    sorted_build_idx = np.flatnonzero(is_build_side)[
        np.argsort(bucket_keys[is_build_side])
    ]
    match_starts = np.searchsorted(bucket_keys[sorted_build_idx], bucket_keys)
    n_matches = (
        np.searchsorted(bucket_keys[sorted_build_idx], bucket_keys, "right")
        - match_starts
    )
    for chunk in _slice_by_size(n_matches):
        probe_idx, match_idx = _expand_ranges(match_starts[chunk], n_matches[chunk])
        probe_idx = probe_idx + chunk.start
        build_idx = sorted_build_idx[match_idx]
        # Upper bound on cosine similarity, assuming the bucket's terms are the pair's rarest shared terms.
        upper_bound = (
            weights[probe_idx] * weights[build_idx]
            + residual_norms[probe_idx] * residual_norms[build_idx]
        )
        is_candidate = (
            (rows[probe_idx] < rows[build_idx]) | ~is_build_side[probe_idx]
        ) & (upper_bound >= bar)
        yield np.divmod(
            pd.unique(
                rows[probe_idx[is_candidate]] * n_rows + rows[build_idx[is_candidate]]
            ),
            n_rows,
        )


def _generate_signatures(
    batches: Iterator[pa.RecordBatch],
    bar: float,
    partition_filter: _PartitionFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and bucket, with the ``weight`` and suffix norm (``reach``) of the bucket's terms.

    Input batches have ``point_id``, ``terms`` in ascending document frequency, L2-normalized ``weights``, and
    ``n_rare``, the number of terms whose buckets need no splitting. Any two vectors with a cosine similarity of at
    least ``bar`` share a bucket in which at least one has ``is_host`` set. ``partition_filter`` selects buckets by
    ``first_term``.
    """
    for batch in batches:
        for chunk in _slice_by_size(batch["terms"].value_lengths().to_numpy()):
            for signatures in _generate_batch_signatures(
                batch[chunk], bar**2, partition_filter
            ):
                yield from pa.table(signatures).to_batches(SLICE_ROWS)


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by ``starts`` and ``sizes`` into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (sizes.cumsum() - sizes))[range_idx],
    )


def _slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's first element, is at most `SLICE_ROWS`."""
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // SLICE_ROWS)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def _generate_batch_signatures(
    batch: pa.RecordBatch,
    sq_threshold: float,
    partition_filter: _PartitionFilter | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures for one batch, operating on flattened vector entries and squared norms."""
    rows = batch["terms"].value_parent_indices().to_numpy()
    terms = batch["terms"].flatten().to_numpy()
    sq_weights = batch["weights"].flatten().to_numpy() ** 2
    sizes = np.bincount(rows, minlength=batch.num_rows)
    positions = np.arange(len(rows)) - (sizes.cumsum() - sizes)[rows]
    # Vectors have unit norm, so the cumulative sum of squared weights runs from r to r + 1 over vector r.
    exclusive_cumsum = sq_weights.cumsum() - sq_weights
    is_split = (positions >= batch["n_rare"].to_numpy()[rows]) & (
        sizes[rows] <= MAX_SPLIT_TERMS
    )
    sq_suffix_norms = rows + 1 - exclusive_cumsum

    def build_signatures(
        first_idx, second_terms, sq_weight, sq_suffix_norm, is_build_side
    ) -> pa.RecordBatch:
        columns = {
            "point_id": batch["point_id"].take(rows[first_idx]),
            "first_term": terms[first_idx],
            "second_term": second_terms,
            "weight": np.sqrt(sq_weight),
            "reach": np.sqrt(sq_suffix_norm),
            "is_host": np.broadcast_to(is_build_side, len(first_idx)).copy(),
        }
        return pa.record_batch(columns)

    prefix_idx = np.flatnonzero(sq_suffix_norms >= sq_threshold)
    if partition_filter:
        prefix_idx = prefix_idx[partition_filter(terms[prefix_idx])]
    yield build_signatures(
        prefix_idx,
        pa.nulls(len(prefix_idx), pa.int64()),
        sq_weights[prefix_idx],
        sq_suffix_norms[prefix_idx],
        ~is_split[prefix_idx],
    )

    split_idx = prefix_idx[is_split[prefix_idx]]
    singleton_idx = split_idx[sq_weights[split_idx] >= sq_threshold]
    yield build_signatures(
        singleton_idx,
        terms[singleton_idx],
        sq_weights[singleton_idx],
        sq_weights[singleton_idx],
        True,
    )

    max_second_cumsum = (
        rows[split_idx] + 1 - np.maximum(sq_threshold - sq_weights[split_idx], 0)
    )
    ends = np.minimum(
        np.searchsorted(exclusive_cumsum, max_second_cumsum, "right"),
        np.searchsorted(rows, rows[split_idx], "right"),
    )
    n_second_terms = np.maximum(ends - split_idx - 1, 0)
    for chunk in _slice_by_size(n_second_terms):
        counts = n_second_terms[chunk]
        first_idx = np.repeat(split_idx[chunk], counts)
        second_idx = (
            first_idx
            + 1
            + np.arange(len(first_idx))
            - np.repeat(counts.cumsum() - counts, counts)
        )
        yield build_signatures(
            first_idx,
            terms[second_idx],
            sq_weights[first_idx] + sq_weights[second_idx],
            sq_weights[first_idx] + sq_suffix_norms[second_idx],
            True,
        )
