"""Cosine similarity search across a corpus without scoring all document pairs.

Identical vectors are deduplicated into a single point, and point-level scores are joined back to the documents.
The exact similarity join scores points that share a `signatures` bucket. The top-k search uses an LSH `forest`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backshelf.functions.numeric import hash_columns, round_score
from backshelf.operators.forest import (
    build_binary_keys,
    expand_neighbours_to_members,
    search_forest,
)
from backshelf.operators.joins import skew_aware_join
from backshelf.operators.packed_vectors import Packing, pack_vectors
from backshelf.operators.partial_sums import choose_partition_count
from backshelf.operators.signatures import close_pairs
from backshelf.operators.sparse_rows import SparseRows
from backshelf.operators.tfidf import Corpus
from backshelf.scratch import materialize

# Subtracted from thresholds so that rounding error cannot prune a qualifying pair.
SCORE_TOLERANCE = 1e-6
TERMS_PER_PRODUCT = 2048
# Number of leading sort key positions that use four bytes. Few terms can follow that prefix, so the rest use one.
WIDE_PLACES = 2


@dataclass(frozen=True)
class _Points:
    """Deduplicated vectors: ``members`` maps documents to points, and ``vectors`` holds each ``packed`` vector."""

    members: DataFrame
    vectors: DataFrame
    packing: Packing

    @classmethod
    def of(cls, corpus: Corpus) -> _Points:
        packed, packing = pack_vectors(corpus)
        documents = materialize(packed)
        digest = hash_columns("packed").alias("digest")
        vectors = materialize(
            documents.select("packed")
            .distinct()
            .repartition(choose_partition_count(documents), "packed")
            .sortWithinPartitions(digest)
            .select(F.monotonically_increasing_id().alias("point_id"), "packed")
        )
        item_digests = documents.select("item_id", *corpus.attributes, digest)
        point_ids = vectors.select(digest, "point_id")
        members = skew_aware_join(
            item_digests, point_ids, "digest", spread_by="item_id"
        )
        return cls(materialize(members.drop("digest")), vectors, packing)

    def with_self_pairs(self, scored_pairs: DataFrame) -> DataFrame:
        """Add a self-pair for each point to represent pairs of documents with identical vectors."""
        self_pairs = self.vectors.selectExpr(
            "point_id", "point_id AS other_point_id", "1D AS score"
        )
        return materialize(scored_pairs.unionByName(self_pairs))


def find_similar_pairs(corpus: Corpus, min_score: float = 0.8) -> DataFrame:
    """Return all document pairs with cosine similarity of at least ``min_score``. The result is exact.

    Each pair appears once, in either order, with ``item_id`` and its attributes, the same columns prefixed with
    ``other_``, and ``score``.
    """
    points = _Points.of(corpus)
    threshold = _relax_threshold(min_score)
    scored_pairs = close_pairs(points.vectors, points.packing, threshold)
    similar_pairs = points.with_self_pairs(
        scored_pairs.where(round_score("score") >= min_score)
    )

    members = points.members.select("point_id", "item_id", *corpus.attributes)
    pairs_with_items = skew_aware_join(
        members, similar_pairs, "point_id", spread_by="item_id"
    )
    return (
        skew_aware_join(
            pairs_with_items,
            _add_other_prefix(members),
            "other_point_id",
            spread_by="item_id",
            bounded_by=points.members,
        )
        .where("point_id != other_point_id OR item_id < other_item_id")
        .drop("point_id", "other_point_id")
    )


def find_nearest_neighbours(
    corpus: Corpus, k: int = 5, min_score: float = 0.5
) -> DataFrame:
    """Return up to ``k`` neighbours per document as ``item_id``, ``neighbour_id``, ``place`` and ``score``.

    Scores are exact and use all terms, but the search is approximate. It runs until it stops finding neighbours
    scoring at least ``min_score``; lower-scoring neighbours are included on a best-effort basis.
    """
    points = _Points.of(corpus)
    threshold = _relax_threshold(min_score)
    sort_key_fn = partial(_weighted_minhash_keys, packing=points.packing)
    score_fn = partial(_pairwise_cosines, packing=points.packing)
    point_neighbours = search_forest(
        points.vectors, "point_id", sort_key_fn, score_fn, k, threshold, close_only=True
    )
    neighbours = expand_neighbours_to_members(
        points.members,
        "item_id",
        points.with_self_pairs(point_neighbours.drop("place")),
        k,
    )
    return neighbours.withColumnRenamed("other_id", "neighbour_id")


def _relax_threshold(min_score: float) -> float:
    if not SCORE_TOLERANCE < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    return min_score - SCORE_TOLERANCE


def _weighted_minhash_keys(
    points: pa.RecordBatch, tree: int, packing: Packing
) -> pa.Array:
    """Build weighted MinHash keys by sorting each vector's terms by exponential draws with squared weights as rates.

    Within a tree, a term has the same hash in all vectors. The probability that two keys match at each successive
    position is therefore roughly the fraction of weight that the vectors share.
    """
    vectors = packing.unpack(points["packed"])
    terms = vectors["terms"].flatten().to_numpy()
    lengths = vectors["terms"].value_lengths().to_numpy()
    term_hashes = pd.util.hash_array(
        terms ^ np.random.default_rng(tree).integers(2**63)
    )
    exponential_draws = (
        -np.log(((term_hashes >> 11) + 1) / 2**53)
        / vectors["weights"].flatten().to_numpy() ** 2
    )
    order = np.lexsort((exponential_draws, np.repeat(np.arange(len(lengths)), lengths)))
    positions = np.arange(len(terms)) - np.repeat(lengths.cumsum() - lengths, lengths)
    byte_mask = (positions < WIDE_PLACES)[:, None] | (np.arange(4) == 0)
    key_bytes = term_hashes[order].astype(np.uint32).view(np.uint8)[byte_mask.ravel()]
    return build_binary_keys(key_bytes, lengths + 3 * np.minimum(lengths, WIDE_PLACES))


def _pairwise_cosines(block: pa.Table, packing: Packing) -> np.ndarray:
    """Return pairwise dot products of a block's unit vectors over their shared terms, or NaN where not positive."""
    vectors = SparseRows(pa.table(packing.unpack(block["packed"])))
    is_shared = np.bincount(vectors.columns) > 1
    shared_entries = np.flatnonzero(is_shared[vectors.columns])
    chunk_ids, col_idx = np.divmod(
        np.cumsum(is_shared)[vectors.columns[shared_entries]] - 1, TERMS_PER_PRODUCT
    )
    dot_products = np.zeros((vectors.n_rows, vectors.n_rows))
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        dense = np.zeros((vectors.n_rows, col_idx[in_chunk].max() + 1))
        dense[vectors.rows[shared_entries[in_chunk]], col_idx[in_chunk]] = (
            vectors.weights[shared_entries[in_chunk]]
        )
        dot_products += dense @ dense.T
    return np.where(dot_products > 0, dot_products, np.nan)


def _add_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude_cols else f"other_{name}" for name in df.columns)
    )
