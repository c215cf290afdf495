"""Set similarity join within one tile: prefix filtering under multiple global orderings, then exact verification.

Under any global token ordering, two sets that meet the Jaccard threshold ``t`` share a token among the first
``n - ceil(t * n) + 1`` of each. This holds for every ordering, so a pair must pass under all of them (Rong et al.,
"Efficient and scalable processing of string similarity join", 2013). Each ordering here starts with the shingles
exclusive to one set, which only need to be counted, and continues by frequency class. Orderings differ within a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from backshelf.llm.shingles import HASH_BITS
from backshelf.llm.words import mix64, positions_in_group, group_indices

TOKENS_PER_PRODUCT = 2048


class Tile:
    """A bounded batch of sets, built from rows of ``set_id``, ``n_shingles``, ``tokens`` and ``prefix_length``."""

    def __init__(self, table: pa.Table, threshold: Fraction, n_orders: int):
        self._threshold = threshold
        self._n_orders = n_orders
        self._set_id = table["set_id"].to_numpy()
        self._size = table["n_shingles"].to_numpy()
        tokens = table["tokens"].combine_chunks()
        self._length = tokens.value_lengths().to_numpy()
        self._start = np.cumsum(self._length) - self._length
        self._row = group_indices(self._length)
        self._in_prefix = (
            positions_in_group(self._length)
            < table["prefix_length"].to_numpy()[self._row]
        )
        self._vocabulary, self._codes = np.unique(
            tokens.flatten().to_numpy().view(np.uint64), return_inverse=True
        )

    def candidates(self) -> np.ndarray:
        """Return an upper-triangular mask of the pairs that pass the size filter and every prefix filter."""
        passes_size_filter = self._reaches(self._length[:, None], self._size[None, :])
        is_candidate = np.triu(passes_size_filter & passes_size_filter.T, 1)
        for ordering in range(self._n_orders):
            if is_candidate.any():
                is_candidate &= self._prefixes_meet(ordering)
        return is_candidate

    def every_link(self) -> pa.Table:
        """Return all pairs of sets ``a`` and ``b`` that meet the threshold, with their ``jaccard`` similarity."""
        similarity = np.zeros((len(self._size), len(self._size)))
        for row, neighbors, jaccard in self._verified(self._set_id):
            similarity[row, neighbors] = jaccard
        a, b = np.nonzero(similarity)
        return pa.table(
            {"a": self._set_id[a], "b": self._set_id[b], "jaccard": similarity[a, b]}
        )

    def merges(self, component_ids: np.ndarray) -> pa.Table:
        """Merge the components connected in this tile, mapping each changed id ``a`` to its new, smaller id ``b``."""
        merged_ids = component_ids.copy()
        for row, neighbors, _ in self._verified(merged_ids):
            if len(neighbors):
                connected_ids = np.append(merged_ids[neighbors], merged_ids[row])
                merged_ids[np.isin(merged_ids, connected_ids)] = connected_ids.min()
        a, first_idx = np.unique(component_ids, return_index=True)
        is_changed = a != merged_ids[first_idx]
        return pa.table({"a": a[is_changed], "b": merged_ids[first_idx][is_changed]})

    def _verified(
        self, component_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's matches among later sets in other components. Callers may merge components mid-iteration."""
        candidates = self.candidates()
        for row in np.flatnonzero(candidates.any(axis=1)):
            candidate_rows = np.flatnonzero(
                candidates[row] & (component_ids != component_ids[row])
            )
            if len(candidate_rows):
                intersection = self._overlaps(row, candidate_rows)
                union = self._size[row] + self._size[candidate_rows] - intersection
                is_match = self._reaches(intersection, union)
                yield row, candidate_rows[is_match], (intersection / union)[is_match]

    def _overlaps(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        in_set = np.zeros(len(self._vocabulary), bool)
        in_set[self._codes[self._start[row] : self._start[row] + self._length[row]]] = (
            True
        )
        lengths = self._length[candidate_rows]
        codes = self._codes[
            np.repeat(self._start[candidate_rows], lengths)
            + positions_in_group(lengths)
        ]
        return np.add.reduceat(
            in_set[codes], np.cumsum(lengths) - lengths, dtype=np.int64
        )

    def _prefixes_meet(self, ordering: int) -> np.ndarray:
        n_sets = len(self._size)
        n_tokens = len(self._vocabulary)
        ranked = self._codes
        if ordering:
            rank = np.argsort(
                np.lexsort(
                    (mix64(self._vocabulary + ordering), self._vocabulary >> HASH_BITS)
                )
            )
            ranked = np.sort(self._row * n_tokens + rank[self._codes]) % n_tokens
        prefix_tokens, column = np.unique(ranked[self._in_prefix], return_inverse=True)
        row = self._row[self._in_prefix]
        has_overlap = np.zeros((n_sets, n_sets), bool)
        for start in range(0, len(prefix_tokens), TOKENS_PER_PRODUCT):
            incidence = np.zeros(
                (n_sets, min(len(prefix_tokens) - start, TOKENS_PER_PRODUCT)),
                np.float32,
            )
            in_chunk = (column >= start) & (column < start + TOKENS_PER_PRODUCT)
            incidence[row[in_chunk], column[in_chunk] - start] = 1
            has_overlap |= incidence @ incidence.T > 0
        return has_overlap

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator.astype(np.int64) * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )
