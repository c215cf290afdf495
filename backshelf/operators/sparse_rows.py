"""The NumPy view of a batch of sparse vectors that the iterative models use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class SparseRows:
    """Rows with the list columns ``terms`` and ``weights`` as a matrix over the terms that they hold.

    Entry ``i`` has the value ``weights[i]`` in row ``rows[i]`` and column ``columns[i]``; ``terms`` names the
    columns.
    """

    def __init__(self, vectors: pa.Table):
        term_lists = vectors["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        self.n_rows = vectors.num_rows
        self.terms = encoded.dictionary
        self.rows = term_lists.value_parent_indices().to_numpy()
        self.columns = encoded.indices.to_numpy().astype(np.intp)
        self.weights = vectors["weights"].combine_chunks().flatten().to_numpy()

    def terms_and_null(self) -> pa.Array:
        """The terms followed by a null, under which a total can travel along with the sums per term."""
        return pa.concat_arrays([self.terms, pa.nulls(1, self.terms.type)])

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per entry within each row."""
        return np.bincount(self.rows, values, self.n_rows).astype(float, copy=False)

    def sum_by_term(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per entry within each column."""
        return np.bincount(self.columns, values, len(self.terms)).astype(
            float, copy=False
        )
