"""Sparse multinomial logistic regression, fitted on a bounded sample in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.llm.arrays import (
    sizes_to_offsets,
    counted,
    distinct,
    ragged_indices,
    segment_sums,
)
from tapeline.llm.documents import CHUNK_BYTES
from tapeline.llm.texts import iter_chunk_slices


@dataclass
class CsrMatrix:
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(cls, cells: np.ndarray, num_rows: int, column_bits: int) -> CsrMatrix:
        """Build a count matrix from cell indices encoded as ``row << column_bits | column``."""
        cells, counts = counted(cells)
        offsets = np.searchsorted(
            cells >> column_bits, np.arange(num_rows + 1, dtype=cells.dtype)
        )
        return cls(
            offsets,
            (cells & (2**column_bits - 1)).astype(np.int32),
            counts.astype("f4"),
        )

    @classmethod
    def of_texts(
        cls, texts: pa.Array, featurize: Callable[[pa.Array], CsrMatrix]
    ) -> CsrMatrix:
        """Build a feature matrix from a non-empty array of texts, one chunk at a time."""
        parts = [
            featurize(texts[chunk]) for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        ]
        sizes, columns, values = zip(*((p.sizes, p.columns, p.values) for p in parts))
        return cls(
            sizes_to_offsets(np.concatenate(sizes)),
            *map(np.concatenate, (columns, values)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def take(self, row_indices: np.ndarray) -> CsrMatrix:
        """Return a matrix containing the selected rows."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        row, position = ragged_indices(sizes)
        entries = self.bounds[row_indices][row] + position
        return CsrMatrix(
            sizes_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def unit_length(self, values: np.ndarray) -> CsrMatrix:
        """Return the same sparsity pattern with new positive ``values``, L2-normalised per row."""
        norms = np.sqrt(segment_sums(values * values, self.bounds, np.float32))
        return CsrMatrix(
            self.bounds, self.columns, values / np.repeat(norms, self.sizes)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the product of this matrix and ``weights.T``."""
        products = (
            weight_row.take(self.columns) * self.values for weight_row in weights
        )
        return np.column_stack(
            [segment_sums(terms, self.bounds, float) for terms in products]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Mini-batch FTRL (follow the regularised leader) optimiser with elastic-net penalties.

    See McMahan et al., "Ad click prediction: a view from the trenches" (2013).
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 3
    batch_rows: int = 16

    def fit(
        self, features: CsrMatrix, targets: np.ndarray, num_features: int, seed: int = 0
    ) -> np.ndarray:
        """Fit a (class, feature) weight matrix to the class probabilities in ``targets``."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, targets.shape[1], num_features), np.float32)
        rng = np.random.default_rng(seed)
        order = np.concatenate(
            [rng.permutation(len(targets)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_rows):
            row_indices = order[start : start + self.batch_rows]
            batch = features.take(row_indices)
            active_columns, batch.columns = distinct(batch.columns)
            z_old = z.take(active_columns, axis=1)
            n_old = n.take(active_columns, axis=1)
            weights = self._leader(z_old, n_old)
            errors = softmax(batch.times(weights)) - targets[row_indices]
            terms = np.repeat(errors.T, batch.sizes, axis=1) * batch.values
            gradient = np.array(
                [np.bincount(batch.columns, class_terms) for class_terms in terms]
            )
            n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.rate
            z[:, active_columns] = z_old + gradient - sigma * weights
            n[:, active_columns] = n_new
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)


def fit_on_sample(
    sample_df: DataFrame,
    order_by: Sequence[str],
    max_rows: int,
    fit: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Run ``fit`` on an executor over the first ``max_rows`` rows, and collect non-zero weights."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            weights = fit(pa.Table.from_batches(batches)).ravel()
            indices = np.flatnonzero(weights)
            yield pa.record_batch(
                [indices, weights[indices].astype(np.float32)], ["cell", "weight"]
            )

    train_df = sample_df.orderBy(*order_by).limit(max_rows).coalesce(1)
    sparse_weights = train_df.mapInArrow(
        fit_partition, "cell long, weight float"
    ).toArrow()
    weights = np.zeros(shape, np.float32)
    weights.ravel()[sparse_weights["cell"].to_numpy()] = sparse_weights[
        "weight"
    ].to_numpy()
    return weights
