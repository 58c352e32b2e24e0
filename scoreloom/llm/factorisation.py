"""A factorisation machine over sparse rows (Rendle, 2010).

Each feature has a linear weight and a latent vector, and each pair of features in a row interacts
through the dot product of their vectors. The sum over all pairs is half of (square of the sum - sum
of the squares), so scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from scoreloom.llm.pieces import list_array

SPARSE_ROW_TYPE = pa.list_(pa.struct({"feature": pa.int32(), "value": pa.float32()}))

_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-4
# A nonzero initial AdaGrad accumulator keeps a feature seen only once from taking a full step.
_INITIAL_ACCUMULATOR = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR format.

    Row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``features`` and ``values``. No row may be empty.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> Self:
        """Build sparse rows from an Arrow array of type ``SPARSE_ROW_TYPE``."""
        features, values = (column.to_numpy() for column in rows.flatten().flatten())
        offsets = rows.offsets.to_numpy()
        return cls(features, values, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array of type ``SPARSE_ROW_TYPE``."""
        fields = [self.features.astype(np.int32), self.values]
        return list_array(
            pa.StructArray.from_arrays(fields, ["feature", "value"]), self.bounds
        )

    def sum(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one scalar or vector per stored entry."""
        return np.add.reduceat(entries, self.bounds[:-1])


def init_parameters(num_features: int, rank: int) -> np.ndarray:
    """Initialise one row per feature: a zero weight followed by a small random latent vector."""
    params = (
        np.random.default_rng(0)
        .normal(0, 0.01, (num_features, 1 + rank))
        .astype(np.float32)
    )
    params[:, 0] = 0
    return params


def predict_proba(params: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(params, rows)[0]


def train_adagrad(
    params: np.ndarray, rows: pa.Array, labels: np.ndarray, num_steps: int, seed: int
) -> np.ndarray:
    """Run ``num_steps`` of mini-batch AdaGrad on the log loss and return the new parameters."""
    params, accumulator = params.copy(), np.full_like(params, _INITIAL_ACCUMULATOR)
    for indices in np.random.default_rng(seed).integers(
        len(rows), size=(num_steps, _BATCH_SIZE)
    ):
        batch = SparseRows.from_arrow(rows.take(indices))
        features, grad = compute_gradient(params, batch, labels[indices])
        grad += _L2_PENALTY * params[features]
        accumulator[features] += grad**2
        params[features] -= _LEARNING_RATE * grad / np.sqrt(accumulator[features])
    return params


def compute_gradient(
    params: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active features and the gradient of the mean log loss for their parameters."""
    probs, terms, sums = _forward(params, rows)
    row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
    grads = sums[row_indices] - terms
    grads[:, 0] = 1
    grads *= ((probs - labels)[row_indices] * rows.values / len(labels))[:, None]
    features, inverse = np.unique(rows.features, return_inverse=True)
    return features, np.column_stack(
        [np.bincount(inverse, column) for column in grads.T]
    )


def _forward(
    params: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = params.take(rows.features, axis=0) * rows.values[:, None]
    sums = rows.sum(terms)
    sum_squares = rows.sum(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]))
    log_odds = (
        sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1, dtype=float) - sum_squares) / 2
    )
    return (1 + np.tanh(log_odds / 2)) / 2, terms, sums
