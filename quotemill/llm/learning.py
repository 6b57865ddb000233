"""Shared classifier utilities: bounded sampling of labelled documents and logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, crc32, lit, xxhash64

from quotemill.sources.scratch import materialize

_LOSS_TOLERANCE = 1e-7


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third excluded from training to measure accuracy."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 3 == 1, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``marks`` array of the 0/1 ``label_columns`` for at most ``max_rows`` ids.

    Ids are sampled by hash, so the result does not depend on row order, and the limit keeps them small
    enough to broadcast. Label rows containing a null are ignored, and conflicting labels for an id resolve
    to the maximum. Duplicate ids in ``docs`` are preserved.
    """
    label_array = array(*(F.max(col(name).cast("int")) for name in label_columns))
    deduplicated_labels = (
        labels.dropna(subset=["doc_id", *label_columns])
        .groupBy("doc_id")
        .agg(label_array.alias("marks"))
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


@dataclass(frozen=True)
class Design:
    """A design matrix with ``n_sparse`` sparse columns followed by the ``dense`` columns.

    The sparse block is in COO format, with ``values`` at ``(rows, columns)``. Duplicate entries are summed.
    """

    dense: np.ndarray
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.intp))
    columns: np.ndarray = field(default_factory=lambda: np.empty(0, np.intp))
    values: np.ndarray = field(default_factory=lambda: np.empty(0))
    n_sparse: int = 0

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sparse_product = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse_product + np.einsum(
            "ij,j->i", self.dense, weights[self.n_sparse :]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ weights``."""
        sparse_product = np.bincount(
            self.columns, self.values * weights[self.rows], self.n_sparse
        )
        return np.append(sparse_product, np.einsum("ij,i->j", self.dense, weights))

    def with_feature(self, values: np.ndarray) -> "Design":
        """Return a copy with ``values`` appended as the last column."""
        return replace(self, dense=np.column_stack([self.dense, values]))

    def using(self, column_mask: np.ndarray) -> "Design":
        """Return a copy with the sparse columns zeroed where ``column_mask`` is false."""
        return replace(self, values=self.values * column_mask[self.columns])

    def only(self, row_mask: np.ndarray) -> "Design":
        """Return the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.rows]
        rows = (row_mask.cumsum() - 1)[self.rows[entry_mask]]
        return Design(
            self.dense[row_mask],
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            self.n_sparse,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    design: Design, targets: np.ndarray, l2_penalty: float | np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the logistic loss plus ``l2_penalty / 2`` times the squared weights.

    The penalty must be positive, which makes the loss strictly convex. Damped Newton steps are taken
    until the loss converges.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum(l2_penalty * weights**2) / 2
        )

    weights = np.zeros(design.n_sparse + design.dense.shape[1])
    while True:
        probabilities = sigmoid(design.times(weights))
        gradient = (
            design.transposed_times(probabilities - targets) + l2_penalty * weights
        )
        step = _newton_step(
            design, probabilities * (1 - probabilities), l2_penalty, gradient
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= _LOSS_TOLERANCE * (1 + new_loss):
            return weights


def _newton_step(
    design: Design,
    variances: np.ndarray,
    l2_penalty: float | np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve ``H @ step = gradient`` by conjugate gradients, without materialising the Hessian ``H``."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in gradient:
        residual_norm_sq = np.sum(residual**2)
        if residual_norm_sq <= 1e-4 * np.sum(gradient**2):
            break
        hessian_product = (
            design.transposed_times(variances * design.times(direction))
            + l2_penalty * direction
        )
        step_size = residual_norm_sq / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + np.sum(residual**2) / residual_norm_sq * direction
    return step
