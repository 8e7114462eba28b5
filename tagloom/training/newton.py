"""Fitting a linear layer on encoder embeddings using Newton's method.

Each step makes one pass over the examples. The method is invariant to feature scale and converges in a
few steps, whereas gradient descent would need hundreds of passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.models.base import check_model_size, cross_entropies, probabilities
from tagloom.models.dense import DenseHead
from tagloom.models.ragged import matrix_from_arrow
from tagloom.training.sums import flatten, sum_over_partitions, unflatten

logger = logging.getLogger(__name__)

# A label has converged when its loss is near zero, or the next step would change every logit by less than this.
# A small loss improvement is not a reliable criterion: a few large-norm embeddings can stall the fit for many steps.
_STEP_TOLERANCE = 0.5
_LOSS_TOLERANCE = 0.003


def fit_dense_head(
    examples: DataFrame, codes: Sequence[str], n_dims: int, max_steps: int = 100
) -> DenseHead | None:
    """Fit one output per code to the ``embedding`` and ``labels`` of materialized examples, or return None if empty.

    Raises ``ArithmeticError`` if the fit has not converged after ``max_steps``.
    """
    train_df = examples.select("embedding", "labels")
    n_partitions = train_df.rdd.getNumPartitions()
    best_weights, step = np.zeros((2, len(codes), n_dims + 1))
    best_loss = np.full(len(codes), np.inf)
    converged = np.zeros(len(codes), bool)

    for iteration in range(max_steps):
        weights = best_weights - step
        sums = _compute_derivatives(
            train_df, n_partitions, DenseHead(tuple(codes), weights.T)
        )
        if not sums["n"][0]:
            return None
        if iteration == 0:
            # With zero weights every variance is 1/4, so 4 times the Hessian is the Gram matrix of the features.
            gram_matrix = 4 * sums["curvature"][0]
        for label in np.flatnonzero(~converged):
            loss, grad, hessian = (
                sums[name][label] / sums["n"][0]
                for name in ("loss", "slope", "curvature")
            )
            if loss <= best_loss[label]:
                best_weights[label], best_loss[label], step[label] = (
                    weights[label],
                    loss,
                    _solve_newton_step(hessian, grad),
                )
            else:
                step[label] /= 2
            squared_logit_change = step[label] @ gram_matrix @ step[label]
            converged[label] = (
                best_loss[label] < _LOSS_TOLERANCE
                or squared_logit_change < _STEP_TOLERANCE**2
            )
        logger.info("Dense head loss %.6f", best_loss.mean())
        if converged.all():
            return DenseHead(tuple(codes), best_weights.T)
    raise ArithmeticError(f"the dense head has not converged after {max_steps} steps")


def _init_derivative_sums(head: DenseHead) -> dict[str, np.ndarray]:
    n_features, n_labels = head.coefficients.shape
    check_model_size(n_labels * n_features**2)
    return {
        "n": np.zeros(1),
        "loss": np.zeros(n_labels),
        "slope": np.zeros((n_labels, n_features)),
        "curvature": np.zeros((n_labels, n_features, n_features)),
    }


def _sum_derivatives(head: DenseHead, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = _init_derivative_sums(head)
    for batch in batches:
        features = np.column_stack(
            [matrix_from_arrow(batch["embedding"], head.width), np.ones(batch.num_rows)]
        )
        logits = features @ head.coefficients
        labels = matrix_from_arrow(batch["labels"], len(head.codes))
        p_positive = probabilities(logits)
        p_negative = probabilities(-logits)
        sums["n"] += batch.num_rows
        sums["loss"] += cross_entropies(logits, labels).sum(axis=0)
        sums["slope"] += np.where(labels, -p_negative, p_positive).T @ features
        for hessian, variance in zip(sums["curvature"], (p_positive * p_negative).T):
            hessian += (features.T * variance) @ features
    return flatten(sums)


def _compute_derivatives(
    train_df: DataFrame, n_partitions: int, head: DenseHead
) -> dict[str, np.ndarray]:
    """Return the example count and the summed loss, gradient and Hessian for each label."""
    template = _init_derivative_sums(head)
    size = sum(array.size for array in template.values())
    return unflatten(
        sum_over_partitions(train_df, n_partitions, head, _sum_derivatives, size),
        template,
    )


def _solve_newton_step(hessian: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, handling constant, duplicate or poorly scaled features."""
    scale = np.sqrt(np.diag(hessian))
    scale = np.where(scale > 0, scale, 1.0)
    return (
        np.linalg.pinv(hessian / scale / scale[:, None], rcond=1e-13, hermitian=True)
        @ (grad / scale)
        / scale
    )
