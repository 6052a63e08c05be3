"""Multinomial logistic regression for many classes and high-dimensional sparse features.

The loss, L2 penalty on standardized features and gradient convergence test match MLlib's. However,
MLlib fills a full feature-by-class matrix for every megabyte of rows, and needs many iterations
when some classes are rare. Here each block touches only its active features, and L-BFGS is
preconditioned with a diagonal Hessian estimate.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cellarwork.errors import NotConvergedError
from cellarwork.features.sparse import (
    SLICE_CELLS,
    SparseRows,
    to_arrow_lists,
    sum_over_batches,
)
from cellarwork.models.examples import (
    Arrays,
    Examples,
    iter_block_arrays,
    compute_vector_column,
    compute_top_class,
    factorize,
)
from cellarwork.sources.state import State

BLOCK_SCORES = 1 << 21
# Dense multiplication is faster for features present in more than this fraction of a block's rows.
DENSITY_THRESHOLD = 1 / 64
DENSE_CELLS = 1 << 18
# Blocks with fewer entries stay sparse, as task startup overhead dominates their cost.
MIN_DENSE_ENTRIES = 1 << 17
LBFGS_HISTORY_SIZE = 6
MIN_STEP_SIZE = 1e-9
# Gradients are collected to the driver as bfloat16, which is too coarse for a tighter tolerance.
MIN_TOLERANCE = 1e-2
SLICE_SCHEMA = "slice int, cells binary, loss double"


@dataclass(frozen=True, eq=False)
class SoftmaxModel:
    """A softmax classifier. ``weights`` is a feature-by-class matrix plus a final intercept row."""

    weights: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``rawPrediction`` and ``probability`` columns."""
        probabilities = compute_vector_column(
            lambda inputs: _chances(self._scores(inputs))
        )
        columns = {
            "rawPrediction": compute_vector_column(self._scores),
            "probability": probabilities,
        }
        return rows.withColumns(columns)

    def winner(self, tolerance: float) -> Column:
        return compute_top_class(self._scores, _chances, tolerance)

    def _scores(self, inputs: SparseRows) -> np.ndarray:
        return inputs.times(self.weights) + self.weights[-1]

    def state(self) -> State:
        table = pa.table(
            {
                "slot": np.arange(len(self.weights)),
                "weights": to_arrow_lists(self.weights),
            }
        )
        return State(tables={"weights": table})

    @classmethod
    def from_state(cls, state: State) -> "SoftmaxModel":
        weight_rows = (
            state.tables["weights"]
            .toArrow()
            .sort_by("slot")["weights"]
            .combine_chunks()
        )
        return cls(weight_rows.flatten().to_numpy().reshape(len(weight_rows), -1))


def _chances(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def can_use_softmax(examples: Examples, settings: dict[str, Any]) -> bool:
    is_ridge = settings.keys() == {"maxIter", "tol", "regParam"}
    return examples.classes > 2 and is_ridge and settings["tol"] >= MIN_TOLERANCE


def fit_softmax(examples: Examples, settings: dict[str, Any]) -> SoftmaxModel:
    """Minimize mean log loss plus ``regParam / 2`` times the squared norm of the scaled weights."""
    num_rows = examples.size
    reg_param = settings["regParam"]

    def undo_centering(weights: np.ndarray) -> np.ndarray:
        return np.vstack([weights[:-1], weights[-1] - mean @ weights[:-1]])

    def evaluate_objective(centered_weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _compute_loss_and_gradient(
            blocks_df, undo_centering(centered_weights)
        )
        l2_gradient = reg_param * variance[:, None] * centered_weights[:-1]
        gradient /= num_rows
        gradient[:-1] += l2_gradient - np.outer(mean, gradient[-1])
        return loss / num_rows + _dot(l2_gradient, centered_weights[:-1]) / 2, gradient

    def has_converged(loss: float, gradient: np.ndarray) -> bool:
        squared_norms = np.einsum("ij,ij->i", gradient, gradient)
        return (
            np.sqrt(squared_norms @ _safe_reciprocal(np.append(variance, 1)))
            <= settings["tol"] * loss
        )

    with examples.blocks(_as_block, 1 + BLOCK_SCORES // examples.classes) as blocks_df:
        priors, mean, variance, hessian_diag = _compute_moments(
            blocks_df, examples, reg_param
        )
        initial_weights = np.zeros_like(hessian_diag)
        initial_weights[-1] = np.log(priors)
        solution = _minimize(
            evaluate_objective,
            has_converged,
            initial_weights,
            _safe_reciprocal(hessian_diag),
            settings["maxIter"],
        )
    return SoftmaxModel(undo_centering(solution - solution.mean(axis=1, keepdims=True)))


def _as_block(labels: np.ndarray, _: np.ndarray, inputs: SparseRows) -> Arrays:
    """Pack the labels, frequent features and rare features into a block. See ``_parts``."""
    is_frequent = (np.bincount(inputs.slots) > DENSITY_THRESHOLD * len(inputs))[
        inputs.slots
    ]
    is_frequent &= len(inputs.slots) >= MIN_DENSE_ENTRIES
    block = [labels.astype(np.int32)]
    row_indices = inputs.owners()
    for mask in (is_frequent, ~is_frequent):
        sizes = np.bincount(row_indices[mask], minlength=len(inputs)).astype(np.int32)
        slots, local_indices = factorize(inputs.slots[mask])
        block += [slots, sizes, local_indices, inputs.values[mask].astype(np.float32)]
    return tuple(block)


def _parts(block: Arrays) -> list[tuple[np.ndarray, SparseRows]]:
    """Unpack the frequent and rare features, each as (global indices, locally indexed rows)."""
    return [
        (slots, SparseRows(*entries)) for slots, *entries in (block[1:5], block[5:])
    ]


def _compute_moments(
    blocks_df: DataFrame, examples: Examples, reg_param: float
) -> list[np.ndarray]:
    """Compute class priors, feature means and variances, and an estimate of the Hessian diagonal.

    The estimate averages the class probabilities of a prior-only model and a perfect classifier.
    """

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for block in iter_block_arrays([batch]):
            labels = block[0]
            for slots, part in _parts(block):
                flat_indices = slots[part.slots] * total.shape[1] + np.repeat(
                    labels, part.sizes
                )
                np.add.at(
                    total.reshape(-1), flat_indices, part.values.astype(float) ** 2
                )
                total[slots, -1] += np.bincount(part.slots, part.values)
            total[-1] += np.bincount(labels, minlength=total.shape[1])

    num_rows = examples.size
    shape = (examples.width + 1, examples.classes + 1)
    moments = sum_over_batches(blocks_df, shape, accumulate) / num_rows
    priors = moments[-1, :-1]
    mean = moments[:-1, -1]
    class_squares = moments[:-1, :-1]
    mean_square = class_squares.sum(axis=1)
    var_pop = mean_square - mean * mean
    variance = np.where(
        var_pop > 1e-9 * mean_square, var_pop * num_rows / (num_rows - 1), 0
    )
    probabilities = (
        class_squares * _safe_reciprocal(mean_square)[:, None] + priors
    ) / 2
    feature_hessian = variance[:, None] * (
        probabilities * (1 - probabilities) + reg_param
    )
    hessian_diag = np.vstack([feature_hessian, priors * (1 - priors)])
    return [stat.astype(np.float32) for stat in (priors, mean, variance, hessian_diag)]


def _compute_loss_and_gradient(
    blocks_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total log loss and its gradient, aggregating gradient slices in parallel."""
    bc_weights = blocks_df.sparkSession.sparkContext.broadcast(weights)
    num_slices = -(-weights.size // SLICE_CELLS)

    def to_record_batch(
        slice_id: int, cells: np.ndarray, loss: float
    ) -> pa.RecordBatch:
        row = {
            "slice": np.int32([slice_id]),
            "cells": [cells.tobytes()],
            "loss": [loss],
        }
        return pa.record_batch(row)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros_like(bc_weights.value)
        loss = sum(
            (
                _add_gradient(gradient, x, bc_weights.value)
                for x in iter_block_arrays(batches)
            ),
            0.0,
        )
        for slice_id in range(num_slices):
            yield to_record_batch(
                slice_id,
                gradient.reshape(-1)[slice_id * SLICE_CELLS :][:SLICE_CELLS],
                loss,
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_gradient, total_loss = 0.0, 0.0
        for slice_id, cells, loss in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            total_gradient += np.frombuffer(cells.as_buffer(), np.float32).astype(float)
            total_loss += loss.as_py()
        bfloat16_bits = (
            total_gradient.astype(np.float32).view(np.uint32) + 0x8000
        ) >> 16
        yield to_record_batch(
            slice_id.as_py(), bfloat16_bits.astype(np.uint16), total_loss
        )

    partials_df = blocks_df.mapInArrow(compute_partials, SLICE_SCHEMA).repartitionById(
        num_slices, "slice"
    )
    totals = (
        partials_df.mapInArrow(sum_partials, SLICE_SCHEMA)
        .toArrow()
        .sort_by("slice")
        .to_pydict()
    )
    bc_weights.destroy()
    float32_bits = (
        np.frombuffer(b"".join(totals["cells"]), np.uint16).astype(np.uint32) << 16
    )
    return totals["loss"][0], float32_bits.view(np.float32).reshape(weights.shape)


def _add_gradient(gradient: np.ndarray, block: Arrays, weights: np.ndarray) -> float:
    """Add a block's contribution to ``gradient`` in place and return the block's log loss."""
    labels, ((frequent_slots, frequent), (rare_slots, rare)) = block[0], _parts(block)
    loss = 0.0
    frequent_weights = weights[frequent_slots]
    frequent_gradient = np.zeros_like(frequent_weights)
    rare_scores = rare.times(weights[rare_slots])
    errors = np.empty_like(rare_scores)
    for rows, dense in frequent.dense_chunks(len(frequent_slots), DENSE_CELLS):
        scores = dense @ frequent_weights
        label_indices = (np.arange(len(dense)), labels[rows])
        scores += rare_scores[rows]
        scores += weights[-1]
        scores -= scores.max(axis=1, keepdims=True)
        chunk_errors = np.exp(scores, out=errors[rows])
        sum_exp = chunk_errors.sum(axis=1)
        loss += (np.log(sum_exp) - scores[label_indices]).sum(dtype=float)
        chunk_errors /= sum_exp[:, None]
        chunk_errors[label_indices] -= 1
        frequent_gradient += dense.T @ chunk_errors
    gradient[frequent_slots] += frequent_gradient
    gradient[rare_slots] += rare.transposed(len(rare_slots)).times(errors)
    gradient[-1] += errors.sum(axis=0, dtype=float)
    return loss


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    has_converged: Callable[[float, np.ndarray], bool],
    weights: np.ndarray,
    scales: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking. ``scales`` is the initial inverse Hessian diagonal."""
    (loss, gradient), history, step_size = (
        objective(weights),
        deque(maxlen=LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_iter):
        if has_converged(loss, gradient):
            return weights
        if step_size < MIN_STEP_SIZE:
            break
        step = -step_size * _newton_step(gradient, history, scales)
        (new_loss, new_gradient), slope = objective(weights + step), _dot(
            gradient, step
        )
        if new_loss > loss + 1e-4 * slope:
            step_size *= min(max(slope / (2 * (loss + slope - new_loss)), 0.1), 0.5)
            continue
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    raise NotConvergedError(f"The model did not settle in {max_iter} iterations.")


def _newton_step(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return scales * gradient / max(_dot(scales * gradient, gradient) ** 0.5, 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= scales * (curvature / _dot(scales * gradient_delta, gradient_delta))
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("ij,ij->i", left, right).sum(dtype=float))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return reciprocals, mapping 0 to 0 so that constant features keep a weight of 0."""
    return 1 / np.where(values > 0, values, np.inf)
