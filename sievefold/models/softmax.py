"""A linear softmax classifier for labelled vectors, trained with one pass over the data per epoch.

The Hessian of the cross-entropy loss is bounded by half the inputs' Gram matrix (Böhning, 1992). A
gradient step preconditioned by this fixed bound is guaranteed to reduce the loss and needs no
learning rate. The bound is conservative, so each pass also runs a line search over a few larger
step sizes. Unlike mini-batch descent, the result does not depend on row order or partitioning.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievefold.arrays import to_list_array, to_matrix
from sievefold.models.blocks import Blocks
from sievefold.operators.splits import split_holdout
from sievefold.options import DEFAULT_SEED, validate_integer
from sievefold.session import create_local_dataframe

LOGGER = logging.getLogger(__name__)

DEFAULT_EPOCHS = 10
# Epoch n tries the first n step sizes. Large early steps would immediately overfit a small dataset.
STEP_SIZES = (1, 3, 9, 27)
# Damps the updates for sparse inputs without changing the optimum.
DAMPING = 0.05
CURVE_SCHEMA = (
    "epoch_no int, n_train bigint, n_holdout bigint, "
    "train_loss double, holdout_loss double, holdout_accuracy double"
)


@dataclass(frozen=True, eq=False)
class SoftmaxModel:
    """A fitted softmax model. `weights` has one column per class, one row per input and a final bias row."""

    weights: np.ndarray

    def logits(self, vector: Column, divisor: float = 1.0) -> Column:
        """Compute class logits for input arrays with no missing values, dividing the inputs by `divisor` first."""
        coefficients = np.ascontiguousarray(self.weights[:-1].T)
        biases = self.weights[-1]

        @F.arrow_udf("array<double>")
        def class_scores(vectors: pa.Array) -> pa.Array:
            # Unlike matmul, einsum rounds identically regardless of a row's position in the batch.
            scores = (
                np.einsum(
                    "rj,cj->rc", to_matrix(vectors) / np.float64(divisor), coefficients
                )
                + biases
            )
            return to_list_array(scores, np.arange(len(scores) + 1))

        return class_scores(vector)


class _EvaluatedWeights(NamedTuple):
    """Candidate weights with their training gradient and summed training and holdout metrics."""

    weights: np.ndarray
    gradient: np.ndarray
    train_loss: float
    holdout_loss: float
    holdout_right: float


def train_softmax(
    df: DataFrame,
    id_col: str,
    label_col: str,
    vector_col: str,
    width: int,
    classes: int,
    epochs: int = DEFAULT_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> tuple[SoftmaxModel, DataFrame]:
    """Train with a random 20% holdout and return the model and its learning curve.

    Labels must range from 0 to `classes - 1`, and every vector must have `width` finite elements.
    `df` is scanned more than once, so it should be read directly from a table.
    """
    validate_integer("epochs", epochs, least=1)
    split = split_holdout(df, id_col, seed=seed, ceiling=False)
    n_train = split.total - split.size
    if not n_train:
        raise ValueError("there are no rows to learn from")
    records_df = df.select(
        F.xxhash64(id_col).alias("key"),
        F.col(label_col).alias("label"),
        split.condition.cast("int").alias("fold"),
        F.col(vector_col).alias("values"),
    )
    blocks = Blocks.of(records_df, split.total, width, element="f4").cached()
    try:
        gram = blocks.sum(_gram_matrix, (width + 1) ** 2).reshape(width + 1, width + 1)
        preconditioner = np.linalg.inv(gram / 2 + DAMPING * n_train * np.eye(width + 1))
        (current,) = _evaluate(blocks, [np.zeros((width + 1, classes))])
        curve = []
        for epoch in range(1, epochs + 1):
            step = preconditioner @ current.gradient
            candidates = _evaluate(
                blocks,
                [
                    current.weights - step_size * step
                    for step_size in STEP_SIZES[:epoch]
                ],
            )
            current = min(candidates, key=lambda candidate: candidate.train_loss)
            LOGGER.info(
                "epoch %d: training loss %.6f", epoch, current.train_loss / n_train
            )
            holdout_metrics = [
                total / split.size if split.size else None for total in current[-2:]
            ]
            curve.append(
                (
                    epoch,
                    n_train,
                    split.size,
                    current.train_loss / n_train,
                    *holdout_metrics,
                )
            )
    finally:
        blocks.release()
    return SoftmaxModel(current.weights), create_local_dataframe(
        df.sparkSession, curve, CURVE_SCHEMA
    )


def _evaluate(
    blocks: Blocks, candidates: Sequence[np.ndarray]
) -> list[_EvaluatedWeights]:
    """Compute the losses, correct holdout predictions and gradient of each candidate in a single pass."""

    def evaluate_block(block: np.ndarray) -> np.ndarray:
        inputs = _with_bias(block)
        return np.concatenate(
            [_compute_block_sums(block, inputs, weights) for weights in candidates]
        )

    totals = blocks.sum(evaluate_block, len(candidates) * (3 + candidates[0].size))
    return [
        _EvaluatedWeights(
            weights, total[3:].reshape(weights.shape), *total[:3].tolist()
        )
        for weights, total in zip(
            candidates, np.split(totals, len(candidates)), strict=True
        )
    ]


def _compute_block_sums(
    block: np.ndarray, inputs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    is_holdout = block["fold"] == 1
    label_index = (np.arange(len(block)), block["label"])
    logits = inputs @ weights
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    normalizer = exp_logits.sum(axis=1, keepdims=True)
    loss = np.log(normalizer[:, 0]) - logits[label_index]
    is_correct = logits.argmax(axis=1) == block["label"]
    error = exp_logits / normalizer
    error[label_index] -= 1
    error[is_holdout] = 0
    metric_sums = [
        loss[~is_holdout].sum(),
        loss[is_holdout].sum(),
        is_correct[is_holdout].sum(),
    ]
    return np.concatenate([metric_sums, (inputs.T @ error).ravel()])


def _gram_matrix(block: np.ndarray) -> np.ndarray:
    inputs = _with_bias(block[block["fold"] == 0])
    return (inputs.T @ inputs).ravel()


def _with_bias(block: np.ndarray) -> np.ndarray:
    return np.column_stack([block["values"], np.ones(len(block))])
