"""A neural network classifier with one hidden layer, for datasets that don't fit in memory.

It follows MLlib's method: sigmoid units, a softmax output, and full-batch L-BFGS on the mean cross-entropy. Each loss
evaluation is one Spark job, whose tasks stream a materialized table and whose partial gradients are summed by a shuffle.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.models.blocks import pack_blocks, unpack_blocks
from cartclock.models.encoding import Encoder
from cartclock.workspace import materialize

# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_SIZE = 8_192
_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class _NetworkShape:
    """The number of numeric features, known values of the single categorical feature, hidden units and classes."""

    numbers: int
    values: int
    hidden: int
    classes: int

    @property
    def size(self) -> int:
        return self.hidden * (self.numbers + self.values + 1) + self.classes * (
            self.hidden + 1
        )

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return matrix views of the flat weights, with a row per hidden unit and per class. The last column is the bias."""
        hidden_weights, output_weights = np.split(
            weights, [self.hidden * (self.numbers + self.values + 1)]
        )
        return hidden_weights.reshape(self.hidden, -1), output_weights.reshape(
            self.classes, -1
        )

    def forward(
        self, weights: np.ndarray, numeric_features: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits minus their maximum, with one column per example."""
        hidden_weights, output_weights = self.layers(
            weights.astype(numeric_features.dtype)
        )
        bias_by_code = (
            np.pad(hidden_weights[:, self.numbers : -1], [(0, 0), (1, 0)])
            + hidden_weights[:, -1:]
        )
        activations = (
            np.tanh(
                (
                    hidden_weights[:, : self.numbers] @ numeric_features
                    + bias_by_code.take(codes, axis=1)
                )
                * 0.5
            )
            * 0.5
            + 0.5
        )
        logits = output_weights[:, :-1] @ activations + output_weights[:, -1:]
        return activations, logits - logits.max(axis=0)


@dataclass(frozen=True)
class StreamedNetwork:
    """A network fitted on an encoder's numeric features and its single categorical feature."""

    encoder: Encoder
    shape: _NetworkShape
    weights: np.ndarray
    iterations: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        encoder: Encoder,
        layer_sizes: Sequence[int],
        max_iterations: int,
        tolerance: float,
        seed: int,
    ) -> "StreamedNetwork":
        """Fit the zero-based ``label`` on all rows. ``layer_sizes`` is the number of hidden units and of classes."""
        shape = _NetworkShape(
            len(encoder.numbers), encoder.width - len(encoder.numbers), *layer_sizes
        )
        examples_df = encoder.add_codes(df).select(
            *_get_input_columns(encoder), F.col("label").cast("int")
        )
        blocks_df = materialize(
            pack_blocks(examples_df).repartition(
                df.sparkSession.sparkContext.defaultParallelism
            )
        )

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            partial_sums_df = blocks_df.mapInArrow(
                partial(_compute_partition_gradient, shape, weights),
                "place long, part double",
            )
            count, loss, *gradient = (
                total
                for _, total in sorted(
                    partial_sums_df.groupBy("place").sum("part").collect()
                )
            )
            return loss / count, np.array(gradient) / count

        initial_weights = np.random.default_rng(seed).uniform(-2.4, 2.4, shape.size)
        for layer in shape.layers(initial_weights):
            layer /= np.sqrt(layer.shape[1] - 1)
        return cls(
            encoder,
            shape,
            *_minimise_lbfgs(
                compute_loss_and_gradient, initial_weights, max_iterations, tolerance
            ),
        )

    def add_chances(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array of class probabilities."""
        shape, weights = self.shape, self.weights

        def predict_probabilities(*columns: pa.Array) -> pa.Array:
            *numeric_features, codes = (column.to_numpy() for column in columns)
            exp_logits = np.exp(
                shape.forward(weights, np.array(numeric_features, float), codes)[1]
            )
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * shape.classes
            return pa.ListArray.from_arrays(
                offsets, (exp_logits / exp_logits.sum(axis=0)).T.reshape(-1)
            )

        probabilities = F.arrow_udf(predict_probabilities, "array<double>")(
            *_get_input_columns(self.encoder)
        )
        return self.encoder.add_codes(df).select(
            *df.columns, probabilities.alias("chances")
        )


def _get_input_columns(encoder: Encoder) -> list[Column]:
    (code_column,) = encoder.codes
    return [
        *(
            F.coalesce(name, F.lit(0.0)).cast("float").alias(name)
            for name in encoder.numbers
        ),
        F.col(code_column),
    ]


def _compute_partition_gradient(
    shape: _NetworkShape, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, total loss, and the gradient of that loss with respect to the weights."""
    sums = np.zeros(shape.size + 2)
    (hidden_grad, output_grad), output_weights_t = shape.layers(sums[2:]), shape.layers(
        weights
    )[1][:, :-1].T.astype(np.float32)
    for batch in (
        batch
        for table in unpack_blocks(batches)
        for batch in table.to_batches(_BATCH_SIZE)
    ):
        *numeric_features, codes, labels = (
            column.to_numpy() for column in batch.columns
        )
        numeric_features, codes, label_indices = (
            np.array(numeric_features),
            codes.astype(np.intp),
            labels * len(batch) + np.arange(len(batch)),
        )
        activations, logits = shape.forward(weights, numeric_features, codes)
        deltas = np.exp(logits)
        exp_sums = deltas.sum(axis=0)
        sums[:2] += len(batch), (np.log(exp_sums) - logits.take(label_indices)).sum(
            dtype=float
        )
        deltas /= exp_sums
        deltas.reshape(-1)[label_indices] -= 1
        output_grad += np.column_stack([deltas @ activations.T, deltas.sum(axis=1)])
        deltas = (output_weights_t @ deltas) * activations * (1 - activations)
        grad_by_code = np.array(
            [
                np.bincount(codes, unit_deltas, shape.values + 1)
                for unit_deltas in deltas
            ]
        )
        hidden_grad += np.column_stack(
            [deltas @ numeric_features.T, grad_by_code[:, 1:], grad_by_code.sum(axis=1)]
        )
    yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, int]:
    """Run L-BFGS until the loss improves by at most ``tolerance`` times the initial loss over recent iterations."""
    loss, gradient = objective(weights)
    min_improvement = tolerance * loss
    losses = deque([loss], _LOSS_HISTORY_SIZE)
    history = deque([], _LBFGS_HISTORY_SIZE)
    for iteration in range(max_iterations):
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8) or (
            iteration and losses[0] - loss <= min_improvement
        ):
            return weights, iteration
        step = _compute_descent_direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            loss, next_gradient = objective(weights + step)
            if loss <= losses[-1] + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            return weights, iteration
        if step @ (grad_diff := next_gradient - gradient) > 0:
            history.append((step, grad_diff))
        weights, gradient = weights + step, next_gradient
        losses.append(loss)
    return weights, max_iterations


def _compute_descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Approximate the Newton step by two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
