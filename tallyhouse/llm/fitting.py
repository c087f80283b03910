"""Shared classifier training utilities: deterministic stratified sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# Extra rows drawn on top of 2x oversampling, so even small samples almost always reach their size.
_OVERSAMPLE_MARGIN = 50

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 30


def sample_per_class(
    df: DataFrame, label: str, sample_key: Column, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per non-null ``label`` by hashing ``sample_key``.

    Adds ``draw``, the 1-based rank within the class sample, and ``class_rows``, the full class
    size. Rows are downsampled before the shuffle, so only about twice the sample is shuffled.
    """
    # Safe to broadcast: one row per class is smaller than any model trained on these classes.
    class_sizes_df = broadcast(df.groupBy(label).agg(count("*").alias("class_rows")))
    uniform_hash = shiftrightunsigned(xxhash64(sample_key), 11) / float(1 << 53)
    candidates_df = df.join(class_sizes_df, label).filter(
        uniform_hash * col("class_rows") < 2 * size + _OVERSAMPLE_MARGIN
    )
    rank = row_number().over(
        Window.partitionBy(label).orderBy(uniform_hash, *df.columns)
    )
    return candidates_df.distinct().withColumn("draw", rank).filter(col("draw") <= size)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int,
    tolerance: float,
    patience: int = 1,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from the zero vector.

    ``objective`` returns the loss and its gradient. Stops after ``steps`` iterations, or once the
    relative improvement over the last ``patience`` iterations is within ``tolerance``.
    """
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([loss], maxlen=patience)
    for _ in range(steps):
        if not gradient.any():
            break
        step = -_lbfgs_direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        converged = len(history) > 1 and recent_losses[0] - new_loss <= tolerance * abs(
            loss
        )
        recent_losses.append(new_loss)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
