"""Small linear models, fitted from Spark aggregates and returned as column expressions.

Penalties are fixed rather than scaled by row count. They act as priors that dominate on few examples
and matter less as the data grows, so the same fit works for any input size, including empty input.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit, log1p

from tallyhouse.workspace import materialize, scratch_scope

_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-5


def fit_ridge(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge regression in one pass, penalising the coefficients and the intercept."""
    inputs = _design_columns(features)
    rows = examples.select(*inputs, label.alias("outcome"), weight.alias("weight"))
    weight = col("weight")
    xtwx, xtwy, _ = _compute_moments(
        rows, len(inputs), weight, weight * col("outcome"), lit(0)
    )
    return _weighted_sum(
        inputs, np.linalg.solve(xtwx + penalty * np.eye(len(inputs)), xtwy)
    )


def fit_logistic(
    examples: DataFrame, features: Mapping[str, Column], label: Column, penalty: float
) -> Column:
    """Fit the probability of a boolean ``label`` by Newton's method, with one pass per iteration.

    The coefficients are L2-regularised. The intercept is regularised by two pseudo-observations at
    the feature means, one per class, so it stays finite even if a class never occurs.
    """
    inputs = _design_columns(features)
    columns = [col(f"x{i}") for i in range(len(inputs))]
    penalty_matrix = penalty * np.diag([0, *[1] * len(features)])
    with scratch_scope(examples.sparkSession):
        rows = materialize(
            examples.select(*inputs, label.cast("double").alias("outcome"))
        )
        feature_means = np.array(
            [1, *(mean or 0 for mean in rows.agg(*map(avg, columns[1:])).first())]
        )

        coefficients, step, best_loss = (
            np.zeros(len(inputs)),
            np.zeros(len(inputs)),
            np.inf,
        )
        for _ in range(_MAX_NEWTON_STEPS):
            candidate = coefficients + step
            hessian, neg_gradient, loss = _logistic_moments(rows, columns, candidate)
            margin = feature_means @ candidate
            loss += (
                2 * np.logaddexp(0, margin)
                - margin
                + candidate @ penalty_matrix @ candidate / 2
            )
            if loss > best_loss * (1 + 1e-9):
                step /= 2
                continue
            prob = 0.5 + 0.5 * np.tanh(margin / 2)
            hessian += penalty_matrix + 2 * prob * (1 - prob) * np.outer(
                feature_means, feature_means
            )
            neg_gradient += (1 - 2 * prob) * feature_means - penalty_matrix @ candidate
            coefficients, step, best_loss = (
                candidate,
                np.linalg.solve(hessian, neg_gradient),
                loss,
            )
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                break
    return _sigmoid(_weighted_sum(inputs, coefficients + step))


def _design_columns(features: Mapping[str, Column]) -> list[Column]:
    """Return an intercept column and the features, aliased ``x0``, ``x1`` and so on."""
    columns = [lit(1), *features.values()]
    return [column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)]


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _logistic_moments(
    rows: DataFrame, columns: list[Column], coefficients: np.ndarray
) -> tuple:
    margin = col("margin")
    prob = col("chance")
    label = col("outcome")
    scored = rows.withColumn("margin", _weighted_sum(columns, coefficients, digits=15))
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    scored = scored.withColumn("chance", _sigmoid(margin))
    return _compute_moments(scored, len(columns), prob * (1 - prob), label - prob, loss)


def _compute_moments(
    rows: DataFrame, size: int, weight: Column, residual: Column, loss: Column
) -> tuple:
    """Return the sums of ``weight * x * x'``, ``residual * x`` and ``loss``."""
    pairs = list(combinations_with_replacement(range(size), 2))
    sum_exprs = [
        *(f"sum(w * x{i} * x{j})" for i, j in pairs),
        *(f"sum(r * x{i})" for i in range(size)),
    ]
    terms = rows.withColumns({"w": weight, "r": residual, "loss": loss})
    totals = np.array(
        [total or 0.0 for total in terms.selectExpr(*sum_exprs, "sum(loss)").first()]
    )
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = totals[: len(pairs)]
    return matrix + np.triu(matrix, 1).T, totals[len(pairs) : -1], totals[-1]


def _weighted_sum(
    inputs: Sequence[Column], weights: np.ndarray, digits: int = 6
) -> Column:
    # Round to keep scores deterministic: the last digits depend on task completion order.
    pairs = zip(inputs, weights.round(digits).tolist(), strict=True)
    return sum((column * weight for column, weight in pairs), lit(0.0))
