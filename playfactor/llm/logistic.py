"""Logistic regression on sets of hashed features, using one DataFrame aggregation per pass."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    size,
    split,
    sqrt,
    when,
    zip_with,
)

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight per feature index. Feature vectors are L2-normalized."""

    weights: tuple[float, ...] = field(repr=False)
    bias: float

    def margin(self, features: Column) -> Column:
        """Return the log odds for an array of distinct feature indices."""
        # Spark constant-folds this one string into an array; a list would be sent element by element.
        weights_csv = lit(",".join(repr(weight or 0) for weight in self.weights))

        def scaled_sum(weights: Column, indices: Column) -> Column:
            total = aggregate(
                indices, lit(0.0), lambda acc, index: acc + weights[index]
            )
            return total * _l2_scale(indices)

        weights = split(weights_csv, ",").cast("array<double>")
        return self.bias + zip_with(array(weights), array(features), scaled_sum)[0]

    def probability(self, features: Column) -> Column:
        """Return the probability of the positive class."""
        return 1 / (1 + exp(-self.margin(features)))


def fit_logistic(
    train_df: DataFrame, n_features: int, penalty: float, tolerance: float
) -> LinearModel:
    """Fit a model that predicts the boolean ``label`` from ``features``.

    Minimises the summed log loss plus ``penalty / 2`` times the squared L2 norm of the parameters,
    until the relative improvement falls below ``tolerance``. Each pass collects one row per active
    feature. If the training set is empty, the model always predicts 0.5.
    """

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(tuple(params[:-1].tolist()), float(params[-1]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = col("margin")
        label = col("label").cast("double")
        is_bias = col("at") < 0
        scored_df = train_df.withColumn(
            "margin", build_model(params).margin(col("features"))
        )
        terms_df = scored_df.select(
            (log1p(exp(-F.abs(margin))) + greatest(margin, lit(0)) - label * margin),
            1 / (1 + exp(-margin)) - label,
            _l2_scale(col("features")),
            array_append("features", -1),
        ).toDF("loss", "error", "scale", "at")
        by_feature = terms_df.withColumn("at", explode("at")).groupBy("at")
        gradient_term = col("error") * when(is_bias, 1.0).otherwise(col("scale"))
        loss = penalty / 2 * params @ params
        gradient = penalty * params
        for index, gradient_sum, loss_sum in by_feature.agg(
            F.sum(gradient_term), F.sum("loss")
        ).collect():
            gradient[index] += gradient_sum
            loss += loss_sum * (index < 0)
        return loss, gradient

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + 1), tolerance)
    )


def _l2_scale(features: Column) -> Column:
    return 1 / sqrt(greatest(size(features), lit(1)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a positive, strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient / max(1, np.linalg.norm(gradient))
    while -(gradient @ step) > 1e-12 * loss:
        new_loss, new_gradient = objective(x + step)
        if new_loss > loss + 1e-4 * gradient @ step:
            step = step / 2
            continue
        if len(history) > 1 and loss - new_loss < tolerance * loss:
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = history[-1]
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
    return x
