"""A full-batch gradient step for the whole model, with gradients averaged per user and per game.

This expresses the updates in :mod:`playfactor.operators.visits` as a single aggregation. The two are
equivalent when no two rows share a user or a game.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_element_at,
    when,
    zip_with,
)

from playfactor.operators.model import FactorModel
from playfactor.settings import Training
from playfactor.sides import ENTITY_KEY, USER, explode_sides


def step_biases(
    model: FactorModel, train: DataFrame, settings: Training = Training()
) -> DataFrame:
    """Return each ``bias`` after one gradient step, with its training row count as ``n_rows``."""
    errors = (
        explode_sides(model.residuals(train), "error")
        .groupBy(ENTITY_KEY)
        .agg(count("*").alias("n_rows"), avg("error").alias("error"))
    )
    bias = col("bias")
    updated_bias = bias + settings.bias_lr * (col("error") - settings.bias_reg * bias)
    return (
        model.parameters()
        .join(errors, ENTITY_KEY, "left")
        .select(
            *ENTITY_KEY,
            coalesce("n_rows", lit(0)).alias("n_rows"),
            coalesce(updated_bias, bias).alias("bias"),
        )
    )


def step_factors(
    model: FactorModel, train: DataFrame, settings: Training = Training()
) -> DataFrame:
    """Return each ``factors`` vector after one gradient step at the first epoch's learning rate."""
    other_factors = when(USER.matches(), col("game_factors")).otherwise(
        col("user_factors")
    )
    mean_exprs = ", ".join(
        f"avg(error * other[{dim}])" for dim in range(model.latent_factors)
    )
    error_gradients = (
        explode_sides(model.residuals(train), "error", "user_factors", "game_factors")
        .withColumn("other", other_factors)
        .groupBy(ENTITY_KEY)
        .agg(expr(f"array({mean_exprs})").alias("pull"))
    )
    gradient = zip_with(
        "pull", "factors", lambda grad, factor: grad - settings.l2_reg * factor
    )
    lr = settings.learning_rate(0)
    updated_factors = zip_with(
        "factors",
        _apply_momentum(gradient, settings.momentum),
        lambda factor, step: factor + lr * step,
    )
    return (
        model.parameters()
        .join(error_gradients, ENTITY_KEY, "left")
        .select(*ENTITY_KEY, coalesce(updated_factors, "factors").alias("factors"))
    )


def _apply_momentum(gradient: Column, momentum: float) -> Column:
    """Accumulate momentum across components: ``out[i] = gradient[i] + momentum * out[i - 1]``."""

    def append_component(acc: Column, component: Column) -> Column:
        previous = coalesce(try_element_at(acc, lit(-1)), lit(0.0))
        return array_append(acc, component + momentum * previous)

    return aggregate(gradient, array().cast("array<double>"), append_component)
