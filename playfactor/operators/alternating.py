"""Models fitted with alternating least squares (ALS).

Unlike gradient descent, an ALS sweep does not depend on row order, so it parallelises over any
number of tasks. Each model implements an objective for :mod:`playfactor.operators.blocks`.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    when,
)

from playfactor.functions.arrays import sum_by_group
from playfactor.functions.numeric import exact_sum
from playfactor.functions.randomness import normal_vector
from playfactor.operators.blocks import (
    Block,
    Objective,
    RatingBlocks,
    RowsAndPartialTotal,
    rating_blocks,
)
from playfactor.operators.model import FactorModel
from playfactor.operators.ridge import (
    compute_moments,
    solve_ridge,
    to_symmetric_matrices,
)
from playfactor.operators.splits import is_train
from playfactor.runtime import Checkpoint, checkpoint, checkpoint_with_metrics
from playfactor.settings import ImplicitRanking, LeastSquares
from playfactor.sides import GAME, ENTITY_KEY, USER, explode_sides, union_sides

logger = logging.getLogger(__name__)

_SWEEPS_PER_CHECKPOINT = 3
_INIT_STD = 0.3
_HISTORY_MOMENTUM = 0.8
_EMPTY_TOTAL = np.zeros(0)


def fit_biases(ratings: DataFrame, sweeps: int, penalty: float) -> DataFrame:
    """Fit a bias-only model, games first, and return ``n_train`` and ``bias`` per user and game."""
    entities, train, _ = _centre_ratings(ratings)
    return _solve_biases(entities, train, sweeps, penalty)


def fit_bias_model(
    ratings: DataFrame, sweeps: int, penalty: float, k: int
) -> FactorModel:
    """Fit biases around the mean training rating and return a model with ``k`` zero factors."""
    entities, train, mean_rating = _centre_ratings(ratings)
    biases = _solve_biases(entities, train, sweeps, penalty)
    parameters = biases.select(
        *ENTITY_KEY, array_repeat(lit(0.0), k).alias("factors"), "bias"
    )
    return FactorModel.of(parameters, mean_rating, k)


def _solve_biases(
    entities: DataFrame, train: DataFrame, sweeps: int, penalty: float
) -> DataFrame:
    objective = _BiasObjective(penalty)
    with rating_blocks(train) as blocks:
        objectives = [_BiasObjective(penalty, users_at_zero=True)] + [objective] * (
            sweeps - 1
        )
        solution = _run(blocks, blocks.start(array(lit(0.0))), objectives)
        fitted = _solution_to_df(blocks, solution, objective)
    return _fill_missing_with_zeros(entities, fitted, 1).selectExpr(
        *ENTITY_KEY, "n_train", "values[0] AS bias"
    )


def fit_ratings(
    ratings: DataFrame, settings: LeastSquares = LeastSquares()
) -> FactorModel:
    """Fit a biased factor model to convergence; entities without training ratings get zeros."""
    k = settings.latent_factors
    fitted, mean_rating = _fit_until_converged(ratings, _Ratings(settings), k + 1)
    return _model(fitted, mean_rating, k)


def fit_with_history(
    ratings: DataFrame, settings: LeastSquares = LeastSquares()
) -> tuple[DataFrame, FactorModel]:
    """Fit an SVD++ model, which uses play history as implicit feedback (Koren, KDD 2008).

    A user's effective factors are their ``factors`` plus the sum of their training games'
    ``history_factors`` divided by ``sqrt(n_train)``. Returns all parameters and an equivalent
    :class:`FactorModel` that stores the effective factors as its user factors.
    """
    k = settings.latent_factors
    fitted, mean_rating = _fit_until_converged(
        ratings, _HistoryObjective(settings), 3 * k + 1
    )
    # User rows hold effective factors, then base factors; game rows hold factors, then history.
    first = _slice_values(0, k, "factors")
    second = _slice_values(k + 1, k, "history_factors")
    parameters = fitted.rows.select(
        *ENTITY_KEY,
        "n_train",
        when(USER.matches(), second).otherwise(first).alias("factors"),
        when(GAME.matches(), second).alias("history_factors"),
        col("values")[k].alias("bias"),
    )
    return parameters, _model(fitted, mean_rating, k)


def fit_implicit(
    played: DataFrame, settings: ImplicitRanking = ImplicitRanking()
) -> FactorModel:
    """Fit implicit ALS to score played pairs near 1 and others near 0 (Hu et al., ICDM 2008)."""
    k = settings.latent_factors
    objective = _ImplicitObjective(settings)
    with rating_blocks(played.withColumn("target", lit(1.0))) as blocks:
        initial = blocks.start(normal_vector(settings.seed, k, _INIT_STD, GAME.index))
        fitted = _solution_to_df(
            blocks, _run(blocks, initial, [objective] * settings.sweeps), objective
        )
    parameters = fitted.select(
        *ENTITY_KEY, _slice_values(0, k, "factors"), lit(0.0).alias("bias")
    )
    return FactorModel.of(parameters, 0.0, k)


def _centre_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return all users and games with ``n_train``, the mean-centred training rows, and the mean."""
    train_rating = when(USER.matches() & is_train(), col("rating"))
    entities = checkpoint_with_metrics(
        explode_sides(ratings, "dataset", "rating")
        .groupBy(ENTITY_KEY)
        .agg(
            count_if(is_train()).alias("n_train"),
            exact_sum(train_rating).alias("total"),
        ),
        total=F.sum("total"),
        count=F.sum(when(USER.matches(), col("n_train"))),
    )
    mean = float((entities.measures["total"] or 0) / (entities.measures["count"] or 1))
    train = ratings.where(is_train()).withColumn("target", col("rating") - mean)
    return entities.rows.drop("total"), train, mean


def _run(
    blocks: RatingBlocks, solution: DataFrame, objectives: Sequence[Objective]
) -> DataFrame:
    for completed, objective in enumerate(objectives, start=1):
        solution = blocks.sweep(solution, objective)
        if completed % _SWEEPS_PER_CHECKPOINT == 0 or completed == len(objectives):
            solution = checkpoint(solution)
    return solution


def _fit_until_converged(
    ratings: DataFrame, objective: "_Ratings", width: int
) -> tuple[Checkpoint, float]:
    """Sweep until the penalised training loss converges. ``width`` is the game vector length."""
    settings = objective.settings
    must_converge = objective.settings.tolerance is not None
    entities, train, mean_rating = _centre_ratings(ratings)
    factors = normal_vector(
        settings.seed, settings.latent_factors, _INIT_STD, GAME.index
    )
    zeros = array_repeat(lit(0.0), width - settings.latent_factors)
    with rating_blocks(train) as blocks:
        solution, previous_loss = blocks.start(concat(factors, zeros)), math.inf
        for completed in range(0, settings.max_sweeps, _SWEEPS_PER_CHECKPOINT):
            sweeps = min(_SWEEPS_PER_CHECKPOINT, settings.max_sweeps - completed)
            for _ in range(sweeps):
                solution = blocks.sweep(solution, objective)
            checkpointed = checkpoint_with_metrics(solution, loss=blocks.game_total())
            solution, loss = checkpointed.rows, checkpointed.measures["loss"] or 0.0
            logger.info("sweep %d: penalised loss %.6g", completed + sweeps, loss)
            if (
                must_converge
                and abs(previous_loss - loss) <= sweeps * settings.tolerance * loss
            ):
                break
            previous_loss = loss
        else:
            if must_converge:
                raise ArithmeticError(
                    "the loss has not settled; raise max_sweeps or tolerance"
                )
        fitted = _fill_missing_with_zeros(
            entities, _solution_to_df(blocks, solution, objective), width
        )
    return checkpoint_with_metrics(fitted), mean_rating


def _model(fitted: Checkpoint, mean_rating: float, k: int) -> FactorModel:
    columns = _slice_values(0, k, "factors"), col("values")[k].alias("bias")
    return FactorModel.of(
        fitted.rows.select(*ENTITY_KEY, *columns), mean_rating, k, fitted.is_small
    )


def _solution_to_df(
    blocks: RatingBlocks, solution: DataFrame, objective: Objective
) -> DataFrame:
    tables = {USER: blocks.users(solution, objective), GAME: blocks.games(solution)}
    return union_sides(
        lambda side: tables[side].withColumnRenamed(side.index, "model_index")
    )


def _fill_missing_with_zeros(
    entities: DataFrame, fitted: DataFrame, width: int
) -> DataFrame:
    values = coalesce("values", array_repeat(lit(0.0), width))
    return entities.join(fitted, ENTITY_KEY, "left").withColumn("values", values)


def _slice_values(start: int, length: int, name: str) -> Column:
    return F.slice("values", start + 1, length).alias(name)


@dataclass(frozen=True)
class _BiasObjective:
    """Fits each bias as the mean residual given the other side's biases, shrunk by the penalty."""

    penalty: float
    users_at_zero: bool = False

    def user_sums(self, block: Block) -> np.ndarray:
        residuals = block.targets - block.game_values[block.games, 0]
        return sum_by_group(
            block.users, block.n_users, np.c_[residuals, np.ones_like(residuals)]
        )

    def solve_users(self, sums: np.ndarray, game_total: np.ndarray) -> np.ndarray:
        return (
            np.zeros((len(sums), 1)) if self.users_at_zero else self._shrunk_means(sums)
        )

    def game_sums(self, block: Block, users: np.ndarray) -> RowsAndPartialTotal:
        residuals = block.targets - users[block.users, 0]
        sums = sum_by_group(
            block.games, block.n_games, np.c_[residuals, np.ones_like(residuals)]
        )
        return sums, _EMPTY_TOTAL

    def solve_games(
        self, sums: np.ndarray, user_total: np.ndarray
    ) -> RowsAndPartialTotal:
        return self._shrunk_means(sums), _EMPTY_TOTAL

    def _shrunk_means(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, :1] / sums[:, 1:] / (1 + self.penalty)


@dataclass(frozen=True)
class _Ratings:
    """Squared-error objective for ratings. The total over games is the full penalised loss.

    Game vectors are ``[factors, bias]``. User vectors are ``[factors, bias, penalty per rating]``.
    """

    settings: LeastSquares

    def user_sums(self, block: Block) -> np.ndarray:
        columns = self._columns(block.game_values, block.games, block.targets)
        return compute_moments(block.users, block.n_users, *columns)

    def solve_users(self, sums: np.ndarray, game_total: np.ndarray) -> np.ndarray:
        moments, counts, penalties = self._equations(sums)
        weights = solve_ridge(moments[:, :-1, :-1], moments[:, :-1, -1], penalties)
        return np.c_[weights, np.vecdot(penalties, weights**2) / counts]

    def game_sums(self, block: Block, users: np.ndarray) -> RowsAndPartialTotal:
        columns = self._columns(users, block.users, block.targets)
        sums = compute_moments(block.games, block.n_games, *columns)
        return (
            np.c_[sums, np.bincount(block.games, users[block.users, -1])],
            _EMPTY_TOTAL,
        )

    def solve_games(
        self, sums: np.ndarray, user_total: np.ndarray
    ) -> RowsAndPartialTotal:
        moments, _, penalties = self._equations(sums[:, :-1])
        weights = solve_ridge(moments[:, :-1, :-1], moments[:, :-1, -1], penalties)
        losses = (
            moments[:, -1, -1] - np.vecdot(weights, moments[:, :-1, -1]) + sums[:, -1]
        )
        return weights, losses.sum(keepdims=True)

    def _columns(
        self, fixed_values: np.ndarray, indices: np.ndarray, targets: np.ndarray
    ) -> list:
        """Return each rating's features and target, given the fixed side's vectors."""
        *factors, bias = fixed_values.T[: self.settings.latent_factors + 1].take(
            indices, axis=1
        )
        return [*factors, np.ones_like(bias), targets - bias]

    def _equations(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entity's moment matrix, rating count and per-weight penalties."""
        moments = to_symmetric_matrices(sums)
        settings = self.settings
        counts = moments[:, -2, -2]
        penalties = np.full(
            (len(moments), settings.latent_factors + 1), float(settings.bias_penalty)
        )
        penalties[:, :-1] = (
            settings.factor_penalty + settings.penalty_per_rating * counts[:, None]
        )
        return moments, counts, penalties


class _HistoryObjective(_Ratings):
    """SVD++ variant of :class:`_Ratings`; the user penalty excludes the history term.

    History vectors are coupled through shared users, so the step size is kept small enough to
    update them all simultaneously. Nesterov momentum compensates for the small steps.

    Game vectors are ``[factors, bias, history, history before momentum]``. User vectors are
    ``[effective factors, bias, base factors, 1 / sqrt(n), factor penalty, penalty per rating]``.
    """

    def user_sums(self, block: Block) -> np.ndarray:
        k = self.settings.latent_factors
        history = block.game_values[block.games, k + 1 : -k]
        return np.c_[
            sum_by_group(block.users, block.n_users, history), super().user_sums(block)
        ]

    def solve_users(self, sums: np.ndarray, game_total: np.ndarray) -> np.ndarray:
        k = self.settings.latent_factors
        moments, counts, penalties = self._equations(sums[:, k:])
        scale = 1 / np.sqrt(counts)
        history_term = np.c_[sums[:, :k] * scale[:, None], np.zeros(len(sums))]
        weights = solve_ridge(
            moments[:, :-1, :-1],
            moments[:, :-1, -1] + penalties * history_term,
            penalties,
        )
        base_weights = weights - history_term
        penalty_per_rating = np.vecdot(penalties, base_weights**2) / counts
        return np.c_[
            weights, base_weights[:, :k], scale, penalties[:, 0], penalty_per_rating
        ]

    def game_sums(self, block: Block, users: np.ndarray) -> RowsAndPartialTotal:
        k = self.settings.latent_factors
        base_factors = users[:, k + 1 : -3]
        scale = users[:, -3:-2]
        penalty = users[:, -2:-1]
        weight = sum_by_group(block.games, block.n_games, penalty[block.users])
        weighted = weight * block.game_values[:, k + 1 :]
        weighted[:, :k] += sum_by_group(
            block.games, block.n_games, (penalty * scale * base_factors)[block.users]
        )
        return np.c_[weight, weighted, super().game_sums(block, users)[0]], _EMPTY_TOTAL

    def solve_games(
        self, sums: np.ndarray, user_total: np.ndarray
    ) -> RowsAndPartialTotal:
        k = self.settings.latent_factors
        penalty = self.settings.history_penalty
        weight, weighted_target, weighted_previous, rating_sums = np.hsplit(
            sums, [1, k + 1, 2 * k + 1]
        )
        games, loss = super().solve_games(rating_sums, user_total)
        updated = weighted_target / (weight + penalty)
        history = updated + _HISTORY_MOMENTUM * (updated - weighted_previous / weight)
        return np.c_[games, history, updated], loss + penalty * np.sum(updated**2)


@dataclass(frozen=True)
class _ImplicitObjective:
    """Squared error over all pairs, with played pairs upweighted. Vectors are ``[factors, n]``.

    Unplayed pairs are never materialised. They contribute through the totals, which hold the Gram
    matrix (the sum of outer products) of the other side's factors.
    """

    settings: ImplicitRanking

    def user_sums(self, block: Block) -> np.ndarray:
        factors = block.game_values.T[: self.settings.latent_factors].take(
            block.games, axis=1
        )
        return compute_moments(block.users, block.n_users, *factors, block.targets)

    def solve_users(self, sums: np.ndarray, game_total: np.ndarray) -> np.ndarray:
        k = self.settings.latent_factors
        confidence = self.settings.confidence
        moments = to_symmetric_matrices(sums)
        # Before the first game solve, game_total is a single 0, which resizes to a zero matrix.
        matrices = np.resize(game_total, (k, k)) + confidence * moments[:, :k, :k]
        counts = moments[:, k, k:]
        penalties = self.settings.penalty_per_rating * counts
        return np.c_[
            solve_ridge(matrices, (1 + confidence) * moments[:, :k, k], penalties),
            counts,
        ]

    def game_sums(self, block: Block, users: np.ndarray) -> RowsAndPartialTotal:
        factors = users[:, :-1]
        fraction_in_block = np.bincount(block.users) / users[:, -1]
        columns = factors.T.take(block.users, axis=1)
        sums = compute_moments(block.games, block.n_games, *columns, block.targets)
        return sums, ((factors.T * fraction_in_block) @ factors).ravel()

    def solve_games(
        self, sums: np.ndarray, user_total: np.ndarray
    ) -> RowsAndPartialTotal:
        games = self.solve_users(sums, user_total)
        return games, (games[:, :-1].T @ games[:, :-1]).ravel()
