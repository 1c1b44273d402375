"""Vectorized SGD updates within one task, equivalent to processing the ratings sequentially.

A rating with error ``e`` updates its user and its game, both from their pre-update values. A bias
``b`` is incremented by ``bias_lr * (e - bias_reg * b)``. A factor vector has the gradient
``g = e * other - l2_reg * own``, and its component ``j`` is incremented by the epoch's learning
rate times the sum of ``momentum ** (j - i) * g[i]`` over ``i <= j``. Note that momentum accumulates
across vector components, not over time.

Updates are batched into one vectorized *step* if they share no user and no game, or if they share
only a single hot user or game, called a *hub*. Each update is linear in the hub's weights, so its
intermediate weights within a step are a prefix product of matrices and need no per-rating loop.

User weights are laid out as ``[factors, bias, 1]`` and game weights as ``[factors, 1, bias]``, so
their dot product is the prediction minus the mean. ``index_pairs`` holds each rating's user and
game row indices in the weight matrix.
"""

from typing import NamedTuple

import numpy as np

from playfactor.settings import Training

# Minimum ratings in a cell for a user or game to be a hub, and maximum ratings per hub step.
HUB_RATINGS = 1024
_HUB_STEP_SIZE = 512


class Rule(NamedTuple):
    """The SGD update rule in matrix form: ``pair @ keep + error * pair @ gain``.

    ``pair`` is the concatenation of a user's weights and a game's weights.
    """

    keep: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, settings: Training, epoch: int) -> "Rule":
        """Build the update rule for one epoch."""
        k = settings.latent_factors
        lags = np.abs(np.subtract.outer(np.arange(k), np.arange(k)))
        user_rates = np.zeros((k + 2, k + 2))
        user_rates[:k, :k] = settings.learning_rate(epoch) * np.triu(
            settings.momentum**lags
        )
        game_rates = user_rates.copy()
        user_rates[k, k] = game_rates[k + 1, k + 1] = settings.bias_lr
        penalty = np.diag([settings.l2_reg] * k + [settings.bias_reg] * 2)
        zeros = np.zeros_like(user_rates)
        decay = np.block([[penalty @ user_rates, zeros], [zeros, penalty @ game_rates]])
        return cls(
            np.eye(len(decay)) - decay,
            np.block([[zeros, game_rates], [user_rates, zeros]]),
        )


def schedule_in_random_order(
    index_pairs: np.ndarray, random_keys: np.ndarray
) -> np.ndarray:
    """Assign each rating a step: hubs first, one at a time, and otherwise by ``random_keys``."""
    is_hub = np.bincount(index_pairs.ravel())[index_pairs] >= HUB_RATINGS
    hubs = np.where(is_hub, index_pairs, -1).max(axis=1)
    return _steps(index_pairs, hubs, np.lexsort((*index_pairs.T, random_keys, -hubs)))


def schedule_in_index_order(index_pairs: np.ndarray) -> np.ndarray:
    """Assign each rating a step, ordering by user and then game.

    Ordering by game and then user gives every user and game the same update sequence. Either side
    can therefore be the primary sort key, and the one with the largest hub is used.
    """
    counts = np.bincount(index_pairs.ravel())[index_pairs]
    primary_side = counts.max(axis=0).argmax()
    hubs = np.where(
        counts[:, primary_side] >= HUB_RATINGS, index_pairs[:, primary_side], -1
    )
    return _steps(
        index_pairs,
        hubs,
        np.lexsort((index_pairs[:, 1 - primary_side], index_pairs[:, primary_side])),
    )


def _steps(index_pairs: np.ndarray, hubs: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Assign each rating the earliest step consistent with ``order``. Hubs get dedicated steps."""
    steps = np.empty(len(index_pairs), np.int32)
    n_steps = 0
    next_free_step = [0] * (index_pairs.max() + 1)
    for run in np.split(order, np.flatnonzero(np.diff(hubs[order])) + 1):
        if hubs[run[0]] >= 0:
            steps[run] = n_steps + np.arange(len(run)) // _HUB_STEP_SIZE
        else:
            run_steps = []
            for user, game in zip(*index_pairs[run].T.tolist()):
                run_steps.append(
                    step := max(next_free_step[user], next_free_step[game], n_steps)
                )
                next_free_step[user] = next_free_step[game] = step + 1
            steps[run] = run_steps
        n_steps = int(steps[run].max()) + 1
    return steps


def apply_sgd_updates(
    weights: np.ndarray,
    index_pairs: np.ndarray,
    targets: np.ndarray,
    step_starts: np.ndarray,
    rule: Rule,
) -> float:
    """Update ``weights`` in place, one step at a time, and return the sum of squared errors.

    ``step_starts`` holds the offset of each step's first rating.
    """
    errors = targets.copy()
    step_stops = np.append(step_starts[1:], len(index_pairs))
    is_shared = index_pairs[step_starts] == index_pairs[step_stops - 1]
    hub_sides = np.where(is_shared.sum(axis=1) == 1, is_shared.argmax(axis=1), -1)
    for start, stop, hub_side in zip(
        step_starts.tolist(), step_stops.tolist(), hub_sides.tolist()
    ):
        row_indices = index_pairs[start:stop]
        step_errors = errors[start:stop]
        pair_weights = weights.take(row_indices, axis=0)
        if hub_side >= 0:
            pair_weights[:, hub_side] = _hub_weights_before_updates(
                pair_weights, targets[start:stop], hub_side, rule
            )
        step_errors -= np.vecdot(pair_weights[:, 0], pair_weights[:, 1])
        flat_weights = pair_weights.reshape(stop - start, -1)
        updated = flat_weights.dot(rule.keep) + step_errors[:, None] * flat_weights.dot(
            rule.gain
        )
        weights[row_indices] = updated.reshape(pair_weights.shape)
    return float(errors @ errors)


def _hub_weights_before_updates(
    pair_weights: np.ndarray, targets: np.ndarray, hub_side: int, rule: Rule
) -> np.ndarray:
    width = pair_weights.shape[-1]
    other_weights = pair_weights[:-1, 1 - hub_side]
    hub_keep = rule.keep.reshape(2, width, 2, width)[hub_side, :, hub_side]
    hub_gain = rule.gain.reshape(2, width, 2, width)[1 - hub_side, :, hub_side]
    # The error is the dot product of the hub's weights and these coefficients. The target is added
    # to the coefficient of the hub's constant 1.
    error_coeffs = -other_weights
    error_coeffs[:, -1 - hub_side] += targets[:-1]
    update_matrices = np.einsum("ni,nj->nij", error_coeffs, other_weights @ hub_gain)
    update_matrices += hub_keep
    return _prefix_products(pair_weights[0, hub_side], update_matrices)


def _prefix_products(initial: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Return ``initial`` times the first 0, 1, 2, ... of ``matrices``, using a pairwise scan."""
    if not len(matrices):
        return initial[None]
    products = np.empty((len(matrices) + 1, len(initial)))
    products[0::2] = _prefix_products(initial, matrices[:-1:2] @ matrices[1::2])
    products[1::2] = (products[:-1:2, None] @ matrices[0::2])[:, 0]
    return products
