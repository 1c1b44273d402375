"""Serial SGD reference implementation that distributed training must match."""

import math

import numpy as np


def compute_prediction_error(parameters, global_mean, user, game, rating):
    p = parameters["user", user]
    q = parameters["game", game]
    return rating - (global_mean + p[-1] + q[-1] + p[:-1] @ q[:-1])


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors))) if errors else None


def run_serial_epoch(parameters, global_mean, ratings, epoch):
    """Update parameters in place for each rating and return the RMSE of the pre-update errors."""
    learning_rate = 0.0001 + 0.0059 * math.exp(-0.002 * epoch)

    def apply_sgd_step(weights, other_weights, error):
        velocity = np.convolve(
            error * other_weights[:-1] - 0.02 * weights[:-1], 0.9 ** np.arange(12)
        )[:12]
        return weights + np.append(
            learning_rate * velocity, 0.005 * (error - 0.02 * weights[-1])
        )

    errors = []
    for user, game, rating in ratings:
        errors.append(
            compute_prediction_error(parameters, global_mean, user, game, rating)
        )
        p = parameters["user", user]
        q = parameters["game", game]
        parameters["user", user] = apply_sgd_step(p, q, errors[-1])
        parameters["game", game] = apply_sgd_step(q, p, errors[-1])
    return root_mean_square(errors)
