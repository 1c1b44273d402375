"""Tests for ridge regression and ALS, using dense reference solutions and held-out accuracy."""

from collections import defaultdict

import numpy as np
import pytest

from playfactor.functions.randomness import normal_vector
from playfactor.operators.alternating import fit_implicit, fit_ratings, fit_with_history
from playfactor.operators.evaluation import rmse
from playfactor.operators.splits import is_train, is_val
from playfactor.plans import alternating
from playfactor.plans.common_sql import KNOWN_NAMES, LOG_RATINGS
from playfactor.plans.maintenance import fold_in_new_users, refit_game_factors
from playfactor.settings import ImplicitRanking, LeastSquares
from playfactor.sides import INDEX_COLUMNS
from playfactor.sources.models import load_model
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_parameters,
    assert_same_rows,
    collect_parameters,
    collect_tuples,
)

FAST_LEAST_SQUARES = LeastSquares(
    factor_penalty=10, history_penalty=100, max_sweeps=2, tolerance=None
)
FIT_FUNCTIONS = {
    "ratings": lambda ratings: fit_ratings(ratings, FAST_LEAST_SQUARES),
    "history": lambda ratings: fit_with_history(ratings, FAST_LEAST_SQUARES)[1],
    "implicit": lambda ratings: fit_implicit(
        ratings.where(is_train()), ImplicitRanking(sweeps=2)
    ),
}


def solve_reference_ridge(data, query):
    """Fit ridge per key on ``key, rating, factors, bias`` rows using augmented least squares."""
    groups = defaultdict(list)
    for key, rating, factors, bias in collect_tuples(data.sql(query)):
        groups[key].append([*factors, 1, rating - bias])
    expected, mean = [], data.mean_rating()
    for key, rows in groups.items():
        matrix = np.vstack(
            [np.array(rows)[:, :-1], np.sqrt(0.02 * len(rows)) * np.eye(13)]
        )
        weights = np.linalg.lstsq(
            matrix, np.append(np.array(rows)[:, -1] - mean, np.zeros(13))
        )[0]
        expected += [
            (key, dim, len(rows), weights[dim], weights[12]) for dim in range(12)
        ]
    return expected


def split(data):
    ratings_pdf = data.frame("FROM stored_ratings")
    return (
        ratings_pdf[ratings_pdf.dataset == "train"],
        ratings_pdf[ratings_pdf.dataset == "val"],
    )


def compute_mean_baseline_rmse(data):
    train, val = split(data)
    return ((val.rating - train.rating.mean()) ** 2).mean() ** 0.5


def test_new_user_fold_in_matches_reference_ridge(spark, any_data):
    query = f"""WITH {LOG_RATINGS}, {KNOWN_NAMES} SELECT user_id, rating, factors, bias
        FROM ratings ANTI JOIN known_users USING (user_id) JOIN known_games USING (game)"""
    assert_same_rows(
        fold_in_new_users(spark, any_data.path), solve_reference_ridge(any_data, query)
    )


def test_game_refit_matches_reference_ridge(spark, any_data):
    query = """SELECT game_index, rating, factors, bias
        FROM stored_ratings JOIN user_model USING (user_index) WHERE dataset = 'train'"""
    assert_same_rows(
        refit_game_factors(spark, any_data.path), solve_reference_ridge(any_data, query)
    )


def test_bias_baseline_matches_ten_reference_sweeps(spark, any_data):
    train, _ = split(any_data)
    centred = train.rating - train.rating.mean()
    biases = {"user": {}, "game": {}}
    for side, other in [("game", "user"), ("user", "game")] * 10:
        residuals = centred - [
            biases[other].get(index, 0) for index in train[f"{other}_index"]
        ]
        biases[side] = (
            residuals.groupby(train[f"{side}_index"]).mean() / 1.02
        ).to_dict()
    expected = []
    for side, side_biases in biases.items():
        counts = train[f"{side}_index"].value_counts()
        for index in set(any_data.frame("FROM stored_ratings")[f"{side}_index"]):
            expected.append(
                (side, index, counts.get(index, 0), side_biases.get(index, 0.0))
            )

    assert_same_rows(alternating.fit_bias_baseline(spark, any_data.path), expected)


@pytest.mark.parametrize(("name", "bound"), [("sample", 0.82), ("large_sample", 0.73)])
def test_converged_model_predicts_held_out_ratings(
    spark, request, name, bound, settings, output
):
    data = request.getfixturevalue(name)

    predictions = alternating.fit_converged_model(spark, data.path, settings)

    held_out = Workspace(spark, data.path).read("stored_ratings").where(is_val())
    model = load_model(spark, str(output / "model"))
    assert_same_rows(
        predictions, model.predict(held_out, "left").select(predictions.columns)
    )
    assert rmse(model, held_out) < bound * compute_mean_baseline_rmse(data)


@pytest.mark.parametrize("with_history", [False, True])
def test_two_als_sweeps_match_dense_reference(spark, odd, with_history):
    train, _ = split(odd)
    rating_matrix = train.pivot(
        index="user_index", columns="game_index", values="rating"
    )
    observed = rating_matrix.notna().to_numpy()
    targets = rating_matrix.to_numpy() - train.rating.mean()
    ratings = Workspace(spark, odd.path).read("stored_ratings")
    initial_factors = dict(
        collect_tuples(
            ratings.select("game_index", normal_vector(42, 12, 0.3, "game_index"))
        )
    )

    def solve_ridge_rows(observed, targets, fixed, priors):
        for mask, row, prior in zip(observed, targets, priors):
            x = np.c_[fixed[mask, :12], np.ones(mask.sum())]
            y = row[mask] - fixed[mask, 12]
            penalty = np.diag([10 + 0.2 * mask.sum()] * 12 + [3])
            yield np.linalg.solve(x.T @ x + penalty, x.T @ y + penalty @ [*prior, 0])

    games = np.array([[*initial_factors[game], 0] for game in rating_matrix.columns])
    history = iterate = zeros = np.zeros((len(games), 12))
    history_weights = observed / observed.sum(1, keepdims=True) ** 0.5
    penalties = 10 + 0.2 * observed.sum(1)
    users = np.array(
        [*solve_ridge_rows(observed, targets, games, history_weights @ history)]
    )
    for _ in range(2):
        games = np.array([*solve_ridge_rows(observed.T, targets.T, users, zeros)])
        if with_history:
            neg_gradient = (history_weights.T * penalties) @ (
                users[:, :12] - history_weights @ history
            ) - 100 * history
            previous_iterate = iterate
            iterate = history + neg_gradient / (observed.T @ penalties + 100)[:, None]
            history = iterate + 0.8 * (iterate - previous_iterate)
        users = np.array(
            [*solve_ridge_rows(observed, targets, games, history_weights @ history)]
        )

    fitted = collect_parameters(
        FIT_FUNCTIONS["history" if with_history else "ratings"](ratings).parameters()
    )

    expected = dict.fromkeys(fitted, np.zeros(13))
    expected |= {("user", index): row for index, row in zip(rating_matrix.index, users)}
    expected |= {
        ("game", index): row for index, row in zip(rating_matrix.columns, games)
    }
    assert_same_parameters(fitted, expected)


@pytest.mark.parametrize("name", FIT_FUNCTIONS)
def test_fit_ignores_validation_ratings_row_order_and_blocks(
    spark, odd, make_data, request, name
):
    expected = FIT_FUNCTIONS[name](Workspace(spark, odd.path).read("stored_ratings"))
    rows = [
        (*row[:-1], 1.0) if row[4] == "val" else row
        for row in odd.rows("stored_ratings")
    ]
    modified_data = make_data(stored_ratings=rows[::-1])

    request.getfixturevalue("tight_limits")
    model = FIT_FUNCTIONS[name](
        Workspace(spark, modified_data.path).read("stored_ratings")
    )

    assert model.mean_rating == expected.mean_rating
    assert_same_parameters(
        *(collect_parameters(m.parameters()) for m in (model, expected))
    )


@pytest.mark.parametrize("name", FIT_FUNCTIONS)
def test_fit_without_ratings_returns_empty_model(spark, empty, name):
    assert (
        FIT_FUNCTIONS[name](Workspace(spark, empty.path).read("stored_ratings"))
        .parameters()
        .isEmpty()
    )


def test_play_history_contributes_to_user_vectors(spark, sample, settings, output):
    result = (
        alternating.train_with_play_history(spark, sample.path, settings)
        .toArrow()
        .to_pandas()
    )

    result = result.set_index("model_index")
    users = result[result.side == "user"]
    games = result[result.side == "game"]
    train, val = split(sample)
    implicit_factors = {
        user: np.sum(list(games.history_factors[played]), axis=0) / len(played) ** 0.5
        for user, played in train.groupby("user_index").game_index
    }

    def compute_rmse(ratings, implicit_factors):
        user = users.loc[ratings.user_index]
        game = games.loc[ratings.game_index]
        user_vectors = [
            factors + implicit_factors.get(index, 0)
            for index, factors in user.factors.items()
        ]
        predictions = (
            np.vecdot(user_vectors, list(game.factors))
            + user.bias.values
            + game.bias.values
        )
        return ((ratings.rating - train.rating.mean() - predictions) ** 2).mean() ** 0.5

    assert users.history_factors.isna().all()
    unseen = games[games.n_train == 0]
    assert len(unseen) and not unseen.bias.any()
    assert not np.any([*unseen.factors, *unseen.history_factors])
    assert compute_rmse(val, implicit_factors) < 0.82 * compute_mean_baseline_rmse(
        sample
    )
    assert compute_rmse(train, implicit_factors) < 0.98 * compute_rmse(train, {})
    held_out = Workspace(spark, sample.path).read("stored_ratings").where(is_val())
    model = load_model(spark, str(output / "model"))
    assert rmse(model, held_out) == pytest.approx(compute_rmse(val, implicit_factors))


def test_implicit_user_factors_satisfy_normal_equations_over_all_pairs(spark, odd):
    played = (
        Workspace(spark, odd.path)
        .read("stored_ratings")
        .where(is_train())
        .select(INDEX_COLUMNS)
    )
    settings = ImplicitRanking(sweeps=2, confidence=4, penalty_per_rating=0.1)

    fitted = collect_parameters(fit_implicit(played, settings).parameters())

    games = {index: row[:-1] for (side, index), row in fitted.items() if side == "game"}
    matrix = np.array(list(games.values()))
    pairs = set(collect_tuples(played))
    for user in {user for user, _ in pairs}:
        preferences = np.array([(user, game) in pairs for game in games], float)
        neg_gradient = matrix.T @ (
            (1 + 4 * preferences) * (preferences - matrix @ fitted["user", user][:-1])
        )
        np.testing.assert_allclose(
            neg_gradient, 0.1 * preferences.sum() * fitted["user", user][:-1], atol=1e-9
        )


def test_implicit_ranker_recall_beats_popularity_baseline(
    spark, sample, settings, output
):
    recs = (
        alternating.train_implicit_ranker(spark, sample.path, settings)
        .toArrow()
        .to_pandas()
    )

    train, val = split(sample)
    recommended, played, held_out = (
        set(zip(r.user_index, r.game_index)) for r in (recs, train, val)
    )
    assert (
        len(recommended) == len(recs) == 10 * train.user_index.nunique()
        and not recommended & played
    )
    assert (
        recs.sort_values("place")
        .groupby("user_index")
        .score.is_monotonic_decreasing.all()
    )
    games_by_popularity = train.game_index.value_counts().index
    baseline = {
        (user, game)
        for user, games in train.groupby("user_index").game_index
        for game in games_by_popularity.difference(games, sort=False)[:10]
    }
    assert len(recommended & held_out) > 1.1 * len(baseline & held_out)
    assert load_model(spark, str(output / "ranker")).games.count() == len(
        games_by_popularity
    )
