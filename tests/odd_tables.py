"""Small input tables covering edge cases. All names and values are synthetic."""

import random
from datetime import UTC, datetime, timedelta

START = datetime(2024, 3, 1, 22, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")

# The last two titles sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TITLES = [
    "",
    " ",
    "Reef Run",
    "reef run",
    "Reef  Run!",
    "Caf\u00e9",
    "Cafe\u0301",
    "İron 300\u212a",
    "It's On",
    'The "Pit"',
    "It's \"Both\", 'train')",
    "back\\slash\\",
    "not\\ta tab",
    "tab\tfeed\nreturn\r",
    "2048",
    "2048!",
    "long " * 400,
    "\uff21",
    "\U0001f3ae",
]
TITLES = EDGE_CASE_TITLES + [f"Game {i}" for i in range(45)]
USERS = ["shared", "", "9", "10", "010", " 10", "Ünï"] + [
    str(100 + n) for n in range(33)
]
BEHAVIORS = ["play"] * 14 + ["purchase"] * 6 + ["Play", "play ", "refund", "", None]
HOURS = [0.5, 1.0, 1.0, 2.25, 7.0, 40.0, 0.1, 1e9] * 3 + [
    0.0,
    -2.0,
    NAN,
    INFINITY,
    -INFINITY,
    None,
]
IMPORTED_RATINGS = [1.5, 8.0, -3.0, 11.0] * 3 + [None, NAN, INFINITY]
DAY = timedelta(hours=24)
DELAYS = [timedelta(0)] * 5 + [DAY, DAY + timedelta.resolution, 5 * DAY, -DAY, None]

# Indices are non-contiguous, and a few far exceed the 32-bit range.
USER_INDEX = {
    name: n + n // 9 + (n % 13 == 5) * 10**17 for n, name in enumerate(USERS[:32])
}
GAME_INDEX = {
    name: n + n // 7 + (n % 17 == 3) * 10**12 for n, name in enumerate(TITLES[:58])
}


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    return {
        "behavior_log": _add_duplicates(
            rng, [_generate_behavior_row(rng, USERS[:36]) for _ in range(900)]
        ),
        "behavior_feed": _add_duplicates(
            rng, [_generate_event_row(rng, i) for i in range(500)]
        ),
        "stored_ratings": ratings,
        "interaction_map": _generate_entries(rng, ratings),
        "score_requests": _add_duplicates(
            rng, [_generate_request_row(rng, i) for i in range(500)]
        ),
        "user_model": _model(rng, [*list(USER_INDEX.values())[:-3], 777]),
        "game_model": _model(rng, [*list(GAME_INDEX.values())[:-4], 888, 889]),
    }


def _sample_user_and_game(
    rng: random.Random, users: list[str]
) -> tuple[str | None, str | None]:
    """Sample a user and a game, each skewed so that one hot key gets a third of the samples."""
    user = "shared" if rng.random() < 1 / 3 else rng.choice([*users, None])
    return user, "Reef Run" if rng.random() < 1 / 3 else rng.choice([*TITLES, None])


def _generate_behavior_row(rng: random.Random, users: list[str]) -> tuple:
    return *_sample_user_and_game(rng, users), rng.choice(BEHAVIORS), rng.choice(HOURS)


def _generate_event_row(rng: random.Random, event_id: int) -> tuple:
    received_at = START + timedelta(minutes=30 * rng.randrange(150))
    delay = rng.choice(DELAYS)
    return (
        event_id,
        *_generate_behavior_row(rng, USERS),
        None if delay is None else received_at - delay,
        received_at,
    )


def _generate_request_row(rng: random.Random, request_id: int) -> tuple:
    minutes = rng.choice([0, 0, 0, 0, 14, 16, 59, 60, 119, 120, 3000])
    return (
        request_id,
        *_sample_user_and_game(rng, USERS),
        START + timedelta(minutes=minutes),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, 60) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user, user_index in USER_INDEX.items():
        n_games = (
            len(GAME_INDEX) if user == "shared" else rng.choice([0, 2, 4, 6, 9, 14])
        )
        splits = {"9": ["val"], "10": ["train"]}.get(user, ["train"] * 3 + ["val"])
        for game in sorted({"Reef Run", *rng.sample(list(GAME_INDEX), n_games)}):
            rating = rng.choice([10.0, 10.0, 5.0, 0.01, rng.uniform(0.1, 10)])
            rows.append(
                (user_index, GAME_INDEX[game], user, game, rng.choice(splits), rating)
            )
    return rows + [
        (500, GAME_INDEX["It's On"], "9", "It's On", "train", 4.0),
        (USER_INDEX["10"], 600, "second name", "Reef Run", "train", 3.0),
        (USER_INDEX["100"], 600, "100", "Reef Run", "train", 9.5),
        (USER_INDEX["101"], 601, "101", "only held out", "val", 2.0),
    ]


def _generate_entries(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    entries = []
    for entry_id in rng.sample(range(400), 400):
        user_index, game_index, user, game, *_ = rng.choice(ratings[:120])
        split = rng.choice(["train"] * 5 + ["val"] * 3 + ["test", "Train", "val ", ""])
        key = repr(
            (user_index + rng.choice([0, 0, 1000]), game_index, f"{user}!", game, split)
        )
        # Some keys are deliberately null or malformed.
        key = rng.choice([key] * 12 + [None, key[:-3], f"({user_index}, {game_index})"])
        entries.append((entry_id, key, rng.choice(IMPORTED_RATINGS)))
    return entries


def _model(rng: random.Random, indices: list[int]) -> list[tuple]:
    """Generate random model rows with duplicate, parallel and zero vectors and extreme biases."""
    shared_factors = [rng.gauss(0, 0.7) for _ in range(12)]
    rows = []
    for position, index in enumerate(indices):
        factors = [rng.gauss(0, 0.7) for _ in range(12)]
        bias = rng.gauss(0, 1)
        if position % 3 == 1:
            factors, bias = shared_factors, 0.5
        elif position % 10 == 2:
            factors, bias = [0.0] * 12, 1.0
        elif position == 5:
            factors = [2 * factor for factor in shared_factors]
        rows.append((index, factors, {6: -9.0, 8: 9.0}.get(position, bias)))
    rng.shuffle(rows)
    return rows
