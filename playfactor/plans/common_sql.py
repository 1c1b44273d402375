"""Common table expressions shared by the jobs' reference SQL."""

IS_PLAY = """behavior = 'play' AND isfinite(hours) AND hours > 0
    AND user_id IS NOT NULL AND game IS NOT NULL"""

LOG_PLAYS = f"SELECT user_id, game, hours FROM behavior_log WHERE {IS_PLAY}"
FEED_PLAYS = f"""SELECT user_id, game, hours
    FROM (SELECT DISTINCT * FROM behavior_feed) WHERE {IS_PLAY}"""


def build_ratings_ctes(plays_query: str) -> str:
    """Build the CTEs ``pairs`` (hours and ratings for all users) and ``ratings`` (active users)."""
    return f"""
pairs AS (
    SELECT *, count(*) OVER per_user AS n_games, hours / max(hours) OVER per_user * 10 AS rating
    FROM (SELECT user_id, game, sum(hours) AS hours FROM ({plays_query}) GROUP BY ALL)
    WINDOW per_user AS (PARTITION BY user_id)
),
ratings AS (SELECT * FROM pairs WHERE n_games >= 5)"""


LOG_RATINGS = build_ratings_ctes(LOG_PLAYS)

# Active users and their games, with frequencies and the indices a new preparation run would assign.
LOG_VOCABULARIES = f"""{LOG_RATINGS},
fresh AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY frequency DESC, name) - 1 AS new_index
    FROM (
        SELECT 'user' AS side, user_id AS name, count(*) AS frequency FROM ratings GROUP BY user_id
        UNION ALL SELECT 'game', game, count(*) FROM ratings GROUP BY game
    )
)"""

# The stored ratings, unpivoted to one row per side (user and game).
RATINGS_BY_SIDE = """
sided AS (
    SELECT 'user' AS side, user_index AS model_index, user_id AS name, dataset, rating
    FROM stored_ratings
    UNION ALL SELECT 'game', game_index, game, dataset, rating FROM stored_ratings
)"""

PARAMETERS = """
parameters AS (
    SELECT 'user' AS side, user_index AS model_index, factors, bias FROM user_model
    UNION ALL SELECT 'game', game_index, factors, bias FROM game_model
),
components AS (
    SELECT side, model_index, (generate_subscripts(factors, 1) - 1)::INTEGER AS dim,
        unnest(factors) AS factor, bias
    FROM parameters
)"""

KNOWN_NAMES = """
known_users AS (
    SELECT * FROM (SELECT user_id, min(user_index) AS user_index FROM stored_ratings GROUP BY ALL)
    JOIN user_model USING (user_index)
),
known_games AS (
    SELECT * FROM (SELECT game, min(game_index) AS game_index FROM stored_ratings GROUP BY ALL)
    JOIN game_model USING (game_index)
)"""

# These expressions expect the user model to be aliased as "u" and the game model as "g".
MEAN_RATING = "(SELECT mean_rating FROM model_meta)"
DOT_PRODUCT = "list_dot_product(u.factors::DOUBLE[], g.factors::DOUBLE[])"
PREDICTION = f"{MEAN_RATING} + u.bias + g.bias + {DOT_PRODUCT}"

RESIDUALS = f"""
residuals AS (
    SELECT user_index, game_index, dataset, rating, {PREDICTION} AS prediction,
        rating - ({PREDICTION}) AS error, u.factors AS user_factors, g.factors AS game_factors
    FROM stored_ratings
    LEFT JOIN user_model u USING (user_index) LEFT JOIN game_model g USING (game_index)
),
scored AS (SELECT * FROM residuals WHERE prediction IS NOT NULL)"""

SCORED_REQUESTS = f"""{KNOWN_NAMES},
answers AS (
    SELECT request_id, requested_at, user_id, game, user_index, game_index,
        user_index IS NOT NULL AND game_index IS NOT NULL AS known,
        coalesce({PREDICTION}, -1) AS prediction,
        {MEAN_RATING} + coalesce(u.bias, 0) + coalesce(g.bias, 0) + coalesce({DOT_PRODUCT}, 0) AS known_terms
    FROM (SELECT DISTINCT * FROM score_requests)
    LEFT JOIN known_users u USING (user_id) LEFT JOIN known_games g USING (game)
)"""

# Brute-force predictions for every user-game pair, and each user's top 10 unrated games.
RECOMMENDATION_LISTS = f"""
predictions AS (
    SELECT user_index, game_index, {PREDICTION} AS prediction FROM user_model u, game_model g
),
unrated AS (SELECT * FROM predictions ANTI JOIN stored_ratings USING (user_index, game_index)),
lists AS (
    SELECT user_index,
        row_number() OVER (PARTITION BY user_index ORDER BY prediction DESC, game_index)::INTEGER
            AS place,
        game_index, prediction
    FROM unrated QUALIFY place <= 10
)"""

# Regex for a quoted string in an entry key, escaped for use in an SQL string literal.
_QUOTED_PATTERN = "|".join(
    rf"""{q}(?:[^{q}\\]|\\[\\''"tnr])*{q}""" for q in ("''", '"')
)
_ENTRY_KEY_PATTERN = rf"^\((\d{{1,18}}), (\d{{1,18}}), ({_QUOTED_PATTERN}), ({_QUOTED_PATTERN}), ({_QUOTED_PATTERN})\)$"


def _unquote_sql(field: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({field}[2:-2], '(?s)\\.|[^\\]+'),
        lambda piece: CASE piece WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
            ELSE regexp_replace(piece, '^\\', '') END
    ), ''), '')"""


VALID_ENTRIES = f"""
matched AS (
    SELECT *, regexp_extract(entry_key, '{_ENTRY_KEY_PATTERN}', ['u', 'g', 'who', 'what', 'label']) AS f
    FROM interaction_map WHERE regexp_matches(entry_key, '{_ENTRY_KEY_PATTERN}') AND isfinite(rating)
),
entries AS (
    SELECT entry_no, f.u::BIGINT AS user_index, f.g::BIGINT AS game_index,
        {_unquote_sql("f.who")} AS user_id, {_unquote_sql("f.what")} AS game,
        f.label[2:-2] AS dataset, rating
    FROM matched WHERE dataset IN ('train', 'val')
)"""


def to_utc_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"
