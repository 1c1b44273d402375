"""Reference SQL queries for the preparation jobs."""

from playfactor.plans.common_sql import (
    LOG_VOCABULARIES,
    LOG_PLAYS,
    LOG_RATINGS,
    build_ratings_ctes,
)

# Omits the ``dataset`` column because the train/validation split is random.
INDEXED_RATINGS = f"""
WITH {LOG_VOCABULARIES}
SELECT u.new_index::INTEGER AS user_index, g.new_index::INTEGER AS game_index, user_id, game, rating
FROM ratings
JOIN fresh u ON u.side = 'user' AND u.name = user_id
JOIN fresh g ON g.side = 'game' AND g.name = game
"""

RATING_STATS = f"""
WITH {LOG_RATINGS},
held_out AS (
    SELECT coalesce(sum((n_games + 4) // 5), 0)::BIGINT AS n
    FROM (SELECT DISTINCT user_id, n_games FROM ratings)
)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT game) AS n_items,
    avg(rating) AS mean_rating, count(*) - (SELECT n FROM held_out) AS n_train_ratings,
    (SELECT n FROM held_out) AS n_val_ratings
FROM ratings
"""

MERGED_TITLE_RATINGS = f"""
WITH titled AS (
    SELECT *,
        trim(regexp_replace(lower(replace(game, 'İ', 'i ')), '[^a-z0-9]+', ' ', 'g')) AS clean,
        CASE WHEN regexp_matches(clean, '[a-z]') THEN clean ELSE game END AS title
    FROM ({LOG_PLAYS})
),
spellings AS (SELECT user_id, title, count(DISTINCT game) AS n_spellings FROM titled GROUP BY ALL),
{build_ratings_ctes("SELECT user_id, title AS game, hours FROM titled")}
SELECT s.*, rating FROM spellings s JOIN ratings r ON r.user_id = s.user_id AND r.game = s.title
"""

TRAIN_SCALED_RATINGS = """
WITH scaled AS (
    SELECT user_index, game_index, dataset,
        rating / max(rating) FILTER (dataset = 'train') OVER (PARTITION BY user_index) * 10 AS value
    FROM stored_ratings
)
SELECT user_index, game_index, dataset,
    avg(value) FILTER (dataset = 'train') OVER () AS mean_rating, value AS rating
FROM scaled WHERE value IS NOT NULL
"""
