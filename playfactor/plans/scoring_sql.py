"""Reference SQL queries for the scoring jobs."""

from playfactor.plans.common_sql import (
    SCORED_REQUESTS,
    KNOWN_NAMES,
    LOG_PLAYS,
    PREDICTION,
)

SCORES = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, user_id, game, CASE WHEN known THEN user_index END AS user_index,
    CASE WHEN known THEN game_index END AS game_index, known, prediction
FROM answers
"""

FALLBACK_SCORES = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, CASE
        WHEN known THEN 'both' WHEN user_index IS NOT NULL THEN 'user'
        WHEN game_index IS NOT NULL THEN 'game' ELSE 'neither' END AS basis,
    least(greatest(known_terms, 0), 10) AS prediction
FROM answers
"""

RANKED_VISITS = f"""
WITH {SCORED_REQUESTS}
SELECT user_id, requested_at, game,
    row_number() OVER (
        PARTITION BY user_id, requested_at ORDER BY known DESC, prediction DESC, game
    )::INTEGER AS place,
    known, prediction
FROM (SELECT DISTINCT user_id, requested_at, game, known, prediction FROM answers)
WHERE user_id IS NOT NULL AND game IS NOT NULL
"""

RANKED_BACKLOG = f"""
WITH {KNOWN_NAMES},
unplayed AS (
    SELECT user_id, game FROM behavior_log WHERE behavior = 'purchase'
    EXCEPT SELECT user_id, game FROM ({LOG_PLAYS})
),
scored AS (
    SELECT user_id, game, {PREDICTION} AS prediction
    FROM unplayed JOIN known_users u USING (user_id) JOIN known_games g USING (game)
)
SELECT user_id, game,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, game)::INTEGER AS place,
    prediction
FROM scored
"""
