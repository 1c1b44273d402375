"""Reference SQL for the audit jobs."""

from playfactor.plans.common_sql import LOG_RATINGS, PARAMETERS, RATINGS_BY_SIDE

LOG_OUTCOMES = f"""
WITH {LOG_RATINGS},
labelled AS (
    SELECT user_id, game, CASE
        WHEN user_id IS NULL OR game IS NULL THEN 'missing_name'
        WHEN behavior IS DISTINCT FROM 'play' THEN 'not_play'
        WHEN hours IS NULL OR NOT isfinite(hours) OR hours <= 0 THEN 'bad_hours'
        WHEN user_id NOT IN (SELECT user_id FROM ratings) THEN 'few_games'
        ELSE 'kept' END AS outcome
    FROM behavior_log
)
SELECT outcome, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT game) AS n_games
FROM labelled GROUP BY outcome
"""

RATING_FINDINGS = f"""
WITH {RATINGS_BY_SIDE},
members AS (
    SELECT side, model_index, count(*) AS n_ratings,
        count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'val') AS n_val,
        count(*) FILTER (rating = 10) AS n_top,
        lag(model_index) OVER (PARTITION BY side ORDER BY model_index) AS previous
    FROM sided GROUP BY side, model_index
),
findings AS (
    SELECT unnest([
        CASE WHEN n_train = 0 THEN side || '_without_train' END,
        CASE WHEN model_index > 0 AND previous IS DISTINCT FROM model_index - 1
            THEN side || '_index_gap' END,
        CASE WHEN side = 'user' AND n_val = 0 THEN 'user_without_val' END,
        CASE WHEN side = 'user' AND n_val <> (n_ratings + 4) // 5 THEN 'wrong_val_count' END,
        CASE WHEN side = 'user' AND n_ratings < 5 THEN 'too_few_games' END,
        CASE WHEN side = 'user' AND n_top = 0 THEN 'no_top_rating' END
    ]) AS finding, model_index, n_ratings
    FROM members
)
SELECT * FROM findings WHERE finding IS NOT NULL
"""

COVERAGE_FINDINGS = f"""
WITH {RATINGS_BY_SIDE}, {PARAMETERS},
rated AS (SELECT side, model_index, min(name) AS name, count(*) AS n FROM sided GROUP BY ALL)
SELECT side, model_index, CASE WHEN n IS NULL THEN 'no_ratings' ELSE 'no_model_row' END AS finding,
    name, coalesce(n, 0) AS n_ratings
FROM rated FULL JOIN parameters USING (side, model_index)
WHERE n IS NULL OR bias IS NULL
"""

RATING_CHANGES = f"""
WITH {LOG_RATINGS},
earlier AS (SELECT user_id, game, max(rating) AS old_rating FROM stored_ratings GROUP BY ALL)
SELECT user_id, game,
    CASE WHEN old_rating IS NULL THEN 'added' WHEN rating IS NULL THEN 'removed' ELSE 'changed' END
        AS status,
    old_rating, rating AS new_rating
FROM earlier FULL JOIN ratings USING (user_id, game)
WHERE coalesce(abs(rating - old_rating) > 1e-6, true)
"""
