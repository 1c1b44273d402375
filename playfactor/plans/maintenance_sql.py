"""Reference SQL queries for the maintenance jobs."""

from playfactor.plans.common_sql import (
    FEED_PLAYS,
    LOG_VOCABULARIES,
    IS_PLAY,
    LOG_PLAYS,
    PARAMETERS,
    PREDICTION,
    RATINGS_BY_SIDE,
    VALID_ENTRIES,
    build_ratings_ctes,
    to_utc_sql,
)

RATINGS_OF_LOG_AND_FEED = f"""
WITH {build_ratings_ctes(f"{LOG_PLAYS} UNION ALL {FEED_PLAYS}")}
SELECT user_id, game, hours, rating FROM ratings
"""

UPSERTED_RATINGS = f"""
WITH {VALID_ENTRIES},
winners AS (
    SELECT * FROM entries
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY user_index, game_index)
)
SELECT user_index, game_index, coalesce(s.user_id, w.user_id) AS user_id,
    coalesce(s.game, w.game) AS game, coalesce(s.dataset, w.dataset) AS dataset,
    CASE WHEN w.rating IS NULL THEN 'kept' WHEN s.rating IS NULL THEN 'inserted' ELSE 'updated' END
        AS action,
    coalesce(w.rating, s.rating) AS rating
FROM stored_ratings s FULL JOIN winners w USING (user_index, game_index)
"""

EXTENDED_VOCABULARIES = f"""
WITH {LOG_VOCABULARIES}, {RATINGS_BY_SIDE},
stored AS (
    SELECT side, name, min(model_index) AS lowest, max(model_index) AS highest
    FROM sided GROUP BY ALL
)
SELECT side, name,
    coalesce(
        lowest,
        coalesce(max(highest) OVER (PARTITION BY side), -1)
            + row_number() OVER (PARTITION BY side, lowest IS NULL ORDER BY new_index)
    ) AS model_index,
    coalesce(frequency, 0) AS frequency, lowest IS NULL AS is_new
FROM stored FULL JOIN fresh USING (side, name)
"""

REMAPPED_PARAMETERS = f"""
WITH {LOG_VOCABULARIES}, {RATINGS_BY_SIDE}, {PARAMETERS},
known AS (
    SELECT * FROM (SELECT side, name, min(model_index) AS model_index FROM sided GROUP BY ALL)
    JOIN parameters USING (side, model_index)
)
SELECT side, name, new_index::INTEGER AS new_index, model_index AS old_index, factors,
    coalesce(bias, 0) AS bias
FROM fresh LEFT JOIN known USING (side, name)
"""

PURGED_RATINGS = f"""
WITH remaining AS (
    SELECT user_index, row_number() OVER (ORDER BY user_index) - 1 AS new_index
    FROM stored_ratings SEMI JOIN behavior_log USING (user_id) GROUP BY user_index
)
SELECT user_index AS old_user_index, new_index AS user_index, game_index, user_id, game, dataset,
    {PREDICTION} AS prediction, rating
FROM stored_ratings JOIN remaining USING (user_index)
LEFT JOIN user_model u USING (user_index) LEFT JOIN game_model g USING (game_index)
"""

# Recomputes all ratings from scratch for each day.
RATING_VERSIONS = f"""
WITH plays AS (
    SELECT *, DATE '0001-01-01' AS since FROM ({LOG_PLAYS})
    UNION ALL SELECT user_id, game, hours, {to_utc_sql("received_at")}::DATE
    FROM (SELECT DISTINCT * FROM behavior_feed) WHERE {IS_PLAY}
),
totals AS (
    SELECT day, user_id, game, sum(hours) AS hours
    FROM plays JOIN (SELECT DISTINCT since AS day FROM plays) ON since <= day GROUP BY ALL
),
daily AS (
    SELECT day, user_id, game, hours / max(hours) OVER per_user * 10 AS rating FROM totals
    WINDOW per_user AS (PARTITION BY day, user_id) QUALIFY count(*) OVER per_user >= 5
),
starts AS (
    SELECT *, lag(rating) OVER (PARTITION BY user_id, game ORDER BY day) AS was FROM daily
    QUALIFY was IS NULL OR abs(rating - was) > 1e-10 * was
)
SELECT user_id, game, (row_number() OVER per_pair)::INTEGER AS version,
    nullif(day, DATE '0001-01-01') AS valid_from, lead(day) OVER per_pair AS valid_to, rating
FROM starts WINDOW per_pair AS (PARTITION BY user_id, game ORDER BY day)
"""
