"""Reference SQL queries for the profiling jobs."""

from playfactor.plans.common_sql import LOG_RATINGS

# DuckDB lowercases the dotted capital I to one code point, but full Unicode case mapping gives two.
TITLE_SPELLINGS = """
WITH titles AS (
    SELECT game,
        regexp_replace(lower(replace(game, 'İ', 'i ')), '[^a-z0-9]', ' ', 'g') AS clean_title,
        count(*) AS n_rows
    FROM behavior_log WHERE game IS NOT NULL GROUP BY game
)
SELECT *, count(*) OVER (PARTITION BY clean_title) AS n_spellings FROM titles
"""

THRESHOLD_SWEEP = f"""
WITH {LOG_RATINGS}
SELECT threshold::INTEGER AS min_games, count(DISTINCT user_id) AS n_users,
    count(DISTINCT game) AS n_items, count(rating) AS n_ratings, avg(rating) AS mean_rating,
    n_ratings / nullif(n_users * n_items, 0) AS density
FROM range(1, 21) AS thresholds(threshold) LEFT JOIN pairs ON n_games >= threshold
GROUP BY threshold
"""

ENGAGEMENT = f"""
WITH {LOG_RATINGS},
purchases AS (
    SELECT DISTINCT user_id, game, true AS bought FROM behavior_log
    WHERE behavior = 'purchase' AND user_id IS NOT NULL AND game IS NOT NULL
)
SELECT game, count(bought) AS n_buyers, count(hours) AS n_players,
    count(*) - count(hours) AS n_idle_buyers, coalesce(sum(hours), 0) AS total_hours,
    median(hours) AS median_hours
FROM pairs FULL JOIN purchases USING (user_id, game) GROUP BY ALL
"""
