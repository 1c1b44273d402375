"""Reference SQL for the streaming jobs' final outputs, once their streams have ended."""

from playfactor.plans.common_sql import (
    SCORED_REQUESTS,
    FEED_PLAYS,
    IS_PLAY,
    LOG_PLAYS,
    build_ratings_ctes,
    to_utc_sql,
)

INGESTED_PLAYS = f"""
SELECT DISTINCT event_id, user_id, game, hours, event_time,
    {to_utc_sql("received_at")}::DATE AS received_day
FROM behavior_feed WHERE {IS_PLAY}
"""

FEED_RATINGS = f"WITH {build_ratings_ctes(FEED_PLAYS)} SELECT user_id, game, hours, rating FROM ratings"

DAILY_CHARTS = f"""
WITH counts AS (
    SELECT {to_utc_sql("event_time")}::DATE AS play_day, game, count(DISTINCT user_id) AS n_players
    FROM behavior_feed
    WHERE {IS_PLAY} AND {to_utc_sql("event_time")} >= {to_utc_sql("received_at")} - INTERVAL 24 HOURS
    GROUP BY 1, 2
)
SELECT play_day,
    row_number() OVER (PARTITION BY play_day ORDER BY n_players DESC, game)::INTEGER AS place,
    game, n_players
FROM counts QUALIFY place <= 10
"""

ACTIVATIONS = f"""
WITH logged AS (SELECT DISTINCT user_id, game FROM ({LOG_PLAYS})),
added AS (
    SELECT user_id, game, min(event_time) AS first_at
    FROM behavior_feed ANTI JOIN logged USING (user_id, game)
    WHERE {IS_PLAY} AND event_time IS NOT NULL GROUP BY ALL
)
SELECT user_id, coalesce(n, 0) AS n_log_games,
    n_log_games + count(*) OVER (PARTITION BY user_id) AS n_games, first_at AS qualified_at
FROM added LEFT JOIN (SELECT user_id, count(*) AS n FROM logged GROUP BY ALL) USING (user_id)
QUALIFY n_log_games + row_number() OVER (PARTITION BY user_id ORDER BY first_at) = 5
"""

TIMESTAMPED_SCORES = f"WITH {SCORED_REQUESTS} SELECT request_id, requested_at, known, prediction FROM answers"

HOURLY_COVERAGE = f"""
WITH {SCORED_REQUESTS}
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
    count(*) - count(user_index) AS n_unknown_user, count(*) - count(game_index) AS n_unknown_game,
    avg(known::INTEGER) AS known_share
FROM answers GROUP BY 1
"""
