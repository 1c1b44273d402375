"""Reference SQL for the evaluation jobs."""

from playfactor.plans.common_sql import (
    IS_PLAY,
    KNOWN_NAMES,
    RECOMMENDATION_LISTS,
    MEAN_RATING,
    RESIDUALS,
    RATINGS_BY_SIDE,
    to_utc_sql,
)

RATING_RESIDUALS = f"""
WITH {RESIDUALS}
SELECT user_index, game_index, dataset, rating, prediction, error FROM residuals
"""

LOSSES = f"""
WITH {RESIDUALS}
SELECT dataset, count(*) AS n_ratings, count(error) AS n_scored, avg(error ** 2) AS mse,
    sqrt(mse) AS rmse,
    sqrt(avg((rating - {MEAN_RATING}) ** 2) FILTER (error IS NOT NULL)) AS mean_only_rmse
FROM residuals GROUP BY dataset
"""

ERRORS_BY_ACTIVITY = f"""
WITH {RESIDUALS}, {RATINGS_BY_SIDE},
counts AS (SELECT side, model_index, count(*) AS n FROM sided WHERE dataset = 'train' GROUP BY ALL),
bands AS (
    SELECT side, model_index, max(4 ** exponent)::BIGINT AS band
    FROM counts JOIN range(25) AS powers(exponent) ON 4 ** exponent <= n GROUP BY ALL
)
SELECT coalesce(u.band, 0) AS user_band, coalesce(g.band, 0) AS game_band, count(*) AS n_ratings,
    avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM scored
LEFT JOIN bands u ON u.side = 'user' AND u.model_index = user_index
LEFT JOIN bands g ON g.side = 'game' AND g.model_index = game_index
WHERE dataset = 'val' GROUP BY 1, 2
"""

CALIBRATION = f"""
WITH {RESIDUALS}
SELECT dataset, least(greatest(floor(prediction), -1), 10)::INTEGER AS band, count(*) AS n_ratings,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_actual, sqrt(avg(error ** 2)) AS rmse
FROM scored GROUP BY 1, 2
"""

BASELINE_ERRORS = """
WITH train AS (SELECT * FROM stored_ratings WHERE dataset = 'train'),
means AS (
    SELECT rating, m, coalesce(user_mean, m) AS u, coalesce(game_mean, m) AS g
    FROM (SELECT *, (SELECT avg(rating) FROM train) AS m FROM stored_ratings WHERE dataset = 'val')
    LEFT JOIN (SELECT user_index, avg(rating) AS user_mean FROM train GROUP BY 1) USING (user_index)
    LEFT JOIN (SELECT game_index, avg(rating) AS game_mean FROM train GROUP BY 1) USING (game_index)
),
errors AS (
    SELECT unnest(['global', 'user', 'game', 'additive']) AS baseline, rating,
        rating - unnest([m, u, g, u + g - m]) AS error
    FROM means
)
SELECT baseline, count(rating) AS n_val, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (VALUES ('global'), ('user'), ('game'), ('additive')) AS baselines(baseline)
LEFT JOIN errors USING (baseline) GROUP BY baseline
"""

NEIGHBOR_PREDICTIONS = """
WITH train AS (
    SELECT user_index, game_index, rating,
        rating / sqrt(sum(rating ** 2) OVER (PARTITION BY game_index)) AS unit
    FROM stored_ratings WHERE dataset = 'train'
),
held_out AS (SELECT user_index, game_index, rating FROM stored_ratings WHERE dataset = 'val'),
cosines AS (
    SELECT a.game_index AS a, b.game_index AS b, sum(a.unit * b.unit) AS cosine
    FROM train a JOIN train b USING (user_index) GROUP BY 1, 2
),
votes AS (
    SELECT v.user_index, v.game_index, count(*) AS n,
        sum(cosine * t.rating) / sum(cosine) AS prediction
    FROM held_out v JOIN train t USING (user_index)
    JOIN cosines ON a = v.game_index AND b = t.game_index GROUP BY 1, 2
)
SELECT user_index, game_index, rating, coalesce(n, 0) AS n_neighbors, prediction
FROM held_out LEFT JOIN votes USING (user_index, game_index)
"""

RANKING_METRICS = f"""
WITH {RECOMMENDATION_LISTS},
train AS (SELECT * FROM stored_ratings WHERE dataset = 'train'),
untrained_lists AS (
    SELECT user_index, game_index,
        row_number() OVER (PARTITION BY user_index ORDER BY prediction DESC, game_index) AS place
    FROM predictions ANTI JOIN train USING (user_index, game_index) QUALIFY place <= 10
),
users AS (
    SELECT user_index, count(*) AS n_val, count(place) AS n_hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM stored_ratings JOIN user_model USING (user_index)
    LEFT JOIN untrained_lists USING (user_index, game_index)
    WHERE dataset = 'val' GROUP BY user_index
),
ideals AS (SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS ideal FROM range(1, 11) AS places(n))
SELECT user_index, n_val, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_val AS recall_at_10,
    gain / ideal AS ndcg_at_10
FROM users JOIN ideals ON n = least(n_val, 10)
"""

HOLDOUT_RANKS = f"""
WITH {RECOMMENDATION_LISTS},
held_out AS (
    SELECT user_index, game_index, prediction
    FROM stored_ratings JOIN predictions USING (user_index, game_index) WHERE dataset = 'val'
)
SELECT h.user_index, h.game_index, count(r.game_index) AS n_rivals,
    count(*) FILTER (r.prediction > h.prediction) AS n_above,
    n_above / nullif(n_rivals, 0) AS share_above
FROM held_out h LEFT JOIN unrated r ON r.user_index = h.user_index GROUP BY 1, 2
"""

EXPOSURE = f"""
WITH {RECOMMENDATION_LISTS},
counts AS (
    SELECT game_index,
        (SELECT count(*) FROM lists WHERE game_index = g.game_index) AS n_listed,
        (SELECT count(*) FROM lists WHERE game_index = g.game_index AND place = 1) AS n_first,
        (SELECT count(*) FROM stored_ratings WHERE game_index = g.game_index) AS n_ratings
    FROM game_model g
)
SELECT *, n_listed / nullif(sum(n_listed) OVER (), 0) AS exposure_share,
    n_ratings / nullif(sum(n_ratings) OVER (), 0) AS rating_share
FROM counts
"""

DAILY_HIT_RATES = f"""
WITH {RECOMMENDATION_LISTS}, {KNOWN_NAMES},
first_plays AS (
    SELECT user_index, game_index, {to_utc_sql("min(received_at)")}::DATE AS play_day
    FROM behavior_feed JOIN known_users USING (user_id) JOIN known_games USING (game)
    WHERE {IS_PLAY} GROUP BY 1, 2
)
SELECT play_day, count(*) AS n_discoveries, count(place) AS n_hits,
    n_hits / n_discoveries AS hit_rate
FROM (SELECT * FROM first_plays ANTI JOIN stored_ratings USING (user_index, game_index))
LEFT JOIN lists USING (user_index, game_index) GROUP BY play_day
"""
