"""Brute-force reference SQL queries for the recommendation jobs."""

from playfactor.plans.common_sql import RECOMMENDATION_LISTS, LOG_RATINGS

_GAME_VECTORS = """
directions AS (
    SELECT game_index, factors::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM game_model WHERE norm > 0
)"""
_COSINE = "list_dot_product(a.vector, b.vector) / (a.norm * b.norm)"

TOP_GAMES = f"WITH {RECOMMENDATION_LISTS} SELECT * FROM lists"

TOP_USERS = f"""
WITH {RECOMMENDATION_LISTS}
SELECT game_index,
    row_number() OVER (PARTITION BY game_index ORDER BY prediction DESC, user_index)::INTEGER
        AS place,
    user_index, prediction
FROM unrated QUALIFY place <= 50
"""

EXPLANATIONS = f"""
WITH {RECOMMENDATION_LISTS}, {_GAME_VECTORS},
reasons AS (
    SELECT l.user_index, l.game_index, r.game_index AS because_index, {_COSINE} AS similarity,
        r.rating AS because_rating
    FROM lists l
    JOIN stored_ratings r ON r.user_index = l.user_index
    JOIN directions a ON a.game_index = l.game_index
    JOIN directions b ON b.game_index = r.game_index
    QUALIFY row_number() OVER (
        PARTITION BY l.user_index, l.game_index ORDER BY similarity DESC, because_index
    ) = 1
)
SELECT user_index, game_index, because_index, similarity, because_rating
FROM lists LEFT JOIN reasons USING (user_index, game_index)
"""

SIMILAR_GAMES = f"""
WITH {_GAME_VECTORS},
cosines AS (
    SELECT a.game_index, b.game_index AS neighbor_index, {_COSINE} AS similarity
    FROM directions a JOIN directions b ON a.game_index <> b.game_index
)
SELECT game_index,
    row_number() OVER (PARTITION BY game_index ORDER BY similarity DESC, neighbor_index)::INTEGER
        AS place,
    neighbor_index, similarity
FROM cosines QUALIFY place <= 10
"""

CO_PLAYED_GAMES = f"""
WITH {LOG_RATINGS},
played AS (SELECT user_id, game, count(*) OVER (PARTITION BY game) AS n_players FROM ratings),
shared AS (
    SELECT a.game, b.game AS other_game, count(*) AS n_common,
        n_common / (a.n_players + b.n_players - n_common) AS similarity
    FROM played a JOIN played b ON a.user_id = b.user_id AND a.game <> b.game
    GROUP BY a.game, b.game, a.n_players, b.n_players HAVING count(*) >= 2
)
SELECT game,
    row_number() OVER (PARTITION BY game ORDER BY similarity DESC, other_game)::INTEGER AS place,
    other_game, n_common, similarity
FROM shared QUALIFY place <= 10
"""

POPULAR_FOR_LIGHT_USERS = f"""
WITH {LOG_RATINGS},
light AS (
    SELECT user_id FROM behavior_log WHERE user_id IS NOT NULL EXCEPT SELECT user_id FROM ratings
),
offers AS (SELECT * FROM light, (SELECT game, count(*) AS n_players FROM pairs GROUP BY game))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY n_players DESC, game)::INTEGER AS place,
    game, n_players
FROM offers ANTI JOIN pairs USING (user_id, game) QUALIFY place <= 10
"""
