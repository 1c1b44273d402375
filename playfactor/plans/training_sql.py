"""Reference SQL queries for the individual gradient steps."""

from playfactor.plans.common_sql import PARAMETERS, RESIDUALS

_USED_ROWS = f"""{RESIDUALS}, {PARAMETERS},
used AS (
    SELECT 'user' AS side, user_index AS model_index, error, game_factors AS other
    FROM scored WHERE dataset = 'train'
    UNION ALL SELECT 'game', game_index, error, user_factors FROM scored WHERE dataset = 'train'
)"""

UPDATED_BIASES = f"""
WITH {_USED_ROWS}
SELECT side, model_index, count(error) AS n_rows,
    coalesce(p.bias + 0.005 * (avg(error) - 0.02 * p.bias), p.bias) AS bias
FROM parameters p LEFT JOIN used USING (side, model_index) GROUP BY side, model_index, p.bias
"""

UPDATED_FACTORS = f"""
WITH {_USED_ROWS},
gradients AS (
    SELECT side, model_index, dim, avg(error * other[dim + 1] - 0.02 * factor::DOUBLE) AS gradient
    FROM components JOIN used USING (side, model_index) GROUP BY ALL
)
SELECT c.side, c.model_index, c.dim,
    c.factor::DOUBLE + 0.006 * coalesce(sum(pow(0.9, c.dim - g.dim) * gradient), 0) AS factor
FROM components c
LEFT JOIN gradients g ON g.side = c.side AND g.model_index = c.model_index AND g.dim <= c.dim
GROUP BY c.side, c.model_index, c.dim, c.factor
"""
