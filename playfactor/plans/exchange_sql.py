"""Reference SQL for the data exchange jobs."""

from playfactor.plans.common_sql import PARAMETERS, RATINGS_BY_SIDE, VALID_ENTRIES


def _quote_sql(field: str) -> str:
    escaped = rf"""replace(replace(replace(replace(
        {field}, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')"""
    return rf"""CASE WHEN contains({field}, chr(39)) AND NOT contains({field}, '"')
        THEN '"' || {escaped} || '"'
        ELSE chr(39) || replace({escaped}, chr(39), '\' || chr(39)) || chr(39) END"""


ENCODED_ENTRIES = f"""
SELECT printf('(%d, %d, %s, %s, %s)', user_index, game_index,
    {_quote_sql("user_id")}, {_quote_sql("game")}, {_quote_sql("dataset")}) AS entry_key, rating
FROM stored_ratings
"""

DECODED_ENTRIES = f"""
WITH {VALID_ENTRIES}
SELECT * EXCLUDE entry_no FROM entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY user_index, game_index, dataset)
"""

VOCABULARIES = f"""
WITH {RATINGS_BY_SIDE}
SELECT side, name, model_index, count(*) AS n_ratings,
    count(*) FILTER (dataset = 'train') AS n_train
FROM sided GROUP BY ALL
"""

NAMED_MODEL = f"""
WITH {RATINGS_BY_SIDE}, {PARAMETERS},
names AS (SELECT side, model_index, min(name) AS name FROM sided GROUP BY ALL)
SELECT side, model_index, name, dim, factor, bias,
    (SELECT mean_rating FROM model_meta) AS mean_rating
FROM components LEFT JOIN names USING (side, model_index)
"""
