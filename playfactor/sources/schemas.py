"""Table schemas. Narrower Parquet integer and float types are widened to these on read."""

BEHAVIOR = "user_id string, game string, behavior string, hours double"
RATINGS = (
    "user_index bigint, game_index bigint, user_id string, game string, dataset string, "
    "rating double"
)

INPUTS = {
    "behavior_log": BEHAVIOR,
    "behavior_feed": f"event_id bigint, {BEHAVIOR}, event_time timestamp, received_at timestamp",
    "stored_ratings": RATINGS,
    "interaction_map": "entry_no bigint, entry_key string, rating double",
    "score_requests": "request_id bigint, user_id string, game string, requested_at timestamp",
}

RATING_STATS = (
    "n_users bigint, n_items bigint, mean_rating double, n_train_ratings bigint, "
    "n_val_ratings bigint"
)
HISTORY = "epoch int, lr double, train_rmse double, val_rmse double"
