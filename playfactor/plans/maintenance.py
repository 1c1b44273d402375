"""Jobs that incrementally update ratings, vocabularies and models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from playfactor.operators.accounts import fold_in
from playfactor.operators.indexing import (
    extend_vocabulary,
    count_frequencies,
    remap_parameters,
)
from playfactor.operators.interactions import decode_entries, entry_changes
from playfactor.operators.model import explode_factors
from playfactor.operators.preparation import rating_stats
from playfactor.operators.purging import Purge
from playfactor.operators.ratings import pair_hours, played_pairs
from playfactor.operators.ridge import fit_against_fixed
from playfactor.operators.scoring import KnownNames
from playfactor.operators.splits import is_train
from playfactor.runtime import run_concurrently
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import (
    GAME,
    INDEX_COLUMNS,
    NAME_COLUMNS,
    USER,
    run_per_side,
    union_sides,
)
from playfactor.sources import files, schemas
from playfactor.sources.history import RatingHistory
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.models import load_model, read_meta, save_model
from playfactor.sources.versions import NumberedFolders, VersionedTable
from playfactor.sources.workspace import Workspace


def merge_feed_into_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the event feed into the ratings in batches ordered by arrival time.

    Writes the versioned table ``rating_ledger``. Only the first run reads the log, and no event is
    counted twice, so the job is safe to rerun as the feed grows. Changing the log or the settings
    requires a new output directory.
    """
    workspace = Workspace(spark, data_dir, settings)
    path = workspace.path("rating_ledger")
    input_stamps = workspace.stamps("behavior_log")
    ledger = RatingLedger(spark, path, settings.preparation, input_stamps)
    if ledger.is_empty():
        ledger.add_plays(workspace.read("behavior_log"), 0)
    for batch in _split_by_arrival_time(
        workspace.read("behavior_feed"), settings.merging.feed_batches
    ):
        ledger.merge_events(batch)
    return ledger.ratings()


def _split_by_arrival_time(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split the feed into ``count`` consecutive, equal-width ``received_at`` intervals."""
    arrival = col("received_at")
    min_ts, max_ts = feed.agg(
        unix_micros(F.min(arrival)), unix_micros(F.max(arrival))
    ).first()
    if min_ts is None:
        return []
    bounds_micros = (
        min_ts + (max_ts + 1 - min_ts) * i // count for i in range(count + 1)
    )
    bounds = [timestamp_micros(lit(bound)) for bound in bounds_micros]
    return [
        feed.where((arrival >= start) & (arrival < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def upsert_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert incoming ratings into a copy of the stored ratings and report the action per row.

    Writes the versioned table ``merged_ratings`` and sends invalid entries to ``quarantine``. Later
    runs upsert into the same copy, so they fail if the stored ratings changed after it was made.
    """
    workspace = Workspace(spark, data_dir, settings)
    schema = f"{schemas.RATINGS}, action string"
    table = VersionedTable(
        spark, workspace.path("merged_ratings"), schema, INDEX_COLUMNS
    )
    table.changes.claim(workspace.stamps("stored_ratings"))
    _, (valid, invalid) = run_concurrently(
        spark,
        lambda: table.write(
            workspace.read("stored_ratings").withColumn("action", lit("kept")), 0
        ),
        lambda: decode_entries(
            workspace.read("interaction_map"), settings.merging.strict_labels
        ),
    )
    version = table.next_version()
    run_concurrently(
        spark,
        lambda: table.write(
            entry_changes(table.read(among=valid.select(INDEX_COLUMNS)), valid), version
        ),
        lambda: workspace.write("quarantine", invalid),
    )
    action_expr = f"IF(version = {version}, action, 'kept') AS action"
    return table.read_versioned().selectExpr(
        *INDEX_COLUMNS, *NAME_COLUMNS, "dataset", action_expr, "rating"
    )


def extend_vocabularies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the next available indices to the log's new users and games.

    Existing indices are preserved so that a model can be extended in place. Writes
    ``extended_vocabularies``, partitioned by ``side``.
    """
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    counts = count_frequencies(
        played_pairs(workspace.read("behavior_log")), settings.preparation
    )
    vocabularies = run_per_side(
        spark, lambda side: extend_vocabulary(ratings, counts[side], side)
    )
    return workspace.write(
        "extended_vocabularies", union_sides(vocabularies.get), partition_by=["side"]
    )


def remap_model_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remap model parameters to the indices of a new preparation run, for warm-start training.

    Writes ``remapped_parameters``, partitioned by ``side``. New users and games get null factors.
    """
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    counts = count_frequencies(
        played_pairs(workspace.read("behavior_log")), settings.preparation
    )
    remapped = run_per_side(
        spark,
        lambda side: remap_parameters(
            workspace.parameters(side), ratings, counts[side], side
        ),
    )
    output = workspace.write(
        "remapped_parameters", union_sides(remapped.get), partition_by=["side"]
    )
    dtypes = {"new_index": settings.preparation.index_type, "factors": "array<float>"}
    return output.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit active users missing from the model against fixed game factors so they can be served."""
    workspace = Workspace(spark, data_dir, settings)
    model = workspace.model()
    ratings = workspace.read("stored_ratings")
    model_tables = {
        USER: model.users.select(USER.index),
        GAME: model.games.drop(GAME.name),
    }
    known_names = KnownNames.of(dict.fromkeys(model_tables, ratings), model_tables)
    new_users = fold_in(
        pair_hours(workspace.read("behavior_log")), model, known_names, settings
    )
    return _explode_factors(new_users, USER.name)


def refit_game_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit every rated game against fixed user factors, including games missing from the model."""
    workspace = Workspace(spark, data_dir, settings)
    train = (
        workspace.read("stored_ratings")
        .where(is_train())
        .join(workspace.parameters(USER), USER.index)
    )
    meta = read_meta(spark, workspace.model_folder)
    training = replace(settings.training, latent_factors=meta.latent_factors)
    return _explode_factors(
        fit_against_fixed(train, GAME.index, meta.mean_rating, training), GAME.index
    )


def purge_deleted_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove users no longer in the log from the ratings and model, then compact the user indices.

    Commits both atomically as a new versioned data directory under ``purged``, along with
    ``rating_stats`` and the ``removed`` counts. Returns the remaining ratings with their old and
    new user indices and the updated model's predictions.
    """
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    model = workspace.model(verify=True)
    purge = Purge.of(ratings, workspace.read("behavior_log"))
    with NumberedFolders(spark, workspace.path("purged")).next_step() as path:
        model_name = read_meta(spark, workspace.model_folder).model_name
        remaining_ratings, _ = run_concurrently(
            spark,
            lambda: files.write_table(
                purge.apply(ratings), f"{path}/stored_ratings.parquet"
            ),
            lambda: save_model(
                replace(model, users=purge.apply(model.users)), path, model_name
            ),
        )
        run_concurrently(
            spark,
            lambda: files.write_report(
                rating_stats(remaining_ratings), f"{path}/rating_stats"
            ),
            lambda: files.write_report(purge.losses(ratings, model), f"{path}/removed"),
        )
    predictions = load_model(spark, path, verify=False).predict(
        purge.with_old_index(remaining_ratings), "left"
    )
    return predictions.select(
        "old_user_index",
        *INDEX_COLUMNS,
        *NAME_COLUMNS,
        "dataset",
        "prediction",
        "rating",
    )


def rating_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track every version of each rating with its validity date range (SCD Type 2).

    Writes the versioned table ``rating_history``. Only the first run reads the log; later runs add
    new days from the feed.
    """
    workspace = Workspace(spark, data_dir, settings)
    path = workspace.path("rating_history")
    input_stamps = workspace.stamps("behavior_log")
    history = RatingHistory(spark, path, settings.preparation, input_stamps)
    log = workspace.read("behavior_log") if history.is_empty() else None
    history.add_days(workspace.read("behavior_feed"), log)
    return history.versions()


def _explode_factors(params: DataFrame, key: str) -> DataFrame:
    return explode_factors(params).select(key, "dim", "n_ratings", "factor", "bias")
