"""Tables updated incrementally from a stream of scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from playfactor.functions.times import utc_hour_start
from playfactor.operators.scoring import KnownNames, Scorer, is_known
from playfactor.runtime import checkpoint
from playfactor.settings import Streaming
from playfactor.sides import GAME, USER
from playfactor.sources.versions import VersionedTable
from playfactor.streaming.batches import run_deduplicated_batches

_REQUEST_KEY = ["request_id", "requested_at"]
_SCORES_SCHEMA = (
    "request_id bigint, requested_at timestamp, known boolean, prediction double"
)
_COUNT_COLUMNS = ("n_requests", "n_unknown_user", "n_unknown_game", "n_known")


def serve_predictions(
    requests: DataFrame, scorer: Scorer, folder: str, settings: Streaming = Streaming()
) -> DataFrame:
    """Append one scored row per request to ``answers`` and return the table when the stream ends."""
    scores_table = VersionedTable(
        requests.sparkSession, f"{folder}/answers", _SCORES_SCHEMA
    )

    def score_batch(batch: DataFrame, version: int) -> None:
        scores_table.write(scorer.among(batch).score(batch), version)

    run_deduplicated_batches(requests, _REQUEST_KEY, score_batch, folder, settings)
    return scores_table.read()


def monitor_coverage(
    requests: DataFrame,
    names: KnownNames,
    folder: str,
    settings: Streaming = Streaming(),
) -> DataFrame:
    """Add each micro-batch to the hourly coverage counts and return all hours when the stream ends."""
    schema = ", ".join(
        ["hour_start timestamp", *(f"{c} bigint" for c in _COUNT_COLUMNS)]
    )
    spark = requests.sparkSession
    hourly = VersionedTable(spark, f"{folder}/hours", schema, ["hour_start"], buckets=1)

    def upsert_counts(batch: DataFrame, version: int) -> None:
        conditions = (
            lit(True),
            ~is_known(USER),
            ~is_known(GAME),
            is_known(USER) & is_known(GAME),
        )
        batch_counts = checkpoint(
            names.among(batch)
            .resolve(batch)
            .groupBy(utc_hour_start(col("requested_at")).alias("hour_start"))
            .agg(
                *(
                    count_if(condition).alias(c)
                    for c, condition in zip(_COUNT_COLUMNS, conditions)
                )
            )
        )
        combined = batch_counts.unionByName(
            hourly.read(among=batch_counts.select("hour_start"))
        )
        hourly.write(
            combined.groupBy("hour_start").agg(
                *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
            ),
            version,
        )

    run_deduplicated_batches(requests, _REQUEST_KEY, upsert_counts, folder, settings)
    return (
        hourly.read()
        .withColumn("known_share", expr("n_known / n_requests"))
        .drop("n_known")
    )
