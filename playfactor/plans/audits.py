"""Data quality jobs that check the log, the stored ratings and the model before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playfactor.operators.audits import (
    OUTCOME_KEPT,
    count_outcomes,
    coverage_findings,
    label_outcomes,
    diff_ratings,
    audit_ratings,
)
from playfactor.operators.ratings import pair_hours, compute_ratings
from playfactor.operators.titles import match_titles
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import union_sides
from playfactor.sources.workspace import Workspace


def validate_behavior_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the log rows that preparation keeps and those it drops, by reason.

    Writes ``checked_log`` in one pass, partitioned into ``status=kept`` and ``status=quarantine``.
    """
    workspace = Workspace(spark, data_dir, settings)
    labelled_log = label_outcomes(workspace.read("behavior_log"), settings.preparation)
    status = when(col("outcome") == OUTCOME_KEPT, OUTCOME_KEPT).otherwise("quarantine")
    checked_log = workspace.write(
        "checked_log", labelled_log.withColumn("status", status), ["status"]
    )
    return count_outcomes(checked_log)


def audit_stored_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users and games whose stored ratings violate the preparation invariants."""
    workspace = Workspace(spark, data_dir, settings)
    return audit_ratings(workspace.read("stored_ratings"), settings.preparation)


def audit_model_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users and games present in either the stored ratings or the model, but not both."""
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    return union_sides(
        lambda side: coverage_findings(ratings, workspace.parameters(side), side)
    )


def rating_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Diff the stored ratings against ratings recomputed from the current log to detect drift."""
    workspace = Workspace(spark, data_dir, settings)
    current_ratings = compute_ratings(
        pair_hours(workspace.read("behavior_log")), settings.preparation
    )
    return diff_ratings(workspace.read("stored_ratings"), current_ratings)


def match_unknown_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match each title missing from the ratings to the closest stored title.

    Writes ``title_suggestions``, which can be used to resolve misspelt requests.
    """
    workspace = Workspace(spark, data_dir, settings)
    tables = map(workspace.read, ("behavior_log", "score_requests", "stored_ratings"))
    return workspace.write("title_suggestions", match_titles(*tables))
