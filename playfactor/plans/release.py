"""Jobs that promote models and publish per-account recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.accounts import account_lists
from playfactor.operators.alternating import fit_bias_model
from playfactor.operators.model import FactorModel
from playfactor.operators.splits import is_val
from playfactor.operators.training import TrainingSet, train_epochs
from playfactor.runtime import create_small_df, run_concurrently
from playfactor.settings import DEFAULTS, Settings
from playfactor.sources import files
from playfactor.sources.models import load_model, save_model
from playfactor.sources.service import DECISIONS_SCHEMA, ModelRegistry
from playfactor.sources.versions import NumberedFolders
from playfactor.sources.workspace import Workspace


def promote_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Promote candidates only if they outperform the serving model on held-out ratings.

    Scoring loads the promoted model from the ``service`` directory, which also retains previous
    models and every decision. ``release.candidates`` are evaluated against the model serving there.
    If none are set, the job starts from the input model and builds two ``candidates``: that model
    trained further, and a bias-only model. Returns one decision per candidate.
    """
    workspace = Workspace(spark, data_dir, settings)
    candidate_paths = settings.release.candidates
    registry = ModelRegistry(spark, workspace.path("service"))
    if not (candidate_paths and registry.terms()):
        registry.install(workspace.model_folder, "stored")
    serving_model = load_model(spark, registry.folder, verify=False)
    data = TrainingSet.covered_by(serving_model, workspace.read("stored_ratings"))
    decisions = [
        (number, *registry.offer(path, data.ratings.where(is_val())))
        for number, path in enumerate(
            candidate_paths or _train_candidates(workspace, serving_model, data),
            start=1,
        )
    ]
    return create_small_df(spark, decisions, f"offer int, {DECISIONS_SCHEMA}")


def _train_candidates(
    workspace: Workspace, start: FactorModel, data: TrainingSet
) -> list[str]:
    training = workspace.settings.training
    sweeps = workspace.settings.least_squares.bias_sweeps

    def save_candidate(model: FactorModel, name: str) -> str:
        save_model(model, path := workspace.path(f"candidates/{name}"), name)
        return path

    def train_resumed() -> str:
        *_, (model, _) = train_epochs(
            data, start, replace(training, schedule="ordered")
        )
        return save_candidate(model, "resumed")

    def train_bias_only() -> str:
        ratings = workspace.read("stored_ratings")
        k = start.latent_factors
        return save_candidate(
            fit_bias_model(ratings, sweeps, training.bias_reg, k), "bias_only"
        )

    return run_concurrently(workspace.spark, train_resumed, train_bias_only)


def publish_account_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the top unowned titles for every account, including accounts missing from the model.

    Commits the recommendations as a new table version under ``account_lists``. The latest committed
    version is the one to serve, so a failed run leaves the previous recommendations in place.
    """
    workspace = Workspace(spark, data_dir, settings)
    log = workspace.read("behavior_log")
    ratings = workspace.read("stored_ratings")
    recommendations = account_lists(
        log, ratings, workspace.model(verify=True), settings
    )
    with NumberedFolders(spark, workspace.path("account_lists")).next_step() as path:
        return files.write_table(recommendations, path)
