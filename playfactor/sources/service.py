"""Model registry: holds the production model used for scoring and promotes better candidates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playfactor.operators.model import FactorModel
from playfactor.runtime import create_small_df
from playfactor.sides import INDEX_COLUMNS, USER
from playfactor.sources import files
from playfactor.sources.models import (
    load_model,
    read_meta,
    save_model,
    list_saved_models,
)
from playfactor.sources.versions import NumberedFolders

DECISIONS_SCHEMA = (
    "candidate string, incumbent string, n_val bigint, incumbent_rmse double, "
    "candidate_rmse double, n_users_worse bigint, promoted boolean, in_service string"
)
# A user's RMSE must increase by more than this to count as worse.
_ERROR_TOLERANCE = 1e-6


class PromotionDecision(NamedTuple):
    """The result of evaluating a candidate model. Fields match ``DECISIONS_SCHEMA``."""

    candidate: str
    incumbent: str
    n_val: int
    incumbent_rmse: float | None
    candidate_rmse: float | None
    n_users_worse: int
    promoted: bool
    in_service: str


class ModelRegistry:
    """A model folder that stores every deployed version and a log of promotion ``decisions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def terms(self) -> list[int]:
        """Return the version numbers of all deployed models, with the current one last."""
        return list_saved_models(self.spark, self.folder).committed()

    def install(self, model_folder: str, name: str | None = None) -> None:
        """Deploy a saved model without evaluation. If interrupted, the previous one stays active."""
        name = name or read_meta(self.spark, model_folder).model_name
        save_model(load_model(self.spark, model_folder), self.folder, name)

    def restore(self, version: int) -> None:
        """Roll back by redeploying an earlier model version."""
        if version not in self.terms():
            raise ValueError(f"there is no term {version}; choose from {self.terms()}")
        self.install(list_saved_models(self.spark, self.folder).path(version))

    def offer(self, model_folder: str, held_out: DataFrame) -> PromotionDecision:
        """Promote a saved model if its held-out RMSE is strictly lower, and record the decision.

        Raises an error if the candidate is incomplete or cannot predict all of the ratings.
        """
        folders = (model_folder, self.folder)
        candidate, incumbent = (
            read_meta(self.spark, folder).model_name for folder in folders
        )
        n_val, old_rmse, new_rmse, n_worse = _compare_models(
            *(load_model(self.spark, f) for f in folders), held_out
        )
        promoted = n_val > 0 and new_rmse < old_rmse
        active_name = candidate if promoted else incumbent
        decision = PromotionDecision(
            candidate,
            incumbent,
            n_val,
            old_rmse,
            new_rmse,
            n_worse,
            promoted,
            active_name,
        )
        with NumberedFolders(
            self.spark, f"{self.folder}/decisions"
        ).next_step() as report_path:
            files.write_report(
                create_small_df(self.spark, [decision], DECISIONS_SCHEMA), report_path
            )
            if promoted:
                self.install(model_folder)
        return decision


def _compare_models(
    candidate: FactorModel, incumbent: FactorModel, ratings: DataFrame
) -> list:
    """Return the rating count, incumbent RMSE, candidate RMSE and count of users with worse RMSE."""
    columns = (*INDEX_COLUMNS, "rating")
    scored = incumbent.residuals(ratings, "left").selectExpr(
        *columns, "error * error AS old"
    )
    scored = candidate.residuals(scored, "left").selectExpr(
        *columns, "old", "error * error AS new"
    )
    user_errors = scored.groupBy(USER.index).agg(
        *map(
            expr,
            ("count(*) n", "count(old + new) n_both", "sum(old) old", "sum(new) new"),
        )
    )
    n_unpredicted, *metrics = user_errors.selectExpr(
        "sum(n - n_both)",
        "coalesce(sum(n), 0)",
        "sqrt(sum(old) / sum(n))",
        "sqrt(sum(new) / sum(n))",
        f"count_if(sqrt(new / n) - sqrt(old / n) > {_ERROR_TOLERANCE})",
    ).first()
    if n_unpredicted:
        raise ValueError(
            f"{n_unpredicted} held-out ratings are not predicted by both models"
        )
    return metrics
