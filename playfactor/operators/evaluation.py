"""Error metrics for rating predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from playfactor.functions.numeric import power_of_four_floor, root_mean_square
from playfactor.operators.model import FactorModel
from playfactor.operators.splits import is_train, is_val
from playfactor.runtime import Checkpoint, checkpoint_with_metrics
from playfactor.sides import SIDES, USER, Side, run_per_side


def rmse(model: FactorModel, ratings: DataFrame) -> float | None:
    """Return the RMSE over the ratings the model can score, or None if there are none."""
    return model.residuals(ratings).agg(root_mean_square(col("error"))).first()[0]


def losses(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compare the model's loss per dataset with a baseline that always predicts its mean rating."""
    error = col("error")
    baseline_error = when(error.isNotNull(), col("rating") - model.mean_rating)
    return (
        model.residuals(ratings, "left")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count(error).alias("n_scored"),
            avg(error * error).alias("mse"),
            root_mean_square(error).alias("rmse"),
            root_mean_square(baseline_error).alias("mean_only_rmse"),
        )
    )


def errors_by_activity(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Aggregate validation errors by user and game training counts, bucketed in powers of four."""
    scored = _with_train_summaries(
        model.residuals(ratings.where(is_val())), _train_summaries(ratings)
    )
    bands = [
        power_of_four_floor(col(f"{side.label}_count")).alias(f"{side.label}_band")
        for side in SIDES
    ]
    return scored.groupBy(bands).agg(
        F.count("*").alias("n_ratings"),
        avg("error").alias("mean_error"),
        avg(F.abs("error")).alias("mae"),
        root_mean_square(col("error")).alias("rmse"),
    )


def calibration(model: FactorModel, ratings: DataFrame, max_rating: float) -> DataFrame:
    """Compare predicted and actual ratings per integer bin, with underflow and overflow bins."""
    clipped = least(greatest("prediction", lit(-1.0)), lit(float(max_rating)))
    return (
        model.residuals(ratings)
        .groupBy("dataset", floor(clipped).cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_ratings"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_actual"),
            root_mean_square(col("error")).alias("rmse"),
        )
    )


def evaluate_mean_baselines(ratings: DataFrame) -> DataFrame:
    """Compute validation errors for the global, user, game and additive training-mean baselines."""
    summaries = _train_summaries(ratings)
    global_mean = lit(summaries[USER].measures["mean"]).cast("double")
    user_mean, game_mean = (
        coalesce(f"{side.label}_mean", global_mean) for side in SIDES
    )
    baselines = {
        "global": global_mean,
        "user": user_mean,
        "game": game_mean,
        "additive": user_mean + game_mean - global_mean,
    }
    results = [
        struct(
            lit(name).alias("baseline"),
            F.count("*").alias("n_val"),
            root_mean_square(col("rating") - prediction).alias("rmse"),
            avg(F.abs(col("rating") - prediction)).alias("mae"),
        )
        for name, prediction in baselines.items()
    ]
    val_ratings = _with_train_summaries(ratings.where(is_val()), summaries)
    return val_ratings.agg(array(*results).alias("results")).select(inline("results"))


def _train_summaries(ratings: DataFrame) -> dict[Side, Checkpoint]:
    """Compute the training rating count and mean per user and game, with a global ``mean`` metric."""

    def summarize(side: Side) -> Checkpoint:
        count = f"{side.label}_count"
        mean = f"{side.label}_mean"
        grouped = ratings.where(is_train()).groupBy(side.index)
        return checkpoint_with_metrics(
            grouped.agg(F.count("*").alias(count), avg("rating").alias(mean)),
            mean=expr(f"sum({count} * {mean}) / sum({count})"),
        )

    return run_per_side(ratings.sparkSession, summarize)


def _with_train_summaries(
    df: DataFrame, summaries: dict[Side, Checkpoint]
) -> DataFrame:
    for side, summary in summaries.items():
        df = df.join(summary.for_join(), side.index, "left")
    return df
