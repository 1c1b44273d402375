"""Predictions for user-game pairs identified by name."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, least, lit, when

from playfactor.operators.indexing import name_to_index
from playfactor.operators.model import FactorModel
from playfactor.operators.ranking import rank_in_groups
from playfactor.operators.ratings import has_names, owned_pairs
from playfactor.runtime import (
    Checkpoint,
    semi_join,
    create_small_df,
    checkpoint_with_metrics,
)
from playfactor.sides import (
    GAME,
    INDEX_COLUMNS,
    NAME_COLUMNS,
    SIDES,
    USER,
    Side,
    run_per_side,
)

# Sentinel for unknown names. A real prediction can also be -1, so scores include a "known" flag.
UNKNOWN_PREDICTION = -1.0


def is_known(side: Side) -> Column:
    """Return whether :meth:`KnownNames.resolve` matched a row's user or game."""
    return col(side.index).isNotNull()


@dataclass(frozen=True)
class KnownNames:
    """Per-side lookup tables that map each name in the model to its index and parameters."""

    tables: dict[Side, Checkpoint]

    @classmethod
    def of(
        cls, name_sources: dict[Side, DataFrame], parameters: dict[Side, DataFrame]
    ) -> "KnownNames":
        """Join each side's parameters to a table that has names and indices, such as ratings."""

        def build_lookup(side: Side) -> Checkpoint:
            return checkpoint_with_metrics(
                name_to_index(name_sources[side], side).join(
                    parameters[side], side.index
                )
            )

        return cls(run_per_side(name_sources[USER].sparkSession, build_lookup))

    @classmethod
    def indices(
        cls, ratings: DataFrame, get_model_table: Callable[[Side], DataFrame]
    ) -> "KnownNames":
        """Build index-only lookups for the names in ``ratings`` that are in the model."""
        model_indices = {
            side: get_model_table(side).select(side.index) for side in SIDES
        }
        return cls.of(dict.fromkeys(SIDES, ratings), model_indices)

    def resolve(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Join ``pairs`` to the user and game lookup tables by name."""
        for side in SIDES:
            pairs = pairs.join(self.tables[side].for_join(), side.name, how)
        return pairs

    def among(self, pairs: DataFrame) -> "KnownNames":
        """Filter large lookups to the names in ``pairs`` so they are scanned but not shuffled."""

        def filter_lookup(side: Side) -> Checkpoint:
            table = self.tables[side]
            return (
                table
                if table.is_small
                else checkpoint_with_metrics(
                    semi_join(table.rows, pairs.select(side.name))
                )
            )

        return KnownNames({side: filter_lookup(side) for side in SIDES})


@dataclass(frozen=True)
class Scorer:
    """Scores user-game pairs using a model and its name lookups."""

    model: FactorModel
    names: KnownNames

    @classmethod
    def of(cls, model: FactorModel, ratings: DataFrame | None = None) -> "Scorer":
        """Build a scorer using the names in ``ratings`` or, if omitted, those saved in the model."""
        if ratings is None and not model.has_names():
            raise ValueError(
                "the model has no names; look them up in the ratings it was fitted to"
            )
        name_sources = {
            side: model.table(side) if ratings is None else ratings for side in SIDES
        }
        return cls(
            model,
            KnownNames.of(name_sources, {side: model.terms(side) for side in SIDES}),
        )

    def among(self, pairs: DataFrame) -> "Scorer":
        """Return a scorer for one batch of pairs; see :meth:`KnownNames.among`."""
        return replace(self, names=self.names.among(pairs))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``known``, ``prediction`` and the indices (both null if either name is unknown)."""
        both_known = is_known(USER) & is_known(GAME)
        return self.names.resolve(pairs).select(
            *pairs.columns,
            *(when(both_known, col(index)).alias(index) for index in INDEX_COLUMNS),
            both_known.alias("known"),
            when(both_known, self.model.prediction())
            .otherwise(UNKNOWN_PREDICTION)
            .alias("prediction"),
        )

    def score_one(self, user_id: str, game: str) -> float:
        """Return the prediction for a single pair. Intended for interactive use."""
        spark = self.model.users.sparkSession
        pair = create_small_df(spark, [(user_id, game)], "user_id string, game string")
        return self.among(pair).score(pair).first()["prediction"]

    def score_with_fallback(self, pairs: DataFrame, max_rating: float) -> DataFrame:
        """Add a ``prediction`` from the available model terms, clipped to the rating scale.

        The ``basis`` column records which sides were found in the model.
        """
        basis = (
            when(is_known(USER) & is_known(GAME), "both")
            .when(is_known(USER), "user")
            .when(is_known(GAME), "game")
            .otherwise("neither")
        )
        prediction = lit(self.model.mean_rating)
        for term in (col("user_bias"), col("game_bias"), self.model.interaction()):
            prediction += coalesce(term, lit(0.0))
        clipped = least(greatest(prediction, lit(0.0)), lit(float(max_rating)))
        return self.names.resolve(pairs).select(
            *pairs.columns, basis.alias("basis"), clipped.alias("prediction")
        )


def rank_visits(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank requested games by prediction per user and request time, with unknown pairs last."""
    visit_keys = ["user_id", "requested_at"]
    unique_requests = requests.where(has_names()).select(*visit_keys, "game").distinct()
    order_by = [desc("known"), desc("prediction"), "game"]
    ranked = rank_in_groups(
        scorer.score(unique_requests).drop(*INDEX_COLUMNS), visit_keys, order_by
    )
    return ranked.select(
        *visit_keys, "game", col("place").cast("int"), "known", "prediction"
    )


def rank_backlog(log: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank each user's purchased but unplayed games, skipping unknown users and games."""
    unplayed = owned_pairs(log).where(col("hours").isNull()).select(NAME_COLUMNS)
    scored = scorer.score(unplayed).where("known").select(*NAME_COLUMNS, "prediction")
    ranked = rank_in_groups(scored, ["user_id"], [desc("prediction"), "game"])
    return ranked.select(*NAME_COLUMNS, col("place").cast("int"), "prediction")
