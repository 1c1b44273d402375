"""Biased matrix factorization: ``mean + user bias + game bias + user factors . game factors``."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, posexplode

from playfactor.functions.numeric import dot
from playfactor.functions.randomness import normal_vector
from playfactor.operators.indexing import index_to_name
from playfactor.settings import Training
from playfactor.sides import GAME, ENTITY_KEY, SIDES, USER, Side, union_sides


@dataclass(frozen=True)
class FactorModel:
    """A factor model stored as user and game tables, each with an index, ``factors`` and ``bias``.

    ``is_small`` indicates that the tables were measured to be within the broadcast limit. Otherwise
    Spark chooses the join strategy.
    """

    users: DataFrame
    games: DataFrame
    mean_rating: float
    latent_factors: int
    is_small: bool = False

    @classmethod
    def of(
        cls,
        parameters: DataFrame,
        mean_rating: float,
        latent_factors: int,
        is_small: bool = False,
    ) -> "FactorModel":
        """Build a model from a combined table of user and game ``parameters``."""
        users, games = (side.rows_of(parameters) for side in SIDES)
        return cls(users, games, mean_rating, latent_factors, is_small)

    def table(self, side: Side) -> DataFrame:
        """Return the parameter table for ``side``."""
        return self.users if side == USER else self.games

    def parameters(self) -> DataFrame:
        """Union both sides into one table of ``side``, ``model_index``, ``factors`` and ``bias``."""
        return union_sides(
            lambda side: self.table(side).select(
                col(side.index).alias("model_index"), "factors", "bias"
            )
        )

    def terms(self, side: Side, *keys: str) -> DataFrame:
        """Return one side's parameters with the column names that :meth:`prediction` expects."""
        terms = self.table(side).selectExpr(
            *keys,
            side.index,
            f"factors AS {side.label}_factors",
            f"bias AS {side.label}_bias",
        )
        return broadcast(terms) if self.is_small else terms

    def interaction(self) -> Column:
        """Return the dot product of the ``user_factors`` and ``game_factors`` columns."""
        return dot("user_factors", "game_factors", self.latent_factors)

    def prediction(self) -> Column:
        """Return the unclipped prediction for rows joined with both sides' :meth:`terms`."""
        return (
            self.mean_rating + col("user_bias") + col("game_bias") + self.interaction()
        )

    def predict(
        self, pairs: DataFrame, how: str = "inner", keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join index pairs with the model's terms and add a ``prediction`` column.

        With ``how="left"``, pairs unknown to the model are kept with nulls. Tables may hold several
        models, identified by ``keys``; pairs without those columns are scored by every model.
        """
        for side in SIDES:
            join_keys = [key for key in keys if key in pairs.columns]
            pairs = pairs.join(self.terms(side, *keys), [*join_keys, side.index], how)
        return pairs.withColumn("prediction", self.prediction())

    def residuals(self, ratings: DataFrame, how: str = "inner") -> DataFrame:
        """Run :meth:`predict` and add an ``error`` column, positive when the model underpredicts."""
        return self.predict(ratings, how).withColumn(
            "error", expr("rating - prediction")
        )

    def has_names(self) -> bool:
        """Return whether any game in the model has a name."""
        return (
            GAME.name in self.games.columns
            and not self.games.dropna(subset=GAME.name).isEmpty()
        )

    def with_names(self, ratings: DataFrame) -> "FactorModel":
        """Return a copy with names looked up from ``ratings``, or null for unmatched indices."""

        def attach_names(side: Side) -> DataFrame:
            names = index_to_name(ratings, side).drop("n_ratings")
            return self.table(side).drop(side.name).join(names, side.index, "left")

        return replace(self, users=attach_names(USER), games=attach_names(GAME))


def initialize_parameters(
    entities: DataFrame,
    settings: Training = Training(),
    existing: DataFrame | None = None,
) -> DataFrame:
    """Initialize parameters for each ``side`` and ``model_index``, reusing any ``existing`` ones.

    New entities get a zero bias and Gaussian factors that depend only on the seed, side and index.
    """
    factors = normal_vector(
        settings.seed, settings.latent_factors, settings.init_std, *ENTITY_KEY
    )
    entities = entities.select(ENTITY_KEY)
    bias = lit(0.0)
    if existing is not None:
        entities = entities.join(existing, ENTITY_KEY, "left")
        factors = coalesce("factors", factors)
        bias = coalesce("bias", bias)
    return entities.select(*ENTITY_KEY, factors.alias("factors"), bias.alias("bias"))


def explode_factors(parameters: DataFrame) -> DataFrame:
    """Explode ``factors`` to one row per element, replacing it with ``dim`` and ``factor``."""
    exploded = posexplode("factors").alias("dim", "factor")
    return parameters.select(
        [exploded if name == "factors" else name for name in parameters.columns]
    )
