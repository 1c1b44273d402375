"""Shared logic for the two entity types ("sides") of a rating: users and games."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from playfactor.runtime import run_concurrently

T = TypeVar("T")


class Side(NamedTuple):
    """An entity type: its ``side`` label and its name and index columns in the ratings table."""

    label: str
    name: str
    index: str

    def tag(self) -> Column:
        """Return this side's label as a literal ``side`` column."""
        return lit(self.label).alias("side")

    def matches(self) -> Column:
        """Return a predicate that matches this side on the ``side`` column."""
        return col("side") == self.label

    def rows_of(self, entities_df: DataFrame) -> DataFrame:
        """Filter a combined table to this side and restore its own index and name column names."""
        side_df = entities_df.where(self.matches()).drop("side")
        return side_df.withColumnsRenamed(
            {"model_index": self.index, "name": self.name}
        )


USER = Side("user", "user_id", "user_index")
GAME = Side("game", "game", "game_index")
SIDES = (USER, GAME)

NAME_COLUMNS = [USER.name, GAME.name]
INDEX_COLUMNS = [USER.index, GAME.index]
ENTITY_KEY = ["side", "model_index"]


def explode_sides(
    ratings_df: DataFrame, *columns: str, names: bool = False
) -> DataFrame:
    """Unpivot ratings in one scan to ``side``, ``model_index`` and optionally ``name``."""

    def build_side_struct(side: Side) -> Column:
        name_cols = [col(side.name).alias("name")] if names else []
        return struct(
            side.tag(), col(side.index).cast("bigint").alias("model_index"), *name_cols
        )

    return ratings_df.select(
        inline(array(build_side_struct(USER), build_side_struct(GAME))), *columns
    )


def union_sides(get_side_df: Callable[[Side], DataFrame]) -> DataFrame:
    """Union the user and game DataFrames, adding a leading ``side`` discriminator column."""
    users_df, games_df = (get_side_df(side).select(side.tag(), "*") for side in SIDES)
    return users_df.unionByName(games_df)


def run_per_side(spark: SparkSession, action: Callable[[Side], T]) -> dict[Side, T]:
    """Run an action concurrently for users and games, and return the results keyed by side."""
    return dict(
        zip(SIDES, run_concurrently(spark, *(partial(action, side) for side in SIDES)))
    )
