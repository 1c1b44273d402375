"""Propagation of account deletions from the log to all tables keyed by user index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from playfactor.operators.model import FactorModel
from playfactor.operators.ranking import number_rows
from playfactor.sides import USER


@dataclass(frozen=True)
class Purge:
    """A mapping from each retained ``user_index`` to its ``new_index``."""

    remaining: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, log: DataFrame) -> "Purge":
        """Retain the indices with at least one user ID in the log and renumber them in order."""
        users = ratings.select(USER.index, USER.name).distinct()
        retained = users.join(log.select(USER.name).distinct(), USER.name, "left_semi")
        index_mapping = number_rows(
            retained.select(USER.index).distinct(), [USER.index], "new_index"
        )
        return cls(index_mapping.for_join())

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the rows of deleted users and reindex the rest."""
        retained = df.join(self.remaining, USER.index)
        return retained.withColumn(USER.index, col("new_index")).select(df.columns)

    def with_old_index(self, purged: DataFrame) -> DataFrame:
        """Add the pre-purge index to reindexed rows as ``old_user_index``."""
        index_mapping = self.remaining.select(USER.index, "new_index").toDF(
            "old_user_index", USER.index
        )
        return purged.join(index_mapping, USER.index)

    def losses(self, ratings: DataFrame, model: FactorModel) -> DataFrame:
        """Return one row counting the users, ratings and model rows that the purge removes."""
        combined = ratings.select(USER.index, lit(True).alias("is_rating"))
        combined = combined.union(model.users.select(USER.index, lit(False)))
        return combined.join(self.remaining, USER.index, "left_anti").agg(
            count_distinct(USER.index).alias("n_users"),
            count_if("is_rating").alias("n_ratings"),
            count_if(~col("is_rating")).alias("n_model_rows"),
        )
