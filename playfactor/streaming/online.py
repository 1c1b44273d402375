"""Online training of the serving model from a stream of play events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playfactor.operators.model import FactorModel, initialize_parameters
from playfactor.operators.ranking import rank_in_groups
from playfactor.operators.ratings import is_play
from playfactor.operators.splits import TRAIN, is_val
from playfactor.operators.training import TrainingSet, train_epochs
from playfactor.runtime import (
    checkpoint,
    broadcast_if_small,
    checkpoint_with_metrics,
    run_concurrently,
)
from playfactor.settings import Preparation, Streaming, Training, section_to_json
from playfactor.sides import (
    ENTITY_KEY,
    NAME_COLUMNS,
    SIDES,
    USER,
    explode_sides,
    union_sides,
)
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.models import ModelVersions
from playfactor.sources.versions import VersionedTable
from playfactor.streaming.batches import run_deduplicated_batches
from playfactor.streaming.feed import EVENT_KEY

_PAIRS_SCHEMA = "user_id string, game string"
_ENTITIES_SCHEMA = "side string, model_index bigint"


class OnlineModel(ModelVersions):
    """A model that commits one version per micro-batch of plays. Version 0 is the initial model.

    Each batch updates its users' ratings, assigns the next available indices to new names, and trains
    on the changed ratings. Held-out pairs are excluded to avoid leaking validation data. A version
    stores only the updated rows, and steps that were already committed are skipped.
    """

    def __init__(
        self,
        folder: str,
        start: FactorModel,
        ratings: DataFrame,
        preparation: Preparation,
        training: Training,
        inputs: Mapping[str, str | None],
    ):
        self.spark = spark = ratings.sparkSession
        super().__init__(spark, folder)
        self.start = start
        self.ratings = ratings
        self.training = training
        self.names.changes.claim({"settings": section_to_json(training), **inputs})
        self.ledger = RatingLedger(spark, f"{folder}/ratings", preparation, inputs)
        self.held_out = VersionedTable(
            spark, f"{folder}/held_out", _PAIRS_SCHEMA, NAME_COLUMNS
        )
        self.last = VersionedTable(
            spark, f"{folder}/last_indices", _ENTITIES_SCHEMA, ["side"], buckets=1
        )

    def follow(
        self, feed: DataFrame, log: DataFrame, settings: Streaming = Streaming()
    ) -> None:
        """Train on the feed until it ends, adding its play hours to those in the log."""
        used_indices = explode_sides(self.ratings).union(
            self.start.parameters().select(ENTITY_KEY)
        )
        run_concurrently(
            self.spark,
            lambda: self.begin(
                self.start, explode_sides(self.ratings, names=True).distinct()
            ),
            lambda: self.ledger.add_plays(log, 0),
            lambda: self.held_out.write(
                self.ratings.where(is_val()).select(NAME_COLUMNS).distinct(), 0
            ),
            lambda: self.last.write(_max_index_per_side(used_indices), 0),
        )
        run_deduplicated_batches(
            feed.where(is_play()), EVENT_KEY, self._learn, self.folder, settings
        )

    def _learn(self, plays: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.parameters.has(version):
            return
        self.ledger.add_plays(plays, version)
        changed = self.ledger.changed_by(version)
        held_out = self.held_out.read(among=changed.select(USER.name))
        indexed = self._indexed(
            checkpoint(changed.join(held_out, NAME_COLUMNS, "left_anti")), version
        )
        training_set = TrainingSet.of(
            checkpoint(indexed.withColumn("dataset", lit(TRAIN)))
        )

        entities = training_set.members.rows.select(ENTITY_KEY)
        batch_params = initialize_parameters(
            entities, self.training, self.parameters.read(among=entities)
        )
        model = FactorModel.of(
            batch_params, self.start.mean_rating, self.start.latent_factors
        )
        for trained_model, _ in train_epochs(training_set, model, self.training):
            batch_params = trained_model.parameters()
        self.parameters.write(batch_params, version)

    def _indexed(self, ratings: DataFrame, version: int) -> DataFrame:
        """Add user and game indices to the ratings, assigning the next available ones to new names."""
        batch_names = checkpoint(
            union_sides(
                lambda side: ratings.select(col(side.name).alias("name"))
            ).distinct()
        )
        if not self.names.has(version):
            new_names = batch_names.join(
                self.names.read(among=batch_names), ["side", "name"], "left_anti"
            )
            max_indices = broadcast_if_small(
                self.last.read().withColumnRenamed("model_index", "last")
            )
            ranked = rank_in_groups(new_names, ["side"], ["name"]).join(
                max_indices, "side", "left"
            )
            new_index = expr("coalesce(last, -1) + place")
            self.names.write(ranked.withColumn("model_index", new_index), version)
        self.last.write(_max_index_per_side(self.names.written_by(version)), version)
        name_lookup = (
            self.names.read(among=batch_names)
            .groupBy("side", "name")
            .min("model_index")
        )
        indices = checkpoint_with_metrics(name_lookup).for_join()
        for side in SIDES:
            side_indices = (
                indices.where(side.matches()).drop("side").toDF(side.name, side.index)
            )
            ratings = ratings.join(side_indices, side.name)
        return ratings


def _max_index_per_side(entities: DataFrame) -> DataFrame:
    return entities.groupBy("side").agg(F.max("model_index").alias("model_index"))
