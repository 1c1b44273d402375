"""Access to the input tables and output folder of a single run."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.model import FactorModel
from playfactor.operators.scoring import Scorer
from playfactor.runtime import new_temp_path
from playfactor.session import (
    SKEW_JOIN_CONF,
    is_shuffle_configured,
    set_if_unset,
    configure_shuffle_partitions,
)
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import Side
from playfactor.sources import files, schemas
from playfactor.sources.models import load_model, read_parameters, get_model_fingerprint


class Workspace:
    """Reads tables by name with their declared schemas, and writes outputs by name."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        set_if_unset(spark, SKEW_JOIN_CONF)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.model_folder = settings.locations.model or self.data_dir
        self.output = (settings.locations.output or new_temp_path(spark)).rstrip("/")
        if not is_shuffle_configured(spark):
            configure_shuffle_partitions(spark, self.largest_input())

    def location(self, table: str) -> str:
        """Return the path of an input table."""
        return (
            getattr(self.settings.locations, table)
            or f"{self.data_dir}/{table}.parquet"
        )

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(schemas.INPUTS[table]).parquet(
            self.location(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        path = self.location(table)
        if files.is_file(self.spark, path):
            # File streams require a directory or glob, so express a single file as a glob.
            folder, separator, filename = path.rpartition("/")
            path = f"{folder}{separator}{{{filename}}}"
        return (
            self.spark.readStream.schema(schemas.INPUTS[table])
            .option("maxBytesPerTrigger", self.settings.streaming.batch_bytes)
            .parquet(path)
        )

    def model(self, verify: bool = False) -> FactorModel:
        """Load the production model."""
        return load_model(self.spark, self.model_folder, verify)

    def scorer(self, verify: bool = False) -> Scorer:
        """Build a scorer from the production model and its user and game names."""
        names_from_model = self.settings.scoring.names_from_model
        return Scorer.of(
            self.model(verify),
            None if names_from_model else self.read("stored_ratings"),
        )

    def parameters(self, side: Side) -> DataFrame:
        """Read the production model's parameters for one side."""
        return read_parameters(self.spark, self.model_folder, side)

    def published_mean(self) -> float | None:
        """Return the mean rating from the preparation statistics, or None if not configured."""
        if not (path := self.settings.locations.rating_stats):
            return None
        return (
            files.read_report(self.spark, path, schemas.RATING_STATS)
            .first()
            .mean_rating
        )

    def stamps(self, *inputs: str) -> dict[str, str | None]:
        """Return a fingerprint for each input (a table or ``model``), or None if it is missing."""

        def get_fingerprint(name: str) -> str | None:
            if name == "model":
                return get_model_fingerprint(self.spark, self.model_folder)
            return files.stamp(self.spark, self.location(name))

        return {name: get_fingerprint(name) for name in inputs}

    def largest_input(self) -> int:
        """Return the size of the largest input table in bytes."""
        return max(
            files.size(self.spark, self.location(table)) for table in schemas.INPUTS
        )

    def path(self, name: str) -> str:
        """Return the path of a named output, raising if writing there would overwrite an input."""
        path = f"{self.output}/{name}"
        if self.settings.locations.output:
            inputs = {
                **asdict(self.settings.locations),
                "output": None,
                "data_dir": self.data_dir,
            }
            output_prefix = f"{files.qualify_path(self.spark, path)}/"
            for setting, location in inputs.items():
                if (
                    location
                    and f"{files.qualify_path(self.spark, location)}/".startswith(
                        output_prefix
                    )
                ):
                    raise ValueError(
                        f"writing {path} would replace the input {setting}"
                    )
        return path

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an output table, overwriting any existing one, and return the stored data."""
        return files.write_table(df, self.path(name), partition_by)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small JSON report, overwriting any existing one, and return the stored data."""
        return files.write_report(df, self.path(name))
