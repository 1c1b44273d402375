"""Per-epoch checkpoints for resuming an interrupted training run."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from playfactor.operators.model import FactorModel
from playfactor.operators.training import EpochReport, History
from playfactor.runtime import create_small_df, run_concurrently
from playfactor.settings import Training, section_to_json
from playfactor.sources import files, schemas
from playfactor.sources.models import load_model, save_model
from playfactor.sources.versions import NumberedFolders


class EpochStore:
    """Stores the model and training history after each completed epoch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Training,
        inputs: Mapping[str, str | None],
    ):
        """Open or create a run. When resuming, only the number of epochs may differ."""
        self.spark = spark
        self.epochs = NumberedFolders(spark, folder)
        self.epochs.claim(
            {"settings": section_to_json(replace(settings, epochs=1)), **inputs}
        )

    def save(self, model: FactorModel, history: History) -> None:
        """Write and commit a checkpoint for the last epoch in ``history``."""
        epoch_dir = self.epochs.path(history[-1].epoch)
        history_df = create_small_df(self.spark, history, schemas.HISTORY)
        run_concurrently(
            self.spark,
            lambda: save_model(model, epoch_dir),
            lambda: files.write_report(history_df, f"{epoch_dir}/history"),
        )
        self.epochs.commit(history[-1].epoch)

    def history(self) -> History:
        """Load the history up to the last committed epoch, or an empty list if there is none."""
        if not self.epochs.committed():
            return []
        path = f"{self.epochs.latest()}/history"
        rows = files.read_report(self.spark, path, schemas.HISTORY).collect()
        return sorted(EpochReport(*row) for row in rows)

    def model(self, epoch: int) -> FactorModel:
        """Load the model saved for a completed epoch."""
        return load_model(self.spark, self.epochs.path(epoch), verify=False)
