"""Intermediate tables on shared storage that survive executor loss but are scoped to an operator."""

import itertools
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playfactor.llm.batches import TEXT_BATCH_CONF
from playfactor.runtime import new_temp_path
from playfactor.session import SKEW_JOIN_CONF, set_if_unset

# Once a step is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDirectory:
    """A temporary table directory, deleted on exit. Checkpoint any result that must outlive it."""

    def __init__(self, spark: SparkSession):
        set_if_unset(spark, SKEW_JOIN_CONF | TEXT_BATCH_CONF)
        self._spark = spark
        self._folder = new_temp_path(spark)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def path(self) -> str:
        """Return an unused path in the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back."""
        path = self.path()
        temp_conf_keys = set_if_unset(self._spark, _SHUFFLE_CLEANUP_CONF)
        try:
            df.write.parquet(path)
        finally:
            for key in temp_conf_keys:
                self._spark.conf.unset(key)
        return self._spark.read.schema(df.schema).parquet(path)
