"""Read and fingerprint the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.sources import files


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(_table_path(data_dir, table))


def table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return a fingerprint for detecting table changes, or None if the table does not exist."""
    return files.stamp(spark, _table_path(data_dir, table))


def _table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"
