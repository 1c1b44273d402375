"""I/O helpers for tables, reports and small text files on any Hadoop-compatible file system."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a small report as a single JSON Lines file and return a DataFrame that reads it back."""
    rows.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_report(rows.sparkSession, path, rows.schema)


def read_report(spark: SparkSession, path: str, schema: Any) -> DataFrame:
    """Read a JSON Lines report with the given schema, failing on malformed records."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path, or 0 if there are none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def get_table_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a table's data files, excluding marker and temporary files."""
    return size(spark, path if is_file(spark, path) else f"{path}/[!_.]*")


def stamp(spark: SparkSession, path: str) -> str | None:
    """Return a table fingerprint that changes on overwrite or append, or None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    mtimes = [
        status.getModificationTime() for status in fs.globStatus(hadoop_path) or ()
    ]
    return (
        f"{qualify_path(spark, path)} {size(spark, path)} {max(mtimes)}"
        if mtimes
        else None
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path from the JVM, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
