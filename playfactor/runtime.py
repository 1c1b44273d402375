"""Spark execution helpers for operators: size limits, checkpoints and size-aware broadcasts."""

import atexit
import math
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_if,
    expr,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from playfactor.session import is_single_process

T = TypeVar("T")

_OBSERVATION_TIMEOUT_SECONDS = 30


class Limit(Enum):
    """Size thresholds for splitting work, each defined by a Spark config key and its default."""

    BROADCAST_BYTES = ("spark.playfactor.broadcastBytes", 32 << 20)
    GROUP_ROWS = ("spark.playfactor.groupRows", 50_000)
    BLOCK_ROWS = ("spark.playfactor.blockRows", 500_000)
    TILE_GAMES = ("spark.playfactor.tileGames", 1024)
    TABLE_BUCKETS = ("spark.playfactor.tableBuckets", 16)

    def __init__(self, key: str, default: int):
        self.key, self.default = key, default

    def of(self, rows: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session."""
        return self.within(rows.sparkSession)

    def within(self, spark: SparkSession) -> int:
        """Return the limit configured in the given session."""
        return int(spark.conf.get(self.key, str(self.default)))


def count_partitions_needed(n_rows: float, limit: int) -> int:
    """Return the partition count needed for at most ``limit`` rows each, with a minimum of one."""
    return max(1, math.ceil(n_rows / limit))


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    On a cluster, ``spark.checkpoint.dir`` must be set. Local mode falls back to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playfactor-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/playfactor-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    # Aliasing assigns new expression IDs, which avoids ambiguous columns in joins with the source.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, preserving partitioning. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def divided(rows: DataFrame, part: Column, count: int) -> Iterator[list[DataFrame]]:
    """Yield one partition-pruned DataFrame per ``part`` value from 0 to ``count - 1``.

    Multiple partitions are staged in a temporary Parquet table that is deleted on exit. Each task
    writes one file per ``part`` value it holds, so the input should already be clustered by it.
    """
    if count == 1:
        yield [rows]
        return
    spark = rows.sparkSession
    labelled_df = rows.withColumn("part", part)
    staging_dir = new_temp_path(spark)
    try:
        labelled_df.write.parquet(staging_dir, partitionBy="part")
        staged_df = spark.read.schema(labelled_df.schema).parquet(staging_dir)
        yield [
            staged_df.where(col("part") == part_id).drop("part")
            for part_id in range(count)
        ]
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@dataclass(frozen=True)
class Checkpoint:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.n_bytes <= Limit.BROADCAST_BYTES.of(self.rows)

    def for_join(self) -> DataFrame:
        """Return the DataFrame as the lookup side of a join, with a broadcast hint if it is small.

        Adaptive query execution (AQE) only splits skewed partitions when both join inputs come
        directly from a shuffle. That holds for a checkpoint, but not for an aggregate on the join key.
        """
        return broadcast(self.rows) if self.is_small else self.rows


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint ``rows``, collecting size metrics and the given aggregates in the same pass."""
    observation = Observation()
    metrics = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(_estimate_row_bytes(rows.schema)),
        **metrics,
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    checkpoint_df = checkpoint(rows.observe(observation, *agg_exprs))
    values = (
        observation.get
        if _arrives(observation)
        else checkpoint_df.agg(*agg_exprs).first().asDict()
    )
    return Checkpoint(
        checkpoint_df, values.pop("n_rows"), values.pop("n_bytes") or 0, values
    )


def _arrives(observation: Observation) -> bool:
    """Return whether the observation completes in time. A full listener queue drops its events."""
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while (
        not (done := observation._jo.future().isCompleted())
        and time.monotonic() < deadline
    ):
        time.sleep(0.002)
    return done


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and broadcast it if it is within the threshold."""
    return checkpoint_with_metrics(rows).for_join()


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``keys_df``, broadcasting it if small to avoid a shuffle."""
    return rows.join(
        broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
    )


@dataclass(frozen=True)
class Groups:
    """Single-pass statistics for grouping ``n_rows`` rows by their distinct ``keys``.

    ``hot`` is a lookup table of the ``n_hot`` keys that exceed the group row limit. ``sum_first``
    indicates that there are enough duplicates for pre-aggregation to reduce total shuffle volume.
    """

    keys: DataFrame
    hot: DataFrame
    n_rows: int
    n_hot: int
    sum_first: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str, summed_by: Sequence[str] = ()) -> "Groups":
        """Count rows per key and estimate the shuffle volume of pre-aggregating by ``summed_by``."""
        observation = Observation()
        if summed_by:
            group_hash = xxhash64(*summed_by)
            partition_id = spark_partition_id()
            rows = rows.select(
                key, group_hash.alias("group"), partition_id.alias("task")
            ).observe(
                observation,
                approx_count_distinct(xxhash64("group", "task")).alias("partial"),
                approx_count_distinct("group").alias("final"),
            )
        is_hot = col("count") > Limit.GROUP_ROWS.of(rows)
        key_counts = checkpoint_with_metrics(
            rows.groupBy(key).count(), total=F.sum("count"), n_hot=count_if(is_hot)
        )
        n_rows = key_counts.measures["total"] or 0
        hot_keys_df = broadcast_if_small(key_counts.rows.where(is_hot).select(key))
        n_agg_rows = (
            sum(observation.get.values())
            if summed_by and n_rows and _arrives(observation)
            else n_rows
        )
        return cls(
            key_counts.rows.select(key),
            hot_keys_df,
            n_rows,
            key_counts.measures["n_hot"],
            n_agg_rows < n_rows,
        )

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-skewed keys, whose groups fit in a single task."""
        return (
            rows.join(self.hot, self.hot.columns, "left_anti") if self.n_hot else rows
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of hot keys."""
        return rows.join(self.hot, self.hot.columns, "left_semi")


def _estimate_row_bytes(schema: StructType) -> Column:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_bytes = (
                8 * (len(element_type) + 2)
                if isinstance(element_type, StructType)
                else 8
            )
            size_exprs.append(
                f"16 + {element_bytes}L * greatest(size(`{field.name}`), 0)"
            )
            if isinstance(element_type, StringType):
                size_exprs.append(f"octet_length(concat_ws('', `{field.name}`))")
    return expr(" + ".join(size_exprs))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. a loss history) via Arrow, so reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def prefetch(spark: SparkSession, items: Generator[T]) -> Generator[T]:
    """Yield items in order while computing the next one in a background thread."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, None))
    with closing(items), ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield item
