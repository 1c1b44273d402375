"""Spark session setup for the CLI, and the configuration that jobs rely on in any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Optimize skewed joins even when that introduces an extra shuffle downstream.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Checkpoint metrics are delivered through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Batches are already capped by row count; this value disables Spark's per-row size check.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CONF_OVERRIDE_LOCK = threading.Lock()

# Limit the input per shuffle partition, since Parquet decompresses to several times its size.
_INPUT_BYTES_PER_PARTITION = 64 << 20
_MAX_PARTITIONS = 200_000


def open_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``conf`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_CONF, **(conf or {})})
        .getOrCreate()
    )


def shuffle_conf(cores: int, input_bytes: int) -> dict[str, str]:
    """Return config that sizes shuffle partitions to fit in memory; AQE coalesces small ones.

    Streaming queries do not use AQE and keep one state partition per core.
    """
    n_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(cores, n_partitions)
        ),
    }


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Apply :func:`shuffle_conf` unless a shuffle partition count is already configured."""
    sc = spark.sparkContext
    # Executors may not have registered yet on a cluster, so use Spark's default as a lower bound.
    min_partitions = (
        1
        if is_single_process(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if not is_shuffle_configured(spark):
        set_if_unset(
            spark, shuffle_conf(max(sc.defaultParallelism, min_partitions), input_bytes)
        )


def is_shuffle_configured(spark: SparkSession) -> bool:
    """Return whether a shuffle partition count is explicitly set for the session."""
    return any(spark.conf.get(key, None) is not None for key in shuffle_conf(1, 0))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_if_unset(spark: SparkSession, conf: Mapping[str, str]) -> list[str]:
    """Apply the config entries that are not already set, and return their keys."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    return unset_keys


@contextmanager
def unless_set(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`set_if_unset` temporarily, for example while starting a streaming query."""
    with _CONF_OVERRIDE_LOCK:
        applied_keys = set_if_unset(spark, conf)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
