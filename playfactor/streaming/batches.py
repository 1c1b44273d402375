"""Shared streaming helpers for deduplication and micro-batch processing."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from playfactor.runtime import checkpoint, get_parallelism, create_small_df, union_all
from playfactor.session import is_single_process, unless_set
from playfactor.settings import Streaming
from playfactor.sources.versions import VersionedTable

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_deduplicated_batches(
    stream: DataFrame,
    keys: list[str],
    handler: Callable[[DataFrame, int], None],
    folder: str,
    settings: Streaming,
    is_future_dated: Column | None = None,
) -> None:
    """Like :func:`run_batches`, but deduplicate on ``keys``, keeping the first row.

    The last key must be a timestamp. With a ``forget_after`` watermark, late rows cannot be told
    from duplicates, and future-dated rows would make all others look late. Both skip the handler
    and go to the ``set_aside`` table with a reason, as do duplicates of rows from earlier batches.
    """
    # Spark deduplicates a stream only after the shuffle, so many copies of one row would skew a
    # single task. Drop duplicates within each Arrow batch before the shuffle.
    stream = stream.mapInArrow(_deduplicate_per_batch, stream.schema)
    if not settings.forget_after:
        run_batches(stream.dropDuplicates(keys), handler, folder, settings)
        return

    is_future_dated = lit(False) if is_future_dated is None else is_future_dated
    watermarked = stream.where(~is_future_dated).withWatermark(
        keys[-1], settings.forget_after
    )
    reason = when(is_future_dated, "dated_ahead").otherwise("late_or_repeated")
    schema = f"{stream.schema.toDDL()}, reason string"
    rejected_table = VersionedTable(stream.sparkSession, f"{folder}/set_aside", schema)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.where("reason IS NULL").drop("reason")
        rejected_table.write(
            batch.join(deduplicated, keys, "left_anti").distinct(), batch_id
        )
        handler(deduplicated, batch_id)

    combined = union_all(
        [watermarked.dropDuplicates(keys), stream.withColumn("reason", reason)]
    )
    run_batches(combined, route_batch, folder, settings)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    settings: Streaming,
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID until the stream ends.

    Progress is checkpointed under ``folder``. On restart, an unfinished batch is replayed with the
    same ID, so a handler that uses the ID as a table version applies it exactly once.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The streaming session runs without adaptive query execution, and so without skew handling.
        # The union moves the rows into the caller's session.
        handler(
            create_small_df(spark, [], batch.schema).unionByName(checkpoint(batch)),
            batch_id,
        )

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    conf = dict(_ROCKSDB_STATE_CONF)
    if is_single_process(spark):
        # Each shuffle partition opens its own state store, and Spark defaults to 200 partitions.
        conf["spark.sql.shuffle.partitions"] = str(get_parallelism(stream))
    with unless_set(spark, conf):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
