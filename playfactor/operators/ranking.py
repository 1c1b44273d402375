"""Skew-resistant ranking and row numbering that never sorts a large group in a single task."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from playfactor.runtime import (
    Limit,
    Checkpoint,
    broadcast_if_small,
    checkpoint_with_metrics,
)

SortOrder = Sequence[Column | str]

# Up to this limit Spark trims each group before the shuffle (its windowGroupLimitThreshold).
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_per_group(
    rows: DataFrame, keys: list[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank as ``place``."""
    rank_fn = _window_rank if limit <= _WINDOW_GROUP_LIMIT_THRESHOLD else rank_in_groups
    return rank_fn(rows, keys, order).where(col("place") <= limit)


def first_per_group(rows: DataFrame, keys: list[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group. Each task shuffles only one row per group."""
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(*order))
    return (
        rows.withColumn("row_number", row_number)
        .where("`row_number` = 1")
        .drop("row_number")
    )


def number_rows(
    rows: DataFrame,
    order: SortOrder,
    output_col: str,
    start: int = 0,
    **metrics: Column,
) -> Checkpoint:
    """Number all rows consecutively in the given order.

    Rows are range-partitioned and numbered within each partition; one row per partition is then
    collected to compute offsets. Range boundaries are sampled, so the rows are checkpointed first.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    checkpointed = checkpoint_with_metrics(
        partitioned.withColumns(id_columns), **metrics
    )
    partition_stats = sorted(
        checkpointed.rows.groupBy("range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["range"] + 1 if partition_stats else 1)
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[`range`]")
    return replace(
        checkpointed,
        rows=checkpointed.rows.withColumn(output_col, col(output_col) + offset).drop(
            "range"
        ),
    )


def rank_in_groups(
    rows: DataFrame,
    keys: list[str],
    order: SortOrder,
    sizes: DataFrame | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``. Keys must not be null.

    Groups within the group row limit use a window function; larger ones use a distributed sort.
    Pass precomputed group counts as ``sizes`` (the keys and a ``count``). Also passing the
    ``largest`` count skips the hot key detection job when no group exceeds the limit.
    """
    limit = Limit.GROUP_ROWS.of(rows)
    if sizes is None:
        checkpointed = checkpoint_with_metrics(rows)
        rows = checkpointed.rows
        sizes = checkpointed.rows.groupBy(keys).count()
        largest = checkpointed.n_rows
    if largest is not None and largest <= limit:
        return _window_rank(rows, keys, order)
    hot_keys = checkpoint_with_metrics(sizes.where(col("count") > limit).select(keys))
    if not hot_keys.n_rows:
        return _window_rank(rows, keys, order)

    hot_rows = rows.join(hot_keys.for_join(), keys, "left_semi")
    numbered = number_rows(hot_rows, [*keys, *order], "place").rows
    group_starts = broadcast_if_small(
        numbered.groupBy(keys).agg(F.min("place").alias("first_place"))
    )
    hot_ranked = numbered.join(group_starts, keys).withColumn(
        "place", expr("place - first_place + 1")
    )
    window_ranked = _window_rank(
        rows.join(hot_keys.for_join(), keys, "left_anti"), keys, order
    )
    return window_ranked.unionByName(hot_ranked.drop("first_place"))


def _window_rank(rows: DataFrame, keys: list[str], order: SortOrder) -> DataFrame:
    return rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(keys).orderBy(*order))
    )
