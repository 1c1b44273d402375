"""Helpers for half-open ``[start, end)`` spans within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame, *doc_keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(*doc_keys).orderBy("start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.select(
        *doc_keys, "start", "end", (col("start") > prev_max_end).alias("is_gap")
    )
    runs = flagged.withColumn(
        "run", count_if("is_gap").over(cumulative_window)
    ).groupBy(*doc_keys, "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def collect_spans() -> Column:
    """Aggregate a document's spans into a sorted ``spans`` array."""
    return sort_array(collect_list(struct("start", "end"))).alias("spans")


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
