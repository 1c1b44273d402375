"""Detect benchmark contamination in training documents using a positional inverted index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from playfactor.llm.columns import bind_once, null_safe_join, row_identity_keys
from playfactor.llm.postings import PositionalIndex, tokenize_words
from playfactor.llm.scratch import ScratchDirectory
from playfactor.llm.spans import total_span_length, collect_spans, merge_spans
from playfactor.runtime import checkpoint, broadcast_if_small, checkpoint_with_metrics


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for n-gram overlap between documents and benchmark items.

    A document is contaminated if benchmark n-grams cover at least ``percent`` percent of its words.
    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Matches with up to ``slop`` inserted words are reported as near matches and do not count
    towards contamination.
    """

    window_words: int = 13
    percent: int = 5
    slop: int = 2

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1")


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id, terms``, skipping items with no words."""
    ngrams = bind_once(
        tokenize_words("text"),
        lambda words: transform(
            sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1))),
            lambda start: F.slice(words, start, ngram_size),
        ),
    )
    exploded = benchmark.select("item_id", explode_outer(ngrams).alias("terms"))
    return exploded.where(size("terms") > 0).distinct()


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Measure overlap with the benchmark items (``item_id, text``), one row per row of ``docs``.

    The result has ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (merged word ranges of exact
    matches, end exclusive), ``n_hit`` (their total length), ``item_ids`` (items with an exact
    match), ``near_item_ids`` (items that match only with insertions) and ``contaminated``.

    Null text has no words. Rows are evaluated independently, even with duplicate or null ids.
    Duplicate items count once; an item with a null id contributes hits but is not listed. Extra
    columns are ignored and texts are never truncated. Empty ``docs`` produces no rows, and an empty
    benchmark produces no hits.
    """
    ngrams = checkpoint_with_metrics(benchmark_ngrams(benchmark, settings.window_words))
    vocabulary = ngrams.rows.select(explode("terms").alias("term"))
    is_exact = col("n_inserted") == 0
    with ScratchDirectory(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, scratch.path(), vocabulary)
        matches = scratch.table(index.search(ngrams.rows, settings.slop))
        exact_ids = collect_set(when(is_exact, col("item_id")))
        near_ids = array_except(collect_set("item_id"), exact_ids)
        matched_items = matches.join(ngrams.for_join(), "terms").groupBy("row")
        matched_items = matched_items.agg(
            sort_array(exact_ids).alias("item_ids"),
            sort_array(near_ids).alias("near_item_ids"),
        )
        hit_spans = (
            merge_spans(matches.where(is_exact), "row")
            .groupBy("row")
            .agg(collect_spans())
        )
        report = index.documents().join(hit_spans, "row", "left")
        n_words = col("n_words").cast("long")
        n_hit = coalesce(total_span_length("spans"), lit(0))
        array_cols = ("spans", "item_ids", "near_item_ids")
        return checkpoint(
            report.join(matched_items, "row", "left").select(
                "doc_id",
                "text_hash",
                n_words.alias("n_words"),
                n_hit.alias("n_hit"),
                *(coalesce(name, array()).alias(name) for name in array_cols),
                ((n_hit > 0) & (100 * n_hit >= settings.percent * n_words)).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns."""
    contaminated = measure_contamination(docs, benchmark, settings).where(
        "contaminated"
    )
    join_keys = row_identity_keys()
    return null_safe_join(
        docs,
        broadcast_if_small(contaminated.select(*join_keys).distinct()),
        join_keys,
        "left_anti",
    )
