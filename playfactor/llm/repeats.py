"""Exact substring deduplication using a sparse suffix array built by distributed prefix doubling.

1. Deduplicate identical texts and sample about one in 32 suffixes based on content.
2. Sort and rank the suffixes by a short prefix. Then pair each suffix's rank with the rank of the
   sampled suffix at the end of its prefix, nearly doubling the prefix length, and sort and rank
   the pairs again. A suffix is discarded once its rank is unique (Dementiev et al., "Better
   External Memory Suffix Array Construction", 2008) or its prefix reaches the length threshold.
3. Prefixes still tied at the threshold are duplicates. Sampling does not give exact byte
   boundaries, so these are found by comparing the bytes around suffixes of equal rank.

Strings of up to a few hundred bytes are sorted by 128-bit fingerprint instead of by their bytes.
Every sort is range-partitioned on a key that includes the position, which avoids skew even when a
passage occurs in every document.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    struct,
    when,
    zip_with,
)

from playfactor.llm.columns import join_columns, digest, bind_once, utf8_bytes
from playfactor.llm.scratch import ScratchDirectory
from playfactor.llm.spans import collect_spans, merge_spans
from playfactor.llm.suffix_samples import (
    MARGIN_SCHEMA,
    MATCH_SCHEMA,
    PREFIX_SCHEMA,
    SuffixSampler,
)
from playfactor.runtime import (
    broadcast_if_small,
    create_small_df,
    checkpoint_with_metrics,
    union_all,
)

_SPAN_COLUMNS = ("text_no", "start", "end")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MAX_TEXT_OFFSET = 2**31 - 1
# The range join between positions and spans is bucketed into pages of 2 ** 16 bytes.
_PAGE_BITS = 16


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove all occurrences of every substring of at least ``min_bytes`` that is repeated anywhere.

    Adds or replaces ``spans`` (the maximal removed ranges as UTF-8 offsets, end exclusive),
    ``kept_bytes`` and ``kept_text``, in which partially removed characters become U+FFFD. Matches
    may overlap but never cross document boundaries. Null is treated as empty. Each row is a
    separate document regardless of id, so duplicate rows of at least ``min_bytes`` lose all their
    text. Input texts are never truncated, and empty input returns no rows.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        repeats = checkpoint_with_metrics(
            _repeated_spans(docs, SuffixSampler(min_bytes), scratch)
        )
    docs_with_spans = join_columns(
        docs, repeats.for_join(), {"digest": digest("own.text")}
    )
    deduped_bytes = when(
        isnotnull("spans"), _remove_spans(utf8_bytes("text"), col("spans"))
    )
    return (
        docs_with_spans.withColumn(
            "kept_bytes", coalesce(deduped_bytes, utf8_bytes("text"))
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
        .withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
    )


def _repeated_spans(
    docs: DataFrame, sampler: SuffixSampler, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``digest, spans`` for each distinct text that has bytes to remove."""
    texts = docs.select("text").where(octet_length("text") >= sampler.min_bytes)
    texts = scratch.table(
        texts.groupBy("text")
        .count()
        .select(
            monotonically_increasing_id().alias("text_no"),
            digest("text").alias("digest"),
            octet_length("text").alias("n_bytes"),
            (col("count") > 1).alias("is_copied"),
            utf8_bytes("text").alias("text"),
        )
    )
    cores, long_matches = _double_prefixes(texts, sampler, scratch)
    exact_duplicates = (
        texts.where("is_copied")
        .select("text_no", lit(0), "n_bytes")
        .toDF(*_SPAN_COLUMNS)
    )
    spans = scratch.table(
        merge_spans(union_all([exact_duplicates, *long_matches]), "text_no")
    )
    unresolved = _unresolved_cores(cores, spans, texts, sampler)
    spans = merge_spans(
        spans.union(_extend_matches(unresolved, texts, sampler, scratch)), "text_no"
    )
    spans_by_text = spans.groupBy("text_no").agg(collect_spans())
    return spans_by_text.join(texts, "text_no").select("digest", "spans")


def _double_prefixes(
    texts: DataFrame, sampler: SuffixSampler, scratch: ScratchDirectory
) -> tuple[DataFrame, list[DataFrame]]:
    """Run prefix doubling and return the cores and the matches of at least ``min_bytes``.

    Cores are the tied prefixes from the last round whose prefixes fit in ``sampler.core`` bytes.
    """
    seeds = _flat_map_batches(
        texts.select("text_no", "text"), sampler.prefixes, PREFIX_SCHEMA
    )
    tied = cores = _rank_duplicates(seeds, scratch)
    is_long = col("end") - col("start") >= sampler.min_bytes
    max_length = sampler.seed
    long_matches = [tied.where(is_long).select(*_SPAN_COLUMNS)]
    while not (short_matches := tied.where(~is_long)).isEmpty():
        heads = short_matches.selectExpr(
            "text_no", "next AS joint", "start", "rank AS left"
        )
        tails = tied.selectExpr(
            "text_no", "start AS joint", "end", "next", "rank AS right"
        )
        # If a suffix's continuation was discarded as unique, it is unique too and this join drops it.
        pairs = heads.join(tails, ["text_no", "joint"]).drop("joint")
        tied = _rank_duplicates(pairs, scratch)
        max_length = 2 * max_length - sampler.gram
        if max_length <= sampler.core:
            cores = tied
        if max_length >= sampler.min_bytes:
            long_matches.append(tied.where(is_long).select(*_SPAN_COLUMNS))
    return cores, long_matches


def _rank_duplicates(pairs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Keep rows with a duplicate ``left, right`` pair, replacing the pair with its sort ``rank``.

    Each range partition is ranked locally. Its first and last rows identify runs of equal pairs
    that cross partition boundaries, so only two rows per partition are collected to the driver.
    """
    value_cols = [name for name in pairs.columns if name not in ("left", "right")]
    partitioned = pairs.repartitionByRange("left", "right", "text_no", "start")
    schema = (
        f"{pairs.select(value_cols).schema.toDDL()}, rank bigint, is_tied boolean, "
        "left bigint, right bigint"
    )
    ranked = partitioned.sortWithinPartitions("left", "right").mapInArrow(
        _rank_partition, schema
    )
    ranked = scratch.table(ranked)
    boundary_rows_by_pair = defaultdict(list)
    for row in ranked.where(isnotnull("left")).drop(*value_cols).collect():
        boundary_rows_by_pair[row.left, row.right].append(row)
    rank_corrections = {}
    for rows in boundary_rows_by_pair.values():
        rank = min(row.rank for row in rows) if len(rows) > 1 or rows[0].is_tied else -1
        rank_corrections |= {row.rank: rank for row in rows}
    rank_corrections = create_small_df(
        pairs.sparkSession, list(rank_corrections.items()), "rank bigint, mended bigint"
    )
    ranked = ranked.join(broadcast(rank_corrections), "rank", "left")
    return ranked.select(*value_cols, coalesce("mended", "rank").alias("rank")).where(
        "rank >= 0"
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank one partition's sorted pairs, keeping only tied rows and the two boundary rows."""
    rank = TaskContext.get().partitionId() << 40
    prev_batch = None
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        left, right = batch["left"].to_numpy(), batch["right"].to_numpy()
        is_run_start = np.ones(len(batch) + 1, bool)
        is_run_start[1:-1] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        is_run_start[0] = _pair_at(prev_batch, -1) != _pair_at(batch, 0)
        is_run_start[-1] = _pair_at(batch, -1) != _pair_at(next_batch, 0)
        is_tied, is_boundary = ~(is_run_start[:-1] & is_run_start[1:]), np.zeros(
            len(batch), bool
        )
        is_boundary[0] |= prev_batch is None
        is_boundary[-1] |= next_batch is None
        ranks = rank + np.cumsum(is_run_start[:-1])
        columns = {
            c: batch[c] for c in batch.column_names if c not in ("left", "right")
        }
        columns |= {"rank": ranks, "is_tied": is_tied}
        columns["left"], columns["right"] = (
            pa.array(c, mask=~is_boundary) for c in (left, right)
        )
        yield pa.record_batch(columns).filter(is_tied | is_boundary)
        rank, prev_batch, batch = ranks[-1], batch, next_batch


def _pair_at(batch: pa.RecordBatch | None, index: int) -> tuple[int, int] | None:
    return (
        None
        if batch is None
        else (batch["left"][index].as_py(), batch["right"][index].as_py())
    )


def _unresolved_cores(
    cores: DataFrame, spans: DataFrame, texts: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Return cores that share a rank with any core whose matches may extend past known spans."""
    start, end = col("start"), col("end")
    pages = sequence(shiftright(start, _PAGE_BITS), shiftright(end, _PAGE_BITS))
    covered_ranges = spans.join(texts.select("text_no", "n_bytes"), "text_no").select(
        col("text_no").alias("in_text"),
        when(start > 0, start + sampler.window - 1).otherwise(0).alias("first"),
        when(end < col("n_bytes"), end - sampler.min_bytes)
        .otherwise(_MAX_TEXT_OFFSET)
        .alias("last"),
        explode(pages).alias("page"),
    )
    is_covered = [
        col("text_no") == col("in_text"),
        shiftright("start", _PAGE_BITS) == col("page"),
        col("start").between(col("first"), col("last")),
    ]
    uncovered_cores = cores.join(
        broadcast_if_small(covered_ranges), is_covered, "left_anti"
    )
    return cores.join(
        broadcast_if_small(uncovered_cores.select("rank").distinct()),
        "rank",
        "left_semi",
    )


def _extend_matches(
    cores: DataFrame,
    texts: DataFrame,
    sampler: SuffixSampler,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the spans of repeated substrings surrounding the given cores."""
    prefixes = collect_list(struct("rank", "start", "end")).alias("prefixes")
    cores_by_text = (
        cores.groupBy("text_no")
        .agg(prefixes)
        .join(texts.select("text_no", "text"), "text_no")
    )
    margins = scratch.table(
        _flat_map_batches(cores_by_text, sampler.margins, MARGIN_SCHEMA)
    )
    sorted_margins = margins.repartitionByRange("rank", "rest", "text_no", "start")
    sorted_margins = sorted_margins.sortWithinPartitions("rank", "rest")
    matches = scratch.table(
        _flat_map_batches(sorted_margins, sampler.matches, MATCH_SCHEMA)
    )
    cross_batch_matches = _rank_duplicates(matches.where(isnotnull("left")), scratch)
    return (
        matches.where(isnull("left"))
        .select(*_SPAN_COLUMNS)
        .union(cross_batch_matches.select(*_SPAN_COLUMNS))
    )


def _flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (out for batch in batches for out in func(batch)), schema
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )

    # These casts preserve every byte, including incomplete UTF-8 sequences.
    return array_join(bind_once(text, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )
