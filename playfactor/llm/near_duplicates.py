"""Near-duplicate detection using banded MinHash LSH with sequential Bayesian verification.

Exact duplicates are first collapsed into one node. Nodes that match on a band share a bucket, and
every pair in a bucket is a candidate. Only connectivity matters, so the full set of pairs is never
materialized:

1. Compare each member with the bucket's most central member, its pivot. This takes linear time and
   connects almost all of a near-duplicate cluster, regardless of its size.
2. In buckets that still span multiple components, drop texts with too many shingles unique to their
   component to match another one. This empties buckets formed only by common boilerplate.
3. Compare members not yet connected to the pivot with the rest of their bucket in bounded-size
   tiles, skipping pairs that are already connected and emitting only edges that merge components.

Pairs are always pruned on signature batches first, and the remaining pairs are compared exactly.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playfactor.llm.batches import binary_to_matrix, map_texts
from playfactor.llm.columns import digest, null_safe_join, utf8_bytes
from playfactor.llm.components import connected_components
from playfactor.llm.minhash import MinHash
from playfactor.llm.scratch import ScratchDirectory
from playfactor.runtime import checkpoint, broadcast_if_small, checkpoint_with_metrics

_EDGE_SCHEMA = "a bigint, b bigint"
# When sizing blocks, a text counts as one row per this many shingles, with a minimum of one row.
_SHINGLES_PER_ROW = 500
_PAIR_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, digest`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component of similar texts, and
    the document with that id is marked ``kept``. Null ids sort last. Words are split on ASCII
    whitespace, and only A to Z are lowercased. Texts that are null or have no words match nothing.
    Duplicate rows get identical results, and other columns are ignored. ``block_rows`` bounds one
    side of a tile and does not affect the result. Texts are never truncated, and empty input
    returns no rows.
    """
    signature_col = map_texts(
        lambda texts: [minhash.sign(text) for text in texts.to_pylist()],
        "n_shingles bigint, signature binary",
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        signatures = docs.select(
            "doc_id", digest("text").alias("digest"), signature_col.alias("signed")
        )
        signatures = scratch.table(signatures.select("doc_id", "digest", "signed.*"))
        nodes = scratch.table(_distinct_texts(signatures))
        members = scratch.table(_bucket_members(nodes, minhash))
        candidates = scratch.table(_candidates_with_texts(nodes, members, docs))
        members = scratch.table(_with_pivots(members, candidates))

        components = connected_components(
            _pivot_edges(members, candidates, minhash), scratch
        )
        members = _filter_unresolved_buckets(
            scratch.table(_with_components(members, components))
        )
        members = _filter_by_shared_shingles(members, candidates, minhash, scratch)
        tile_edges = scratch.table(
            _tile_links(_replicate_to_tiles(members, candidates, block_rows), minhash)
        )
        if not tile_edges.isEmpty():
            components = connected_components(tile_edges.union(components), scratch)

        assignments = scratch.table(
            _join_component(nodes.select("node", "digest", "first_id"), components)
        )
        min_ids = assignments.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = assignments.join(broadcast_if_small(min_ids), "component").select(
            "digest", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        return checkpoint(
            signatures.join(assignments, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "digest",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all its columns, for the kept document of each near-duplicate group.

    If a kept document has duplicate rows, only those rows are shuffled to deduplicate them.
    """
    groups = near_duplicate_groups(docs, minhash)
    row_counts = groups.groupBy("doc_id", "digest", "kept").count()
    duplicates = checkpoint_with_metrics(
        row_counts.where(~col("kept") | (col("count") > 1)), repeats=F.max("kept")
    )
    join_keys = {"doc_id": col("own.doc_id"), "digest": digest("own.text")}
    unique_docs = null_safe_join(docs, duplicates.for_join(), join_keys, "left_anti")
    if not duplicates.measures["repeats"]:
        return unique_docs
    kept_duplicates = null_safe_join(
        docs, broadcast_if_small(duplicates.rows.where("kept")), join_keys, "left_semi"
    )
    return unique_docs.union(kept_duplicates.dropDuplicates(["doc_id", "text"]))


def _distinct_texts(rows: DataFrame) -> DataFrame:
    signature_aggs = (first(name).alias(name) for name in ("n_shingles", "signature"))
    texts = rows.where(col("n_shingles") > 0).groupBy("digest")
    texts = texts.agg(F.min("doc_id").alias("first_id"), *signature_aggs)
    return texts.withColumn("node", monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket, node, band, size`` for LSH buckets with more than one member."""
    band_bytes = 2 * minhash.band_rows
    buckets = transform(
        sequence(lit(0), lit(minhash.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    members = nodes.select("node", posexplode(buckets).alias("band", "bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return members.join(
        broadcast_if_small(bucket_sizes.where(col("size") > 1)), "bucket"
    )


def _candidates_with_texts(
    nodes: DataFrame, members: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return nodes that share a bucket, with their text and summed bucket sizes (``company``)."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = checkpoint_with_metrics(
        nodes.join(broadcast_if_small(centrality), "node").drop("first_id")
    ).rows
    texts = docs.select(
        digest("text").alias("digest"), utf8_bytes("text").alias("text")
    )
    texts = texts.join(
        broadcast_if_small(candidates.select("digest")), "digest", "left_semi"
    )
    return candidates.join(texts.distinct(), "digest")


def _with_pivots(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` to its members, and drop the pivot's own row."""
    members = members.join(
        broadcast_if_small(candidates.select("node", "company", "n_shingles")), "node"
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("pivot")
    )
    members = members.join(broadcast_if_small(pivots), "bucket").where(
        col("node") != col("pivot")
    )
    return members.select("bucket", "band", "node", "n_shingles", "pivot")


def _pivot_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between members and similar pivots. Texts are joined only after pruning."""

    def join_endpoints(pairs: DataFrame, column: str) -> DataFrame:
        # Join the pivot side last, so that the many copies of its value are never shuffled.
        for side in ("a", "b"):
            pairs = pairs.join(
                candidates.select("node", column).toDF(side, f"of_{side}"), side
            )
        return pairs

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = binary_to_matrix(
                pa.concat_arrays([batch["of_a"], batch["of_b"]]), np.uint16
            )
            a = np.arange(len(batch))
            yield batch.select(["a", "b"]).take(
                minhash.survivors(signatures, a, a + len(batch))
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_pivot_shingles = lru_cache(maxsize=1)(minhash.shingles)
        for batch in batches:
            is_similar = [
                minhash.is_similar(
                    minhash.shingles(text.as_py()), get_pivot_shingles(pivot.as_py())
                )
                for text, pivot in zip(batch["of_a"], batch["of_b"])
            ]
            yield batch.select(["a", "b"]).filter(is_similar)

    pairs = members.select("node", "pivot").toDF("a", "b").distinct()
    remaining_pairs = join_endpoints(pairs, "signature").mapInArrow(prune, _EDGE_SCHEMA)
    return join_endpoints(remaining_pairs, "text").mapInArrow(verify, _EDGE_SCHEMA)


def _join_component(
    rows: DataFrame, components: DataFrame, node_col="node", name="component"
) -> DataFrame:
    """Add each node's component as column ``name``. An isolated node is its own component."""
    joined = rows.join(components.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, coalesce(name, node_col))


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component``, and an ``apart`` flag for when its pivot's differs."""
    components = broadcast_if_small(components)
    members = _join_component(
        _join_component(members, components), components, "pivot", "of_pivot"
    )
    is_disconnected = col("component") != col("of_pivot")
    return members.withColumn("apart", is_disconnected).drop("pivot", "of_pivot")


def _filter_unresolved_buckets(members: DataFrame, *aggs: Column) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the per-bucket ``aggs``."""
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    buckets = (
        members.groupBy("bucket")
        .agg(is_unresolved, *aggs)
        .where("is_open")
        .drop("is_open")
    )
    return members.join(broadcast_if_small(buckets), "bucket")


def _filter_by_shared_shingles(
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Keep members that share enough shingles with other components for a match to be possible."""
    hashes = map_texts(
        lambda texts: [*map(minhash.hashes, texts.to_pylist())], "array<bigint>"
    )
    texts = candidates.join(
        broadcast_if_small(members.select("node", "component").distinct()), "node"
    )
    shingle_arrays = texts.select(
        "node", "component", "n_shingles", hashes.alias("shingle")
    )
    shingles = scratch.table(shingle_arrays.withColumn("shingle", explode("shingle")))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    unshared = shingles.join(
        broadcast_if_small(shingle_flags.where("is_shared")), "shingle", "left_anti"
    )
    unshared_counts = unshared.groupBy("node", "n_shingles").count()
    unmatchable = unshared_counts.where(
        100 * col("count") > (100 - minhash.percent) * col("n_shingles")
    )
    return members.join(
        broadcast_if_small(unmatchable.select("node")), "node", "left_anti"
    )


def _replicate_to_tiles(
    members: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Split unresolved buckets into blocks, and replicate each member to every tile of its block.

    Members disconnected from the pivot fill a bucket's first blocks. The rest are already connected
    to each other, so their blocks are paired only with those first blocks.
    """

    def count_blocks(condition: Column) -> Column:
        weight = greatest(lit(1), col("n_shingles") / _SHINGLES_PER_ROW)
        return ceil(F.sum(least(weight / block_rows, lit(1)) * condition.cast("int")))

    is_disconnected = col("apart")
    n_disconnected = col("n_apart")
    n_connected = col("n_joined")
    block_counts = count_blocks(is_disconnected).alias("n_apart"), count_blocks(
        ~is_disconnected
    ).alias("n_joined")
    members = _filter_unresolved_buckets(members, *block_counts).drop("n_shingles")
    node_hash = xxhash64("node")
    block = when(is_disconnected, pmod(node_hash, n_disconnected)).otherwise(
        n_disconnected + pmod(node_hash, n_connected)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_disconnected, n_disconnected + n_connected).otherwise(n_disconnected)
        - 1,
    )
    return (
        members.join(candidates, "node")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            *(
                "bucket",
                "band",
                "block",
                "component",
                "n_shingles",
                "signature",
                "text",
            ),
        )
    )


def _tile_links(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a spanning forest of the cross-component edges in each tile, using union-find."""

    def find_edges(tile: pa.Table) -> pa.Table:
        component = tile["component"].to_pylist()
        shingle_ids = {}
        parents = {}

        @cache
        def get_shingle_ids(row: int) -> set[int]:
            shingles = minhash.shingles(tile["text"][row].as_py())
            return {
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            }

        def find_root(row: int) -> int:
            while component[row] in parents:
                component[row] = parents[component[row]]
            return component[row]

        for a, b in _candidate_pairs(tile, minhash):
            if find_root(a) != find_root(b) and minhash.is_similar(
                get_shingle_ids(a), get_shingle_ids(b)
            ):
                parents[find_root(b)] = find_root(a)
        endpoints = {"a": list(parents), "b": list(parents.values())}
        return pa.table(
            {name: pa.array(nodes, pa.int64()) for name, nodes in endpoints.items()}
        )

    return tiles.groupBy("bucket", "band", "low", "high").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _candidate_pairs(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Yield the tile's row pairs that need exact comparison, only in their first matching band."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    block, component, size = (
        tile[c].to_numpy() for c in ("block", "component", "n_shingles")
    )
    signatures = binary_to_matrix(tile["signature"].combine_chunks(), np.uint16)
    earlier_bands = signatures.reshape(len(tile), minhash.bands, minhash.band_rows)[
        :, :band
    ]
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    step = max(1, _PAIR_BATCH_SIZE // max(1, len(right)))
    for start in range(0, len(left), step):
        a, b = (grid.ravel() for grid in np.meshgrid(left[start : start + step], right))
        is_similar_size = 100 * np.minimum(
            size[a], size[b]
        ) >= minhash.percent * np.maximum(size[a], size[b])
        is_candidate = (
            is_similar_size & (component[a] != component[b]) & ((a < b) | (low != high))
        )
        a, b = a[is_candidate], b[is_candidate]
        remaining = minhash.survivors(signatures, a, b)
        a, b = a[remaining], b[remaining]
        is_first_band = ~(earlier_bands[a] == earlier_bands[b]).all(axis=2).any(axis=1)
        yield from zip(a[is_first_band].tolist(), b[is_first_band].tolist())
