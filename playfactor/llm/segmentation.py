"""SentencePiece encoding and decoding, with n-best segmentations for each text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)

from playfactor.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    broadcast_cached,
)
from playfactor.llm.columns import with_struct_fields
from playfactor.llm.lattice import SEGMENTATION_SCHEMA, PieceTrie, segment
from playfactor.llm.pieces import Vocabulary

# The lattices for a slice of texts use about 100 times its size in memory.
_SLICE_BYTES = 256 << 10


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = 4,
    verify: bool = False,
    follow_merges: bool = False,
) -> DataFrame:
    """Add the most probable ``token_ids`` for each full text and their log probability ``score``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in rank order. Each has a
    score and a list of edits relative to the best; :func:`explode_segmentations` expands them.
    Tie-breaking depends only on the text, and every path decodes to the original text. With
    ``verify``, the ids are decoded immediately and ``round_trip`` reports whether they match it.

    For a BPE model, the most probable path may differ from the path its merges produce. With
    ``follow_merges``, only pieces that deviate from the merge path are scored, so that path ranks
    first with score 0. Its ids match the SentencePiece library's, except that a literal U+2581 is
    preserved instead of becoming a space. Unigram models have no merges to follow.

    Null or empty text yields no ids, score 0 and no alternatives. Rows are encoded independently,
    without a shuffle. Existing columns with the same names are replaced. Texts are never
    truncated, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_trie = broadcast_cached(docs.sparkSession, PieceTrie(vocabulary, follow_merges))
    decode_batch = _make_decoder(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        result = segment(texts, get_trie(), n_best)
        if verify:
            result["round_trip"] = pc.equal(decode_batch(result["token_ids"]), texts)
        return pa.record_batch(result).to_struct_array()

    schema = (
        f"{SEGMENTATION_SCHEMA}, round_trip boolean" if verify else SEGMENTATION_SCHEMA
    )
    return with_struct_fields(
        docs, map_texts(encode_batch, schema, slice_bytes=_SLICE_BYTES)
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one ``doc_id, rank, score, token_ids`` row per segmentation of each encoded text."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.end + 1, size(ids))
        return concat(F.slice(ids, 1, edit.start), edit.token_ids, suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative.edits), col("token_ids"), apply_edit)
        return struct(alternative.score.alias("score"), ids.alias("token_ids"))

    best = array(struct("score", "token_ids"))
    paths = posexplode(concat(best, transform("alternatives", expand_alternative)))
    exploded = encoded.select("doc_id", paths.alias("rank", "path"))
    return exploded.select("doc_id", (col("rank") + 1).alias("rank"), "path.*")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column.

    A null array is treated as empty, and control ids are skipped. Null ids, out-of-vocabulary ids
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoded_bytes = arrow_udf(_make_decoder(df.sparkSession, vocabulary), "binary")(
        "token_ids"
    )
    return df.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token ids to bytes on the executors."""
    unknown_id = len(vocabulary.scores)
    piece_bytes = pa.array([*vocabulary.spellings(), "\ufffd".encode()], pa.binary())
    piece_bytes = broadcast_cached(spark, piece_bytes)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        pieces = piece_bytes().take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, offsets = flatten_bytes(pieces)
        texts = unflatten_bytes(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        )
        return pa.array(
            [text.removeprefix(b" ") for text in texts.to_pylist()], pa.binary()
        )

    return decode_batch
