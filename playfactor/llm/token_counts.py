"""Compute exact token counts for full texts without materializing the tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from playfactor.llm.batches import map_texts, sizes_to_offsets, broadcast_cached
from playfactor.llm.columns import utf8_bytes
from playfactor.llm.pieces import Vocabulary
from playfactor.llm.transducer import CHUNK, END, Transducer

_CHUNK_BATCH_SIZE = 1 << 14


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag to each document.

    Counts match SentencePiece for a BPE model, excluding BOS and EOS tokens. Special token names
    are treated as plain text. Null text is treated as empty and has zero tokens. Rows are
    processed independently, without a shuffle. Existing columns with the same names are
    overwritten. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    get_transducer = broadcast_cached(docs.sparkSession, Transducer(vocabulary))
    doc_counts = docs.withColumns(
        {
            "n_bytes": octet_length(utf8_bytes("text")).cast("long"),
            "n_tokens": map_texts(
                lambda texts: count_batch_tokens(texts, get_transducer()), "bigint"
            ),
        }
    )
    return doc_counts.withColumn("over_limit", col("n_tokens") > limit)


def token_totals(doc_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate document, byte, token and over-limit document counts by ``group_cols``."""
    return doc_counts.groupBy(*group_cols).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
        count_if("over_limit").alias("n_over_limit"),
    )


def count_batch_tokens(texts: pa.Array, transducer: Transducer) -> np.ndarray:
    """Return the token count of each text in a batch.

    Each text is prefixed with the model's leading space and padded to a chunk boundary with END
    symbols. These reset the transducer, so a single scan over all chunks covers the whole batch.
    """
    decoded_texts = [
        (text and b" " + text).decode(errors="surrogateescape")
        for text in texts.to_pylist()
    ]
    chunk_offsets = sizes_to_offsets([len(text) // CHUNK + 1 for text in decoded_texts])
    symbols = np.full(chunk_offsets[-1] * CHUNK, END, np.int32)
    for offset, text in zip(chunk_offsets * CHUNK, decoded_texts):
        code_points = text.encode("utf-32-le", "surrogatepass")
        symbols[offset : offset + len(text)] = np.frombuffer(code_points, "<i4")
    chunks = symbols.reshape(-1, CHUNK)
    running_totals = [np.zeros(1, np.int64)]
    pending = ""
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        counts, pending = transducer.count(
            chunks[start : start + _CHUNK_BATCH_SIZE], pending
        )
        running_totals.append(running_totals[-1][-1] + counts)
    return np.diff(np.concatenate(running_totals)[chunk_offsets])
