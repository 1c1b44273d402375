"""Tests for token counting against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playfactor.llm import queries
from playfactor.llm.token_counts import count_batch_tokens, count_tokens, token_totals
from playfactor.llm.transducer import Transducer
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return Transducer(vocabulary, max_transitions=20_000)


def test_sample_counts_match_sentencepiece(spark, sample, sample_rows, library):
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(library.encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_counts(spark, sample.path), expected)


def test_handles_edge_case_texts_ids_and_column_collisions(
    documents, with_clashes, vocabulary, library
):
    runs = [
        f"x{pattern * n}"
        for pattern in (" ", "a", "=", "-*", "漢")
        for n in (126, 127, 128, 30_001)
    ]
    texts = [*EDGE_CASE_TEXTS, *runs, f"{generate_text(0, 401)} " * 1000]
    rows = [(doc_id, text) for text in texts for doc_id in (1, None)] + [(1, "one")]
    counts_df = count_tokens(with_clashes(documents(rows)), vocabulary, limit=1).cache()
    expected_counts = [len(library.encode(text or "")) for _, text in rows]
    expected = [
        (*row, n_tokens, n_tokens > 1) for row, n_tokens in zip(rows, expected_counts)
    ]
    assert_same_rows(
        counts_df.select("doc_id", "text", "n_tokens", "over_limit"), expected
    )
    totals_df = token_totals(counts_df, "kind").select("n_docs", "n_tokens")
    assert collect_tuples(totals_df) == [(len(rows), sum(expected_counts))]
    counts_df.unpersist()


_REPEATED_TEXT = st.builds(
    str.__mul__, st.text(" aeht=-.\r▁", min_size=1, max_size=3), st.integers(1, 400)
)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(_REPEATED_TEXT | st.text(max_size=20), max_size=6).map("".join),
        min_size=1,
    )
)
def test_transducer_counts_match_sentencepiece_on_arbitrary_text(
    transducer, library, texts
):
    counts = count_batch_tokens(pa.array(texts).cast(pa.binary()), transducer)
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_handles_invalid_utf8_and_empty_table(
    documents, vocabulary, transducer, library
):
    # Synthetic input with deliberately malformed UTF-8.
    invalid_utf8 = b"caf\xc3 \xff\xfe \xe2\x96"
    assert count_batch_tokens(pa.array([invalid_utf8]), transducer).tolist() == [
        len(library.encode(invalid_utf8))
    ]
    assert count_tokens(documents([]), vocabulary).collect() == []
