"""Tests for n-best segmentation against exhaustive search and SentencePiece, plus round trips."""

from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playfactor.llm import queries
from playfactor.llm.lattice import PieceTrie, segment
from playfactor.llm.pieces import Vocabulary
from playfactor.llm.segmentation import decode, encode, explode_segmentations
from playfactor.runtime import create_small_df
from tests.helpers import collect_tuples
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text


def best_scores(text, vocabulary, n):
    """Return the n highest path scores using dynamic programming over suffixes."""
    scores, text = vocabulary.log_probabilities(), f" {text}" if text else ""

    @cache
    def get_suffix_scores(start):
        if start == len(text):
            return [0.0]
        ends = range(start + 1, min(start + 16, len(text)) + 1)
        pieces = [(end, vocabulary.ids.get(text[start:end])) for end in ends]
        edges = [(end, scores[piece_id]) for end, piece_id in pieces if piece_id]
        if text[start] not in vocabulary.ids:
            edges.append(
                (
                    start + 1,
                    sum(scores[vocabulary.byte_ids[b]] for b in text[start].encode()),
                )
            )
        return sorted(
            (
                score + suffix_score
                for end, score in edges
                for suffix_score in get_suffix_scores(end)
            ),
            reverse=True,
        )[:n]

    return [get_suffix_scores(start) for start in range(len(text), -1, -1)][-1]


@pytest.mark.parametrize("n_best", [1, 4, 40])
def test_returns_n_best_distinct_paths(documents, vocabulary, library, n_best):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200),
        "the then " * 30,
        "a" * 500,
        " " * 70,
        "I",
    ]
    paths = (
        explode_segmentations(encode(documents(texts), vocabulary, n_best))
        .orderBy("rank")
        .collect()
    )
    scores = vocabulary.log_probabilities()
    for doc_id, text in enumerate(texts):
        doc_paths = [row for row in paths if row.doc_id == doc_id]
        assert [row.score for row in doc_paths] == pytest.approx(
            best_scores(text, vocabulary, n_best), abs=3e-4
        )
        assert len({tuple(row.token_ids) for row in doc_paths}) == len(doc_paths)
        for row in doc_paths:
            assert scores[row.token_ids].sum() == pytest.approx(row.score, abs=3e-4)
            assert library.decode(row.token_ids) == (text or "")


def test_unigram_paths_match_sentencepiece(documents, model_file, tmp_path):
    # Reuse the pieces and scores, appending a protobuf field that sets the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(model_file.read_bytes() + b"\x12\x02\x18\x01")
    processor = sentencepiece.SentencePieceProcessor(str(path))
    vocabulary = Vocabulary.load(path)
    text = "the quick brown fox considers tokenization"
    actual = (
        explode_segmentations(encode(documents([text]), vocabulary, 5))
        .orderBy("rank")
        .collect()
    )
    assert [row.token_ids for row in actual] == processor.nbest_encode_as_ids(text, 5)


@pytest.fixture(scope="module")
def merging_trie(vocabulary):
    return PieceTrie(vocabulary, follow_merges=True)


_REPEATED_TEXT = st.builds(
    str.__mul__, st.text(" aeht=-.я", min_size=1, max_size=3), st.integers(1, 200)
)
_ARBITRARY_TEXT = st.text(
    st.characters(codec="utf-8", exclude_characters="▁"), max_size=20
)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(_REPEATED_TEXT | _ARBITRARY_TEXT, max_size=6).map("".join), min_size=1
    )
)
def test_bpe_token_ids_match_sentencepiece(merging_trie, library, texts):
    actual = segment(pa.array(texts).cast(pa.binary()), merging_trie, 2)
    assert actual["token_ids"].to_pylist() == library.encode(texts)


def test_bpe_handles_edge_case_and_long_texts(documents, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b", "ab" * 20_000, f"{generate_text(0, 400)} " * 1000]
    encoded_df = encode(documents(texts), vocabulary, verify=True, follow_merges=True)
    actual = collect_tuples(
        encoded_df.select("text", "token_ids", "score", "round_trip")
    )
    assert [row[2:] for row in actual] == [(0, True)] * len(texts)
    assert all(
        ids == library.encode(text or "") or "▁" in text for text, ids, *_ in actual
    )


def test_bpe_alternatives_match_exhaustive_search(documents, vocabulary, library):
    text = "unread tokens"
    scores = vocabulary.log_probabilities()
    spellings = vocabulary.spellings()

    def enumerate_paths(suffix):
        prefixes = (
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in vocabulary.ids
        )
        paths = [
            [vocabulary.ids[p], *tail]
            for p in prefixes
            for tail in enumerate_paths(suffix[len(p) :])
        ]
        return paths if suffix else [[]]

    def with_offsets(ids):
        return set(zip(accumulate(len(spellings[i]) for i in ids), ids))

    def score_path(ids):
        return sum(
            scores[i] for _, i in with_offsets(ids) - with_offsets(library.encode(text))
        )

    encoded_df = encode(documents([text]), vocabulary, 30, follow_merges=True)
    actual = explode_segmentations(encoded_df).orderBy("rank").collect()
    expected = pytest.approx(
        sorted(map(score_path, enumerate_paths(f" {text}")), reverse=True)[:30],
        abs=1e-4,
    )
    assert [row.score for row in actual] == expected
    assert [score_path(row.token_ids) for row in actual] == expected
    assert len({tuple(row.token_ids) for row in actual}) == 30


def test_sample_round_trip(spark, sample, sample_rows, library):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    actual = queries.encoded_documents(spark, sample.path).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["token_ids"]) for row in actual} == texts
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


def test_handles_long_texts_duplicate_rows_and_column_collisions(
    documents, with_clashes, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, f"{generate_text(0, 400)} " * 1000]
    docs_df = with_clashes(
        documents([(doc_id, text) for doc_id in (1, 1, None) for text in texts])
    )
    actual = decode(encode(docs_df, vocabulary), vocabulary)
    actual = collect_tuples(
        actual.selectExpr(
            "text", "decoded", "xxhash64(token_ids, alternatives)", "rank"
        )
    )
    assert len(actual) == 3 * len(set(actual)) == 3 * len(texts)
    assert all(
        decoded == (text or "") and rank == "mine" for text, decoded, _, rank in actual
    )


def test_decode_handles_empty_special_and_invalid_ids(
    spark, documents, vocabulary, library
):
    id_lists = [
        None,
        [],
        [1, *library.encode(" a 😀\nb"), 2],
        [0, None, -1, 10**6],
        [3 + 0xC3],
    ]
    tokens_df = create_small_df(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode(tokens_df, vocabulary).collect()]
    assert decoded == ["", "", " a 😀\nb", "����", "�"]
    assert decode(encode(documents([]), vocabulary), vocabulary).collect() == []
