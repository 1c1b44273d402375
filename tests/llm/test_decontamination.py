"""Tests for phrase search and contamination detection against a brute-force scan."""

import hashlib
import random

import pytest

from playfactor.llm import queries
from playfactor.llm.decontamination import measure_contamination, drop_contaminated
from playfactor.llm.postings import PositionalIndex, tokenize_words
from playfactor.runtime import create_small_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_report_matches_reference(spark, sample, sample_rows):
    docs = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, n_hit, ids, is_contaminated in plain.contamination(
        docs, items
    ):
        ids_digest = hashlib.sha256(
            ",".join(sorted(map(str, ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(ids), ids_digest, is_contaminated))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, sample.path).drop("n_near_items"), expected
    )


def test_edge_case_items_and_documents(spark, documents, tight_limits):
    item = generate_text(1, 30)
    words = generate_text(1, 30).split()
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, "Two  words"),
        (3, "?!"),
        (4, None),
        (5, "one"),
    ]
    items += [
        (None, generate_text(2, 13)),
        (6, "la " * 20),
        (7, "never seen"),
        (8, "İstanbul"),
    ]
    ngram = " ".join(words[:13])
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([*words[:6], "inserted", *words[6:13]]),
        " ".join(words[:12]),
        "-".join(words).replace("a", "A"),
        f"{ngram} {generate_text(3, 247)}",
        f"{ngram} {generate_text(3, 248)}",
        f"{generate_text(4, 50_000)} {item} two_WORDS",
        generate_text(2, 13),
        "la " * 100,
    ]
    result = measure_contamination(
        documents(texts), create_small_df(spark, items, ITEMS_SCHEMA)
    ).orderBy("doc_id")
    report = collect_tuples(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert report == plain.contamination(list(enumerate(texts)), items)
    near_matches = result.where("size(near_item_ids) > 0").select(
        "doc_id", "near_item_ids"
    )
    assert collect_tuples(near_matches) == [(len(EDGE_CASE_TEXTS), [1, 10])]


@pytest.mark.parametrize("slop", [0, 3])
def test_saved_index_finds_exact_and_proximity_matches(
    spark, documents, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=150) for _ in range(6)]
    phrases = {tuple(rng.choices("abcd", k=rng.randint(1, 6))) for _ in range(25)}
    phrases |= {tuple(texts[0][20:100]), ("a", "unseen")}
    expected = []
    for doc_id, words in enumerate(texts):
        for phrase, start in (
            (p, i) for p in phrases for i in range(150) if words[i] == p[0]
        ):
            remaining = enumerate(words[start : start + len(phrase) + slop], start + 1)
            ends = [
                next((end for end, word in remaining if word == term), None)
                for term in phrase
            ]
            if ends[-1]:
                expected.append((doc_id, " ".join(phrase), start, ends[-1]))
    PositionalIndex.build(
        documents([" ".join(words) for words in texts]), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    phrases_df = create_small_df(
        spark, [(list(phrase),) for phrase in phrases], "terms array<string>"
    )
    matches = index.search(phrases_df, slop).join(index.documents(), "row")
    assert_same_rows(
        matches.selectExpr("doc_id", "array_join(terms, ' ') t", "start", "end"),
        expected,
    )


def test_drops_only_contaminated_rows_and_preserves_columns(
    spark, documents, with_clashes
):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    rows = [
        (1, item),
        (1, clean_text),
        (None, item),
        (None, clean_text),
        (2, clean_text),
        (2, clean_text),
        (3, None),
    ]
    docs = with_clashes(documents(rows))
    result = drop_contaminated(
        docs, with_clashes(create_small_df(spark, [(1, item)], ITEMS_SCHEMA))
    )
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), [row for row in rows if row[1] != item]
    )


def test_empty_tables(spark, documents):
    assert (
        measure_contamination(
            documents([]), create_small_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result = measure_contamination(
        documents(["a b"]), create_small_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_tuples(
        result.select("n_words", "n_hit", "item_ids", "contaminated")
    ) == [(2, 0, [], False)]


def test_tokenizer_splits_on_ascii_separators_only(documents):
    code_points = [*range(0x300), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF]
    text = "".join(f"A{chr(code_point)}" for code_point in code_points)
    assert documents([text]).select(tokenize_words("text")).first()[
        0
    ] == plain.index_words(text)
