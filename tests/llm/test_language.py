"""Tests for language identification accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from playfactor.llm import queries
from playfactor.llm.language import (
    LanguageTrainingSettings,
    identify_languages,
    train_language_model,
)
from playfactor.llm.subwords import Subwords
from playfactor.runtime import create_small_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages with different alphabets.
ALPHABETS = {"north": "aeiklmnst", "south": "aeoklrnst", "east": "аеиклмнст"}


def make_labelled_rows(n_per_lang, n_words):
    return [
        (lang, generate_text(n, n_words, chars))
        for lang, chars in ALPHABETS.items()
        for n in range(n_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no label"),
        ("none", None),
        ("none", "123"),
        *[("north", "kalm")] * 500,
    ]
    return train_language_model(
        create_small_df(
            spark, make_labelled_rows(200, 20) + edge_cases, LABELLED_SCHEMA
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, sample, sample_rows):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample.path).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [
        (row.lang_pred == labels[row.doc_id], row)
        for row in predictions
        if row.held_out
    ]
    accuracy = np.mean([is_correct for is_correct, _ in held_out])
    assert accuracy > 0.97 and np.mean([row.rejected for _, row in held_out]) < 0.1
    assert np.mean([row.score for _, row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_edge_case_texts_ids_and_conflicting_columns(documents, with_clashes, model):
    docs = with_clashes(
        documents(
            [(doc_id, text) for doc_id in (1, 1, None) for text in EDGE_CASE_TEXTS]
        )
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == 3 * len(EDGE_CASE_TEXTS) and model.languages == sorted(
        ALPHABETS
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_predict_uses_full_text_and_rejects_unknown_language(model):
    long_text = generate_text(-1, 15_000, ALPHABETS["north"]) + generate_text(
        -2, 100_000, ALPHABETS["east"]
    )
    assert model.predict(long_text.encode())[0] == "east"
    assert model.predict(generate_text(900, 80, ALPHABETS["south"]).encode())[::2] == (
        "south",
        False,
    )
    assert model.predict(generate_text(901, 80, "αβγδεικλμ").encode())[2]


def test_rejection_improves_precision_on_short_ambiguous_texts(spark):
    rows = make_labelled_rows(1500, 1)
    training = LanguageTrainingSettings(max_examples=3000, precision=0.98)
    model = train_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA), training
    )
    held_out = [
        (lang, generate_text(n, 1, chars))
        for lang, chars in ALPHABETS.items()
        for n in range(2000, 2500)
    ]
    predictions = [(lang, *model.predict(text.encode())) for lang, text in held_out]
    correct, rejected = np.array(
        [(lang == pred, is_rejected) for lang, pred, _, is_rejected in predictions]
    ).T
    assert (
        correct.mean() < 0.93
        and correct[~rejected].mean() > 0.95
        and rejected.mean() < 0.5
    )


def test_training_sample_is_bounded_and_ignores_row_order(spark):
    rows = make_labelled_rows(100, 10)
    training = LanguageTrainingSettings(max_examples=30)
    baseline_model, reordered_model = (
        train_language_model(
            create_small_df(spark, examples, LABELLED_SCHEMA), training
        )
        for examples in (rows, rows[::-1] + rows[:50])
    )
    np.testing.assert_array_equal(baseline_model.embeddings, reordered_model.embeddings)
    assert baseline_model.embeddings[:, 0].astype(bool).sum() <= 30 * 10 * 24


def test_subwords_do_not_cross_word_boundaries():
    subwords = Subwords()
    assert (
        subwords.counts(b"Ab, c")[1].sum()
        == len(["<a", "ab", "b>", "<ab", "ab>", "<ab>"]) + 3
    )
    np.testing.assert_array_equal(subwords.counts(b"word " * 40_000)[1], [40_000] * 12)


def test_empty_tables(spark, documents, model):
    assert identify_languages(documents([]), model).collect() == []
    assert train_language_model(create_small_df(spark, [], LABELLED_SCHEMA)).predict(
        b"a"
    ) == ("und", 0, True)
