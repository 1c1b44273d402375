"""Tests for URL rule matching and the URL classifier's held-out accuracy and convergence."""

import random

import numpy as np
import pytest

from playfactor.llm import queries
from playfactor.llm.logistic import fit_logistic
from playfactor.llm.urls import Rule, classify_urls, train_url_model
from playfactor.runtime import create_small_df
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples
from tests.llm.plain import generate_text

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"


def generate_labels(seeds):
    def generate_labelled_url(seed):
        topic = random.Random(seed).choice(
            ("casino", "pills") if seed % 3 == 0 else ("news", "wiki")
        )
        host, path = (topic, "") if seed % 2 else ("", topic)
        return (
            f"https://{generate_text(seed, 1)}{host}.example.org/{path}/{seed}",
            seed % 3 == 0,
        )

    return list(map(generate_labelled_url, seeds))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = generate_labels(range(300))
    return create_small_df(
        spark, [*rows, *rows[:9], (None, True), ("http://a.org/", None)], LABELLED
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_url_model(labelled)


def test_parses_urls_and_matches_rules(spark, with_clashes, model):
    cases = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "http://example.com": ("example.com", "", None),
        "http://com/": ("com", "/", "com/"),
        "http://sitcom/": ("sitcom", "/", None),
        "HTTP://A.Example.COM/en/X?q=/1#z": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
        ),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://É.net/es/\nb#c": ("É.net", "/es/\nb", "net/es/"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None),
        "a?b://c.net?d://e.net/fr/": ("c.net", "", None),
        "://x.net/fr/" + "é/" * 100_000: ("x.net", "/fr/" + "é/" * 100_000, "net/fr/"),
    }
    pages_df = with_clashes(
        create_small_df(spark, [(i, url) for i in (1, 1, None) for url in cases], PAGES)
    )
    verdicts = {rule.name: rule.verdict for rule in queries.SITE_RULES}
    actual = classify_urls(pages_df, model, queries.SITE_RULES).collect()
    assert len(actual) == 3 * len(cases)
    for row in actual:
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.score > 0.5 else "allow"
        )


def test_block_rule_takes_precedence_on_tie(spark, model):
    pages_df = create_small_df(spark, [(1, "x://a/")], PAGES)
    rules = [Rule("allow", "a"), Rule("block", "a")]
    assert collect_tuples(classify_urls(pages_df, model, rules).select("verdict")) == [
        ("block",)
    ]


def test_classifies_held_out_urls_without_python_udf_or_shuffle(spark, model):
    classified_df = classify_urls(
        create_small_df(spark, generate_labels(range(1000, 1300)), LABELLED), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 294
    assert not any(
        node in get_executed_plan(classified_df) for node in ("Python", "Exchange")
    )


def test_classifies_all_sample_pages(spark, sample, sample_rows, labelled):
    verdicts_df = queries.url_verdicts(spark, sample.path, labelled)
    expected = [
        (i, url.split("/")[2]) for i, url in sample_rows("pages", "page_id", "url")
    ]
    assert_same_rows(
        verdicts_df.where("verdict IN ('allow', 'block')").select("page_id", "host"),
        expected,
    )


def test_logistic_fit_converges_to_zero_gradient(spark):
    rng = np.random.default_rng(0)
    features = rng.random((60, 5)) < 0.4
    labels = rng.random(60) < 0.3
    rows = [
        (np.flatnonzero(mask).tolist(), bool(label))
        for mask, label in zip(features, labels)
    ]
    train_df = create_small_df(
        spark, rows, "features array<int>, label boolean"
    ).coalesce(1)
    model = fit_logistic(train_df, 5, penalty=0.5, tolerance=1e-9)
    x = np.column_stack(
        [features / np.sqrt(features.sum(axis=1).clip(1))[:, None], np.ones(60)]
    )
    w = np.array([*model.weights, model.bias])
    np.testing.assert_allclose(
        x.T @ (1 / (1 + np.exp(-x @ w)) - labels) + 0.5 * w, 0, atol=1e-3
    )


def test_empty_tables(spark):
    untrained_model = train_url_model(create_small_df(spark, [], LABELLED))
    assert (
        classify_urls(create_small_df(spark, [], PAGES), untrained_model).collect()
        == []
    )
    classified_df = classify_urls(
        create_small_df(spark, [(1, "x://a/")], PAGES), untrained_model
    )
    assert collect_tuples(classified_df.select("score", "verdict")) == [(0.5, "allow")]
