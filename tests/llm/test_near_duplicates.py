"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from playfactor.llm import near_duplicates, queries
from playfactor.llm.components import connected_components
from playfactor.llm.minhash import MinHash
from playfactor.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from playfactor.llm.scratch import ScratchDirectory
from playfactor.runtime import create_small_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, replace_random_words, generate_text


def test_sample_groups_match_pairwise_reference(spark, sample, sample_rows):
    expected = plain.near_duplicates(sample_rows("documents", "doc_id", "text"))
    assert_same_rows(queries.near_duplicates(spark, sample.path), expected)


def test_large_groups_near_similarity_threshold_match_reference(
    documents, tight_limits
):
    base = generate_text(1, 120)
    chain = [generate_text(2, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    at_threshold = [" ".join(f"w{i}" for i in range(n)) for n in (16, 20, 26)]
    variants = [replace_random_words(base, seed, 1 + seed % 5) for seed in range(90)]
    long_texts = [
        generate_text(3, 60_000),
        replace_random_words(generate_text(3, 60_000), 0, 500),
    ]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *[chain[0]] * 40,
    ]
    docs = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    actual = near_duplicate_groups(documents(docs), block_rows=16).drop("digest")
    assert_same_rows(actual, plain.near_duplicates(docs))


def test_tile_comparison_finds_edges_between_non_pivot_documents(documents):
    single_band = MinHash(bands=1, band_rows=1)
    header = generate_text(0, 60)
    texts = [
        f"{header} {generate_text(seed, 40)}{suffix}"
        for seed in range(1, 150)
        for suffix in ("", " more")
    ]
    texts = [
        text
        for text in texts
        if single_band.sign(text)[1] == single_band.sign(header)[1]
    ]
    assert len(texts) > 10
    actual = near_duplicate_groups(documents(texts), single_band, block_rows=4).drop(
        "digest"
    )
    assert_same_rows(actual, plain.near_duplicates(list(enumerate(texts))))


def test_texts_sharing_only_boilerplate_skip_tile_comparison(documents, monkeypatch):
    original_tile_links = near_duplicates._tile_links
    row_counts = []

    def spy_tile_links(tiles, minhash):
        row_counts.append(tiles.count())
        return original_tile_links(tiles, minhash)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    texts = [
        f"{generate_text(0, 70)} {generate_text(seed, 30)}" for seed in range(1, 2000)
    ]
    assert near_duplicate_groups(documents(texts)).where("kept").count() == len(texts)
    assert row_counts == [0]


def test_keeps_one_row_per_group_and_preserves_columns(documents, with_clashes):
    a, b, c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, replace_random_words(a, 0, 1)),
        (None, a),
        (6, b),
        (None, c),
        (7, ""),
        (8, None),
    ]
    docs = with_clashes(documents(rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(5, a), (6, b), (None, c), (7, ""), (8, None)],
    )


def test_duplicate_row_does_not_repartition_other_documents(spark):
    docs = spark.range(400, numPartitions=4).selectExpr(
        "id % 399 AS doc_id", "id DIV 100 AS home"
    )
    deduplicated = drop_near_duplicates(docs.selectExpr("*", "string(doc_id) AS text"))
    rows = collect_tuples(
        deduplicated.selectExpr("doc_id", "home", "spark_partition_id()")
    )
    assert sorted(doc_id for doc_id, *_ in rows) == list(range(399))
    assert all(
        input_partition == partition
        for doc_id, input_partition, partition in rows
        if doc_id
    )


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    with ScratchDirectory(spark) as scratch:
        actual = collect_tuples(
            connected_components(
                create_small_df(spark, edges, "a long, b long"), scratch
            )
        )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in (*range(301, 400), 999)
    ]
    assert sorted(actual) == expected


def test_pruning_thresholds_match_posterior():
    minhash = MinHash(miss_probability=0.008)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, n):
        density = grid**matches * (1 - grid) ** (n - matches)
        return density[grid >= 0.75].sum() / density.sum()

    assert list(minhash.least_matches) == list(range(30, 241, 30))
    for n, min_matches in minhash.least_matches.items():
        assert (
            compute_posterior(min_matches - 1, n)
            < 0.001
            <= compute_posterior(min_matches, n)
        )


@pytest.mark.parametrize("n_shared, survives", [(154, True), (90, False)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(
    n_shared, survives
):
    minhash, n_pairs = MinHash(), 300
    texts = [
        f"{generate_text(pair, n_shared)} {generate_text(1000 * side + pair, 179 - n_shared)}"
        for side in (1, 2)
        for pair in range(n_pairs)
    ]
    signatures = np.array(
        [np.frombuffer(minhash.sign(t.encode())[1], np.uint16) for t in texts]
    )
    left_indices = np.arange(n_pairs)
    similarity = (n_shared - 4) / (354 - n_shared)
    estimates = (signatures[left_indices] == signatures[left_indices + n_pairs]).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 1.2 * math.sqrt(
        similarity * (1 - similarity) / minhash.n_values
    )
    assert (
        len(minhash.survivors(signatures, left_indices, left_indices + n_pairs))
        == n_pairs * survives
    )
