"""Tests for substring deduplication against a brute-force reference implementation."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, octet_length

from playfactor.llm import queries
from playfactor.llm.repeats import remove_repeats
from playfactor.llm.suffix_samples import SuffixSampler
from playfactor.runtime import checkpoint
from tests.helpers import (
    assert_same_rows,
    max_partition_size,
    session_conf,
    collect_tuples,
)
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, replace_random_words, generate_text


def assert_matches_reference(docs_df, texts, min_length):
    actual = (
        remove_repeats(docs_df, min_length)
        .orderBy("doc_id")
        .select("spans", "kept_bytes")
        .collect()
    )
    expected = plain.repeated_spans(texts, min_length)
    assert [list(map(tuple, row.spans)) for row in actual] == expected
    assert [row.kept_bytes for row in actual] == list(
        map(plain.without, texts, expected)
    )


def test_sample_report_matches_reference(spark, sample, sample_rows):
    docs = sample_rows("documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        docs, plain.repeated_spans([text for _, text in docs], 400)
    ):
        kept_bytes = plain.without(text, spans)
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample.path), expected)


def test_handles_near_threshold_and_high_frequency_passages(documents, tight_limits):
    passages = [
        generate_text(size, 200, "abcdefgh")[:size]
        for size in (336, 398, 399, 400, 401, 470, 900)
    ]
    texts = [
        f"{generate_text(n, n % 9)}{chr(65 + n % 26)}{passage}{chr(65 + n % 23)}{generate_text(-n - 99, n % 7)}"
        for passage in passages
        for n in range(60 if len(passage) in (398, 470) else 3)
    ]
    long_text = generate_text(1, 30_000)
    texts += [
        *passages,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 300),
        "z" * 400,
        "y" * 401,
        "ab" * 900,
    ]
    texts += [
        "é" * 150,
        "é" * 150,
        generate_text(2, 90),
        generate_text(2, 90),
        f"x {generate_text(2, 90)}"[:450],
    ]
    assert_matches_reference(documents(texts), texts, 400)


def test_single_character_run_does_not_match_itself(documents):
    texts = ["z" * 400]
    assert_matches_reference(documents(texts), texts, 400)


@pytest.mark.parametrize("length", [2, 13, 50])
def test_custom_thresholds_on_small_alphabet_texts(documents, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("abé", k=1 + length // 4)) for _ in range(4)]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) + chr(48 + n)
        for n in range(25)
    ]
    assert_matches_reference(documents(texts), texts, length)


def test_handles_duplicate_rows_null_ids_and_column_collisions(documents, with_clashes):
    text = generate_text(0, 100)
    rows = [
        (1, text),
        (1, text),
        (None, "short"),
        (None, None),
        (2, f"{text}é"),
        (3, f"{text}è"),
    ]
    result_df = remove_repeats(with_clashes(documents(rows)))
    expected = [(1, ""), (1, ""), (None, "short"), (None, ""), (2, "�"), (3, "�")]
    assert_same_rows(result_df.select("doc_id", "kept_text"), expected)
    assert set(collect_tuples(result_df.select("digest", "start"))) == {
        ("mine", "mine")
    }


def test_identical_texts_are_deduplicated_without_partition_skew(spark):
    docs_df = spark.range(600, numPartitions=6).withColumn(
        "text", lit(generate_text(0, 100))
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeats(checkpoint(docs_df)).where(
            octet_length("kept_bytes") == 0
        )
        assert max_partition_size(result_df) == 100
        assert result_df.count() == 600


def test_high_frequency_passage_matching_uses_bounded_memory():
    sampler = SuffixSampler(400)
    n_rows = 10_000
    rng = random.Random(0)
    margin = sampler.window - 1
    batch = pa.record_batch(
        {
            "rank": np.zeros(n_rows, np.int64),
            "rest": [bytes(16)] * n_rows,
            "text_no": np.arange(n_rows),
            "start": np.full(n_rows, margin, np.int32),
            "n_after": np.full(n_rows, margin, np.int32),
            "margins": [rng.randbytes(2 * margin) for _ in range(n_rows)],
        }
    )

    tracemalloc.start()
    try:
        n_substrings = sum(map(len, sampler.matches(batch)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert n_substrings == n_rows * sampler.window
    assert peak_bytes < 10e6


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
