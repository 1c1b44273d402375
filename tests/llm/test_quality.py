"""Tests for quality rule evaluation, filtering policies and rule ablations."""

from dataclasses import replace

import pytest

from playfactor.llm import quality, queries
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

# Synthetic texts mapped to the rules they should fail.
EXPECTED_FAILURES = {
    generate_text(0, 50): [],
    generate_text(0, 49): ["few_words"],
    " ".join([generate_text(1, 30)] * 2): ["repeated_phrases"],
    generate_text(2, 60).replace(" ", "## "): ["many_symbols", "some_symbols"],
    generate_text(3, 60).upper(): ["shouting"],
    generate_text(4, 60).replace(".", ""): ["no_sentences"],
    generate_text(5, 60).replace(".", "**"): ["some_symbols", "no_sentences"],
    " ".join(f"{n}." for n in range(1000, 1060)): ["many_digits"],
    generate_text(6, 60) + "\nmenu" * 5: ["repeated_lines", "some_repeated_lines"],
}


def test_sample_metrics_and_verdicts(spark, sample, sample_rows):
    actual = {
        row[0]: row
        for row in collect_tuples(queries.quality_verdicts(spark, sample.path))
    }
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        metrics = plain.quality_measurements(text)
        failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        assert actual[doc_id][1:7] == (*metrics, failed)
        assert not (failed and actual[doc_id][7])
    labels = [
        (actual[i], is_good)
        for i, is_good in sample_rows("labels", "doc_id", "quality")
    ]
    good_verdicts = [row[7] for row, is_good in labels if is_good and not row[6]]
    bad_verdicts = [row[7] for row, is_good in labels if not is_good]
    assert sum(good_verdicts) > 0.97 * len(good_verdicts) and sum(
        bad_verdicts
    ) < 0.3 * len(bad_verdicts)


def test_handles_edge_case_texts_ids_and_column_collisions(documents, with_clashes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c d",
        "a b c A b c",
        generate_text(0, 120_000),
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (1, 1, None)]
    rule_results_df = quality.evaluate_rules(with_clashes(documents(rows)))
    expected = [(doc_id, *plain.quality_measurements(text)) for doc_id, text in rows]
    assert_same_rows(rule_results_df.select(rule_results_df.columns[:6]), expected)


def test_policies_and_ablations_work_on_persisted_rule_results(
    spark, documents, tmp_path
):
    quality.evaluate_rules(documents(list(EXPECTED_FAILURES))).write.parquet(
        str(tmp_path / "ledger")
    )
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))
    verdicts_df = quality.apply_policy(rule_results_df).orderBy("doc_id")
    assert [row.failed_rules for row in verdicts_df.collect()] == list(
        EXPECTED_FAILURES.values()
    )

    def get_passing_doc_ids(policy):
        return [
            doc_id
            for doc_id, failed in enumerate(map(set, EXPECTED_FAILURES.values()))
            if not failed & {*policy.fatal}
            and len(failed & {*policy.minor}) <= policy.tolerated
        ]

    assert [row.doc_id for row in verdicts_df.where("kept").collect()] == [0, 5, 8]
    report = quality.compute_ablations(rule_results_df).collect()
    assert len(report) == len(quality.POLICIES) * len(quality.RULES)
    for row in report:
        policy = quality.POLICIES[row.policy_version - 1]
        other_rules = {
            name: tuple({*getattr(policy, name)} - {row.rule})
            for name in ("fatal", "minor")
        }
        assert row.n_kept == len(get_passing_doc_ids(policy))
        assert row.n_kept + row.n_regained == len(
            get_passing_doc_ids(replace(policy, **other_rules))
        )
        assert row.n_failed == sum(
            row.rule in failed for failed in EXPECTED_FAILURES.values()
        )
        if row.rule == "many_symbols":
            assert row.implied_failures == quality.RULE_BITS["some_symbols"]


def test_filter_preserves_columns_and_runs_udf_once_without_shuffle(
    documents, with_clashes
):
    docs_df = with_clashes(documents([*EXPECTED_FAILURES, None]))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "n_words"), [(0, "mine"), (5, "mine"), (8, "mine")]
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_table_and_rejects_unknown_rule(documents):
    assert quality.compute_ablations(quality.evaluate_rules(documents([]))).count() == 0
    with pytest.raises(ValueError, match="unknown rules"):
        quality.QualityPolicy(9, ("no_such_rule",))
