"""End-to-end pipeline tests that check each stage against a reference run on the same input."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playfactor.llm.__main__ import main
from playfactor.runtime import create_small_df
from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.test_credentials import strong_findings


def test_each_stage_produces_expected_output(
    spark, sample, sample_rows, library, tmp_path
):
    encoded = (
        corpus_pipeline.run(spark, sample.path, str(tmp_path)).toArrow().to_pylist()
    )
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = pq.read_schema(f"{sample.path}/documents.parquet").names
    assert all(table.column_names == columns for table in tables)
    filtered, deduplicated, decontaminated, redacted = (
        {r["doc_id"]: r["text"] for r in t.to_pylist()} for t in tables
    )

    assert (
        len(sample_rows("documents", "doc_id"))
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 500
    )
    assert all(plain.quality_measurements(text)[0] >= 50 for text in filtered.values())
    assert deduplicated.keys() == {
        row[0] for row in plain.near_duplicates([*filtered.items()]) if row[-1]
    }
    report = plain.contamination(
        [*deduplicated.items()], sample_rows("benchmark", "item_id", "text")
    )
    assert (
        redacted.keys()
        == decontaminated.keys()
        == {row[0] for row in report if not row[-1]}
    )
    changed_ids = {
        doc_id
        for doc_id in decontaminated
        if decontaminated[doc_id] != redacted[doc_id]
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in decontaminated.items() if strong_findings(text)}
        != set()
    )
    assert not any(map(strong_findings, redacted.values()))
    assert {
        row["doc_id"]: library.decode(row["token_ids"]) for row in encoded
    } == redacted
    assert all(row["token_ids"] == library.encode(row["text"]) for row in encoded)
    assert all(row["n_chars"] == len(row["text"]) for row in encoded)


def write_tables(spark, folder, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.sql("SELECT 1L AS item_id, 'a b c' AS text").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_edge_case_rows_and_conflicting_columns(
    spark, documents, with_clashes, tmp_path
):
    short_text = plain.generate_text(0, 60)
    long_text = plain.generate_text(1, 80_000)
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (50, short_text),
        (50, short_text),
        (51, short_text),
        (None, long_text),
    ]
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, with_clashes(documents(rows)))
    )
    result = result.orderBy("doc_id").select("doc_id", "text", "kept").collect()
    assert result == [(None, long_text, "mine"), (50, short_text, "mine")]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_null_and_empty_texts(
    spark, documents, tmp_path, name, stage
):
    rows = [(1, None, 7), (2, "", None), (None, "miscounted", 3), (3, None, None)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    result = stage(spark, docs, write_tables(spark, tmp_path, documents([])))
    assert_same_rows(result.select(docs.columns), rows)


def test_empty_table(spark, documents, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents([]))
        ).collect()
        == []
    )


def test_run_resumes_after_last_completed_stage(
    spark, documents, tmp_path, monkeypatch
):
    data_dir = write_tables(spark, tmp_path, documents(["a", "b", "c"]))
    calls = []

    def run_pipeline(last_condition):
        def make_stage(name, condition):
            return name, lambda spark, docs, folder: calls.append(name) or docs.where(
                condition
            )

        stages = [make_stage("first", "doc_id > 0"), make_stage("last", last_condition)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    with pytest.raises(Exception, match="cut short"):
        run_pipeline("assert_true(doc_id < 2, 'cut short') IS NULL")
    assert run_pipeline("doc_id < 2").collect() == [(1, "b")]
    assert calls == ["first", "last", "last"]

    documents(["d"]).write.parquet(f"{data_dir}/documents.parquet", mode="append")
    with pytest.raises(ValueError, match="other documents"):
        run_pipeline("doc_id < 2")


def test_cli_writes_query_result(spark, documents, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents(["one two"]))
    main(["quality_verdicts", "--data", data_dir, "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out/quality_verdicts")["n_words"].to_pylist() == [
        2
    ]
