"""Fixtures for building small corpus DataFrames and reading sample tables as tuples."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from playfactor.llm.pieces import Vocabulary
from playfactor.runtime import create_small_df
from tests.helpers import collect_tuples

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "digest spans kept row start end rank count node term position failures n_words score host "
    "path rule verdict kind token_ids n_tokens lang_pred text_hash own other origin measured"
).split() + ["odd.name"]


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for ``doc_id, text`` DataFrames. Bare texts get their position as the ID."""

    def build(rows):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return create_small_df(spark, pairs, "doc_id bigint, text string").coalesce(3)

    return build


@pytest.fixture(scope="session")
def with_clashes():
    return lambda df: df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


@pytest.fixture(scope="session")
def sample_rows(sample):
    def read(table, *columns):
        return collect_tuples(
            pq.read_table(f"{sample.path}/{table}.parquet", columns=list(columns))
        )

    return read


@pytest.fixture(scope="session")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


@pytest.fixture(scope="session")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


@pytest.fixture(scope="session")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))
